"""Fragments for the expected-result SQL kept beside the queries.

The expected-result SQL states what a query returns in plain SQL over the landed
tables (registered as views under their names); tests run it on DuckDB and
compare with the Spark job.
"""

from __future__ import annotations

from meterbook.functions.missing import MISSING_TOKENS

TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def present(col: str) -> str:
    """SQL predicate: the text column is neither null nor a reader token."""
    return f"({col} IS NOT NULL AND {col} NOT IN ({TOKENS_SQL}))"


def token_null(col: str) -> str:
    """SQL expression: the text value, or null when it is a reader token."""
    return f"(CASE WHEN {col} IN ({TOKENS_SQL}) THEN NULL ELSE {col} END)"


def keys_present(*cols: str) -> str:
    return " AND ".join(present(c) for c in cols)


KEYS = "CustomerCompanyName, SubscriptionId, ServiceType, ResourceName, Region"
REPORT_KEYS_PRESENT = keys_present(
    "CustomerCompanyName", "SubscriptionId", "ServiceType", "ResourceName", "Region"
)
