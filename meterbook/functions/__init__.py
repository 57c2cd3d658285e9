"""Column expressions shared by the operators (all JVM-side built-ins)."""

from meterbook.functions.missing import (
    MISSING_TOKENS,
    clean_double,
    is_missing,
    is_present,
    null_if_token,
)
from meterbook.functions.scalar import (
    instance_count,
    normalize_subscription_id,
    quantity_parts,
    quantity_total,
    round_quantity,
    utc_date,
    utc_month,
    utc_month_text,
)
from meterbook.functions.paths import (
    delivery_month,
    file_name,
    market_from_path,
)

__all__ = [
    "MISSING_TOKENS",
    "clean_double",
    "is_missing",
    "is_present",
    "null_if_token",
    "instance_count",
    "normalize_subscription_id",
    "quantity_parts",
    "quantity_total",
    "round_quantity",
    "utc_date",
    "utc_month",
    "utc_month_text",
    "delivery_month",
    "file_name",
    "market_from_path",
]
