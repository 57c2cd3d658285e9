"""Generic frame operations: combining extracts and projections."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.tables import MissingColumnError


def union_extracts(*frames: DataFrame) -> DataFrame:
    """Append tables by column name, keeping duplicates; absent columns become null."""
    if not frames:
        raise ValueError("no tables to combine")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def project_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select columns by name, failing clearly when one is absent."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnError(f"missing column(s): {', '.join(missing)}")
    return df.select(*[F.col(f"`{c}`") for c in columns])
