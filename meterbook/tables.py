"""Reading the landed tables with declared schemas.

Each table is a Parquet dataset ``<root>/<name>.parquet``. Columns are bound by
name and cast to the declared type; a missing column fails before any job runs,
and columns the jobs do not use are never read thanks to column pruning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterbook.schemas import TABLE_SCHEMAS


class MissingColumnError(ValueError):
    """A required input column is absent."""


def bind_by_name(df: DataFrame, schema: T.StructType, source: str = "input") -> DataFrame:
    """Select the schema's columns by name, cast to their declared types.

    Extra columns are dropped; a missing column raises MissingColumnError.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"{source} lacks required column(s): {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if df.schema[f.name].dataType != f.dataType:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table and bind it to its declared schema."""
    return bind_by_name(spark.read.parquet(table_path(root, name)), TABLE_SCHEMAS[name], name)


def usage_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "usage_lines")


def reseller_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "reseller_lines")


def file_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "file_arrivals")


def market_settings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "market_settings")
