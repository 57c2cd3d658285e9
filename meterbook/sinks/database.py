"""Loading the report into a relational table, all rows at once or none.

Spark's JDBC writer commits each partition on its own, so rows go to a new
table with a name of its own, which has the final constraints: ``id`` as
primary key and every other column as non-null text of at most 255 characters.
Only when all rows are in does it take the report table's name. A table that
had that name before is kept under another one. Whatever fails before, the old
table stays as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from meterbook.operators.loading import MAX_TEXT_LENGTH


class TableExists(RuntimeError):
    """The target table already exists and replacing was not requested."""


class Database:
    """What a load needs of a database, through Spark's JDBC drivers."""

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str], batch_size: int = 10_000):
        self.spark, self.url, self.properties, self.batch_size = spark, url, properties, batch_size

    def _connection(self):
        jvm = self.spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            if k != "driver":
                props.setProperty(k, v)
        if "driver" in self.properties:
            jvm.java.lang.Class.forName(self.properties["driver"])
        return jvm.java.sql.DriverManager.getConnection(self.url, props)

    def has_table(self, table: str) -> bool:
        connection = self._connection()
        try:
            tables = connection.getMetaData()
            return any(tables.getTables(connection.getCatalog(), None, name, None).next() for name in {table, table.upper(), table.lower()})
        finally:
            connection.close()

    def run(self, *statements: str) -> None:
        """Run statements in one transaction, as far as the database has one for them."""
        connection = self._connection()
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()

    def append(self, rows: DataFrame, table: str) -> None:
        rows.write.mode("append").option("batchsize", str(self.batch_size)).jdbc(self.url, table, properties=self.properties)

    def count(self, table: str) -> int:
        return self.spark.read.jdbc(self.url, f"(SELECT COUNT(*) AS n FROM {table}) c", properties=self.properties).first()[0]


def renaming(url: str, names: list[tuple[str, str]]) -> list[str]:
    """Statements that give tables new names, all at once.

    MySQL and MariaDB end a transaction at each change of a table, but rename
    several tables in one statement. Other databases rename one at a time, in a transaction.
    """
    if url.startswith(("jdbc:mysql:", "jdbc:mariadb:")):
        return ["RENAME TABLE " + ", ".join(f"{old} TO {new}" for old, new in names)]
    return [f"ALTER TABLE {old} RENAME TO {new}" for old, new in names]


def load_report_table(rows: DataFrame, database: Database, table: str, replace: bool = False) -> int:
    """Load numbered text rows (``id`` first) into ``table``; return the row count.

    Fails before writing anything when the table exists, unless ``replace``.
    The replaced table is kept as ``<table>_before_<run>``.
    """
    if database.has_table(table) and not replace:
        raise TableExists(f"table {table} already exists")
    run = uuid.uuid4().hex[:12]
    new = f"{table}_new_{run}"
    text_columns = [c for c in rows.columns if c != "id"]
    columns = ", ".join(f"{c} VARCHAR({MAX_TEXT_LENGTH}) NOT NULL" for c in text_columns)
    database.run(f"CREATE TABLE {new} (id BIGINT NOT NULL, {columns}, PRIMARY KEY (id))")
    try:
        database.append(rows, new)
        count = database.count(new)
        # Another load may have finished meanwhile.
        exists = database.has_table(table)
        if exists and not replace:
            raise TableExists(f"table {table} already exists")
        names = [(table, f"{table}_before_{run}")] if exists else []
        database.run(*renaming(database.url, [*names, (new, table)]))
    except Exception:
        if database.has_table(new):
            database.run(f"DROP TABLE {new}")
        raise
    return int(count)
