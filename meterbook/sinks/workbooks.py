"""Spreadsheet export of the report, built in parallel on executors.

Each market's rows are numbered in report order and cut into chunks at the
sheet row limit; one task builds one workbook from one chunk. Rows reach it in
order and go straight into the archive, so a task holds one Arrow batch of them. All
workbooks are written to a staging folder below the root first and moved to
their places when the last one is done, so an export that stops in the middle
shows nothing and does not stand in the way of its rerun. Export is create-only:
a folder whose workbooks exist below the root is refused.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterbook.operators.ordered import with_positions
from meterbook.plans.reports import INSTANCE_REPORT_ALL_MARKETS_SQL, report_order
from meterbook.schemas import REPORT_COLUMNS, REPORT_KEYS
from meterbook.session import checkpoint_root, ship_package
from meterbook.sinks.files import delete_own, glob_exists, move_folders, task_filesystem
from meterbook.sources.xlsx import SHEET_ROW_LIMIT, column_letters, write_workbook

DATA_ROW_LIMIT = SHEET_ROW_LIMIT - 1

MANIFEST = T.StructType(
    [
        T.StructField("Market", T.StringType()),
        T.StructField("FileIndex", T.IntegerType()),
        T.StructField("FirstRow", T.LongType()),
        T.StructField("RowCount", T.LongType()),
        T.StructField("path", T.StringType()),
    ]
)


def export_folder(market: str, delivery: str | None = None) -> str:
    return f"{market}_COMP_FILE" + (f"/{delivery}" if delivery else "")


def workbook_path(root: str, market: str, index: int) -> str:
    return f"{root.rstrip('/')}/{export_folder(market)}/{market}_CompletedFile_{index:04d}.xlsx"


def reconciliation_path(root: str, market: str, delivery: str, index: int) -> str:
    return f"{root.rstrip('/')}/{export_folder(market, delivery)}/{market}_Reconciliation_{index:04d}.xlsx"


def _store_workbook(path: str, columns: list[str], rows, sheet: str, merged=()) -> int:
    """Write a workbook under a temporary name, then give it its own, as a task may run twice; return its data rows."""
    fs, path = task_filesystem(path)
    folder = path.rsplit("/", 1)[0]
    fs.create_dir(folder, recursive=True)
    tmp = f"{folder}/.{uuid.uuid4().hex}.tmp"
    with fs.open_output_stream(tmp) as out:
        count = write_workbook(out, columns, rows, sheet, merged)
    fs.move(tmp, path)
    return count


def _each_workbook(write, width: int):
    """Runs ``write(key, rows)`` for each workbook; rows come sorted and start with the ``width`` values of the key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
        for key, group in groupby(rows, lambda row: row[:width]):
            yield from write(key, (row[width:] for row in group))

    return run


def _export(chunks: DataFrame, keys: list[str], columns: list[str], root: str, writer, schema) -> DataFrame:
    """Write a workbook from each group of rows and show all of them at once; return what the writers tell.

    ``writer(root)`` gives the function that writes one workbook from its key
    (``keys`` and FileIndex) and its rows (position, then ``columns``), and
    yields what it tells. ``keys`` are Market, or Market and Delivery, which
    name the folders.
    """
    spark, root = chunks.sparkSession, root.rstrip("/")
    checkpoint_root(spark)
    # One row per folder: markets times deliveries at most.
    folders = [export_folder(*row) for row in chunks.select(*keys).distinct().collect()]
    taken = [folder for folder in folders if glob_exists(spark, f"{root}/{folder}/*.xlsx")]
    if taken:
        raise FileExistsError(f"workbooks already exported to: {', '.join(sorted(taken))}")
    staging = f"{root}/_staging-{uuid.uuid4().hex}"
    key = [*keys, "FileIndex"]
    ordered = chunks.select(*key, "_pos", *columns).repartition(*key).sortWithinPartitions(*key, "_pos")
    try:
        told = ordered.mapInArrow(_each_workbook(writer(staging), len(key)), schema).checkpoint(eager=True)
        move_folders(spark, [(f"{staging}/{folder}", f"{root}/{folder}") for folder in folders])
    finally:
        delete_own(spark, staging)
    return told


def _writer(root: str, final_root: str, columns: list[str], sheet: str):
    """Writes one workbook below ``root``; a key with a delivery makes it that delivery's reconciliation.

    The manifest names the place below ``final_root``.
    """

    def write(key: tuple, rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        own, final = ((workbook_path if len(key) == 2 else reconciliation_path)(r, *key) for r in (root, final_root))
        first = next(rows)
        n = _store_workbook(own, columns, (row[1:] for row in chain([first], rows)), sheet)
        yield pa.RecordBatch.from_pydict(
            {
                "Market": [key[0]],
                "FileIndex": pa.array([key[-1]], pa.int32()),
                "FirstRow": pa.array([first[0]], pa.int64()),
                "RowCount": pa.array([n], pa.int64()),
                "path": [final],
            }
        )

    return write


def export_workbooks(
    report: DataFrame,
    root: str,
    sheet: str = "Sheet1",
    max_rows: int = DATA_ROW_LIMIT,
) -> DataFrame:
    """Write each market's report, in report order, as numbered workbooks; return the manifest."""
    columns = list(REPORT_COLUMNS)
    return _export(_workbook_chunks(report, columns, max_rows), ["Market"], columns, root, lambda staging: _writer(staging, root, columns, sheet), MANIFEST)


def _workbook_chunks(report: DataFrame, columns: list[str], max_rows: int) -> DataFrame:
    """Report rows with their position in the market and the number of their workbook."""
    ship_package(report.sparkSession)
    positioned = with_positions(report, report_order(("Market",)), scope=("Market",))
    return positioned.select(
        "Market",
        *columns,
        "_pos",
        (F.floor((F.col("_pos") - 1) / F.lit(max_rows)) + 1).cast("int").alias("FileIndex"),
    )


def export_reconciliations(totals: DataFrame, root: str, max_rows: int = DATA_ROW_LIMIT) -> DataFrame:
    """Write one reconciliation workbook per market and delivery, ordered by subscription; return the manifest.

    Totals beyond a sheet's row limit continue in further workbooks.
    """
    ship_package(totals.sparkSession)
    scope, columns = ["Market", "Delivery"], ["SubscriptionId", "PostTaxTotal", "ResellerCost"]
    positioned = with_positions(totals, [F.col(c) for c in (*scope, "SubscriptionId")], scope=scope)
    chunks = positioned.select(
        *scope,
        "SubscriptionId",
        *[F.col(c).cast("double").alias(c) for c in columns[1:]],
        "_pos",
        (F.floor((F.col("_pos") - 1) / F.lit(max_rows)) + 1).cast("int").alias("FileIndex"),
    )
    return _export(chunks, scope, columns, root, lambda staging: _writer(staging, root, columns, "Sheet1"), MANIFEST)


MERGED_RANGES = "Market string, FileIndex int, ColumnName string, FirstSheetRow long, LastSheetRow long, Label string"


def outlined(rows: Iterable[tuple], depth: int, found: Callable[[int, int, int, object], None]) -> Iterator[tuple]:
    """The rows, each without the leading values it shares with the row before, as merged cells show them.

    Only the first ``depth`` columns are looked at. ``found`` is called with
    the column, first row, last row (from 0) and value of each run of two or
    more rows that agree up to that column.
    """
    before, start, i = None, [0] * depth, -1
    for i, row in enumerate(rows):
        agree = 0
        while i and agree < depth and row[agree] == before[agree]:
            agree += 1
        for column in range(agree, depth):
            if i - start[column] > 1:
                found(column, start[column], i - 1, before[column])
            start[column] = i
        yield (*[None] * agree, *row[agree:])
        before = row
    for column in range(depth):
        if i - start[column] > 0:
            found(column, start[column], i, before[column])


def merged_runs(rows: list[tuple], depth: int) -> list[tuple[int, int, int]]:
    """(column, first row, last row) of each run of two or more rows that agree up to that column.

    Only the first ``depth`` columns are looked at; rows count from 0.
    """
    runs = []
    for _ in outlined(rows, depth, lambda column, first, last, _: runs.append((column, first, last))):
        pass
    return runs


class _MergedCells:
    """The merged ranges of one workbook, kept as Arrow batches; iterates over their cell references."""

    def __init__(self, market: str, index: int, columns: list[str]):
        self.market, self.index, self.columns = market, index, columns
        self.batches, self._runs = [], []

    def add(self, column: int, first: int, last: int, label: str) -> None:
        self._runs.append((self.columns[column], first + 2, last + 2, label))
        if len(self._runs) == 4096:
            self.close()

    def close(self) -> None:
        names, firsts, lasts, labels = zip(*self._runs) if self._runs else [()] * 4
        self.batches.append(
            pa.RecordBatch.from_pydict(
                {
                    "Market": pa.array([self.market] * len(names), pa.string()),
                    "FileIndex": pa.array([self.index] * len(names), pa.int32()),
                    "ColumnName": pa.array(names, pa.string()),
                    "FirstSheetRow": pa.array(firsts, pa.int64()),
                    "LastSheetRow": pa.array(lasts, pa.int64()),
                    "Label": pa.array(labels, pa.string()),
                }
            )
        )
        self._runs = []

    def __len__(self) -> int:
        return sum(batch.num_rows for batch in self.batches) + len(self._runs)

    def __iter__(self) -> Iterator[str]:
        self.close()
        letters = {name: column_letters(i) for i, name in enumerate(self.columns)}
        for batch in self.batches:
            for name, first, last in zip(*[batch.column(i).to_pylist() for i in (2, 3, 4)]):
                yield f"{letters[name]}{first}:{letters[name]}{last}"


def _outline_writer(root: str, columns: list[str], depth: int, sheet: str):
    def write(key: tuple, rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        merged = _MergedCells(*key, columns)
        cells = outlined((row[1:] for row in rows), depth, merged.add)
        _store_workbook(workbook_path(root, *key), columns, cells, sheet, merged)
        yield from merged.batches

    return write


def export_outline_workbooks(
    report: DataFrame, root: str, sheet: str = "Sheet1", max_rows: int = DATA_ROW_LIMIT
) -> DataFrame:
    """Write each market's usage totals with repeated leading labels as merged cells; return the merged ranges.

    Sheets hold the report's keys and ConsumedQuantity in report order. The
    last key is never merged, and no range reaches into the next workbook.
    """
    columns = [*REPORT_KEYS, "ConsumedQuantity"]
    writer = lambda staging: _outline_writer(staging, columns, len(REPORT_KEYS) - 1, sheet)
    return _export(_workbook_chunks(report, columns, max_rows), ["Market"], columns, root, writer, MERGED_RANGES)


_REPORT_SQL_KEYS = "ConsumedQuantity DESC, CustomerCompanyName, SubscriptionId, ServiceType, ResourceName, Region"


REPORT_WORKBOOK_EXPORT_SQL = f"""
WITH n AS (SELECT Market, COUNT(*) AS n FROM ({INSTANCE_REPORT_ALL_MARKETS_SQL}) r GROUP BY Market)
SELECT Market, CAST(k + 1 AS INT) AS FileIndex, CAST(k * {DATA_ROW_LIMIT} + 1 AS BIGINT) AS FirstRow,
       CAST(LEAST({DATA_ROW_LIMIT}, n - k * {DATA_ROW_LIMIT}) AS BIGINT) AS RowCount
FROM n JOIN range(0, 100000) AS t(k) ON k * {DATA_ROW_LIMIT} < n
"""

REPORT_SHEET_POSITIONAL_SCAN_SQL = f"""
WITH r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY Market ORDER BY {_REPORT_SQL_KEYS}) AS pos
           FROM ({INSTANCE_REPORT_ALL_MARKETS_SQL}) x)
SELECT Market, CAST(1 + (pos - 1) // {DATA_ROW_LIMIT} AS INT) AS FileIndex,
       CAST((pos - 1) % {DATA_ROW_LIMIT} + 2 AS BIGINT) AS SheetRow,
       {", ".join(f"COALESCE(CAST({c} AS VARCHAR), '') AS {c}" for c in REPORT_COLUMNS)}
FROM r
"""

_OUTLINE_LABELS = " UNION ALL ".join(
    f"SELECT Market, FileIndex, SheetRow, '{c}' AS ColumnName, {c} AS Label, [{', '.join(REPORT_KEYS[: i + 1])}] AS Labels FROM r"
    for i, c in enumerate(REPORT_KEYS[:-1])
)

OUTLINE_REPORT_WORKBOOKS_SQL = f"""
WITH p AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY Market ORDER BY {_REPORT_SQL_KEYS}) - 1 AS pos
           FROM ({INSTANCE_REPORT_ALL_MARKETS_SQL}) x),
r AS (SELECT *, pos // {DATA_ROW_LIMIT} + 1 AS FileIndex, pos % {DATA_ROW_LIMIT} + 2 AS SheetRow FROM p),
c AS ({_OUTLINE_LABELS}),
g AS (SELECT *, SheetRow - ROW_NUMBER() OVER (
        PARTITION BY Market, FileIndex, ColumnName, Labels ORDER BY SheetRow) AS run FROM c)
SELECT Market, CAST(FileIndex AS INT) AS FileIndex, ColumnName, CAST(MIN(SheetRow) AS BIGINT) AS FirstSheetRow,
       CAST(MAX(SheetRow) AS BIGINT) AS LastSheetRow, MIN(Label) AS Label
FROM g GROUP BY Market, FileIndex, ColumnName, Labels, run HAVING COUNT(*) > 1
"""
