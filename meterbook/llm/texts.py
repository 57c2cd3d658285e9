"""Vectorised views of the text in an Arrow batch, shared by the operators.

Texts are handled as one byte buffer with row offsets, in slices of bounded
size, so that a task's memory does not grow with its partition. A null text
counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.session import fresh_folder, ship_package

SLICE_BYTES = 1 << 20
BATCH_BYTES = 8 << 20


def byte_table(members: Iterable[int]) -> np.ndarray:
    """Lookup table that is True for the given byte values."""
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


# A-Z lower-cased, every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
LETTERS_AND_DIGITS = byte_table([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
NOT_SPACE = ~byte_table([0x20, *range(0x09, 0x0E)])


@dataclass
class TextSlice:
    """Rows ``first`` to ``first + len(offsets) - 1`` of a batch as bytes."""

    first: int
    offsets: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of about ``limit`` bytes; one longer text is a slice of its own."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(ends, ends[row] + limit, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield TextSlice(row, ends[row : stop + 1] - ends[row], whole[ends[row] : ends[stop]])
        row = stop


def word_spans(part: TextSlice, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and the first word's index of each row (one more at the end)."""
    member = inside[part.data]
    before = np.zeros(len(member) + 1, dtype=bool)
    before[1:] = member
    before[part.offsets[:-1]] = False
    after = np.zeros(len(member) + 1, dtype=bool)
    after[:-1] = member
    after[part.offsets[1:]] = False
    starts = np.flatnonzero(member & ~before[:-1])
    ends = np.flatnonzero(member & ~after[1:]) + 1
    return starts, ends, np.searchsorted(starts, part.offsets)


# Texts are hashed as polynomials over their bytes, modulo a prime: modulo a power
# of two, some different texts have equal values whatever the base.
_PRIME = np.uint64((1 << 61) - 1)
_BASE = 0x1B03_5C9E_D4A7_21F3 % int(_PRIME)
_LOW_30, _LOW_31, _30, _31, _61 = (np.uint64(v) for v in ((1 << 30) - 1, (1 << 31) - 1, 30, 31, 61))
_EXACT = np.arange(1, 257, dtype=np.uint64)
_LOWERED = _EXACT[LOWER]
_powers = {_BASE: np.ones(1, np.uint64), pow(_BASE, -1, int(_PRIME)): np.ones(1, np.uint64)}
_UP, _DOWN = _powers


def _reduced(values: np.ndarray) -> np.ndarray:
    """Any 64-bit values modulo the prime."""
    values = (values & _PRIME) + (values >> _61)
    return np.where(values >= _PRIME, values - _PRIME, values)


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a * b modulo the prime, of values below it."""
    a_high, a_low, b_high, b_low = a >> _31, a & _LOW_31, b >> _31, b & _LOW_31
    middle = a_high * b_low + a_low * b_high
    return _reduced(a_high * b_high * np.uint64(2) + (middle >> _30) + ((middle & _LOW_30) << _31) + a_low * b_low)


def _power(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of a base."""
    known = _powers[base]
    while len(known) < n:
        known = np.concatenate([known, _product(known, np.uint64(pow(base, len(known), int(_PRIME))))])
    _powers[base] = known
    return known[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def prefix_sums(data: np.ndarray, lower: bool = True) -> np.ndarray:
    """Prefix sums of a polynomial over the bytes, with A-Z lower-cased if ``lower``.

    The low and high bits of the powers have a sum each, which holds exactly for spans below 32 MB.
    """
    sums, powers = np.zeros((2, len(data) + 1), np.uint64), _power(_UP, len(data))
    values = (_LOWERED if lower else _EXACT)[data]
    np.cumsum(values * (powers & _LOW_31), out=sums[0, 1:])
    np.cumsum(values * (powers >> _31), out=sums[1, 1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes between ``starts`` and ``ends``, wherever they stand."""
    low, high = (_reduced(s[ends] - s[starts]) for s in sums)
    total = _reduced(low + (high >> _30) + ((high & _LOW_30) << _31))
    return mix(_product(total, _power(_DOWN, sums.shape[1])[starts]))


def word_hashes(part: TextSlice, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of every word with A-Z lower-cased."""
    return span_hashes(prefix_sums(part.data), starts, ends)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


_STEP = np.uint64(0x9E3779B97F4A7C15)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) - length + 1, np.uint64)
    for k in range(length):
        total = total * _STEP + words[k : len(words) - length + 1 + k]
    return mix(total + np.uint64(length))


def bounded_batches(batch: pa.RecordBatch, column: str = "text", limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``limit`` bytes of ``column`` (one row at least)."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    row = 0
    while row < batch.num_rows:
        reach = (sizes[row - 1] if row else 0) + limit
        stop = min(max(int(np.searchsorted(sizes, reach, side="right")), row + 1), batch.num_rows)
        yield batch.slice(row, stop - row)
        row = stop


def keep_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate table to the shared checkpoint folder and read it back.

    Later jobs then start from stored files, also after executors are lost.
    """
    spark: SparkSession = df.sparkSession
    path = fresh_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def row_mark() -> Column:
    """Identity of a row by its doc_id, which can be null or repeated, and its text."""
    return F.xxhash64("doc_id", "text")


def with_marks(documents: DataFrame, marks: DataFrame, how: str) -> DataFrame:
    """(mark, document): the rows with (``left_semi``) or without (``left_anti``) their mark in ``marks``."""
    return documents.select(row_mark().alias("mark"), F.struct("*").alias("document")).join(marks, "mark", how)


def streamed_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Runs of rows with an equal ``key`` from batches that are sorted by it."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, stop in zip(cuts, cuts[1:]):
            if held and keys[start] != last:
                yield pa.Table.from_batches(held)
                held = []
            last = keys[start]
            held.append(batch.slice(start, stop - start))
    if held:
        yield pa.Table.from_batches(held)


def connected_to_smallest(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node that links reach, for every node in ``links`` (a, b).

    Each round every node takes the smallest label among its neighbours and
    then that label's own label, and the rounds end when no label changes.
    Labels are written out between rounds.
    """
    both = keep_table(links.union(links.select("b", "a")).distinct().toDF("a", "b"), "links")
    labels = keep_table(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")), "labels")
    while True:
        near = both.join(labels.toDF("b", "near"), "b").groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near"))
        lower = labels.join(near, "node").select("node", "label", F.least("label", "near").alias("next"))
        jump = labels.toDF("next", "beyond")
        step = keep_table(
            lower.join(jump, "next").select("node", F.least("next", "beyond").alias("label"), (F.least("next", "beyond") != F.col("label")).alias("changed")),
            "labels",
        )
        labels = step.select("node", "label")
        if step.where("changed").isEmpty():
            return labels.toDF("node", "component")


def arrow_rows(fields: dict[str, list | np.ndarray | pa.Array], schema: pa.Schema) -> pa.RecordBatch:
    """A record batch with the schema's types."""
    return pa.RecordBatch.from_arrays([pa.array(fields[f.name], type=f.type) if not isinstance(fields[f.name], (pa.Array, pa.ChunkedArray)) else _flat(fields[f.name].cast(f.type)) for f in schema], schema=schema)


def _flat(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the text tables below ``root``; Python workers get the package's code."""
    ship_package(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")

