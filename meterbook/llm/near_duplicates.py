"""Near-duplicate documents by SetSketch registers.

A document's set holds its distinct runs of five words (the whole text as one
run when it is shorter). Every set gets registers of exponentially spaced,
truncated minima. Registers of a union are the larger registers of its parts,
and two sets agree in a register about as often as they share elements. Bands
of registers find candidates, a joint likelihood over all registers and both
set sizes estimates their similarity, and the full sets then decide.

Equal sets are merged first, so copies never meet each other in a bucket. Each
set is then compared with the first one of its buckets, which connects most of
a group of near copies at a cost that grows with their number. Where several
components still share a bucket, their sets are compared too, in blocks that
fit a task. A comparison returns only what connects its documents, not its
pairs.

Defined cases: a null or empty text, or one without words, has an empty set
and is linked with nothing; repeated rows are copies of each other; an empty
table gives an empty result; columns besides ``doc_id`` and ``text`` are
ignored, whatever their names.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.llm import texts

SHINGLE_WORDS = 5


@functools.cache
def _turns(size: int) -> tuple[np.ndarray, np.ndarray]:
    """An odd factor and a shift for each register, which order the elements anew."""
    turn, shift = np.random.default_rng(9_973).integers(0, 1 << 32, (2, size), dtype=np.uint32)
    return turn | np.uint32(1), shift


@dataclass(frozen=True)
class Sketch:
    """Register settings: ``base`` spaces the values, ``bands`` x ``rows`` registers are kept."""

    bands: int = 32
    rows: int = 6
    base: float = 1.1
    top: int = 254

    @property
    def size(self) -> int:
        return self.bands * self.rows

    def registers(self, elements: np.ndarray) -> np.ndarray:
        """``floor(1 - log_base(x))`` of each register's smallest exponential value, cut to 0..top+1."""
        turn, shift = _turns(self.size)
        lowest = np.full(self.size, np.iinfo(np.uint32).max)
        short = (elements >> np.uint64(32)).astype(np.uint32)
        for part in range(0, len(short), 128):
            spread = short[part : part + 128, None] ^ shift
            spread *= turn
            np.minimum(lowest, spread.min(axis=0), out=lowest)
        minima = -np.log1p(-(lowest.astype(np.float64) + 0.5) / 2.0**32)
        return np.clip(np.floor(1 - np.log(minima) / math.log(self.base)), 0, self.top + 1).astype(np.uint8)

    def similarity(self, own: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
        """Most likely Jaccard similarity of one set with each of ``others``, from registers and set sizes."""
        equal = (others == own).sum(1)[:, None]
        larger = (own > others).sum(1)[:, None]
        smaller = self.size - equal - larger
        u = (size / (size + sizes))[:, None]
        v = 1 - u
        tried = np.linspace(0, 1, 101)[None, :] * np.minimum(u / v, v / u)
        chance = lambda x: -np.log1p(-np.clip(x, 0, 1) * (self.base - 1) / self.base) / math.log(self.base)
        up, down = chance(u - v * tried), chance(v - u * tried)
        with np.errstate(divide="ignore", invalid="ignore"):
            terms = [np.where(n > 0, n * np.log(p), 0) for n, p in ((larger, up), (smaller, down), (equal, 1 - up - down))]
        return tried[np.arange(len(sizes)), np.argmax(sum(terms), axis=1)]


def shingle_sets(part: texts.TextSlice) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each row."""
    starts, ends, first = texts.word_spans(part, texts.NOT_SPACE)
    words = texts.word_hashes(part, starts, ends)
    for a, b in zip(first, first[1:]):
        yield texts.distinct(texts.sequence_hashes(words[a:b], min(SHINGLE_WORDS, b - a))) if b > a else words[:0]


_SKETCHED = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.binary()), ("registers", pa.binary())])


def sketched(documents: DataFrame, sketch: Sketch) -> DataFrame:
    """One row per document: set size, a 128-bit identity of the set and its registers."""

    def run(batches):
        for batch in batches:
            row: dict[str, list] = {f: [] for f in _SKETCHED.names}
            for part in texts.text_slices(batch.column("text")):
                for elements in shingle_sets(part):
                    full = len(elements) > 0
                    identity = np.array([np.bitwise_xor.reduce(texts.mix(elements)), elements.sum(dtype=np.uint64)])
                    row["n_shingles"].append(len(elements))
                    row["set_id"].append(identity.tobytes() if full else None)
                    row["registers"].append(sketch.registers(elements).tobytes() if full else None)
            yield texts.arrow_rows(row | {"doc_id": batch.column("doc_id")}, _SKETCHED)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_shingles long, set_id binary, registers binary")


def _shared_buckets(sets: DataFrame, sketch: Sketch) -> DataFrame:
    """(bucket, doc_id, n_shingles, first): sets that share a band with one of a smaller doc_id; ``first`` has the smallest."""
    rows = sketch.rows
    band = lambda k: F.xxhash64(F.lit(k), F.substring("registers", k * rows + 1, rows))
    spread = sets.select("doc_id", "n_shingles", F.explode(F.array(*[band(k) for k in range(sketch.bands)])).alias("bucket"))
    firsts = spread.groupBy("bucket").agg(F.min("doc_id").alias("first"), F.count("*").alias("members")).where("members > 1")
    return spread.join(firsts.drop("members"), "bucket").where("doc_id != first")


def _blocks(load: Column, block_shingles: int) -> Column:
    return F.ceil(load / block_shingles).cast("int")


def _own_block(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), blocks).cast("int")


def _with_firsts(shared: DataFrame, block_shingles: int) -> DataFrame:
    """(doc_id, tasks): comparisons of each set with the first of its buckets.

    The sets with the same first one are spread over blocks, each with a copy of the first.
    """
    pairs = shared.select("doc_id", "n_shingles", "first").distinct()
    firsts = pairs.groupBy("first").agg(_blocks(F.sum("n_shingles"), block_shingles).alias("blocks"))
    task = lambda block, side: F.struct(F.xxhash64("first", block).alias("task"), F.lit(side).alias("side"))
    members = pairs.join(firsts, "first").select("doc_id", task(_own_block(F.col("blocks")), 1).alias("task"))
    copies = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda block: task(block, 0))
    return members.union(firsts.select("first", F.explode(copies))).groupBy("doc_id").agg(F.collect_list("task").alias("tasks"))


def _across_components(shared: DataFrame, block_shingles: int) -> DataFrame:
    """(doc_id, tasks): comparisons between the components that still meet in a bucket.

    A bucket too large for one block is cut into blocks of its largest
    component and blocks of all others. Blocks of the largest one never meet.
    """
    mark = F.xxhash64("doc_id", F.lit("member"))
    parts = shared.groupBy("bucket", "component").agg(
        F.count("*").alias("members"), F.bit_xor(mark).alias("x"), F.sum(mark % F.lit(1 << 40)).alias("s"), F.sum("n_shingles").alias("load")
    )
    buckets = parts.groupBy("bucket").agg(
        *(f(c).alias(c) for f, c in ((F.sum, "members"), (F.bit_xor, "x"), (F.sum, "s"), (F.sum, "load"))),
        F.count("*").alias("components"),
        F.max(F.struct("load", "component")).alias("largest"),
    )
    # Buckets with the same members are compared once.
    once = buckets.where("components > 1").groupBy("members", "x", "s").agg(F.min(F.struct("bucket", "load", "largest")).alias("b")).select("b.*")
    fits = F.col("load") <= block_shingles
    once = once.select(
        "bucket",
        F.col("largest.component").alias("main"),
        F.when(fits, 0).otherwise(_blocks(F.col("largest.load"), block_shingles)).alias("main_blocks"),
        F.when(fits, 1).otherwise(_blocks(F.col("load") - F.col("largest.load"), block_shingles)).alias("blocks"),
    )
    in_main = (F.col("component") == F.col("main")) & (F.col("main_blocks") > 0)
    own = F.when(in_main, F.col("blocks") + _own_block(F.col("main_blocks"))).otherwise(_own_block(F.col("blocks")))
    others = F.sequence(F.lit(0), F.col("blocks") - 1 + F.when(in_main, 0).otherwise(F.col("main_blocks")))
    tasks = F.transform(others, lambda o: F.struct(F.xxhash64("bucket", F.least("own", o), F.greatest("own", o)).alias("task"), F.col("own").alias("side")))
    placed = shared.join(once, "bucket").withColumn("own", own)
    return placed.select("doc_id", tasks.alias("tasks")).groupBy("doc_id").agg(F.flatten(F.collect_list("tasks")).alias("tasks"))


_MEMBER = pa.schema([("task", pa.int64()), ("side", pa.int32()), ("component", pa.int64()), ("registers", pa.binary()), ("elements", pa.binary())])


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row with the full set for each comparison of a document."""
    for batch in batches:
        ids, registers, tasks = (batch.column(c).to_pylist() for c in ("component", "registers", "tasks"))
        for part in texts.text_slices(batch.column("text")):
            out: dict[str, list] = {f: [] for f in _MEMBER.names}
            held = 0
            for k, elements in enumerate(shingle_sets(part), part.first):
                packed = elements.tobytes()
                for t in tasks[k]:
                    for name, value in zip(_MEMBER.names, (t["task"], t["side"], ids[k], registers[k], packed)):
                        out[name].append(value)
                    held += len(packed)
                    if held > texts.BATCH_BYTES:
                        yield texts.arrow_rows(out, _MEMBER)
                        out, held = {f: [] for f in _MEMBER.names}, 0
            yield texts.arrow_rows(out, _MEMBER)


def connect(group: pa.Table, sketch: Sketch, percent: int, doubt: float = 6.0) -> list[tuple[int, int]]:
    """(component, smallest component connected to it) for the links inside one comparison.

    A pair is checked on its full sets unless its estimate lies more than
    ``doubt`` standard errors under the threshold. Pairs that are connected
    already need no check. With several sides, only sets of different sides meet.
    """
    before = group.column("component").to_numpy()
    root = before.copy()
    sides = group.column("side").to_numpy()
    sets = [np.frombuffer(packed, np.uint64) for packed in group.column("elements").to_pylist()]
    registers = np.frombuffer(b"".join(group.column("registers").to_pylist()), np.uint8).reshape(len(root), -1)
    sizes = np.array([len(s) for s in sets])
    lowest = percent / 100 - doubt * math.sqrt(0.25 / sketch.size)
    across = len(np.unique(sides)) > 1
    holders = None
    for k in range(1, len(root)):
        near = np.flatnonzero((root[:k] != root[k]) & (100 * np.minimum(sizes[:k], sizes[k]) >= percent * np.maximum(sizes[:k], sizes[k])))
        if across:
            near = near[sides[near] != sides[k]]
        if len(near):
            near = near[sketch.similarity(registers[k], registers[near], sizes[k], sizes[near]) >= lowest]
        if not len(near):
            continue
        if len(near) < 8:
            common = np.array([len(np.intersect1d(sets[k], sets[j], assume_unique=True)) for j in near])
        else:
            holders = holders or _Holders(sets, sizes)
            common = holders.common(k)[near]
        for j in near[100 * common >= percent * (sizes[near] + sizes[k] - common)]:
            a, b = sorted((root[j], root[k]))
            if a != b:
                root[root == b] = a
    return sorted({(int(a), int(b)) for a, b in zip(before, root) if a != b})


class _Holders:
    """Which sets hold each element."""

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        values, self.where = np.unique(np.concatenate(sets), return_inverse=True)
        self.owner = np.repeat(np.arange(len(sets)), sizes)[np.argsort(self.where, kind="stable")]
        self.begin = np.concatenate([[0], np.cumsum(np.bincount(self.where, minlength=len(values)))])
        self.bounds = np.concatenate([[0], np.cumsum(sizes)])

    def common(self, k: int) -> np.ndarray:
        """How many elements set ``k`` shares with every set."""
        mine = self.where[self.bounds[k] : self.bounds[k + 1]]
        runs = [self.owner[self.begin[e] : self.begin[e + 1]] for e in mine]
        return np.bincount(np.concatenate(runs), minlength=len(self.bounds) - 1)


def near_duplicates(documents: DataFrame, percent: int = 85, sketch: Sketch = Sketch(), block_shingles: int = 1 << 21) -> DataFrame:
    """Components of documents whose sets are at least ``percent`` % alike (intersection by union).

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable)
    and kept (whether the document stands for its component).
    """
    found = texts.keep_table(sketched(documents, sketch), "sketches")
    smallest = found.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("registers").alias("registers"), F.first("n_shingles").alias("n_shingles"))
    sets = texts.keep_table(smallest, "sets")
    texts_of = documents.select(F.col("doc_id").cast("long"), "text").where("text IS NOT NULL")

    def run(batches):
        for group in texts.streamed_groups((b for big in batches for b in texts.bounded_batches(big, "elements")), "task"):
            links = connect(group, sketch, percent)
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["a", "b"])

    def merged(members: DataFrame) -> DataFrame:
        """(merged, into): components that the comparisons of ``members`` connect, with the smallest of them."""
        placed = texts.keep_table(members, "members").join(texts_of, "doc_id").select("component", "registers", "tasks", "text")
        placed = placed.mapInArrow(_with_sets, "task long, side int, component long, registers binary, elements binary")
        links = placed.repartition("task").sortWithinPartitions("task", "side").mapInArrow(run, "a long, b long")
        return texts.connected_to_smallest(links).toDF("merged", "into")

    shared = texts.keep_table(_shared_buckets(sets, sketch), "buckets")
    registers = sets.select("doc_id", "registers", F.col("doc_id").alias("component"))
    near_first = merged(_with_firsts(shared, block_shingles).join(registers, "doc_id"))

    def labelled(rows: DataFrame, parts: DataFrame) -> DataFrame:
        return rows.join(parts, rows.component == parts.merged, "left").withColumn("component", F.coalesce("into", "component")).drop("merged", "into")

    registers = texts.keep_table(labelled(registers, near_first), "components")
    open_buckets = shared.join(registers.select("doc_id", "component"), "doc_id")
    rest = merged(_across_components(open_buckets, block_shingles).join(registers, "doc_id"))
    parts = labelled(registers.select("doc_id", "component"), rest).withColumnRenamed("doc_id", "smallest")
    classes = sets.select("set_id", F.col("doc_id").alias("smallest")).join(parts, "smallest")
    component = F.coalesce("component", "doc_id")
    return (
        found.select("doc_id", "n_shingles", "set_id")
        .join(classes, "set_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
    )


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of the ``documents`` table."""
    return near_duplicates(texts.read_table(spark, root, "documents"))


def one_of_each(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """One document of each component, with its columns: the one with the smallest doc_id.

    Of repeated rows one is kept. A row whose doc_id is null takes part like any
    other and stands for its component only if no row there has a doc_id.
    """
    rows = documents.select("doc_id", texts.row_mark().alias("mark"))
    parts = near_duplicates(documents.select(texts.row_mark().alias("doc_id"), "text"))
    parts = parts.select(F.col("doc_id").alias("mark"), "component_id").distinct()
    smallest = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "mark"))
    kept = rows.join(parts, "mark").groupBy("component_id").agg(smallest.alias("first")).select("first.mark")
    return texts.with_marks(documents, kept, "left_semi").dropDuplicates(["mark"]).select("document.*")
