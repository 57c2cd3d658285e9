"""Exact search for the largest inner products with a pivot-distance index.

Vectors get one more coordinate that makes all of them equally long, so that
the largest inner product is the smallest distance. Each vector is keyed by its
nearest pivot and by a ring, its distance from that pivot in fixed steps. By
the triangle inequality a ring bounds the scores of everything in it. A query
first searches the ring it falls in, which gives it a score to beat, and then
only the rings whose bound reaches that score.

Pivots are a bounded sample; rings hold blocks of vectors, and a crowded ring
has more blocks, which join with the queries like any other. Queries travel in
packs.

Defined cases: vectors without a vec_id and vectors that are null or hold a null
or non-finite component take no part; a query that is given twice is asked once; a shorter vector counts as filled up with zeros; ties go to the
smaller id; a query finds fewer results if there are fewer other vectors; an
empty table gives an empty result; columns besides those named are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterbook.llm import texts

SCALE = 1024


def scaled_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id, ``vector`` (packed 64-bit integers, floor(scale * x)) and its squared length ``norm``."""
    schema = pa.schema([("vec_id", pa.int64()), ("vector", pa.binary()), ("norm", pa.float64())])

    def run(batches):
        for batch in batches:
            rows = [[], [], []]
            for vec_id, values in zip(batch.column("vec_id").to_pylist(), batch.column("embedding")):
                own = np.array(values.values.to_numpy(zero_copy_only=False) if values.is_valid else [np.nan], np.float64)
                if np.isfinite(own).all():
                    whole = np.floor(own * scale)
                    for column, value in zip(rows, (vec_id, whole.astype("<i8").tobytes(), float(whole @ whole))):
                        column.append(value)
            yield texts.arrow_rows(dict(zip(schema.names, rows)), schema)

    given = embeddings.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    return given.mapInArrow(run, "vec_id long, vector binary, norm double")


def _matrix(packed: list[bytes], width: int = 0) -> np.ndarray:
    rows = [np.frombuffer(p, "<i8") for p in packed]
    width = max([width, *map(len, rows)])
    if rows and all(len(r) == width for r in rows):
        return np.stack(rows)
    out = np.zeros((len(rows), width), np.int64)
    for k, r in enumerate(rows):
        out[k, : len(r)] = r
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products of all rows; in floating point where that is exact."""
    width = max(a.shape[1], b.shape[1])
    a, b = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))
    largest = [float(np.abs(x.astype(np.float64)).max(initial=0)) for x in (a, b)]
    if largest[0] * largest[1] * width < 2**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


class Pivots:
    """The index's pivots and rings."""

    def __init__(self, rows: list[bytes], longest: float, rings: int):
        self.points = _matrix(rows)
        self.longest = longest
        self.rest = np.sqrt(np.maximum(longest - (self.points.astype(np.float64) ** 2).sum(1), 0))
        self.step = max(2 * np.sqrt(longest) / rings, 1.0)

    def distances(self, vectors: np.ndarray, stored: bool) -> np.ndarray:
        """Of each vector from each pivot; only ``stored`` vectors have the coordinate that evens their length."""
        norm = (vectors.astype(np.float64) ** 2).sum(1)
        own = np.sqrt(np.maximum(self.longest - norm, 0)) if stored else np.zeros(len(vectors))
        total = norm + own**2 + self.longest
        cross = products(vectors, self.points) + own[:, None] * self.rest
        return np.sqrt(np.maximum(total[:, None] - 2 * cross, 0))

    def keys(self, vectors: np.ndarray, stored: bool) -> tuple[np.ndarray, np.ndarray]:
        """Nearest pivot and ring."""
        distances = self.distances(vectors, stored)
        nearest = distances.argmin(1)
        return nearest, (distances[np.arange(len(vectors)), nearest] / self.step).astype(np.int64)

    def reachable(self, vectors: np.ndarray, wanted: np.ndarray, rings: int) -> np.ndarray:
        """(query, pivot, ring): whether a vector there may score at least ``wanted``."""
        distance = self.distances(vectors, stored=False)[:, :, None]
        inner = np.arange(rings) * self.step
        nearest = np.maximum(np.maximum(distance - inner - self.step, inner - distance), 0)
        norm = (vectors.astype(np.float64) ** 2).sum(1)[:, None, None]
        best = (norm + self.longest - nearest**2) / 2
        return best * (1 + 1e-9) + 1 >= wanted[:, None, None]


_PACK = [("ids", pa.binary()), ("vectors", pa.list_(pa.binary()))]


def _packed(rows: DataFrame, size: int, more: bool = False) -> DataFrame:
    """Vectors of equal (pivot, ring) in packs of at most ``size``; ``more`` keeps the scores to beat."""
    schema = pa.schema([("pivot", pa.int32()), ("ring", pa.int32()), *_PACK, *([("wanted", pa.binary())] if more else [])])

    def run(batches):
        for batch in batches:
            pivot, ring = (batch.column(c).to_numpy() for c in ("pivot", "ring"))
            cuts = [0, *(np.flatnonzero((pivot[1:] != pivot[:-1]) | (ring[1:] != ring[:-1])) + 1).tolist(), len(pivot)]
            for a, b in zip(cuts, cuts[1:]):
                for k in range(a, b, size):
                    part = batch.slice(k, min(size, b - k))
                    row = {"pivot": [pivot[k]], "ring": [ring[k]], "ids": [part.column("vec_id").to_numpy().tobytes()], "vectors": [part.column("vector").to_pylist()]}
                    if more:
                        row["wanted"] = [part.column("wanted").to_numpy(zero_copy_only=False).astype("<f8").tobytes()]
                    yield texts.arrow_rows(row, schema)

    columns = "pivot int, ring int, ids binary, vectors array<binary>" + (", wanted binary" if more else "")
    ordered = rows.repartitionByRange("pivot", "ring", "vec_id").sortWithinPartitions("pivot", "ring", "vec_id")
    return ordered.mapInArrow(run, columns)


def _best(pairs: DataFrame, k: int) -> DataFrame:
    """The ``k`` best candidates that each block has for each query that meets it."""
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def found(row: dict) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        ids, queries = (np.frombuffer(row[c], "<i8") for c in ("ids", "query_ids"))
        wanted = np.frombuffer(row["wanted"], "<f8")
        for query, least, scores in zip(queries, wanted, products(_matrix(row["query_vectors"]), _matrix(row["vectors"]))):
            near = np.flatnonzero((scores >= least) & (ids != query))
            near = near[np.lexsort((ids[near], -scores[near]))[:k]]
            yield np.full(len(near), query), ids[near], scores[near]

    def run(batches):
        for batch in batches:
            for k_row in range(batch.num_rows):
                parts = list(found(batch.slice(k_row, 1).to_pylist()[0]))
                yield texts.arrow_rows({n: np.concatenate(c) for n, c in zip(schema.names, zip(*parts))}, schema)

    return pairs.mapInArrow(run, "query_id long, vec_id long, score long")


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, pivots: int = 32, rings: int = 24, block: int = 1024) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` largest inner products of each query with other vectors.

    Both tables come from ``scaled_vectors``. ``pivots`` bounds the sample that the index is fitted on.
    """
    spark = vectors.sparkSession
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).select("vector").collect()
    if not sample:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    index = spark.sparkContext.broadcast(Pivots([r["vector"] for r in sample], vectors.agg(F.max("norm")).first()[0], rings))

    def keyed(stored: bool):
        schema = pa.schema([("vec_id", pa.int64()), ("vector", pa.binary()), ("pivot", pa.int32()), ("ring", pa.int32())])

        def run(batches):
            for batch in batches:
                if batch.num_rows:
                    pivot, ring = index.value.keys(_matrix(batch.column("vector").to_pylist()), stored)
                    yield texts.arrow_rows({"vec_id": batch.column("vec_id"), "vector": batch.column("vector"), "pivot": pivot, "ring": ring}, schema)

        return run

    key = "vec_id long, vector binary, pivot int, ring int"
    blocks = texts.keep_table(_packed(vectors.select("vec_id", "vector").mapInArrow(keyed(True), key), block), "vector-blocks")
    asked = texts.keep_table(queries.select("vec_id", "vector").mapInArrow(keyed(False), key), "vector-queries")
    renamed = lambda packs: packs.withColumnsRenamed({"ids": "query_ids", "vectors": "query_vectors"})
    first = _packed(asked.withColumn("wanted", F.lit(float("-inf"))), 128, more=True)
    seeds = _top(_best(blocks.join(renamed(first), ["pivot", "ring"]), k), k)
    to_beat = seeds.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("wanted"))
    ready = asked.join(to_beat, "vec_id", "left").withColumn("wanted", F.coalesce("wanted", F.lit(float("-inf"))))

    def visits(batches):
        schema = pa.schema([("pivot", pa.int32()), ("ring", pa.int32()), *_PACK, ("wanted", pa.binary())])
        for batch in batches:
            for row in batch.to_pylist():
                ids, wanted, packed = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["wanted"], "<f8"), row["vectors"]
                reach = index.value.reachable(_matrix(packed), wanted, rings + 1)
                for pivot, ring in np.argwhere(reach.any(0)).tolist():
                    some = np.flatnonzero(reach[:, pivot, ring])
                    yield texts.arrow_rows(
                        {"pivot": [pivot], "ring": [ring], "ids": [ids[some].tobytes()], "vectors": [[packed[s] for s in some]], "wanted": [wanted[some].tobytes()]}, schema
                    )

    # The queries of a pack share their nearest pivot, so their bounds exclude the same rings.
    packs = _packed(ready.withColumn("ring", F.lit(0)), 128, more=True)
    rounds = packs.mapInArrow(visits, "pivot int, ring int, ids binary, vectors array<binary>, wanted binary").join(F.broadcast(blocks.select("pivot", "ring").distinct()), ["pivot", "ring"])
    found = _top(_best(blocks.join(renamed(rounds), ["pivot", "ring"]), k), k)
    return found.select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches of every hundredth vector of ``embeddings`` among all others."""
    vectors = texts.keep_table(scaled_vectors(texts.read_table(spark, root, "embeddings")), "vectors")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))
