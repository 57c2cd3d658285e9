"""Text quality by a sparse ensemble of rules.

Each text is reduced to statistics of its characters, words and lines. Small
decision trees are grown on labelled documents, every path in them becomes a
rule (a conjunction of thresholds), and a lasso-penalised logistic regression
keeps few of the rules. The kept rules and weights are compiled into one Spark
column expression over the statistics.

Defined cases: a null or empty text has zero in every statistic and is scored
like any other; without labelled documents, or with one label only, every
score is the share of good labels (0.5 without labels); documents labelled
null count as unlabelled; repeated rows are scored each; an empty table gives
an empty result; columns besides those named are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.llm import texts

KINDS = {
    "upper": texts.byte_table(range(65, 91)),
    "digits": texts.byte_table(range(48, 58)),
    "spaces": texts.byte_table([32, *range(9, 14)]),
    "stops": texts.byte_table(b".,;:?"),
    "marks": texts.byte_table([b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:?'-"]),
}
STATISTICS = ("chars", "words", "word_length", *KINDS, "distinct_words", "distinct_runs", "distinct_lines", "line_length", "commonest_word")
RUN_WORDS = 3


def _distinct_share(values: np.ndarray) -> float:
    return len(texts.distinct(values)) / len(values) if len(values) else 0.0


def measure(part: texts.TextSlice) -> np.ndarray:
    """The statistics of each text of a slice, one column each in the order of STATISTICS."""
    rows = len(part)
    size = np.diff(part.offsets)
    starts, ends, first = texts.word_spans(part, texts.NOT_SPACE)
    hashes = texts.word_hashes(part, starts, ends)
    words = np.diff(first)
    per = lambda total, count: total / np.maximum(count, 1)
    letters = np.concatenate([[0], np.cumsum(ends - starts)])
    columns = [np.log1p(size), np.log1p(words), per(np.diff(letters[first]), words)]
    for members in KINDS.values():
        running = np.concatenate([[0], np.cumsum(members[part.data])])
        columns.append(per(np.diff(running[part.offsets]), size))
    line_ends = np.flatnonzero(part.data == 10)
    sums = texts.prefix_sums(part.data)
    rest = np.zeros((rows, 5))
    for k, (a, b) in enumerate(zip(part.offsets, part.offsets[1:])):
        own = hashes[first[k] : first[k + 1]]
        breaks = line_ends[np.searchsorted(line_ends, a) : np.searchsorted(line_ends, b)]
        edges = np.concatenate([[a], breaks + 1])
        lines = texts.span_hashes(sums, edges, np.concatenate([breaks, [b]]))
        ordered = np.sort(own)
        changes = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]])) if len(own) else np.zeros(1)
        rest[k] = (
            (len(changes) - 1) / max(len(own), 1),
            _distinct_share(texts.sequence_hashes(own, RUN_WORDS)),
            _distinct_share(lines) if b > a else 0,
            np.log1p((b - a) / len(edges)),
            np.diff(changes).max() / len(own) if len(own) else 0,
        )
    return np.column_stack([*columns, rest])


def statistics(documents: DataFrame) -> DataFrame:
    """doc_id, the row's mark and one double column for each of STATISTICS."""
    schema = pa.schema([("doc_id", pa.int64()), ("mark", pa.int64()), *((name, pa.float64()) for name in STATISTICS)])

    def run(batches):
        for batch in batches:
            for part in texts.text_slices(batch.column("text")):
                found = dict(zip(STATISTICS, measure(part).T))
                yield texts.arrow_rows(found | {c: batch.column(c).slice(part.first, len(part)) for c in ("doc_id", "mark")}, schema)

    columns = ", ".join(["doc_id long", "mark long", *(f"{name} double" for name in STATISTICS)])
    return documents.select(F.col("doc_id").cast("long"), texts.row_mark().alias("mark"), "text").mapInArrow(run, columns)


@dataclass(frozen=True)
class Rule:
    """Holds where every (statistic, is it over, threshold) does."""

    parts: tuple[tuple[str, bool, float], ...]

    def column(self) -> Column:
        found = F.lit(True)
        for name, over, threshold in self.parts:
            found &= (F.col(name) > threshold) if over else (F.col(name) <= threshold)
        return found.cast("double")


def tree_rules(node, path: tuple = ()) -> set[Rule]:
    """Every path of a fitted tree from its root, whole and in part."""
    found = {Rule(tuple(sorted(path)))} if path else set()
    if node.subtreeDepth():
        split = node.split()
        name, threshold = STATISTICS[split.featureIndex()], split.threshold()
        found |= tree_rules(node.leftChild(), (*path, (name, False, threshold)))
        found |= tree_rules(node.rightChild(), (*path, (name, True, threshold)))
    return found


@dataclass
class RuleEnsemble:
    """Weighted rules; ``score`` is the probability of a good text as a column over the statistics."""

    base: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        total = F.lit(self.base)
        for rule, weight in self.weights.items():
            total += rule.column() * weight
        return 1 / (1 + F.exp(-total))


def fit(labelled: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.002, most_rows: int = 200_000) -> RuleEnsemble:
    """Learn from statistics and ``label`` (0 or 1) of at most about ``most_rows`` documents, drawn by a hash of them."""
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    rows = sum(counts.values())
    if len(counts) < 2:
        share = np.clip(sum(k * n for k, n in counts.items()) / rows if rows else 0.5, 1e-6, 1 - 1e-6)
        return RuleEnsemble(float(np.log(share / (1 - share))), {})
    drawn = labelled.where(F.pmod(F.xxhash64(*STATISTICS), F.lit(1 << 20)) < min(1.0, most_rows / rows) * (1 << 20))
    table = texts.keep_table(drawn.select(F.col("label").cast("double"), *STATISTICS), "labelled-statistics")
    vectors = table.select("label", array_to_vector(F.array(*STATISTICS)).alias("features"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7).fit(vectors)
    rules = sorted(set().union(*(tree_rules(tree._call_java("rootNode")) for tree in forest.trees)), key=str)
    fired = table.select("label", array_to_vector(F.array(*[r.column() for r in rules])).alias("features"))
    lasso = LogisticRegression(regParam=penalty, elasticNetParam=1.0, maxIter=30).fit(fired)
    return RuleEnsemble(float(lasso.intercept), {r: float(w) for r, w in zip(rules, lasso.coefficients) if w})


def held_out() -> Column:
    """The quarter of the documents whose labels training never sees; a row without a doc_id is not in it."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def scored(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, mark, held_out and score of each document; ``labels``: doc_id and quality."""
    measured = texts.keep_table(statistics(documents), "text-statistics")
    known = labels.where("quality IS NOT NULL").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    model = fit(measured.join(known, "doc_id"))
    return measured.select("doc_id", "mark", held_out().alias("held_out"), model.score().alias("score"))


GOOD = 0.7


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document of ``documents``, learned from ``labels``."""
    found = scored(texts.read_table(spark, root, "documents"), texts.read_table(spark, root, "labels"))
    return found.drop("mark").withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def good_documents(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """The documents that are not rejected for their quality, with their columns.

    Each row is judged by its own text, also where rows share a doc_id or have none.
    """
    rejected = scored(documents, texts.read_table(spark, root, "labels")).where(F.col("score") < GOOD).select("mark")
    return texts.with_marks(documents, rejected, "left_anti").select("document.*")
