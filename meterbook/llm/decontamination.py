"""Benchmark passages in documents, found with an FM-index of each training shard.

A benchmark item's test phrases are its runs of ten consecutive words; an item
with fewer words is one phrase. Every shard of documents is written as a
sequence of word numbers, where all words that no phrase holds share one
number and end a run. Its FM-index is the Burrows-Wheeler transform in a
wavelet matrix, with suffix positions sampled at regular distances. Backward
search finds all phrases at once, sampled positions locate their occurrences,
and overlapping occurrences are merged into the spans to remove.

Phrases are sent to the tasks in blocks of bounded size; a larger benchmark
takes more blocks, each of which adds its findings to the same rows.

Defined cases: a null or empty text, document or item, has no words and no
findings; repeated items count by their item_id; an empty benchmark hits
nothing; an empty table gives an empty result; columns besides those named are
ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.llm import texts

PHRASE_WORDS = 10
BLOCK_CHARS = 16 << 20
SHARD_WORDS = 1 << 20
SAMPLE_EVERY = 8


def suffix_array(sequence: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the sorted length."""
    n, length = len(sequence), 1
    _, rank = np.unique(sequence, return_inverse=True)
    while True:
        key = rank.astype(np.int64) * (n + 1)
        key[: n - length] += rank[length:] + 1
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        length *= 2
        if rank[order[-1]] == n - 1 or length >= n:
            return order


class FMIndex:
    """Counts and locates patterns in a sequence of numbers from 1 on; 0 is kept for its end."""

    def __init__(self, sequence: np.ndarray, every: int = SAMPLE_EVERY):
        sequence = np.append(sequence, 0).astype(np.int64)
        order = suffix_array(sequence)
        last = sequence[order - 1]
        self.size = len(sequence)
        self.width = max(1, int(sequence.max()).bit_length())
        self.before = np.concatenate([[0], np.cumsum(np.bincount(sequence, minlength=1 << self.width))])
        self.levels = []  # of the wavelet matrix: ones before each place, number of zeros
        for bit in reversed(range(self.width)):
            ones = (last >> bit) & 1
            self.levels.append((np.concatenate([[0], np.cumsum(ones)]).astype(np.int32), int(self.size - ones.sum())))
            last = last[np.argsort(ones, kind="stable")]
        sampled = order % every == 0
        self.sampled = np.concatenate([[0], np.cumsum(sampled)])
        self.positions = order[sampled]

    def _rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Occurrences of ``symbol`` in the transform before ``place``."""
        start, stop = np.zeros_like(place), place
        for level, (ones, zeros) in enumerate(self.levels):
            up = (symbol >> (self.width - 1 - level)) & 1 == 1
            a, b = ones[start], ones[stop]
            start, stop = np.where(up, zeros + a, start - a), np.where(up, zeros + b, stop - b)
        return stop - start

    def _symbol(self, place: np.ndarray) -> np.ndarray:
        symbol = np.zeros_like(place)
        for ones, zeros in self.levels:
            a = ones[place]
            up = ones[place + 1] > a
            symbol = symbol * 2 + up
            place = np.where(up, zeros + a, place - a)
        return symbol

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of patterns, the rows of a matrix that is filled from the right."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.size)
        for step in range(patterns.shape[1]):
            active = np.flatnonzero((step < lengths) & (high > low))
            symbol = patterns[active, patterns.shape[1] - 1 - step]
            known = symbol < 1 << self.width
            high[active[~known]] = low[active[~known]]
            active, symbol = active[known], symbol[known]
            low[active] = self.before[symbol] + self._rank(symbol, low[active])
            high[active] = self.before[symbol] + self._rank(symbol, high[active])
        return low, high

    def locate(self, places: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, walking back to the nearest sampled one."""
        out = np.zeros(len(places), np.int64)
        places, walked, left = places.copy(), np.zeros(len(places), np.int64), np.arange(len(places))
        while len(left):
            here = self.sampled[places + 1] > self.sampled[places]
            out[left[here]] = self.positions[self.sampled[places[here]]] + walked[here]
            left, places, walked = left[~here], places[~here], walked[~here] + 1
            symbol = self._symbol(places)
            places = self.before[symbol] + self._rank(symbol, places)
        return out


class Phrases:
    """The distinct test phrases of a block of benchmark items."""

    def __init__(self, item_ids: list[int], item_texts: list[str | None], fewest_words: int = 1):
        found: dict[bytes, tuple[np.ndarray, set[int]]] = {}
        for part in texts.text_slices(pa.array(item_texts, pa.string())):
            starts, ends, first = texts.word_spans(part, texts.LETTERS_AND_DIGITS)
            hashes = texts.word_hashes(part, starts, ends)
            for item, a, b in zip(item_ids[part.first :], first, first[1:]):
                n = min(PHRASE_WORDS, b - a)
                for k in range(a, b - n + 1 if n >= fewest_words else a):
                    found.setdefault(hashes[k : k + n].tobytes(), (hashes[k : k + n], set()))[1].add(item)
        self.items = [np.array(sorted(items), np.int64) for _, items in found.values()]
        runs = [run for run, _ in found.values()]
        self.lengths = np.array([len(r) for r in runs], np.int64)
        self.shortest = int(self.lengths.min()) if runs else 0
        self.words = texts.distinct(np.concatenate(runs)) if runs else np.zeros(0, np.uint64)
        self.patterns = np.zeros((len(runs), PHRASE_WORDS), np.int64)
        for k, run in enumerate(runs):
            self.patterns[k, PHRASE_WORDS - len(run) :] = np.searchsorted(self.words, run) + 2

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word from 2 on; 1 for words that no phrase holds."""
        place = np.searchsorted(self.words, hashes)
        known = self.words[np.minimum(place, len(self.words) - 1)] == hashes
        return np.where(known, place + 2, 1)


class Shard:
    """Documents whose findings are made together."""

    def __init__(self, phrases: Phrases):
        self.phrases = phrases
        self.counts: list[int] = []
        self.runs: list[np.ndarray] = []
        self.rows: list[np.ndarray] = []
        self.words: list[np.ndarray] = []
        self.size = 0

    def add(self, part: texts.TextSlice) -> None:
        starts, ends, first = texts.word_spans(part, texts.LETTERS_AND_DIGITS)
        row = len(self.counts)
        self.counts.extend(np.diff(first).tolist())
        if not len(starts) or not self.phrases.shortest:
            return
        numbers = self.phrases.numbers(texts.word_hashes(part, starts, ends))
        # Keep runs of known words that can hold a phrase; texts and runs end with a 1.
        breaks = np.zeros(len(numbers) + 1, bool)
        breaks[first] = True
        known = numbers > 1
        opens = np.flatnonzero(known & (breaks[:-1] | ~np.concatenate([[False], known[:-1]])))
        closes = np.flatnonzero(known & (breaks[1:] | ~np.concatenate([known[1:], [False]]))) + 1
        long = closes - opens >= self.phrases.shortest
        opens, sizes = opens[long], (closes - opens)[long]
        if not len(opens):
            return
        ends = np.cumsum(sizes + 1)
        at = np.arange(ends[-1]) + np.repeat(opens - ends + sizes + 1, sizes + 1)
        sequence = numbers[np.minimum(at, len(numbers) - 1)]
        sequence[ends - 1] = 1
        rows = np.repeat(np.searchsorted(first, opens, side="right") - 1, sizes + 1)
        self.runs.append(sequence)
        self.rows.append(rows + row)
        self.words.append(at - first[rows])
        self.size += len(sequence)

    def findings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, first word, phrase) of every occurrence of a phrase."""
        nothing = np.zeros(0, np.int64)
        if not self.size:
            return nothing, nothing, nothing
        index = FMIndex(np.concatenate(self.runs))
        low, high = index.search(self.phrases.patterns, self.phrases.lengths)
        counts = high - low
        phrase = np.repeat(np.arange(len(low)), counts)
        ends = np.cumsum(counts)
        places = np.arange(len(phrase)) + np.repeat(low - ends + counts, counts)
        at = index.locate(places)
        return np.concatenate(self.rows)[at], np.concatenate(self.words)[at], phrase

    def results(self) -> Iterator[tuple[int, list[list[int]], list[int]]]:
        """For each document its word count, merged spans of hit words and the items found."""
        rows, first, phrase = self.findings()
        order = np.lexsort((first, rows))
        rows, first, phrase = rows[order], first[order], phrase[order]
        bounds = np.searchsorted(rows, np.arange(len(self.counts) + 1))
        for n, a, b in zip(self.counts, bounds, bounds[1:]):
            if a == b:
                yield n, [], []
                continue
            ends = first[a:b] + self.phrases.lengths[phrase[a:b]]
            items = np.unique(np.concatenate([self.phrases.items[p] for p in np.unique(phrase[a:b])]))
            yield n, merged(first[a:b], ends), items.tolist()


def merged(starts: np.ndarray, ends: np.ndarray) -> list[list[int]]:
    """Union of spans that are sorted by their start."""
    reach = np.maximum.accumulate(ends)
    new = np.concatenate([[True], starts[1:] > reach[:-1]])
    last = np.concatenate([new[1:], [True]])
    return np.stack([starts[new], reach[last]], axis=1).tolist()


_FOUND = "doc_id long, text string, n_words long, spans array<array<long>>, items array<long>"


def benchmark_spans(documents: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS, fewest_words: int = 1) -> DataFrame:
    """doc_id, n_words, spans ([first word, word after the last]) and items (item_ids found) of each document.

    Items with less than ``fewest_words`` words are not looked for.
    """
    spark = documents.sparkSession
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    nothing = F.array().cast("array<array<long>>").alias("spans"), F.array().cast("array<long>").alias("items")
    found = documents.select(F.col("doc_id").cast("long"), "text", F.lit(0).cast("long").alias("n_words"), *nothing)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        phrases = spark.sparkContext.broadcast(Phrases([r["item_id"] for r in rows], [r["text"] for r in rows], fewest_words))
        found = found.mapInArrow(_searching(phrases, last=block == blocks - 1), _FOUND)
    return found.drop("text")


def _searching(phrases, last: bool):
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("n_words", pa.int64()), ("spans", pa.list_(pa.list_(pa.int64()))), ("items", pa.list_(pa.int64()))])

    def finished(shard: Shard, held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held)
        out = {"doc_id": rows.column("doc_id"), "text": pa.nulls(rows.num_rows, pa.string()) if last else rows.column("text"), "n_words": [], "spans": [], "items": []}
        for (n, spans, items), old_spans, old_items in zip(shard.results(), rows.column("spans").to_pylist(), rows.column("items").to_pylist()):
            if old_spans:
                both = np.array(sorted(old_spans + spans))
                spans, items = merged(both[:, 0], both[:, 1]), sorted({*old_items, *items})
            out["n_words"].append(n)
            out["spans"].append(spans)
            out["items"].append(items)
        return texts.arrow_rows(out, schema)

    def run(batches):
        shard, held, size = Shard(phrases.value), [], 0
        for big in batches:
            for batch in texts.bounded_batches(big):
                for part in texts.text_slices(batch.column("text")):
                    shard.add(part)
                held.append(batch.drop_columns("text").append_column("text", pa.nulls(batch.num_rows, pa.string())) if last else batch)
                size += 0 if last else batch.nbytes
                if shard.size >= SHARD_WORDS or len(shard.counts) >= 50_000 or size >= 4 * texts.BATCH_BYTES:
                    yield finished(shard, held)
                    shard, held, size = Shard(phrases.value), [], 0
        if held:
            yield finished(shard, held)

    return run


def contamination(spark: SparkSession, root: str) -> DataFrame:
    """What each document of ``documents`` shares with the items of ``benchmark``."""
    found = benchmark_spans(texts.read_table(spark, root, "documents"), texts.read_table(spark, root, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span[1] - span[0])
    names = F.concat_ws(",", F.array_sort(F.transform("items", lambda i: i.cast("string"))))
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def clean_documents(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """The documents that hold no ten consecutive words of a benchmark item, with their columns.

    A shorter item, such as an answer of one word, also stands in texts that
    have nothing to do with the benchmark. It removes no document;
    ``contamination`` reports where it occurs.
    """
    marked = documents.select(texts.row_mark().alias("doc_id"), "text")
    found = benchmark_spans(marked, texts.read_table(spark, root, "benchmark"), fewest_words=PHRASE_WORDS)
    leaks = found.where(F.size("spans") > 0).select(F.col("doc_id").alias("mark"))
    return texts.with_marks(documents, leaks, "left_anti").select("document.*")
