"""Alignment of the tokens that two tokenizers cut the same text into.

Both tokenizers write out the bytes of a text, so their tokens can be matched by
byte range. Every token points to the overlapping token of the other side that
reaches farthest right. Following the pointers, twice as far in each step, leads
every token to the last one of its group: the smallest run of tokens that starts
and ends in the same place on both sides.

How often two token ids overlap is counted over all texts. Texts are handled in
packs; a pack asks once for each id pair it holds, so that what is shuffled are
distinct pairs, not tokens, and no table of counts has to fit into a task.

Defined cases: a text that is null, empty, or that a tokenizer does not give back
byte for byte has no tokens; strings of special tokens are ordinary text; repeated
rows are aligned and counted each; an empty table gives an empty result; columns
besides ``doc_id`` and ``text`` are ignored, whatever their names.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterbook.llm import texts
from meterbook.llm.bpe import codec, default_tokenizer

SLICE_BYTES = 1 << 18
PACK_BYTES = 1 << 20


def default_pieces() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _cut(ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
    packed, stops = ids.tobytes(), (ends * 4).tolist()
    return [packed[i:j] for i, j in zip([0, *stops], stops)]


class TwoTokenizers:
    """Token ids of a text by a byte-level BPE file, which gets a space in front, and by a SentencePiece model, which adds it.

    Neither lets a token go on over a space after another character. Texts are
    cut there, and each distinct word is encoded once until ``WORD_CHARS`` are held.
    """

    CUT = re.compile(r"(?<=\S) (?!\Z)")
    WORD_CHARS = 1 << 19

    def __init__(self, byte_bpe: str, pieces: str):
        self.byte_bpe, own = byte_bpe, codec(byte_bpe)
        self.encoding, self.a_lengths = own.encoding, own.lengths
        with open(pieces, "rb") as file:
            self.model = sentencepiece.SentencePieceProcessor(model_proto=file.read())
        names = [self.model.id_to_piece(k) for k in range(self.model.vocab_size())]
        if any(re.search("[^▁]▁", name) for name in names):
            raise ValueError(f"{pieces} has pieces that span words")
        self.written = [bytes([int(name[3:-1], 16)]) if self.model.is_byte(k) else name.replace("▁", " ").encode() for k, name in enumerate(names)]
        self.b_lengths = np.array([len(t) for t in self.written])
        self.forget()

    def forget(self) -> None:
        self.a_ids, self.b_ids, self.changed, self.room = {}, {}, set(), self.WORD_CHARS

    @functools.cached_property
    def plain(self) -> Tokenizer:
        tokenizer = Tokenizer.from_file(self.byte_bpe)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def _encode(self, text: str) -> np.ndarray:
        try:
            return self.encoding.encode_to_numpy(text, disallowed_special=()).astype("<i4")
        except ValueError:  # a run of white space beyond what its pattern matcher can hold
            return np.array(self.plain.encode(text, add_special_tokens=False).ids, "<i4")

    def _learn(self, words: list[str]) -> None:
        # White space at the end of a word could join the space of the next one.
        words.sort(key=lambda w: w[-1].isspace())
        apart = next((k for k, w in enumerate(words) if w[-1].isspace()), len(words))
        raw = [b" " + w.encode() for w in words]
        ids = self._encode("".join([" " + w for w in words[:apart]]))
        reach = np.searchsorted(np.cumsum(self.a_lengths[ids]), np.cumsum([len(w) for w in raw[:apart]])) + 1
        self.a_ids.update(zip(words, _cut(ids, reach)))
        self.a_ids.update((w, self._encode(" " + w).tobytes()) for w in words[apart:])
        pieces = self.model.encode(words, num_threads=1)
        ids = np.fromiter(chain.from_iterable(pieces), "<i4")
        self.b_ids.update(zip(words, _cut(ids, np.cumsum([len(p) for p in pieces]))))
        if b"".join(map(self.written.__getitem__, ids.tolist())) != b"".join(raw):
            self.changed.update(w for w, own, p in zip(words, raw, pieces) if b"".join(map(self.written.__getitem__, p)) != own)

    def encode(self, documents: list[str]) -> list[tuple[bytes, bytes]]:
        """Packed ids of both sides for each text; none where a side would not give the text back."""
        cut = [self.CUT.split(text) if text else [] for text in documents]
        new = list(set().union(*cut).difference(self.a_ids))
        if new:
            self._learn(new)
        found = [
            tuple(b"".join(map(side.__getitem__, words)) for side in (self.a_ids, self.b_ids)) if self.changed.isdisjoint(words) else (b"", b"")
            for words in cut
        ]
        self.room -= sum(map(len, new))
        if self.room < 0:
            self.forget()
        return found


@functools.cache
def tokenizers(byte_bpe: str, pieces: str) -> TwoTokenizers:
    """Both tokenizers, loaded once per process."""
    return TwoTokenizers(byte_bpe, pieces)


def groups(a_ends: np.ndarray, b_ends: np.ndarray, over: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group number of every token of both sides, from the offsets where the tokens end.

    The last offsets must be equal. ``over`` names the B token that holds each A
    token's last byte. Of two tokens that end together, the A token ends the group.
    """
    n = len(a_ends)
    own = np.arange(n)
    farthest = np.concatenate([np.where(b_ends[over] > a_ends, n + over, own), np.searchsorted(a_ends, b_ends)])
    while True:
        beyond = farthest[farthest]
        if np.array_equal(beyond, farthest):
            break
        farthest = beyond
    numbers = (np.cumsum(farthest[:n] == own) - 1)[farthest]
    return numbers[:n], numbers[n:]


_SIDES = ["a_ids", "b_ids", "b_first", "b_last", "a_sizes", "b_sizes"]
_ALIGNED = pa.schema([("doc_id", pa.int64()), *((c, pa.binary()) for c in _SIDES)])


def _aligned_slice(part: texts.TextSlice, both: TwoTokenizers) -> dict[str, list[bytes]]:
    raw, cuts = part.data.tobytes(), part.offsets.tolist()
    found = list(zip(*both.encode([raw[i:j].decode() for i, j in zip(cuts, cuts[1:])])))
    a_ids, b_ids = (np.frombuffer(b"".join(side), "<i4") for side in found)
    a_cuts, b_cuts = (np.cumsum([0, *map(len, side)]) // 4 for side in found)
    a_ends, b_ends = np.cumsum(both.a_lengths[a_ids]), np.cumsum(both.b_lengths[b_ids])
    last = np.searchsorted(b_ends, a_ends)
    first = np.concatenate([[0], (last + (b_ends[last] == a_ends))[:-1]])[: len(last)]
    a_group, b_group = groups(a_ends, b_ends, last)
    before = np.repeat(b_cuts[:-1], np.diff(a_cuts))
    total = a_group[-1] + 1 if len(a_group) else 0
    group_cuts = np.concatenate([a_group, [total]])[a_cuts]
    columns = [
        (a_ids, a_cuts),
        (b_ids, b_cuts),
        (first - before, a_cuts),
        (last - before, a_cuts),
        (np.bincount(a_group, minlength=total), group_cuts),
        (np.bincount(b_group, minlength=total), group_cuts),
    ]
    return {name: [values[i:j].astype("<i4").tobytes() for i, j in zip(cuts, cuts[1:])] for name, (values, cuts) in zip(_SIDES, columns)}


def _aligned(batches: Iterable[pa.RecordBatch], byte_bpe: str, pieces: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in texts.text_slices(batch.column("text"), SLICE_BYTES):
            found = _aligned_slice(part, tokenizers(byte_bpe, pieces))
            yield texts.arrow_rows({"doc_id": batch.column("doc_id").slice(part.first, len(part)), **found}, _ALIGNED)


def align(documents: DataFrame, byte_bpe: str, pieces: str) -> DataFrame:
    """doc_id and the aligned tokens of its text, as packed little-endian 32-bit integers.

    ``a_ids`` and ``b_ids`` are the token ids of the byte-level BPE and of the
    piece model. ``b_first`` and ``b_last`` name the first and last B token that
    each A token overlaps. ``a_sizes`` and ``b_sizes`` are the tokens of each group.
    """

    schema = ", ".join(["doc_id long", *(f"{c} binary" for c in _SIDES)])
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda batches: _aligned(batches, byte_bpe, pieces), schema)


def _column(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray]:
    """All integers of a packed column, and where each row's start (one more at the end)."""
    column = batch.column(name)
    _, offsets, data = column.buffers()
    cuts = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1] // 4
    return np.frombuffer(data, "<i4")[cuts[0] : cuts[-1]] if data else np.zeros(0, np.int32), cuts - cuts[0]


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


@functools.cache
def _numerals(size: int) -> list[bytes]:
    """Ids followed by a comma, then all of them followed by a bar, then by a semicolon."""
    return [b"%d%c" % (k, mark) for mark in b",|;" for k in range(size)]


def written_groups(a_ids: np.ndarray, b_ids: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray, cuts: np.ndarray) -> Iterator[bytes]:
    """The groups between each two token ``cuts`` as ``a1,a2|b1;a3|b2,b3``: decimal ids of both sides."""
    size = max(a_ids.max(initial=0), b_ids.max(initial=0)) + 1
    size = 1 << int(size - 1).bit_length() if size > 1 else 1
    codes = np.empty(len(a_ids) + len(b_ids), np.int64)
    a_at = np.arange(len(a_ids)) + np.repeat(_starts(b_sizes), a_sizes)
    b_at = np.arange(len(b_ids)) + np.repeat(np.cumsum(a_sizes), b_sizes)
    codes[a_at], codes[b_at] = a_ids, b_ids
    codes[a_at[np.cumsum(a_sizes) - 1]] += size
    codes[b_at[np.cumsum(b_sizes) - 1]] += 2 * size
    numerals = _numerals(size)
    for start, stop in zip(cuts, cuts[1:]):
        yield b"".join(map(numerals.__getitem__, codes[start:stop].tolist()))[:-1]


_PACK = pa.schema(
    [
        ("pack", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        *((c, pa.list_(pa.int64())) for c in ("n_a", "n_b", "n_groups", "n_links")),
        ("groups_sha256", pa.list_(pa.string())),
        ("links", pa.binary()),
        ("pairs", pa.list_(pa.int64())),
        ("times", pa.list_(pa.int64())),
    ]
)


def _packed(batch: pa.RecordBatch, pack: int) -> pa.RecordBatch:
    """The texts of a batch as one row: their figures, their links and the distinct id pairs these refer to."""
    (a_ids, a_cuts), (b_ids, b_cuts), (first, _), (last, _), (a_sizes, group_cuts), (b_sizes, _) = (_column(batch, c) for c in _SIDES)
    width = last - first + 1
    reach = np.repeat(first + np.repeat(b_cuts[:-1], np.diff(a_cuts)) - _starts(width), width) + np.arange(width.sum())
    met = pa.array((b_ids[reach].astype(np.int64) << 32) | np.repeat(a_ids, width)).dictionary_encode()
    pairs, links = met.dictionary, met.indices.to_numpy()
    link_cuts = np.concatenate([[0], np.cumsum(width)])[a_cuts]
    digests = [hashlib.sha256(text).hexdigest() if text else "" for text in written_groups(a_ids, b_ids, a_sizes, b_sizes, a_cuts + b_cuts)]
    figures = zip(("n_a", "n_b", "n_groups", "n_links"), map(np.diff, (a_cuts, b_cuts, group_cuts, link_cuts)))
    row = {"pack": pack, "doc_ids": batch.column("doc_id"), "groups_sha256": digests, "links": links.astype("<i4").tobytes(), "pairs": pairs, "times": np.bincount(links), **dict(figures)}
    return texts.arrow_rows({name: [value] for name, value in row.items()}, _PACK)


_DOCUMENT = pa.schema([("doc_id", pa.int64()), *((c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")), ("groups_sha256", pa.string())])


def _gathered(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Aligned texts in batches of about ``size`` bytes of A ids, or one longer text."""
    held, room = [], size
    for batch in batches:
        held.append(batch)
        room -= batch.column("a_ids").nbytes
        if room < 0:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held, room = [], size
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def link_figures(documents: DataFrame, byte_bpe: str, pieces: str) -> DataFrame:
    """Figures of each aligned text, with how common its links between token ids are in all texts.

    ``n_links`` counts the overlapping pairs of tokens. The count of an id pair
    is the number of links that hold it in all texts: ``count_sum`` adds it up over
    the text's links, and ``n_best`` counts the links whose B id has no more common pair.
    """

    def pack(batches):
        number = TaskContext.get().partitionId() << 32
        for batch in _gathered(_aligned(batches, byte_bpe, pieces), PACK_BYTES):
            yield _packed(batch, number)
            number += 1
        # The worker process stays; its memory is better used by the stages that follow.
        tokenizers(byte_bpe, pieces).forget()
        pa.default_memory_pool().release_unused()

    lists = "doc_ids array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, groups_sha256 array<string>"
    given = documents.select(F.col("doc_id").cast("long"), "text")
    packs = texts.keep_table(given.mapInArrow(pack, f"pack long, {lists}, links binary, pairs array<long>, times array<long>"), "aligned-packs")
    asked = packs.select("pack", F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "asked")).select("pack", "place", "asked.pairs", "asked.times")
    # A B id meets at most every A id, so its window is bounded by the vocabulary.
    counts = asked.groupBy("pairs").agg(F.sum("times").alias("count"))
    best = F.col("count") == F.max("count").over(Window.partitionBy(F.shiftright("pairs", 32)))
    answers = asked.join(counts.withColumn("best", best), "pairs").groupBy("pack").agg(F.collect_list(F.struct("place", "count", "best")).alias("answers"))

    def unpack(batches):
        for big in batches:
            for batch in (big.slice(k, 1) for k in range(big.num_rows)):
                row = {name: batch.column(name)[0] for name in batch.schema.names}
                found = row["answers"].values
                place, count, best = (found.field(k).to_numpy(zero_copy_only=False) for k in range(3)) if found is not None else [np.zeros(0, np.int64)] * 3
                by_place = np.argsort(place)
                links = np.frombuffer(row["links"].as_py(), "<i4")
                cuts = np.concatenate([[0], np.cumsum(row["n_links"].values.to_numpy())])
                sums = [np.concatenate([[0], np.cumsum(v[by_place][links], dtype=np.int64)])[cuts] for v in (count, best)]
                figures = {c: row[c].values for c in ("n_a", "n_b", "n_groups", "n_links", "groups_sha256")}
                yield texts.arrow_rows({"doc_id": row["doc_ids"].values, "count_sum": np.diff(sums[0]), "n_best": np.diff(sums[1]), **figures}, _DOCUMENT)

    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return packs.drop("pairs", "times").join(answers, "pack", "left").mapInArrow(unpack, schema)


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """Align the tokens of every text of the ``documents`` table."""
    return link_figures(texts.read_table(spark, root, "documents"), default_tokenizer(), default_pieces())
