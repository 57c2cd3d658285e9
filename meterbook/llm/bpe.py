"""Byte-level BPE with reuse of text that documents share.

Texts are cut where a rolling hash of the last bytes says so, hence at the same
places in every copy of a passage, and each distinct chunk is encoded once per
task. A cut may split a token. It is therefore replaced by the nearest places on
both sides where the tokens agree whatever stands beyond: a single space between
two ASCII letters, where the tokenizer always starts a new piece. Each part
between such places is encoded once. A text without them, as in most other
scripts, is encoded as a whole and not reused. The ids are those of the whole text.

Chunks are shared inside a task. Sharing them between tasks would move every
text through a shuffle, which costs more than encoding it.

Defined cases: a null or empty text has no tokens and decodes to an empty text;
repeated rows are encoded like any other; an empty table gives an empty result;
columns besides ``doc_id`` and ``text`` are ignored, whatever their names.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterbook.llm import texts

# How the byte-level pre-tokenizer splits a text.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WINDOW = 16
CHUNK_BYTES = 512
_FACTOR = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(20_011).integers(1, 1 << 63, 256, dtype=np.uint64)
_ASCII_LETTER = texts.byte_table([*range(65, 91), *range(97, 123)])


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def cut_places(data: np.ndarray) -> np.ndarray:
    """Offsets behind windows whose rolling hash is small: about one in ``CHUNK_BYTES``, by the window's bytes alone."""
    if len(data) <= WINDOW:
        return np.zeros(0, np.int64)
    values = _BYTES[data]
    total = np.zeros(len(data) - WINDOW, np.uint64)
    for k in range(WINDOW):
        total = total * np.uint64(_FACTOR) + values[k : k + len(total)]
    return np.flatnonzero(texts.mix(total) < np.uint64((1 << 64) // CHUNK_BYTES)) + WINDOW


def _byte_alphabet() -> dict[str, int]:
    """The characters by which a byte-level vocabulary writes the 256 bytes."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Codec:
    """Encoder and decoder of one byte-level BPE file of the tokenizers library."""

    def __init__(self, path: str, cache_bytes: int = 48 << 20):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte = _byte_alphabet()
        ranks = {bytes(byte[c] for c in token): k for token, k in spec["model"]["vocab"].items() if token not in special}
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in spec["model"]["merges"]]
        order = [spec["model"]["vocab"][m] for m in merged]
        if spec["pre_tokenizer"]["type"] != "ByteLevel" or order != sorted(order):
            raise ValueError(f"{path} is not a byte-level BPE whose ids follow its merges")
        self.special = [s.encode() for s in special]
        self.encoding = tiktoken.Encoding("file", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)
        self.size = self.encoding.n_vocab
        self.token_bytes = [b""] * self.size
        for token, k in [*ranks.items(), *((s.encode(), k) for s, k in special.items())]:
            self.token_bytes[k] = token
        self.lengths = np.array([len(t) for t in self.token_bytes])
        self.numerals = [b"%d" % k for k in range(self.size)]
        self.path = path
        self.known: dict[bytes, np.ndarray] = {}
        self.cache_bytes = self.room = cache_bytes

    @functools.cached_property
    def fallback(self) -> Tokenizer:
        return Tokenizer.from_file(self.path)

    def _ids(self, chunk: bytes) -> np.ndarray:
        text = chunk.decode("utf-8", "replace")
        try:
            return np.array(self.encoding.encode(text, allowed_special="all"), np.int32)
        except ValueError:  # a run of white space beyond what its pattern matcher can hold
            return np.array(self.fallback.encode(text, add_special_tokens=False).ids, np.int32)

    def _new_ids(self, chunks: list[bytes]) -> list[np.ndarray]:
        """Ids of chunks that start with a space before a letter and end with a letter: they can be encoded in a row."""
        ids = self._ids(b"".join(chunks))
        ends = np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum([len(c) for c in chunks])) + 1
        return [ids[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]

    def _known_ids(self, chunks: dict[bytes, bool]) -> dict[bytes, np.ndarray]:
        """Ids of distinct chunks, each encoded when it is first met, if it starts and ends where tokens agree (True)."""
        if self.room < 0:
            self.known, self.room = {}, self.cache_bytes
        new = [chunk for chunk, free in chunks.items() if free and chunk not in self.known]
        for chunk, ids in zip(new, self._new_ids(new) if new else []):
            self.known[chunk] = ids.copy()
            self.room -= ids.nbytes + len(chunk) + 250  # with what Python keeps for an entry
        return {chunk: self.known[chunk] if free else self._ids(chunk) for chunk, free in chunks.items()}

    def encode(self, part: texts.TextSlice) -> list[np.ndarray]:
        """Token ids of each text of a slice."""
        data, n = part.data, len(part.data)
        if not n:
            return [np.zeros(0, np.int32)] * len(part)
        cuts = cut_places(data)
        letter = _ASCII_LETTER[data]
        agree = np.flatnonzero(letter[:-2] & (data[1:-1] == 32) & letter[2:]) + 1 if n > 2 else cuts
        after = np.searchsorted(agree, cuts)
        after = after[(after > 0) & (after < len(agree))]
        # Texts, and the windows around cuts, start and end a chunk.
        edges = texts.distinct(np.concatenate([agree[after - 1], agree[after], part.offsets]))
        meets = np.zeros(n + 1, bool)
        meets[agree] = True
        raw, places = data.tobytes(), edges.tolist()
        chunks = [raw[a:b] for a, b in zip(places, places[1:])]
        free = (meets[edges[:-1]] & meets[edges[1:]]).tolist()
        # Equal chunks can differ in whether they may be joined; then they are encoded alone.
        joined: dict[bytes, bool] = {}
        for chunk, own in zip(chunks, free):
            joined[chunk] = own and joined.get(chunk, True)
        known = self._known_ids(joined)
        ids = [known[chunk] for chunk in chunks]
        reach = np.searchsorted(edges, part.offsets).tolist()
        return [np.concatenate(ids[a:b]) if b > a else np.zeros(0, np.int32) for a, b in zip(reach, reach[1:])]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")

    def written(self, ids: np.ndarray) -> bytes:
        """The ids as decimal numbers joined by commas."""
        return b",".join(map(self.numerals.__getitem__, ids.tolist()))


@functools.cache
def codec(path: str) -> Codec:
    """The codec of a file, loaded once per process."""
    return Codec(path)


_ENCODED = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])


def encode(documents: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, n_tokens and ``ids``, the token ids as packed little-endian 32-bit integers."""

    def run(batches):
        for batch in batches:
            doc_ids = batch.column("doc_id")
            for part in texts.text_slices(batch.column("text")):
                found = codec(tokenizer).encode(part)
                yield texts.arrow_rows(
                    {"doc_id": doc_ids.slice(part.first, len(part)), "n_tokens": [len(i) for i in found], "ids": [i.tobytes() for i in found]}, _ENCODED
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_tokens long, ids binary")


_DECODED = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id and ``text`` of packed ``ids``; bytes that are no valid UTF-8 become replacement characters."""

    def run(batches):
        for big in batches:
            for batch in texts.bounded_batches(big, "ids"):
                ids = [np.frombuffer(i or b"", "<i4") for i in batch.column("ids").to_pylist()]
                yield texts.arrow_rows({"doc_id": batch.column("doc_id"), "text": [codec(tokenizer).decode(i) for i in ids]}, _DECODED)

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


_DIGESTS = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])


def digests(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """SHA-256 of the ids, written as decimal numbers joined by commas, and of the text they decode to."""

    def run(batches):
        sha = lambda data: hashlib.sha256(data).hexdigest()
        for big in batches:
            for batch in texts.bounded_batches(big, "ids"):
                ids = [np.frombuffer(i, "<i4") for i in batch.column("ids").to_pylist()]
                own = codec(tokenizer)
                yield texts.arrow_rows(
                    {
                        "doc_id": batch.column("doc_id"),
                        "n_tokens": batch.column("n_tokens"),
                        "ids_sha256": [sha(own.written(i)) for i in ids],
                        "decoded_sha256": [sha(own.decode(i).encode()) for i in ids],
                    },
                    _DIGESTS,
                )

    return encoded.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every text of the ``documents`` table."""
    tokenizer = default_tokenizer()
    return digests(encode(texts.read_table(spark, root, "documents"), tokenizer), tokenizer)


def tokenized(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """doc_id, n_tokens and packed ids of the given documents."""
    return encode(documents, default_tokenizer())
