"""Language of a text by cross-parsing.

A suffix automaton per language holds every substring of a bounded sample of
labelled text. A document is parsed greedily into the longest phrases that a
language's sample contains; fewer phrases mean lower cross-entropy, and the
language with the fewest, normalised by its sample's size, wins.

Characters are letters in lower case, of any script; all else counts as one
space. A letter that a language's sample lacks is a phrase of its own. Texts are
parsed in pieces of ``PIECE`` characters, so that many pieces take each step
together; a phrase also ends where its piece ends.

Defined cases: a text that is null or has no letter gets ``und`` and score 0;
languages that tie go in alphabetical order, with score 0; without labelled
text every document gets ``und``; repeated rows are scored each; an empty table
gives an empty result; columns besides those named are ignored.
"""

from __future__ import annotations

import functools
import random
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.llm import texts

PIECE = 512
PASSAGES = 5
UNKNOWN, SPACE, END = 0, 1, -1


@functools.cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def suffix_automaton(sequence: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring; state 0 is the start."""
    following: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in sequence:
        state = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p != -1 and symbol not in following[p]:
            following[p][symbol] = state
            p = link[p]
        if p != -1:
            q = following[p][symbol]
            if length[p] + 1 == length[q]:
                link[state] = q
            else:
                copy = len(following)
                following.append(dict(following[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p != -1 and following[p].get(symbol) == q:
                    following[p][symbol] = copy
                    p = link[p]
                link[q] = link[state] = copy
        last = state
    return following


def interleaved(rows: list[list[int]], width: int) -> np.ndarray:
    """A place for each row of symbols below ``width``, so that no two rows share a ``place + symbol``.

    Places differ from each other; rows without symbols share place 0.
    """
    by_length: dict[int, list[int]] = {}
    for k, row in enumerate(rows):
        by_length.setdefault(len(row), []).append(k)
    size = 4 * sum(map(len, rows)) + 2
    taken, used = np.zeros(size + width, bool), np.zeros(size, bool)
    places = np.zeros(len(rows), np.int32)
    draw = np.random.default_rng(7)
    for length in sorted(by_length.keys() - {0}, reverse=True):
        left = np.array(by_length[length])
        symbols = np.array([rows[k] for k in left])
        tries = 0
        while len(left):
            tries += 1
            if tries % 32 == 0:
                taken, used, size = np.pad(taken, (0, size)), np.pad(used, (0, size)), 2 * size
            place = draw.integers(1, size, len(left))
            cells = place[:, None] + symbols
            free = np.flatnonzero(~used[place] & ~taken[cells].any(axis=1))
            # Of rows drawn onto each other, only those that come first everywhere stay.
            first = np.zeros((len(free), length), bool)
            first.ravel()[np.unique(cells[free], return_index=True)[1]] = True
            alone = np.zeros(len(free), bool)
            alone[np.unique(place[free], return_index=True)[1]] = True
            settled = free[alone & first.all(axis=1)]
            places[left[settled]] = place[settled]
            used[place[settled]] = True
            taken[cells[settled]] = True
            left, symbols = np.delete(left, settled), np.delete(symbols, settled, axis=0)
    return places


@dataclass
class LanguageModel:
    """Parsing tables of all languages in common arrays, with a symbol for every letter of the samples.

    The transition of a state for a symbol stands at ``state + symbol`` where
    ``owner`` names the state, and leads to ``following``. Without one the
    phrase ends, and the next begins at the language's row of ``roots``. A letter
    that the language's sample lacks is a phrase of its own. State 0 has no
    transitions.
    """

    languages: list[str]
    symbols: np.ndarray
    owner: np.ndarray
    following: np.ndarray
    roots: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, samples: dict[str, list[str]]) -> LanguageModel:
        """``samples``: pieces of text by language."""
        letters = sorted({c for pieces in samples.values() for text in pieces for c in text.lower() if c.isalpha()})
        symbols = np.full(0x110000, SPACE, np.int32)
        symbols[_letters()] = UNKNOWN
        for k, c in enumerate(letters, 2):
            symbols[ord(c)] = k
            if len(c.upper()) == 1 and c.upper().lower() == c:
                symbols[ord(c.upper())] = k
        width = len(letters) + 2
        moves: list[dict[int, int]] = []
        starts, weights = [], []
        for language in sorted(samples):
            sequence: list[int] = []
            for text in samples[language]:
                sequence += [*_symbols(text, symbols).tolist(), END]
            start = len(moves)
            for state in suffix_automaton(sequence):
                moves.append({symbol: to + start for symbol, to in state.items() if symbol != END})
            starts.append(start)
            weights.append(np.log2(len(sequence) + 1))
        first = [moves[start] for start in starts]
        for start in starts:
            moves[start] = {}
        places = interleaved([list(m) for m in moves], width)
        roots = np.zeros((len(starts), width), np.int32)
        for row, m in zip(roots, first):
            row[list(m)] = places[list(m.values())]
        state = np.repeat(places, [len(m) for m in moves])
        cells = state + np.array([symbol for m in moves for symbol in m], np.int32)
        owner = np.full(int(places.max(initial=0)) + width, -1, np.int32)
        following = np.zeros(len(owner), np.int32)
        owner[cells] = state
        following[cells] = places[np.array([to for m in moves for to in m.values()], np.int64)]
        return cls(sorted(samples), symbols, owner, following, roots, np.array(weights))

    def phrases(self, sequence: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Phrases per text and language; text k is ``sequence[offsets[k]:offsets[k + 1]]``."""
        pieces = -(-np.diff(offsets) // PIECE)
        owner = np.repeat(np.arange(len(pieces)), pieces)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = offsets[owner] + within * PIECE
        sizes = np.minimum(offsets[owner + 1] - start, PIECE)
        lanes = np.zeros((PIECE, len(owner)), np.int32)
        order = np.argsort(-sizes, kind="stable")
        start, sizes, owner = start[order], sizes[order], owner[order]
        steps = np.arange(PIECE)[:, None]
        inside = steps < sizes
        lanes[inside] = sequence[(start + steps)[inside]]
        alive = np.searchsorted(-sizes, -np.arange(1, PIECE + 1), side="right")
        at = np.zeros((len(self.languages), len(owner)), np.int32)
        found = np.zeros(at.shape, np.int32)
        for step, n in enumerate(alive):
            if not n:
                break
            symbol, state = lanes[step, :n], at[:, :n]
            cells = state + symbol
            goes_on = self.owner[cells] == state
            found[:, :n] += ~goes_on
            at[:, :n] = np.where(goes_on, self.following[cells], self.roots[:, symbol])
        return np.stack([np.bincount(owner, weights=row, minlength=len(pieces)) for row in found], axis=1)

    def parse(self, part: texts.TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Phrases per text and language, characters of each text, and whether it has a letter."""
        points = np.frombuffer(part.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        heads = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80)])[part.offsets]
        sequence = self.symbols[points]
        seen = np.concatenate([[0], np.cumsum(sequence != SPACE)])[heads]
        kept = np.ones(len(sequence), bool)
        kept[1:] = (sequence[1:] != SPACE) | (sequence[:-1] != SPACE)
        places = np.concatenate([[0], np.cumsum(kept)])[heads]
        return self.phrases(sequence[kept], places), np.diff(places), np.diff(seen) > 0

    def predict(self, part: texts.TextSlice) -> tuple[list[str], np.ndarray]:
        """Language and score of each text of a slice."""
        if not self.languages:
            return ["und"] * len(part), np.zeros(len(part))
        phrases, _, known = self.parse(part)
        cost = phrases * self.weights
        best = np.argmin(cost, axis=1)
        lowest = cost[np.arange(len(cost)), best]
        cost[np.arange(len(cost)), best] = np.inf
        second = cost.min(axis=1)
        score = np.where(known & (second > 0), 1 - lowest / np.maximum(second, 1e-9), 0.0)
        return [self.languages[b] if k else "und" for b, k in zip(best, known)], score

    def limits(self, samples: dict[str, list[str]]) -> np.ndarray:
        """Phrases per character up to which a text counts as written in each language.

        The limit lies halfway between the rate of ``samples``, texts that the
        model has not seen, and the rate of the same texts with their characters
        shuffled. A language without such texts has no limit.
        """
        limits = np.full(len(self.languages), np.inf)
        draw = random.Random(0)
        for k, language in enumerate(self.languages):
            written = samples.get(language, [])
            rates = []
            for some in (written, ["".join(draw.sample(text, len(text))) for text in written]):
                parsed = [self.parse(part) for part in texts.text_slices(pa.array(some, pa.string()))]
                rates.append(sum(p[:, k].sum() for p, _, _ in parsed) / max(1, sum(n.sum() for _, n, _ in parsed)))
            if written:
                limits[k] = sum(rates) / 2
        return limits

    def recognised(self, part: texts.TextSlice, limits: np.ndarray) -> np.ndarray:
        """Whether each text has a letter and keeps to the limit of its language.

        Short texts vary more, so three standard deviations of a count are allowed on top.
        """
        phrases, size, known = self.parse(part)
        best = np.argmin(phrases * self.weights, axis=1)
        allowed = limits[best] * np.maximum(size, 1)
        return known & (phrases[np.arange(len(best)), best] <= allowed + 3 * np.sqrt(allowed))


def _symbols(text: str, symbols: np.ndarray) -> np.ndarray:
    found = symbols[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    return found[np.concatenate([[True], (found[1:] != SPACE) | (found[:-1] != SPACE)])] if len(found) else found


def labelled_sample(documents: DataFrame, pieces: int = 48, piece_chars: int = 500) -> dict[str, list[str]]:
    """Passages from at most ``pieces`` different texts of each language, ``piece_chars`` characters of each text.

    A longer text gives a passage from a hashed position in each of its
    ``PASSAGES`` equal stretches, so that a common opening does not stand for it.
    """
    mark = F.xxhash64("text")
    known = documents.where("lang IS NOT NULL AND length(text) > 0")
    smallest = known.groupBy("lang", F.pmod(mark, F.lit(pieces))).agg(F.min(mark).alias("mark"))
    chosen = [r["mark"] for r in smallest.select("mark").collect()]
    size, stretch = piece_chars // PASSAGES, F.floor(F.length("text") / PASSAGES).cast("int")
    start = [k * stretch + F.pmod(F.xxhash64("text", F.lit(k)), stretch - size + 1).cast("int") + 1 for k in range(PASSAGES)]
    passages = F.array(*[F.col("text").substr(at, F.lit(size)) for at in start])
    taken = F.when(F.length("text") <= piece_chars, F.array("text")).otherwise(passages)
    rows = known.where(mark.isin(chosen)).select("lang", mark.alias("mark"), taken.alias("passages"))
    out: dict[str, list[str]] = {}
    for r in sorted(rows.dropDuplicates(["lang", "mark"]).collect()):
        out.setdefault(r["lang"], []).extend(r["passages"])
    return out


def identify(documents: DataFrame, labelled: DataFrame, pieces: int = 48, piece_chars: int = 500) -> DataFrame:
    """doc_id, lang_pred and score of each document, learned from ``labelled`` (text, lang).

    The sample holds at most ``pieces`` x ``piece_chars`` characters of a language.
    """
    model = documents.sparkSession.sparkContext.broadcast(LanguageModel.fit(labelled_sample(labelled, pieces, piece_chars)))
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])

    def run(batches):
        for batch in batches:
            for part in texts.text_slices(batch.column("text")):
                found, score = model.value.predict(part)
                yield texts.arrow_rows({"doc_id": batch.column("doc_id").slice(part.first, len(part)), "lang_pred": found, "score": score}, schema)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def held_out() -> Column:
    """The fifth of the documents that training never sees."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document of ``documents``."""
    documents = texts.read_table(spark, root, "documents")
    found = identify(documents, documents.where(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def known_language(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """The documents written in a language that the labelled ones teach, with their columns.

    Texts without a letter go, and texts that take more phrases per character
    than ``LanguageModel.limits`` allows: noise and languages without labelled
    text. Without any labelled text to learn from, all documents stay.
    """
    model = LanguageModel.fit(labelled_sample(documents.where(~held_out())))
    if not model.languages:
        return documents
    shared = spark.sparkContext.broadcast((model, model.limits(labelled_sample(documents.where(held_out())))))

    def run(batches):
        for batch in batches:
            for part in texts.text_slices(batch.column("text")):
                yield batch.slice(part.first, len(part)).filter(pa.array(shared.value[0].recognised(part, shared.value[1])))

    return documents.mapInArrow(run, documents.schema)
