"""Token counts of the sections of a document, from one encoding of the whole text.

Each document is encoded once. The tokens' character spans are then matched
with the spans of its sections, here its lines with their line ends. A token
that crosses a boundary belongs to one section only: ``most`` gives it to the
section that holds most of its characters (the earlier one in a tie), ``first``
and ``last`` to the section of its first or last character. The counts of a
document's sections add up to its token count.

Defined cases: a null or empty text has one empty section without tokens;
repeated rows are counted each; an empty table gives an empty result; columns
besides ``doc_id`` and ``text`` are ignored, whatever their names.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.llm import texts
from meterbook.llm.bpe import codec, default_tokenizer

RULES = ("most", "first", "last")


def line_starts(text: np.ndarray) -> np.ndarray:
    """Byte offsets at which the lines of a UTF-8 text start."""
    starts = np.concatenate([[0], np.flatnonzero(text == 10) + 1])
    return starts[:-1] if len(starts) > 1 and starts[-1] == len(text) else starts


def attribute(starts: np.ndarray, ends: np.ndarray, sections: np.ndarray, rule: str = "most") -> np.ndarray:
    """Tokens per section. ``starts`` and ``ends``: the tokens' spans; ``sections``: where each section starts."""
    first = np.searchsorted(sections, starts, side="right") - 1
    last = np.searchsorted(sections, np.maximum(ends - 1, starts), side="right") - 1
    chosen = last if rule == "last" else first.copy()
    if rule == "most":
        for k in np.flatnonzero(first != last):
            inner = sections[first[k] + 1 : last[k] + 1]
            shares = np.diff(np.concatenate([[starts[k]], inner, [ends[k]]]))
            chosen[k] += int(np.argmax(shares))
    return np.bincount(chosen, minlength=len(sections))


_COUNTS = pa.schema([("doc_id", pa.int64()), ("section", pa.int32()), ("first_char", pa.int64()), ("n_chars", pa.int64()), ("n_tokens", pa.int64())])


def section_tokens(documents: DataFrame, tokenizer: str, rule: str = "most") -> DataFrame:
    """doc_id, section (from 0), first_char, n_chars and n_tokens for every line of every text."""
    if rule not in RULES:
        raise ValueError(f"rule must be one of {', '.join(RULES)}")

    def run(batches):
        own = codec(tokenizer)
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            for part in texts.text_slices(batch.column("text")):
                rows = []
                for k, tokens in enumerate(own.encode(part)):
                    text = part.data[part.offsets[k] : part.offsets[k + 1]]
                    # The character that each byte belongs to, and the number of characters.
                    chars = np.concatenate([np.cumsum((text & 0xC0) != 0x80) - 1, [0]])
                    chars[-1] = chars[-2] + 1 if len(text) else 0
                    ends = np.cumsum(own.lengths[tokens])
                    begins = ends - own.lengths[tokens]
                    lines = chars[line_starts(text)]
                    counts = attribute(chars[begins], chars[ends - 1] + 1 if len(ends) else ends, lines, rule)
                    rows.append((np.full(len(lines), ids[part.first + k]), np.arange(len(lines)), lines, np.diff(np.append(lines, chars[-1])), counts))
                yield texts.arrow_rows({f: np.concatenate(c) for f, c in zip(_COUNTS.names, zip(*rows))}, _COUNTS)

    schema = "doc_id long, section int, first_char long, n_chars long, n_tokens long"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def line_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every line of the ``documents`` table."""
    return section_tokens(texts.read_table(spark, root, "documents"), default_tokenizer())
