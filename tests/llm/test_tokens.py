import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterbook.llm import bpe, texts
from meterbook.llm.section_tokens import attribute, section_tokens
from tests.llm.samples import ODD_TEXTS, documents, prose


def _texts():
    draw = random.Random(1)
    parts = ["a", "b ", " cd", "\n", " ", "é", "1", "'s", "<|endoftext|>", "!", " ", "\U0001f600"]
    shared = " ".join(prose(1, 900))
    return [*ODD_TEXTS, *("".join(draw.choices(parts, k=draw.randrange(2000))) for _ in range(40)), shared, "x " + shared, shared[7:] + " y"]


def test_ids_and_texts_equal_the_tokenizers_library(spark):
    path, given = bpe.default_tokenizer(), _texts()
    known = Tokenizer.from_file(path)
    encoded = bpe.encode(documents(spark, given), path)
    decoded = {r.doc_id: r.text for r in bpe.decode(encoded, path).collect()}
    digests = {r.doc_id: r for r in bpe.digests(encoded, path).collect()}
    for row in encoded.collect():
        want = known.encode(given[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<i4").tolist() == want and row.n_tokens == len(want)
        assert decoded[row.doc_id] == known.decode(want, skip_special_tokens=False)
        assert digests[row.doc_id].ids_sha256 == hashlib.sha256(",".join(map(str, want)).encode()).hexdigest()
        assert digests[row.doc_id].decoded_sha256 == hashlib.sha256(decoded[row.doc_id].encode()).hexdigest()


def _thue_morse(letters: str, doublings: int) -> str:
    """A text whose twin with swapped letters has the same polynomial hash modulo a power of two, whatever the base."""
    text = letters[0]
    for _ in range(doublings):
        text += text.translate(str.maketrans(letters, letters[::-1]))
    return text


def test_texts_that_are_hard_to_tell_apart_keep_their_own_ids_and_hashes():
    twins = [_thue_morse("ab", 11), _thue_morse("ba", 11)]
    known, codec = Tokenizer.from_file(bpe.default_tokenizer()), bpe.codec(bpe.default_tokenizer())
    part = next(texts.text_slices(pa.array(twins * 2)))
    assert [i.tolist() for i in codec.encode(part)] == [known.encode(t).ids for t in twins * 2]
    starts, ends, _ = texts.word_spans(part, texts.NOT_SPACE)
    hashes = texts.word_hashes(part, starts, ends).tolist()
    assert hashes[:2] == hashes[2:] and hashes[0] != hashes[1]


def test_equal_words_have_equal_hashes_wherever_they_stand():
    words = [*prose(3, 400), "A" * 3000, "a" * 3000, "é", "É"]
    part = next(texts.text_slices(pa.array([" ".join(words), " ".join(reversed(words))])))
    starts, ends, _ = texts.word_spans(part, texts.NOT_SPACE)
    hashes = texts.word_hashes(part, starts, ends).tolist()
    lowered = [w.encode().lower() for w in words + words[::-1]]
    assert len(set(zip(lowered, hashes))) == len(set(lowered)) == len(set(hashes))


@pytest.mark.parametrize("rule, counts", [("most", [1, 2]), ("first", [2, 1]), ("last", [1, 2])])
def test_a_token_across_a_boundary_has_one_section(rule, counts):
    # Spans 0-2, 2-6 and 6-8; the second section starts at 3.
    assert attribute(np.array([0, 2, 6]), np.array([2, 6, 8]), np.array([0, 3]), rule).tolist() == counts


def test_section_counts_add_up_and_cover_the_text(spark):
    path, given = bpe.default_tokenizer(), [t.replace("c", "\n") if t else t for t in _texts()]
    table = documents(spark, given)
    totals = section_tokens(table, path).groupBy("doc_id").agg(F.sum("n_tokens").alias("tokens"), F.sum("n_chars").alias("chars"), F.count("*").alias("lines"))
    whole = {r.doc_id: r.n_tokens for r in bpe.encode(table, path).collect()}
    for r in totals.collect():
        text = given[r.doc_id] or ""
        assert (r.tokens, r.chars, r.lines) == (whole[r.doc_id], len(text), max(1, text.count("\n") + (not text.endswith("\n"))))


def test_no_documents(spark):
    path = bpe.default_tokenizer()
    assert bpe.encode(documents(spark, []), path).count() == 0 == section_tokens(documents(spark, []), path).count()
