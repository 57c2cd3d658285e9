import re

import numpy as np
from pyspark.sql import functions as F

from meterbook.llm.decontamination import FMIndex, benchmark_spans, clean_documents
from tests.llm.samples import ODD_TEXTS, documents, prose


def test_index_finds_every_occurrence():
    draw = np.random.default_rng(2)
    sequence = np.concatenate([draw.integers(1, 5, 400), np.full(60, 3), draw.integers(1, 5, 100)])
    index = FMIndex(sequence)
    for length in (1, 2, 5):
        pattern = sequence[50 : 50 + length]
        low, high = index.search(pattern[None], np.array([length]))
        found = sorted(index.locate(np.arange(low[0], high[0])).tolist())
        assert found == [k for k in range(len(sequence) - length + 1) if (sequence[k : k + length] == pattern).all()]


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_spans_equal_a_plain_search(spark):
    item, other = prose(1, 30), prose(2, 12)
    texts = [*ODD_TEXTS, " ".join([*prose(3, 50), *item[5:20], "end"]), "; ".join(item).upper(), " ".join([*other, *item[:9], *other]), "a short item b short item"]
    items = [(1, " ".join(item)), (2, " ".join(other)), (3, "Short, item"), (4, None), (5, ""), (6, "short item"), (None, "word")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    # Several small blocks of phrases must add up to the same findings.
    for block in (16 << 20, 100):
        for row in benchmark_spans(documents(spark, texts), benchmark, block).collect():
            words, hit, found = _words(texts[row.doc_id]), set(), set()
            for item_id, text in items:
                phrase = _words(text)
                n = min(10, len(phrase))
                for k in range(len(phrase) - n + 1 if n and item_id else 0):
                    for at in range(len(words) - n + 1):
                        if words[at : at + n] == phrase[k : k + n]:
                            hit.update(range(at, at + n))
                            found.add(item_id)
            assert row.n_words == len(words) and row["items"] == sorted(found)
            assert {w for a, b in row.spans for w in range(a, b)} == hit


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_spans(documents(spark, []), nothing).count() == 0
    assert benchmark_spans(documents(spark, ["a b"]), nothing).first().spans == []


def test_only_ten_words_in_a_row_remove_a_document(spark, scratch):
    item = prose(1, 30)
    items = [(1, " ".join(item)), (2, "common"), (3, " ".join(item[:9]))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts = ["a common word", " ".join(["so", *item[:9], "so"]), " ".join(["so", *item[4:14], "so"]), None]
    table = documents(spark, texts)
    unnumbered = table.withColumn("doc_id", F.lit(None).cast("long"))
    kept = clean_documents(spark, table.union(unnumbered), scratch)
    assert kept.columns == table.columns
    assert sorted((r.doc_id is None, r.text or "") for r in kept.collect()) == sorted((n, t or "") for n in (False, True) for t in (texts[0], texts[1], None))
