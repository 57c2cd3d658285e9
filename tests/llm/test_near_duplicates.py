import random
import re

import numpy as np
from pyspark.sql import functions as F

from meterbook.llm.near_duplicates import Sketch, _across_components, _shared_buckets, _with_firsts, near_duplicates, one_of_each, sketched
from meterbook.llm.texts import keep_table
from tests.llm.samples import ODD_TEXTS, documents, prose


def _sets(texts):
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        yield {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def _components(sets, percent=85):
    smallest = list(range(len(sets)))
    changed = True
    while changed:
        changed = False
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if x and y and 100 * len(x & y) >= percent * len(x | y) and smallest[a] != smallest[b]:
                    smallest[a] = smallest[b] = min(smallest[a], smallest[b])
                    changed = True
    return smallest


def test_components_equal_a_comparison_of_all_pairs(spark):
    draw, texts = random.Random(3), list(ODD_TEXTS)
    for group in range(6):
        words = prose(group, 60 + 40 * group)
        for _ in range(8):
            edited = list(words)
            for _ in range(draw.randrange(4)):
                edited[draw.randrange(len(edited))] = "changed"
            texts.append(" ".join(edited).upper() if draw.random() < 0.2 else "  ".join(edited))
    sets = list(_sets(texts))
    # Small blocks, so that groups are compared in parts as large ones are.
    got = {r.doc_id: r for r in near_duplicates(documents(spark, texts), block_shingles=300).collect()}
    assert [got[k].component_id for k in range(len(texts))] == _components(sets)
    assert [got[k].n_shingles for k in range(len(texts))] == [len(s) for s in sets]
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def _sets_sent(spark, copies):
    """How many sets travel to comparisons for one group of near copies, in small blocks."""
    draw, words, texts = random.Random(copies), prose(1, 200), []
    for k in range(copies):
        edited = list(words)
        edited[draw.randrange(200)] = f"edit{k}"
        texts.append(" ".join(edited))
    sets = sketched(documents(spark, texts), Sketch())
    shared = keep_table(_shared_buckets(sets, Sketch()), "buckets")
    first = _with_firsts(shared, 5_000)
    # All copies are alike, so after the first comparison they are one component.
    rest = _across_components(shared.withColumn("component", F.lit(0)), 5_000)
    assert rest.isEmpty()
    return first.agg(F.sum(F.size("tasks"))).first()[0]


def test_sets_sent_grow_with_the_number_of_near_copies(spark):
    few, many = _sets_sent(spark, 100), _sets_sent(spark, 800)
    assert many < 12 * few


def test_one_row_stays_of_each_group(spark):
    group, alone, unnumbered, repeated = (" ".join(prose(k, 60)) for k in range(4))
    rows = [
        (None, group), (7, group + " end"), (3, group), (3, group), (9, group),
        (None, alone),
        (None, unnumbered), (None, unnumbered), (None, unnumbered + " end"),
        (5, repeated), (5, repeated), (5, "another text under the same number"),
    ]
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, mark string")
    kept = one_of_each(spark, table, "")
    assert kept.columns == table.columns
    got = sorted((r.doc_id or 0, r.text.removesuffix(" end")) for r in kept.collect())
    assert got == sorted([(3, group), (0, alone), (0, unnumbered), (5, repeated), (5, rows[-1][1])])


def test_no_documents(spark):
    assert near_duplicates(documents(spark, [])).count() == 0


def test_registers_merge_and_estimate_similarity():
    sketch, draw = Sketch(), np.random.default_rng(5)
    values = draw.integers(0, 1 << 63, 1200, dtype=np.uint64)
    a, b = values[:1000], values[200:]
    both = np.maximum(sketch.registers(a), sketch.registers(b))
    assert (both == sketch.registers(values)).all()
    found = sketch.similarity(sketch.registers(a), sketch.registers(b)[None], 1000, np.array([1000]))[0]
    assert abs(found - 800 / 1200) < 0.15
