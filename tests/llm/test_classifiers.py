import random

from pyspark.sql import functions as F

from meterbook.llm import language_id, quality
from tests.llm.samples import ODD_TEXTS, documents, prose

LANGUAGES = {"aa": ("ta", "ri", "mo", "ne"), "bb": ("schu", "ö", "pf", "ung")}


def test_automaton_accepts_exactly_the_substrings():
    text = [1, 2, 1, 1, 2, 2, 1]
    states = language_id.suffix_automaton(text)
    accepted = {()}
    reached = [((), 0)]
    while reached:
        word, state = reached.pop()
        for symbol, to in states[state].items():
            accepted.add((*word, symbol))
            reached.append(((*word, symbol), to))
    assert accepted == {tuple(text[a:b]) for a in range(len(text)) for b in range(a, len(text) + 1)}


def test_held_out_texts_get_their_language(spark):
    parts = [documents(spark, [" ".join(prose(k, 40, s)) for k in range(40)], lang, 100 * n) for n, (lang, s) in enumerate(LANGUAGES.items())]
    labelled = parts[0].union(parts[1])
    asked = documents(spark, [" ".join(prose(900 + k, 20, s)) for k, s in enumerate(LANGUAGES.values())] + ODD_TEXTS)
    got = {r.doc_id: r for r in language_id.identify(asked, labelled).collect()}
    assert [got[0].lang_pred, got[1].lang_pred] == ["aa", "bb"] and all(0 <= r.score <= 1 for r in got.values())
    assert [got[2 + k].lang_pred for k, t in enumerate(ODD_TEXTS) if not any(map(str.isalpha, t or ""))] == ["und"] * 5
    assert language_id.identify(documents(spark, []), labelled).count() == 0
    assert language_id.identify(asked, labelled.limit(0)).select("lang_pred").distinct().count() == 1


def test_languages_of_many_scripts_are_told_apart(spark):
    # Made-up words; some languages share their script with another one.
    scripts = {
        "ar": ("سل", "ام", "كت", "اب"),
        "el": ("κα", "λη", "μέ", "ρα"),
        "ja": tuple("かきくけこさしすせそ"),
        "ru": ("при", "вет", "ска", "ж"),
        "ya": ("ља", "њег", "ска", "о"),
        "zh": tuple(map(chr, range(0x4E00, 0x4F00))),
        "zi": tuple(map(chr, range(0x4EC0, 0x5000))),
    } | LANGUAGES
    rows = [(" ".join(prose(k, 40, s)), lang) for lang, s in scripts.items() for k in range(20)]
    asked = documents(spark, [" ".join(prose(900, 30, s)).upper() for s in scripts.values()])
    found = language_id.identify(asked, spark.createDataFrame(rows, "text string, lang string")).collect()
    got = {lang: r.lang_pred for lang, r in zip(scripts, sorted(found))}
    assert got == {lang: lang for lang in scripts}


def test_a_common_opening_does_not_stand_for_the_text(spark):
    opening = " ".join(prose(77, 120, ("gil", "wex", "dra", "oph")))
    rows = [(f"{opening} {' '.join(prose(k, 600, s))}", lang) for lang, s in LANGUAGES.items() for k in range(20)]
    asked = documents(spark, [" ".join(prose(900, 30, s)) for s in LANGUAGES.values()])
    found = language_id.identify(asked, spark.createDataFrame(rows, "text string, lang string")).collect()
    assert [r.lang_pred for r in sorted(found)] == list(LANGUAGES) and all(r.score > 0.2 for r in found)


def test_only_texts_in_a_learned_language_stay(spark):
    parts = [documents(spark, [" ".join(prose(k, 60, s)) for k in range(60)], lang, 100 * n) for n, (lang, s) in enumerate(LANGUAGES.items())]
    draw = random.Random(5)
    # Made-up noise, and a made-up language without labelled text.
    others = ["".join(draw.choices("abcdefghijklmnoprstu ", k=400)), " ".join(prose(8, 60, ("gil", "wex", "dra", "oph"))), "!!!", None]
    clean = parts[0].union(parts[1])
    table = clean.union(documents(spark, others, None, 1000))
    kept = language_id.known_language(spark, table, "")
    assert kept.columns == table.columns and sorted(kept.collect()) == sorted(clean.collect())
    unlabelled = table.withColumn("lang", F.lit(None).cast("string"))
    assert language_id.known_language(spark, unlabelled, "").count() == table.count()


def test_rules_separate_held_out_quality(spark):
    draw = random.Random(4)
    good = [" ".join(prose(k, draw.randint(20, 200))) + "." for k in range(150)]
    bad = [" ".join(w + draw.choice(["$$$", "%%%"]) for w in prose(k, draw.randint(20, 200))) for k in range(60)]
    texts = good + bad
    table = documents(spark, texts)
    labels = spark.createDataFrame([(k, int(k < 150)) for k in range(len(texts))] + [(5000, None)], "doc_id long, quality int")
    found = quality.scored(table, labels).join(labels, "doc_id").where("held_out")
    right = found.where((F.col("score") >= quality.GOOD) == (F.col("quality") == 1)).count()
    assert right >= 0.9 * found.count() > 10
    odd = quality.scored(documents(spark, ODD_TEXTS), labels.limit(0)).collect()
    assert {r.score for r in odd} == {0.5} and len(odd) == len(ODD_TEXTS)
    assert quality.scored(documents(spark, []), labels).count() == 0


def test_rows_are_rejected_by_their_own_text(spark, scratch):
    """Rows that share a doc_id, or have none, do not share their fate."""
    good = [" ".join(prose(k, 60)) + "." for k in range(160)]
    bad = [" ".join(w + "$$$" for w in prose(k, 60)) for k in range(160)]
    labels = spark.createDataFrame([(k, int(k < 160)) for k in range(320)], "doc_id long, quality int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    more = spark.createDataFrame(
        [(None, good[0], "x"), (None, bad[0], "x"), (7000, good[1], "x"), (7000, bad[1], "x"), (7001, good[2], "x"), (7001, good[2], "x")], "doc_id long, text string, source string"
    )
    table = documents(spark, good + bad).select("doc_id", "text", "source").union(more)
    kept = quality.good_documents(spark, table, scratch)
    assert kept.columns == table.columns
    assert sorted((r.doc_id or -1, r.text) for r in kept.collect()) == sorted((r.doc_id or -1, r.text) for r in table.collect() if "$" not in r.text)
