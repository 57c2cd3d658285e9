"""Small text tables for the tests; all texts are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, n_words string"
ODD_TEXTS = [None, "", " \n\t ", "one", "!!!", "日本語 テスト é ñ", "a" * 150_000, " " * 60_000, "word " * 30_000, "same text here twice", "same text here twice"]


def documents(spark, texts, lang=None, first=0):
    """Documents with further columns whose names the operators use themselves."""
    rows = [(first + k, t, lang, "src", len(t or ""), "x", "y") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed: int, words: int, syllables=("ta", "ri", "mo", "ne", "lu", "so", "ke", "pi")) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(words)]
