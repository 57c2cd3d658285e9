from meterbook.llm.licenses import detect, license_detections, rules
from tests.llm.samples import ODD_TEXTS, documents


def _labels(text: str) -> list[str]:
    return [d.rule.label for d in detect(text.lower().encode(), list(rules()))]


def test_a_detection_inside_a_better_one_is_suppressed():
    assert _labels("Licensed under the Apache License, Version 2.0.") == ["apache-2.0"]
    assert _labels("See the Apache License and the MIT License") == ["apache", "mit"]


def test_base_phrases_stay():
    assert sorted(_labels("GNU General Public License v3")) == ["gpl", "gpl-3.0"]
    assert _labels("xcc by, cc bys") == []


def test_grants_and_bans_name_no_license():
    assert _labels("It is licensed under the Foo terms") == ["license-grant"]
    assert _labels("Released under terms of our own") == ["license-grant"]
    assert "no-ai-training" in _labels("It may not be used to train models")


def test_places_are_counted_in_words(spark):
    texts = [*ODD_TEXTS, "é One. ALL--rights\nreserved and CC-BY; cc by"]
    got = {r.doc_id: r for r in license_detections(documents(spark, texts)).collect()}
    assert [(d.label, d.first_word) for d in got[len(ODD_TEXTS)].detections if d.base] == [("reserved", 2), ("cc-by", 6), ("cc-by", 8)]
    assert [len(got[k].detections) for k in range(len(ODD_TEXTS))] == [0] * len(ODD_TEXTS) and got[0].n_words == 0
    assert license_detections(documents(spark, [])).count() == 0
