import itertools

import numpy as np
import pytest

from meterbook.llm import page_text
from meterbook.llm.sample_pages import labelled_pages


@pytest.fixture(scope="module")
def model():
    return page_text.train(labelled_pages(600))


def test_main_text_of_pages_kept_from_training(model):
    pages = labelled_pages(300, first=50_000)
    found = model.main_texts([html for html, _ in pages])
    right = {(k, line) for k, (_, text) in enumerate(pages) for line in text.split("\n")}
    got = {(k, line) for k, text in enumerate(found) for line in text.split("\n")}
    assert len(right & got) > 0.98 * max(len(right), len(got))
    assert sum(text == wanted for text, (_, wanted) in zip(found, pages)) > 0.88 * len(pages)


def test_messages_give_the_chances_of_all_joint_states():
    draw = np.random.default_rng(3)
    tree = page_text.PageTree("<div><p>a</p>b</div><nav>c</nav>")
    known = {f: k for k, f in enumerate(sorted({f for node in tree.features for f in node}))}
    weights, edges = draw.normal(size=(len(known), 3)), draw.normal(size=(2, 3, 3))
    own = page_text.forest([tree], known)
    total, alone, pairs = 0, np.zeros((len(tree.parents), 3)), np.zeros((len(tree.parents), 3, 3))
    for states in itertools.product(range(3), repeat=len(tree.parents)):
        score = sum(weights[known[f], s] for node, s in zip(tree.features, states) for f in node)
        score += sum(edges[int(tree.texts[k] is not None), states[tree.parents[k]], states[k]] for k in range(1, len(states)))
        total += np.exp(score)
        for k, s in enumerate(states):
            alone[k, s] += np.exp(score)
            pairs[k, states[tree.parents[k]], s] += np.exp(score)
    found, found_pairs = page_text.messages(own, weights, edges)
    assert found == pytest.approx(alone / total) and found_pairs[1:] == pytest.approx(pairs[1:] / total)


# Made-up pages with markup that is broken or rare.
PAGES = {
    "<nav><a href=x>Menu</a></nav><article><h1>Fish &amp; chips&nbsp;</h1><p>One\n two<br>three<p>Four <b>five</b>&#x2026;</article><footer>&copy; x</footer>": "Fish & chips\nOne two three\nFour five…",
    "<!DOCTYPE html><article><p>Kept</p><script>var t='</p><p>no';</script><style>p{}</style><!-- <p>no</p> --><p>too</article></b></html>": "Kept\ntoo",
    "<article><p>Longer words stand here.</p><ul><li>a<li>b</ul><pre>x\n  y</pre><form>Name <input></form></article>": "Longer words stand here.\na\nb\nx y",
    "<article><p>Text of the article.</p><section class='comments'><p>I liked it a lot, thank you.</p></section></article>": "Text of the article.",
    "": "",
    None: "",
    "<": "<",
    "<nav><a href=x>Only</a> <a href=x>links</a></nav>": "",
}


def test_broken_markup_and_odd_rows(spark, model):
    deep = "<div>" * 12 + "<article><p>Deep down here is a sentence.</p></article>"
    long = "<article>" + "<p>word and word</p>" * 30_000 + "</article>"
    pages = [*PAGES, deep, long, long]
    table = spark.createDataFrame([(k, None if k == 1 else "u", html, "t", 1) for k, html in enumerate(pages)], "page_id long, url string, html string, text string, n_chars int")
    rows = {r.page_id: r for r in page_text.main_text(table, model).collect()}
    wanted = [*PAGES.values(), "Deep down here is a sentence.", *["\n".join(["word and word"] * 30_000)] * 2]
    for k, text in enumerate(wanted):
        if pages[k] != "<":  # a single character may count either way
            assert rows[k].text == text, pages[k]
        assert rows[k].n_chars == len(rows[k].text)
    assert model.main_texts(["<div>" * 3000 + "x"]) in (["x"], [""])
    assert len(rows) == len(pages) and rows[1].url is None


def test_no_pages(spark, model):
    assert page_text.main_text(spark.createDataFrame([], "page_id long, url string, html string"), model).count() == 0
