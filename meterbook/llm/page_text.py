"""Main text of web pages, by message passing over their element trees.

Every block element and every run of text in one is a node. A node lies outside
the article, in it, or in a part that is no main text, such as a menu or an
advert. Its tag, its class and id words, and the shape of its text speak for one
of the three, and so do the states of its parent and children. Sums of products
are passed from the leaves to the root and back, which gives each run of text its
exact chance of being main text; the runs more likely in than out are the text.

The weights are learned from pages with known main text, by raising the
likelihood of their nodes' states, which the same messages give.

Defined cases: a page that is null, empty or without main text has an empty text;
white space of any kind inside a block becomes one space; broken markup is read
as browsers do in the common cases (missing end tags, stray ones); repeated rows
are handled each; an empty table gives an empty result; columns besides
``page_id``, ``url`` and ``html`` are ignored, whatever their names.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.llm import texts
from meterbook.llm.sample_pages import labelled_pages

BLOCKS = set(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup"
    " hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose content is never read as text.
SILENT = {"script", "style", "title", "noscript", "template", "select", "button", "textarea", "svg", "iframe", "object"}
# A start tag ends an open element of these kinds, unless one of the second kinds holds it.
ENDS = {
    **dict.fromkeys(["li"], ({"li"}, {"ul", "ol", "menu", "dir"})),
    **dict.fromkeys(["dd", "dt"], ({"dd", "dt"}, {"dl"})),
    **dict.fromkeys(["td", "th"], ({"td", "th"}, {"tr", "table"})),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(["thead", "tbody", "tfoot"], ({"thead", "tbody", "tfoot"}, {"table"})),
}
OUTSIDE, MAIN, OTHER = range(3)


@functools.lru_cache(1 << 14)
def element_features(tag: str, names: str) -> tuple[str, ...]:
    """What a start tag says: the tag itself and the words in its class, id and role, without a plural s."""
    words = re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", names).lower())
    return ("element", f"tag {tag}", *sorted({f"word {w[:-1] if len(w) > 3 and w.endswith('s') else w}" for w in words}))


def text_features(tag: str, text: str, linked: int) -> tuple[str, ...]:
    """What a run of text says by the element it stands in, its length and the share of it in links."""
    share = "all" if linked * 10 > len(text) * 8 else "much" if linked * 3 > len(text) else "some" if linked else "no"
    return ("text", f"in {tag}", f"length {min(len(text).bit_length() // 2, 6)}", f"{share} links", f"ends {text[-1] in '.!?'}", f"sign {'©' in text}")


class PageTree(HTMLParser):
    """Nodes of a page in reading order: parent, depth, features and, for runs of text, the text."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.depths, self.features, self.texts = [0], [0], [("root",)], [None]
        self.open, self.silent = [(0, "body")], ""
        self.run, self.linked, self.link = [], 0, False
        self.feed(html)
        self.close()
        self._end_run()

    def _add(self, features: tuple[str, ...], text: str | None) -> int:
        self.parents.append(self.open[-1][0])
        self.depths.append(len(self.open))
        self.features.append(features)
        self.texts.append(text)
        return len(self.parents) - 1

    def _end_run(self) -> None:
        text = " ".join("".join(self.run).split())
        if text:
            self._add(text_features(self.open[-1][1], text, self.linked), text)
        self.run, self.linked = [], 0

    def _leave(self, tags: set[str], within: set[str]) -> None:
        """Close the innermost open element of ``tags`` and all in it, unless one of ``within`` is further in."""
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][1] in tags:
                del self.open[k:]
                self.link = False
                return
            if self.open[k][1] in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.silent:
            if tag != "body":
                return
            self.silent = ""
        if tag in SILENT:
            self.silent = tag
        elif tag == "br":
            self.run.append(" ")
        elif tag == "a":
            self.link = True
        elif tag in BLOCKS and tag != "body":
            self._end_run()
            if self.open[-1][1] == "p":
                self._leave({"p"}, set())
            self._leave(*ENDS.get(tag, (set(), BLOCKS)))
            if tag != "hr":
                names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
                self.open.append((self._add(element_features(tag, names), None), tag))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag != "svg":  # elsewhere browsers ignore the slash
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.silent:
            if tag in (self.silent, "head"):
                self.silent = ""
        elif tag == "a":
            self.link = False
        elif tag in BLOCKS and tag != "body":
            self._end_run()
            self._leave({tag}, set())

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.run.append(data)
            if self.link:
                self.linked += len(data)


@dataclass
class Forest:
    """The trees of several pages in arrays, with the nodes of each depth."""

    parents: np.ndarray
    levels: list[np.ndarray]
    is_text: np.ndarray
    flat: np.ndarray
    starts: np.ndarray


def forest(trees: list[PageTree], known: dict[str, int]) -> Forest:
    """Features that are not ``known`` say nothing."""
    sizes = np.array([len(t.parents) for t in trees])
    parents = np.concatenate([t.parents for t in trees]) + np.repeat(np.cumsum(sizes) - sizes, sizes)
    depths = np.concatenate([t.depths for t in trees])
    by_depth = np.argsort(depths, kind="stable")
    levels = np.split(by_depth, np.cumsum(np.bincount(depths))[:-1])
    features = [[known[f] for f in node if f in known] or [0] for t in trees for node in t.features]
    counts = np.array([len(f) for f in features])
    is_text = np.array([text is not None for t in trees for text in t.texts])
    return Forest(parents, levels, is_text, np.concatenate(features), np.cumsum(counts) - counts)


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis)) + top.squeeze(axis)


def messages(trees: Forest, weights: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each state of each node, and of each pair of states of a parent and its child.

    ``weights`` holds what each feature says for each state, ``edges`` the
    potentials between parent and child, for elements and for runs of text.
    """
    up = np.add.reduceat(weights[trees.flat], trees.starts)
    sent, both = np.zeros_like(up), np.zeros((len(up), 3, 3))
    between = edges[trees.is_text.astype(int)]
    for level in reversed(trees.levels[1:]):
        sent[level] = _log_sum(between[level] + up[level][:, None, :], 2)
        np.add.at(up, trees.parents[level], sent[level])
    total = up.copy()
    for level in trees.levels[1:]:
        above = total[trees.parents[level]] - sent[level]
        joint = above[:, :, None] + between[level]
        total[level] = up[level] + _log_sum(joint, 1)
        joint = joint + up[level][:, None, :]
        both[level] = np.exp(joint - _log_sum(joint.reshape(-1, 9), 1)[:, None, None])
    return np.exp(total - _log_sum(total, 1)[:, None]), both


def states(tree: PageTree, main_text: str) -> np.ndarray:
    """Known state of each node: the article is the smallest element that holds all main text."""
    lines, at = [" ".join(line.split()) for line in main_text.split("\n")], 0
    holds = np.zeros(len(tree.parents), np.int64)
    found = np.full(len(holds), OTHER)
    for k, text in enumerate(tree.texts):
        if at < len(lines) and text == lines[at]:
            found[k], holds[k], at = MAIN, 1, at + 1
    for k in range(len(holds) - 1, 0, -1):
        holds[tree.parents[k]] += holds[k]
    elements = np.array([text is None for text in tree.texts])
    found[elements & (holds > 0)] = MAIN
    above = tree.parents[np.flatnonzero(elements & (holds == holds[0]))[-1]]
    while found[above] != OUTSIDE:
        found[above], above = OUTSIDE, tree.parents[above]
    return found


@dataclass
class PageModel:
    known: dict[str, int]
    weights: np.ndarray
    edges: np.ndarray

    def main_texts(self, pages: list[str]) -> list[str]:
        if not pages:
            return []
        trees = [PageTree(page) for page in pages]
        chances = messages(forest(trees, self.known), self.weights, self.edges)[0][:, MAIN].tolist()
        out, at = [], 0
        for tree in trees:
            out.append("\n".join(text for text, chance in zip(tree.texts, chances[at:]) if text is not None and chance >= 0.5))
            at += len(tree.texts)
        return out


def train(pages: Iterable[tuple[str, str]], steps: int = 120, rate: float = 0.3, decay: float = 2e-6) -> PageModel:
    """Learn from (html, main text) pairs, which have to fit into memory. ``decay`` keeps weights small."""
    trees, found = [], []
    for html, main_text in pages:
        trees.append(PageTree(html))
        found.append(states(trees[-1], main_text))
    known = {"": 0} | {f: k for k, f in enumerate(sorted({f for t in trees for node in t.features for f in node}), 1)}
    own, truth = forest(trees, known), np.concatenate(found)
    n, below = len(truth), np.concatenate(own.levels[1:])
    counts = np.diff(np.append(own.starts, len(own.flat)))
    target, target_pairs = np.eye(3)[truth], np.zeros((n, 3, 3))
    target_pairs[below, truth[own.parents[below]], truth[below]] = 1
    values = np.zeros(len(known) * 3 + 18)
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        weights, edges = values[:-18].reshape(-1, 3), values[-18:].reshape(2, 3, 3)
        single, pairs = messages(own, weights, edges)
        miss = np.repeat(target - single, counts, axis=0)
        slope = np.stack([np.bincount(own.flat, miss[:, k], len(known)) for k in range(3)], 1)
        slope[0] = 0
        off = target_pairs - pairs
        slope = np.concatenate([slope.ravel(), off[~own.is_text].sum(0).ravel(), off[own.is_text].sum(0).ravel()]) / n - decay * values
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        values = values + rate * mean / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return PageModel(known, values[:-18].reshape(-1, 3), values[-18:].reshape(2, 3, 3))


_TEXTS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())])


def main_text(pages: DataFrame, model: PageModel) -> DataFrame:
    """page_id, url, text and n_chars, its number of characters."""

    def run(batches):
        for batch in batches:
            for part in texts.bounded_batches(batch, "html", texts.SLICE_BYTES):
                found = model.main_texts([html or "" for html in part.column("html").to_pylist()])
                yield texts.arrow_rows({"page_id": part.column("page_id"), "url": part.column("url"), "text": found, "n_chars": list(map(len, found))}, _TEXTS)

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, root: str, samples: int = 600) -> DataFrame:
    """Main text of every page of the ``pages`` table, by a model trained on ``samples`` made-up pages."""
    return main_text(texts.read_table(spark, root, "pages"), train(labelled_pages(samples)))
