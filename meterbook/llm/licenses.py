"""License statements in texts, by an ordered list of signature rules.

``license_rules`` holds the rules. A rule's expression runs only over
texts that contain its keyword. Detections are taken by tier, longer ones
first, and one that lies inside the span of a detection taken before it is
suppressed. Three base phrases are always reported, whatever overlaps them.

Defined cases: a null or empty text has no words and no detections; texts
repeated in the table are scanned each; an empty table gives an empty result;
columns besides ``doc_id`` and ``text`` are ignored, whatever their names.
"""

from __future__ import annotations

import functools
import re
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.llm import texts
from meterbook.llm.license_rules import RULES

WORD = rb"[0-9a-z\x80-\xff]"
GAP = rb"[^0-9a-z\x80-\xff]+"
BASE_PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}
# How sure a detection of each tier is.
CONFIDENCE = {1: 1.0, 2: 0.9, 3: 0.75, 4: 0.5}
BASE_TIER = 4


@dataclass(frozen=True)
class Rule:
    label: str
    tier: int
    keyword: bytes
    pattern: re.Pattern[bytes]
    base: bool = False


def _compiled(pattern: str) -> re.Pattern[bytes]:
    """An expression between word ends, in which a space matches what stands between words."""
    body = re.sub(rb" (\?)?", lambda m: b"(?:" + GAP + b")?" if m[1] else GAP, pattern.strip().encode())
    return re.compile(rb"(?<!" + WORD + rb")(?:" + body + rb")(?!" + WORD + rb")", re.DOTALL)


@functools.cache
def rules() -> tuple[Rule, ...]:
    """The base phrases and then the rules of the list, in their order."""
    base = [Rule(label, BASE_TIER, max(p.split(), key=len).encode(), _compiled(p), True) for label, p in BASE_PHRASES.items()]
    listed = []
    for line in RULES.strip().splitlines():
        label, tier, keyword, pattern = (part.strip() for part in line.split("|", 3))
        listed.append(Rule(label, int(tier), keyword.encode(), _compiled(pattern)))
    return (*base, *listed)


@dataclass(frozen=True)
class Detection:
    start: int
    end: int
    rule: Rule


def detect(text: bytes, candidates: list[Rule]) -> list[Detection]:
    """Detections in a lower-case text that remain after suppression, in order of their start."""
    found = [Detection(*m.span(), rule) for rule in candidates for m in rule.pattern.finditer(text)]
    taken: list[Detection] = []
    for d in sorted(found, key=lambda d: (d.rule.tier, d.start - d.end, d.start)):
        if d.rule.base or not any(t.start <= d.start and d.end <= t.end for t in taken):
            taken.append(d)
    return sorted(taken, key=lambda d: (d.start, d.end))


def _gated(data: bytes, offsets: np.ndarray) -> dict[int, list[Rule]]:
    """For each text of a slice that holds any keyword, the rules to try."""
    by_keyword: dict[bytes, list[Rule]] = defaultdict(list)
    for rule in rules():
        by_keyword[rule.keyword].append(rule)
    out: dict[int, list[Rule]] = defaultdict(list)
    for keyword, own in by_keyword.items():
        at = data.find(keyword)
        while at >= 0:
            row = int(np.searchsorted(offsets, at, side="right")) - 1
            if at + len(keyword) <= offsets[row + 1]:
                out[row] += own
                at = data.find(keyword, int(offsets[row + 1]))
            else:
                at = data.find(keyword, at + 1)
    return out


_FOUND = "doc_id long, n_words long, detections array<struct<label:string,tier:int,base:boolean,first_word:long,start:long,end:long>>"


def license_detections(documents: DataFrame) -> DataFrame:
    """doc_id, n_words and the detections of each text; ``start`` and ``end`` are bytes, ``first_word`` counts from 0."""
    item = pa.struct([("label", pa.string()), ("tier", pa.int32()), ("base", pa.bool_()), ("first_word", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("detections", pa.list_(item))])

    def run(batches):
        for batch in batches:
            for part in texts.text_slices(batch.column("text")):
                starts, _, first = texts.word_spans(part, texts.LETTERS_AND_DIGITS)
                data = texts.LOWER[part.data].tobytes()
                found: list[list[dict]] = [[] for _ in range(len(part))]
                for row, candidates in _gated(data, part.offsets).items():
                    begin = int(part.offsets[row])
                    for d in detect(data[begin : part.offsets[row + 1]], candidates):
                        word = int(np.searchsorted(starts, begin + d.start)) - int(first[row])
                        found[row].append({"label": d.rule.label, "tier": d.rule.tier, "base": d.rule.base, "first_word": word, "start": d.start, "end": d.end})
                yield texts.arrow_rows({"doc_id": batch.column("doc_id").slice(part.first, len(part)), "n_words": np.diff(first), "detections": found}, schema)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _FOUND)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Base phrases, labels and confidence of every document of ``documents``."""
    found = license_detections(texts.read_table(spark, root, "documents"))
    base = F.filter("detections", lambda d: d["base"])
    words = F.transform(base, lambda d: d["first_word"])
    labels = lambda of: F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(of, lambda d: d["label"]))))
    sure = F.create_map(*[F.lit(x) for pair in CONFIDENCE.items() for x in pair])
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"),
        F.array_max(words).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("detections")).alias("labels"),
        F.coalesce(sure[F.array_min(F.transform("detections", lambda d: d["tier"]))], F.lit(0.0)).alias("score"),
    )
