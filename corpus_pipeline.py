"""From raw documents to token ids: rejects poor and unreadable texts, merges
near-duplicates, removes benchmark leaks and tokenizes what is left.

Each stage takes (spark, documents, root), where ``root`` holds the tables that
stages look things up in, and returns the documents it keeps; the last one
returns their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterbook.llm import bpe, decontamination, language_id, near_duplicates, quality
from meterbook.llm.texts import keep_table, read_table

STAGES = [
    ("quality", quality.good_documents),
    ("language", language_id.known_language),
    ("near duplicates", near_duplicates.one_of_each),
    ("benchmark leaks", decontamination.clean_documents),
    ("tokens", bpe.tokenized),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply the stages to the ``documents`` table, each to the stored result of the one before."""
    documents = read_table(spark, root, "documents")
    for name, stage in STAGES:
        documents = keep_table(stage(spark, documents, root), f"corpus-{name.replace(' ', '-')}")
    return documents
