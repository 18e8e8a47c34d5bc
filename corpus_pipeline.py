"""Turns a folder of raw documents into packed training sequences.

Each stage takes the session, the documents that the stage before kept and the
folder with the other tables, and returns documents; the last returns packed
pieces.  ``run`` applies all of them, with a stored table after each.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stratocost.llm.near_duplicates import keep_one
from stratocost.llm.overlaps import remove_contaminated
from stratocost.llm.packing import VOCABULARY, pack_documents
from stratocost.llm.quality import keep_good
from stratocost.llm.sentence_spans import remove_repeats
from stratocost.llm.tables import keep, read_table


def good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    return keep_good(docs, read_table(spark, folder, "labels"))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return keep_one(docs)


def new_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages that an earlier document already has."""
    return remove_repeats(docs)


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that repeat a benchmark passage."""
    return remove_contaminated(docs, read_table(spark, folder, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the rest into token sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("quality classifier", good_text),
    ("near-duplicates", one_of_each),
    ("repeated passages", new_passages),
    ("benchmark decontamination", unseen_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = keep(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
