"""Corpus pipeline: from raw documents to a clean training mix.

Each stage takes (spark, docs, folder of the other tables) and returns the documents it keeps, with their columns.
``run`` writes each stage's result to the shared folder, so a later failure never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainmart.llm import contamination, mixing, quality_votes, repeats, simhash
from chainmart.llm.corpus import read_corpus, staged

#: Passages of this length that stand in two places are cut. Fifty words with their spaces are hardly ever shorter.
REPEATED_BYTES = 250


def reject_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality_votes.without_low_quality(docs, read_corpus(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return simhash.without_near_duplicates(docs, shingle=3, radius=3)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return repeats.without_repeats(docs, length=REPEATED_BYTES)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return contamination.without_contaminated(docs, read_corpus(spark, folder, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixing.mixed_documents(docs)


STAGES = [
    ("quality classifier", reject_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated text", cut_repeated_text),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = read_corpus(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
