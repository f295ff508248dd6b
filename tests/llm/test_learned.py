"""Held-out accuracy of the learned operators, on the supplied documents and on made-up ones."""

import random

import pytest
from pyspark.sql import functions as F

from chainmart.llm import jobs, quality_votes


@pytest.fixture(scope="module")
def marks(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet"), spark.read.parquet(f"{sf001}/labels.parquet")


def test_languages(spark, sf001, marks):
    found = jobs.document_languages(spark, sf001).filter("held_out").join(marks[0].select("doc_id", "lang"), "doc_id")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_quality(spark, sf001, marks):
    found = jobs.quality_scores(spark, sf001).filter("held_out").join(marks[1], "doc_id")
    assert found.select(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95


def test_quality_by_wording_alone(spark):
    # Made up: all texts have the same shape; good and bad ones share most words and differ in the rest.
    draw = random.Random(7)
    shared, bad, good = (["".join(draw.choices("abcdefghijklmnop", k=draw.randrange(3, 9))) for _ in range(n)] for n in (200, 60, 60))
    texts = [" ".join(" ".join(draw.choice(shared if draw.random() < 0.6 else (bad, good)[i % 2]) for _ in range(10)).capitalize() + "." for _ in range(12))
             for i in range(400)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, quality int")
    found = quality_votes.score_quality(documents, quality_votes.fit_quality(documents, labels)).filter("doc_id >= 300")
    assert found.select(F.avg(((F.col("score") >= 0.5) == (F.col("doc_id") % 2 == 1)).cast("int"))).first()[0] > 0.95


def test_repeated_ids_are_learned_from_once(spark):
    documents = spark.createDataFrame([(1, f"text {i}") for i in range(50)] + [(2, "other")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (1, 1), (1, 1), (1, 0), (2, 1)], "doc_id long, quality int")
    assert quality_votes.fit_quality(documents, labels).labels.tolist() == [0.5, 1.0]
    assert quality_votes.fit_quality(documents, labels, most=2).labels.tolist() == [0.5, 1.0]
