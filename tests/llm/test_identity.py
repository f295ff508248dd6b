"""Documents are told apart without ids, and keep columns whose names the operators use themselves."""

import pytest
from pyspark.sql import functions as F

from chainmart.llm import contamination, licenses, mixing, quality_votes, repeats, simhash


@pytest.fixture(scope="module")
def pair(spark):
    """Two texts with the same 32-bit hash."""
    texts = spark.range(300_000).select(F.concat(F.lit("all rights reserved, says number "), F.col("id").cast("string"), F.lit(" of the long list")).alias("text"))
    twins = texts.groupBy(F.hash("text")).agg(F.min("text").alias("a"), F.max("text").alias("b")).filter("a <> b").first()
    assert twins
    return twins.a, twins.b


def stages(benchmark, labels):
    return {"quality": lambda d: quality_votes.without_low_quality(d, labels), "near-duplicates": lambda d: simhash.without_near_duplicates(d, radius=0),
            "repeats": repeats.without_repeats, "contamination": lambda d: contamination.without_contaminated(d, benchmark), "mix": mixing.mixed_documents}


@pytest.mark.parametrize("name", list(stages(None, None)))
def test_texts_with_one_hash_and_clashing_columns(spark, pair, name):
    names = ["text_hash", "taken", "document", "component", "fingerprint", "items", "size", "key", "score"]
    documents = spark.createDataFrame([(None, t, "s", 7, *[f"{t[-30:]} {n}" for n in names]) for t in pair],
                                      "doc_id long, text string, source string, n_chars long, " + ", ".join(f"{n} string" for n in names))
    benchmark = spark.createDataFrame([(1, pair[0])], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    kept = stages(benchmark, labels)[name](documents)
    assert sorted(kept.columns) == sorted(documents.columns)
    rows = kept.collect()
    assert {r.text for r in rows} == ({pair[1]} if name == "contamination" else set(pair))
    assert all(r[n] == f"{r.text[-30:]} {n}" for r in rows for n in names if (name, n) != ("mix", "taken"))


def test_each_text_has_its_own_licenses(spark, pair):
    documents = spark.createDataFrame([(None, pair[0]), (None, pair[1])], "doc_id long, text string")
    assert [r.n_base for r in licenses.scan_licenses(documents).collect()] == [1, 1]
