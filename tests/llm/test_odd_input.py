"""Every operator gives one defined result row per input row for nulls, empty, long and repeated texts, and empty tables."""

import pytest
from pyspark.sql import functions as F

from chainmart.llm import (chat, compression, contamination, hidden_markov, language, licenses, mixing,
                           quality_votes, repeats, simhash)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string, fingerprint int, n long, spans string, core int"


def operators(labels, benchmark):
    return {
        "near-duplicates": simhash.near_duplicates,
        "languages": lambda d: language.identify_languages(d, language.fit_languages(d)),
        "licenses": licenses.scan_licenses,
        "quality": lambda d: quality_votes.score_quality(d, quality_votes.fit_quality(d, labels)),
        "mix": mixing.mix_sources,
        "repeats": repeats.remove_repeats,
        "likelihoods": lambda d: hidden_markov.score_texts(d, F.coalesce(F.col("doc_id") % 2 == 1, F.lit(False))),
        "contamination": lambda d: contamination.contamination(d, benchmark),
        "rules": compression.quality_rules,
    }


@pytest.fixture(scope="module")
def tables(spark):
    long_text = "All rights reserved by the walrus. " * 40_000
    texts = [None, "", " \n\t ", "a", "é", "...", "Same text here", "Same text here", long_text, "x" * 3000, "Kİ cc by �\U0001f600"]
    rows = [(i, t, "en" if i % 3 else None, None if i % 4 else "s", None, "w", 1, 2, "s", 3) for i, t in enumerate(texts)]
    rows += [rows[6], (6, "same id, other text", None, None, 1, None, None, None, None, None), (None, "no id", "en", "s", 5, None, 0, 0, "", 0),
             (None, None, None, None, None, None, None, None, None, None)]
    labels = spark.createDataFrame([(0, 1, 0), (3, 0, None), (7, 1, 0), (7, 1, 0), (8, None, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([(1, "rights reserved by the"), (2, None), (3, ""), (None, "same text")], "item_id long, text string")
    return spark.createDataFrame(rows, SCHEMA), labels, benchmark


@pytest.mark.parametrize("name", list(operators(None, None)))
def test_one_row_for_each_input_row(tables, name):
    documents, labels, benchmark = tables
    operator = operators(labels, benchmark)[name]
    assert operator(documents).count() == documents.count()
    assert operator(documents.limit(0)).count() == 0


def test_stages_keep_columns_and_leave_one_of_each_group(tables):
    documents, labels, benchmark = tables
    kept = simhash.without_near_duplicates(documents)
    assert kept.columns == documents.columns
    groups = simhash.near_duplicates(documents).select("component").distinct().count()
    assert kept.count() == groups
    assert repeats.without_repeats(documents).columns == documents.columns
    assert repeats.without_repeats(documents).count() == documents.count()
    assert contamination.without_contaminated(documents, benchmark).columns == documents.columns
    assert quality_votes.without_low_quality(documents, labels).columns == documents.columns
    assert mixing.mixed_documents(documents).columns == [*documents.columns, "taken"]


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.digest_chats(chat.format_chats(none)).count() == 0
