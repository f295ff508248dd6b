"""One function of (spark, table folder) per corpus job, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmart.llm import collocations, compression, contamination, hidden_markov, language, licenses, main_text, mixing, quality_votes, repeats, simhash
from chainmart.llm.corpus import read_corpus, remainder


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_corpus(spark, folder, "documents")).select("doc_id", "fingerprint", "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    documents = read_corpus(spark, folder, "documents")
    held_out = remainder(F.col("doc_id"), 3) == 1
    found = language.identify_languages(documents, language.fit_languages(documents.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan_licenses(read_corpus(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    documents, labels = read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "labels")
    held_out = remainder(F.col("doc_id"), 5) == 0
    found = quality_votes.score_quality(documents, quality_votes.fit_quality(documents, labels.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    return mixing.mix_sources(read_corpus(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur elsewhere.

    The digest is that of the exact bytes; in the text, a character that lost some of its bytes reads U+FFFD.
    """
    cut = repeats.remove_repeats(read_corpus(spark, folder, "documents"))
    return cut.select("document.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                      F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a language model trained on four fifths of them."""
    return hidden_markov.score_texts(read_corpus(spark, folder, "documents"), remainder(F.col("doc_id"), 5) == 1)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that stand in documents."""
    found = contamination.contamination(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))
    return contamination.digest_contamination(found)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, compression ratios and verdict of the quality rules for every document."""
    return compression.quality_rules(read_corpus(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_corpus(spark, folder, "pages")
    found = main_text.extract_main_text(pages, main_text.fit_weights(pages))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))


def phrase_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 most strongly bound phrases of each language."""
    return collocations.collocations(read_corpus(spark, folder, "documents"))
