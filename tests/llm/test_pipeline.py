"""The corpus pipeline from documents to a mix."""

import random

import corpus_pipeline


def test_stages_keep_clean_documents(spark, sf001, tmp_path):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").limit(300)
    # Made up: a near copy and an exact copy of one document, a leaked test item, and a clean text with no id.
    clean = documents.filter("n_chars between 1500 and 3000 and lang = 'en'").orderBy("doc_id").first()
    item = " ".join(f"leaked{i} word" for i in range(12))
    words = [f"{a}{b}ing" for a in ("walk", "sing", "read", "talk", "paint") for b in "abcdefghijklmnop"]
    fresh = ". ".join(" ".join(words[i::7]).capitalize() for i in range(7)) + "."
    more = spark.createDataFrame([(900001, clean.text, "en", "web", 1), (900002, f"{fresh} {item}", "en", "web", 1), (None, fresh, "en", "web", 1)], documents.schema)
    documents.union(more).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{sf001}/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("t1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs = documents.union(more)
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.staged(stage(spark, docs, str(tmp_path)), "test-stage")
        seen[name] = docs.select("doc_id").toPandas()["doc_id"].tolist()
        assert set(documents.columns) <= set(docs.columns) and docs.count()
    assert 900001 not in seen["near-duplicates"] or clean.doc_id not in seen["near-duplicates"]
    assert 900002 not in seen["benchmark decontamination"]
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.count() == docs.count() and result.columns == docs.columns


def test_repeated_passages_of_over_fifty_words_are_cut(spark):
    # Made up: words of three to six letters, so that the shared passage has far fewer than 400 bytes.
    draw = random.Random(3)

    def words(n):
        return " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randrange(3, 7))) for _ in range(n))

    shared = words(55)
    texts = [f"{words(80)} {shared} {words(80)}" for _ in range(2)] + [words(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_text(spark, docs, "").collect()}
    assert len(shared) < 400 and kept[2] == texts[2]
    assert all(len(kept[i]) <= len(texts[i]) - len(shared) and shared[:20] not in kept[i] for i in (0, 1))
