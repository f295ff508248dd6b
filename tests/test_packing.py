"""Hex text travels as bytes and comes back unchanged; wide rows are shuffled as seldom as possible."""

from pyspark.sql import functions as F

from chainmart.functions.packing import packed, unpacked
from chainmart.operators import models as M
from chainmart.sources.warehouse import write_table


def test_any_text_comes_back(spark):
    texts = ["0x" + "ab" * 20, "0x" + "0f" * 32, "0xAB", "0xab", "0xab\n", "0xabc", "0xabc\n", "0x", "0xzz", "0Xab", "", " 0xab", "ab", "é", "\x00\xab", "\x01", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", packed("t").alias("p"))
    back = rows.select("t", unpacked("p").alias("back"), F.octet_length("p").alias("n")).collect()
    assert [r.back for r in back] == texts and [r.n for r in back[:2]] == [21, 33]
    assert rows.select("p").distinct().count() == len(texts)


def test_running_values_shuffle_the_rows_once(spark, sf001, tmp_path):
    stg = write_table(M.stg_transactions(spark.read.parquet(f"{sf001}/dw_transactions.parquet")), str(tmp_path / "stg"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = M.ods_transactions(stg)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning") == 4  # the rows, and their buckets by bucket, by wallet and by bucket again


def test_written_tables_shorten_hex_text(spark, tmp_path):
    hashes = spark.range(20000).select(F.concat(F.lit("0x"), F.sha2(F.col("id").cast("string"), 256)).alias("hash"))
    assert write_table(hashes.coalesce(1), str(tmp_path / "hashes")).count() == 20000
    assert sum(p.stat().st_size for p in (tmp_path / "hashes").glob("*.parquet")) < 20000 * 45
