"""Warehouse contract, writers and exports.

The two warehouse tables are ``dw_wallets`` (key ``id``, unique ``address``)
and ``dw_transactions`` (key ``id``, unique ``hash``). Conforming tags each
row the warehouse would reject instead of failing the load; writers replace
a table folder in one overwrite, so a retried write rewrites rather than
duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmart.functions.addresses import ADDRESS_LENGTH, HASH_LENGTH
from chainmart.functions.amounts import plain_decimal_text
from chainmart.tables import ts_lit

TX_COLUMNS = ["id", "hash", "wallet_address", "from_address", "to_address", "value_eth",
              "gas_used", "gas_price", "block_number", "is_error", "timestamp", "loaded_at"]
WALLET_COLUMNS = ["id", "address", "transaction_count", "added_at", "last_updated", "loaded_at"]


def _too_long(c: str, limit: int):
    return F.coalesce(F.length(c) > limit, F.lit(False))


def conform_transactions(scanned: DataFrame, run_ts) -> DataFrame:
    """Scanned raw transactions in warehouse shape with a ``reject_reason``.

    A hash over 66 characters or an address over 42 is rejected; NULL
    ``is_error`` becomes false and ``loaded_at`` is the run time.
    """
    reasons = [F.when(_too_long("hash", HASH_LENGTH), F.lit("hash longer than 66"))] + [
        F.when(_too_long(c, ADDRESS_LENGTH), F.lit(f"{c} longer than 42"))
        for c in ("wallet_address", "from_address", "to_address")]
    return scanned.select(
        "doc_id", "hash", "wallet_address", "from_address", "to_address", "value_eth",
        "gas_used", "gas_price", "block_number",
        F.coalesce("is_error", F.lit(False)).alias("is_error"),
        "timestamp", ts_lit(run_ts).alias("loaded_at"),
        F.concat_ws("; ", *reasons).alias("_r"),
        *(["fetched_at"] if "fetched_at" in scanned.columns else []),
    ).withColumn("reject_reason", F.when(F.col("_r") != "", F.col("_r"))).drop("_r")


def conform_wallets(scanned: DataFrame, run_ts) -> DataFrame:
    """Scanned raw wallets in warehouse shape; an address over 42 characters
    (padded ones included) is rejected, not trimmed."""
    return scanned.select(
        "doc_id", "address", "transaction_count", "added_at", "last_updated",
        ts_lit(run_ts).alias("loaded_at"),
        F.when(_too_long("address", ADDRESS_LENGTH), F.lit("address longer than 42")).alias("reject_reason"),
    )


def write_table(df: DataFrame, path: str, partition_by=None, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return the table read back.

    ``overwrite`` fully replaces the folder; never point it at a folder the
    plan of ``df`` reads from. Hex digits, most of these tables' bytes, are
    shortened by Zstandard but not by the default codec.
    """
    writer = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 5000,
               mode: str = "append") -> None:
    """Bulk-write rows to a relational warehouse table in batches of ``batch_size``.

    Each task opens its own connection and commits per batch, so the load
    scales with partitions rather than passing rows through one process.
    """
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    df.write.mode(mode).jdbc(url, table, properties=props)


def split_rejects(conformed: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Loadable rows; rejected rows are written apart when a path is given."""
    if quarantine_path:
        conformed.filter(F.col("reject_reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    return conformed.filter(F.col("reject_reason").isNull())


def _iso_time(c: str):
    """ISO-8601 text of a time without zone, whatever the session's zone."""
    parts = F.split(F.regexp_replace(F.col(c).cast("timestamp_ntz").cast("string"), " ", "T"), "[.]")
    return F.when(F.size(parts) > 1, F.concat(F.get(parts, F.lit(0)), F.lit("."), F.rpad(F.get(parts, F.lit(1)), 6, "0"))) \
        .otherwise(F.get(parts, F.lit(0)))


def transactions_json(transactions: DataFrame) -> DataFrame:
    """One compact JSON document per transaction, keys in table order.

    ids are strings, amounts carry exactly 18 decimals, times are ISO-8601
    and NULL fields are written as JSON null.
    """
    doc = F.struct(
        F.col("id").cast("string").alias("id"),
        F.col("hash"), F.col("wallet_address"), F.col("from_address"), F.col("to_address"),
        plain_decimal_text("value_eth").alias("value_eth"),
        F.col("gas_used"), F.col("gas_price"), F.col("block_number"), F.col("is_error"),
        _iso_time("timestamp").alias("timestamp"), _iso_time("loaded_at").alias("loaded_at"),
    )
    return transactions.select("id", F.to_json(doc, {"ignoreNullFields": "false"}).alias("json"))


def export_json(docs: DataFrame, path: str) -> DataFrame:
    """Write the ``json`` column as JSON lines and return the written text."""
    docs.select("json").write.mode("overwrite").text(path)
    return docs.sparkSession.read.text(path)


def with_transaction_date(transactions: DataFrame) -> DataFrame:
    return transactions.withColumn("transaction_date", F.to_date("timestamp"))


def publish_by_day(spark: SparkSession, transactions: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with the transactions partitioned by day.

    Rows are gathered by day before the write, and busy days split by size, so
    that a day gets as many files as it fills instead of one from every task.
    """
    out = with_transaction_date(transactions).hint("rebalance", F.col("transaction_date"))
    out.write.mode("overwrite").partitionBy("transaction_date").parquet(path)
    back = spark.read.parquet(path)
    return back.select(*TX_COLUMNS, "transaction_date")
