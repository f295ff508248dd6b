"""Reports over the raw stores and the warehouse tables.

One-row statistics are single aggregates (several tables are unioned with a
tag first, so there is no join); pages and top-k lists order on a total
order and let Spark keep only the top rows per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainmart.operators.ids import assign_ids

AMOUNT = "decimal(38,18)"


def wallet_stats(wallets: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per distinct (address, count): exact-case matches on the base tables.

    Sums are 0, never NULL, when nothing contributes.
    """
    v = F.col("value_eth")
    zero = F.lit(0).cast(AMOUNT)
    totals = (transactions.filter(F.col("wallet_address").isNotNull())
              .groupBy(F.col("wallet_address").alias("address"))
              .agg(F.count(F.lit(1)).alias("actual_tx_count"),
                   F.sum(F.when(F.col("from_address") == F.col("wallet_address"), v)).alias("total_sent_eth"),
                   F.sum(F.when(F.col("to_address") == F.col("wallet_address"), v)).alias("total_received_eth")))
    w = wallets.select("address", "transaction_count").distinct()
    return (w.join(totals, "address", "left")
            .select("address", "transaction_count",
                    F.coalesce("actual_tx_count", F.lit(0).cast("bigint")).alias("actual_tx_count"),
                    F.coalesce("total_sent_eth", zero).alias("total_sent_eth"),
                    F.coalesce("total_received_eth", zero).alias("total_received_eth")))


def _tagged_union(wallets: DataFrame, transactions: DataFrame) -> DataFrame:
    w = wallets.select(F.lit("w").alias("_t"), F.lit(None).cast(AMOUNT).alias("value_eth"),
                       F.lit(None).cast("string").alias("wallet_address"))
    t = transactions.select(F.lit("t").alias("_t"), "value_eth", "wallet_address")
    return w.unionByName(t)


def overall_stats(wallets: DataFrame, transactions: DataFrame) -> DataFrame:
    """Wallet and transaction counts, volume and mean; 0 when no value exists."""
    u = _tagged_union(wallets, transactions)
    v = F.col("value_eth")
    return u.agg(
        F.count_if(F.col("_t") == "w").cast("bigint").alias("total_wallets"),
        F.count_if(F.col("_t") == "t").cast("bigint").alias("total_transactions"),
        F.coalesce(F.sum(v), F.lit(0).cast(AMOUNT)).alias("total_volume_eth"),
        F.coalesce(F.try_divide(F.sum(v).cast("double"), F.count(v)), F.lit(0.0)).alias("avg_transaction_eth"))


def _rounded_mean(total, count, places: int):
    """``total / count`` rounded half away from zero to ``places``, exactly.

    Division keeps at least ``places + 1`` digits beyond the point only for
    moderate counts, so the quotient is formed at scale 18 first.
    """
    q = (total.cast("decimal(38,18)") / count.cast("decimal(20,0)"))
    return F.round(q, places)


def post_load_statistics(wallets: DataFrame, transactions: DataFrame, mean_places: int,
                         zero_when_empty: bool) -> DataFrame:
    """Counts, rounded volume and mean, and exact distinct wallet addresses."""
    u = _tagged_union(wallets, transactions)
    v = F.col("value_eth")
    agg = u.agg(
        F.count_if(F.col("_t") == "w").cast("bigint").alias("wallet_count"),
        F.count_if(F.col("_t") == "t").cast("bigint").alias("tx_count"),
        F.sum(v).alias("_sum"), F.count(v).alias("_n"),
        F.count_distinct("wallet_address").alias("unique_wallets"))
    total = F.round(F.col("_sum"), 4).cast("decimal(38,4)")
    mean = F.when(F.col("_n") > 0, _rounded_mean(F.col("_sum"), F.col("_n"), mean_places)).cast(
        f"decimal(38,{mean_places})")
    if zero_when_empty:
        total = F.coalesce(total, F.lit(0).cast("decimal(38,4)"))
        mean = F.coalesce(mean, F.lit(0).cast(f"decimal(38,{mean_places})"))
    return agg.select("wallet_count", "tx_count", total.alias("total_volume"), mean.alias("avg_value"),
                      "unique_wallets")


def load_statistics(wallets: DataFrame, transactions: DataFrame) -> DataFrame:
    return post_load_statistics(wallets, transactions, mean_places=6, zero_when_empty=True)


def warehouse_statistics(wallets: DataFrame, transactions: DataFrame) -> DataFrame:
    return post_load_statistics(wallets, transactions, mean_places=4, zero_when_empty=False)


def recently_loaded_count(transactions: DataFrame, now, minutes: int = 5) -> DataFrame:
    """Rows loaded (or touched) after ``now - minutes``, later ones included."""
    from chainmart.tables import ts_lit
    since = ts_lit(now) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes), F.lit(0).cast("decimal(18,6)"))
    return (transactions.filter(F.col("loaded_at") > since)
            .agg(F.count(F.lit(1)).cast("bigint").alias("recent_count")))


def table_counts(raw_wallets: DataFrame, raw_transactions: DataFrame) -> DataFrame:
    """Exact document count per raw table, 0 for an empty one."""
    def counted(table: DataFrame, name: str) -> DataFrame:
        return table.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")

    return counted(raw_wallets, "wallets").unionByName(counted(raw_transactions, "transactions"))


def raw_stats(raw_wallets: DataFrame, parsed_transactions: DataFrame) -> DataFrame:
    """Document counts and sum, mean and maximum of stored amounts."""
    w = raw_wallets.select(F.lit("w").alias("_t"), F.lit(None).cast(AMOUNT).alias("value_eth"))
    t = parsed_transactions.select(F.lit("t").alias("_t"), "value_eth")
    v = F.col("value_eth")
    return w.unionByName(t).agg(
        F.count_if(F.col("_t") == "w").cast("bigint").alias("wallets_count"),
        F.count_if(F.col("_t") == "t").cast("bigint").alias("transactions_count"),
        F.sum(v).alias("total_volume_eth"),
        F.try_divide(F.sum(v).cast("double"), F.count(v)).alias("avg_value_eth"),
        F.max(v).alias("max_value_eth"))


def top_wallets_by_volume(transactions: DataFrame, k: int = 10) -> DataFrame:
    """The k exact-case wallet addresses with the largest summed value."""
    totals = transactions.groupBy("wallet_address").agg(
        F.count(F.lit(1)).alias("tx_count"), F.sum("value_eth").alias("total_volume"))
    order = [F.col("total_volume").desc_nulls_first(), F.col("wallet_address").asc_nulls_first()]
    top = totals.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "wallet_address", "tx_count", "total_volume")


def list_wallets(parsed_wallets: DataFrame, limit: int = 100) -> DataFrame:
    """The first ``limit`` wallet documents by address (missing first), then
    doc_id, with the total number of documents."""
    total = parsed_wallets.count()
    order = [F.col("address").asc_nulls_first(), F.col("doc_id").asc()]
    page = parsed_wallets.orderBy(*order).limit(limit)
    return page.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "doc_id", "address", "added_at", "last_updated", "transaction_count",
                       F.lit(total).cast("bigint").alias("total_count"))


def page_transactions(parsed_transactions: DataFrame, limit: int = 100, skip: int = 0,
                      top_rows: int = 10_000) -> DataFrame:
    """An offset page of transaction documents by hash (missing first), then
    doc_id, with the position in the full order and the total count.

    Pages within the first ``top_rows`` rows are found by a top-k search. For
    later ones all rows are numbered in ranges of the order, so that no task
    gathers the rows before the page.
    """
    rows = parsed_transactions.select("doc_id", "hash", "wallet_address", "from_address", "to_address", "value_eth",
                                      "timestamp", "is_error", "fetched_at")
    order = [F.col("hash").asc_nulls_first(), F.col("doc_id").asc()]
    if skip + limit <= top_rows:
        total = parsed_transactions.count()
        ranked = rows.orderBy(*order).limit(skip + limit).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    else:
        ranked = assign_ids(rows, order, 0, "rank")
        total = ranked.count()
    return (ranked.filter((F.col("rank") > skip) & (F.col("rank") <= skip + limit))
            .select(F.col("rank").cast("bigint").alias("rank"), *rows.columns, F.lit(total).cast("bigint").alias("total_count")))


def lookup_wallets(lookups: DataFrame, scanned_wallets: DataFrame) -> DataFrame:
    """Each lookup request against the wallet documents by lower-cased address."""
    first = (scanned_wallets.groupBy("address")
             .agg(F.min_by(F.struct("doc_id", "transaction_count", "added_at", "last_updated"),
                           F.col("doc_id")).alias("_d")))
    j = lookups.withColumn("_key", F.lower("address")).join(
        first.withColumnRenamed("address", "_key"), "_key", "left")
    return j.select("request_id", F.col("address").alias("requested"), F.col("_d").isNotNull().alias("found"),
                    F.col("_d.doc_id").alias("doc_id"), F.col("_d.transaction_count").alias("transaction_count"),
                    F.col("_d.added_at").alias("added_at"), F.col("_d.last_updated").alias("last_updated"))


def account_history(chain: DataFrame, wallets: DataFrame, start_block: int = 0, end_block: int = 99999999,
                    page: int = 1, size: int = 100) -> DataFrame:
    """Per wallet, its newest chain rows in a block range, paged.

    Only tracked addresses are ranked: the others are dropped by a semi-join
    first. The rank filter lets Spark keep only ``page * size`` rows per address
    in each partition before the shuffle, so a hot address stays cheap.
    """
    lo, hi = (page - 1) * size, page * size
    rows = chain.filter(F.col("block_number").between(start_block, end_block))
    parties = rows.select(F.explode(F.array_distinct(F.array("from_address", "to_address"))).alias("party"),
                          "transaction_hash", "block_number", "from_address", "to_address", "value_eth",
                          "transaction_timestamp").filter(F.col("party").isNotNull())
    parties = parties.join(wallets.select(F.col("wallet_address").alias("party")).distinct(), "party", "left_semi")
    w = Window.partitionBy("party").orderBy(F.col("block_number").desc_nulls_last(),
                                            F.col("transaction_hash").asc_nulls_last())
    ranked = parties.withColumn("rank", F.row_number().over(w)).filter((F.col("rank") > lo) & (F.col("rank") <= hi))
    out = wallets.select("wallet_id", F.col("wallet_address").alias("party")).join(ranked, "party", "inner")
    return out.select("wallet_id", F.col("party").alias("wallet_address"), (F.col("rank") - lo).cast("int").alias("rank"),
                      "transaction_hash", "block_number", "from_address", "to_address", "value_eth",
                      "transaction_timestamp")
