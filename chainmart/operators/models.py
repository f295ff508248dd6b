"""Warehouse models: staging, operational, intermediate and marts.

Lineage::

    dw_wallets      -> stg_wallets      -> ods_wallets ------+
    dw_transactions -> stg_transactions -> ods_transactions -+-> int_wallet_transactions -> fct_wallet_activity
                       stg_transactions -> transactions_append
                       ods_transactions -> int_daily_transactions -> daily_transaction_summary
                       ods_wallets + fct_wallet_activity -> dim_wallets

Per-wallet running values are computed without putting a whole wallet in
one task: rows are windowed inside (wallet, minute) groups and the
totals of earlier buckets are carried in from a much smaller per-bucket
table. Wallet totals are aggregated before they meet the wallet table, so a
hot wallet is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainmart.functions.addresses import ascii_lower, validated_address
from chainmart.functions.amounts import exact_add, exact_sub
from chainmart.functions.packing import packed, unpacked, with_packed, with_unpacked
from chainmart.tables import EPOCH, micros_between, ts_lit

STG_WALLET_COLUMNS = ["wallet_id", "wallet_address", "transaction_count", "added_at", "last_updated", "loaded_at"]
STG_TX_COLUMNS = ["transaction_id", "transaction_hash", "wallet_address", "from_address", "to_address",
                  "value_eth", "gas_used", "gas_price", "block_number", "is_error",
                  "transaction_timestamp", "loaded_at"]
INT_WALLET_COLUMNS = ["wallet_id", "wallet_address", "expected_tx_count", "actual_tx_count", "total_sent_eth",
                      "total_received_eth", "total_volume_eth", "first_transaction_at", "last_transaction_at"]
FCT_COLUMNS = ["wallet_id", "wallet_address", "expected_tx_count", "actual_tx_count", "total_sent_eth",
               "total_received_eth", "total_volume_eth", "net_balance_eth", "first_transaction_at",
               "last_transaction_at", "is_active", "dbt_updated_at"]
DIM_COLUMNS = ["wallet_id", "wallet_address", "transaction_count", "added_at", "last_updated", "loaded_at",
               "actual_tx_count", "total_sent_eth", "total_received_eth", "net_balance_eth", "is_active",
               "first_transaction_at", "last_transaction_at"]
DAILY_COLUMNS = ["transaction_date", "transaction_count", "unique_wallets", "unique_senders", "unique_receivers",
                 "total_volume_eth", "avg_transaction_value_eth", "failed_transactions", "total_gas_used",
                 "avg_gas_used"]
SUMMARY_COLUMNS = ["transaction_date", "transaction_count", "unique_wallets", "unique_senders", "unique_receivers",
                   "total_volume_eth", "avg_transaction_value_eth", "failed_transactions",
                   "successful_transactions", "failure_rate_pct", "total_gas_used", "avg_gas_used",
                   "dbt_updated_at"]

ADDRESSES = ["wallet_address", "from_address", "to_address"]
AMOUNT = "decimal(38,18)"
# Width of the time buckets that split a wallet's history for running values:
# small enough that one bucket of the busiest wallet fits a task, large
# enough that the per-bucket offset table stays far smaller than the rows.
DEFAULT_BUCKET_SECONDS = 60
# Rows without a time come last and are split by ranges of ids.
_NULL_TIME_BUCKET = 1 << 62
_NULL_TIME_IDS = 100_000
# Stands for a missing wallet; packed texts begin otherwise, and it is unpacked as NULL.
_NO_WALLET = bytearray([2])


# ---------------------------------------------------------------- staging

def stg_wallets(wallets: DataFrame) -> DataFrame:
    """Warehouse wallets renamed, address lower-cased (ASCII, no trimming)."""
    return wallets.select(
        F.col("id").alias("wallet_id"), ascii_lower("address").alias("wallet_address"),
        "transaction_count", "added_at", "last_updated", "loaded_at")


def ods_wallets(stg: DataFrame) -> DataFrame:
    """Staged wallets after validation that keeps invalid addresses unchanged."""
    return stg.withColumn("wallet_address",
                          F.coalesce(validated_address("wallet_address"), F.col("wallet_address")))


def stg_transactions(transactions: DataFrame) -> DataFrame:
    """One row per exact hash: the latest ``loaded_at`` (NULL as the epoch),
    then the greatest id; addresses lower-cased, columns renamed."""
    w = Window.partitionBy("hash").orderBy(F.coalesce("loaded_at", ts_lit(EPOCH)).desc(), F.col("id").desc())
    rows = transactions.withColumns({"hash": packed("hash"), **{c: packed(ascii_lower(c)) for c in ADDRESSES}})
    kept = (rows.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1))
    return kept.select(
        F.col("id").alias("transaction_id"), unpacked("hash").alias("transaction_hash"),
        *[unpacked(c).alias(c) for c in ADDRESSES],
        "value_eth", "gas_used", "gas_price", "block_number", "is_error",
        F.col("timestamp").alias("transaction_timestamp"), "loaded_at")


# ------------------------------------------------------- per-wallet windows

def _time_bucket(ts: Column, bucket_seconds: int) -> Column:
    micros = micros_between(ts_lit(EPOCH), ts)
    return F.coalesce(F.floor(micros / F.lit(bucket_seconds * 1_000_000)).cast("bigint"),
                      F.lit(_NULL_TIME_BUCKET) + F.floor(F.col("transaction_id") / _NULL_TIME_IDS))


def wallet_running_values(stg: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                          key: str = "wallet_address") -> DataFrame:
    """Per wallet, in order of time (NULL last) then id:

    * ``cumulative_volume_eth``: running sum of ``max(coalesce(value, 0), 0)``
    * ``running_volume_eth``: running sum of the raw value (NULL while all NULL)
    * ``txn_rank_desc``: 1 for the newest row
    * ``prev_tx_timestamp``: the time of the row before

    Exact, and independent of how many rows one wallet holds: windows run per
    (wallet, bucket) and each bucket gets the totals of the buckets before it.
    Rows without a wallet form their own group, under a key that no wallet
    has: with plain equality the join finds the rows where the windows put them.
    """
    texts = [c for c, kind in stg.dtypes if kind == "string"]
    stg = with_packed(stg, texts).withColumn(key, F.coalesce(key, F.lit(_NO_WALLET)))
    ts = F.col("transaction_timestamp")
    sanitized = F.greatest(F.coalesce("value_eth", F.lit(0).cast(AMOUNT)), F.lit(0).cast(AMOUNT)).cast(AMOUNT)
    rows = (stg.withColumn("value_eth_sanitized", sanitized)
            .withColumn("_b", _time_bucket(ts, bucket_seconds)))

    in_bucket = Window.partitionBy(key, "_b").orderBy(ts.asc_nulls_last(), F.col("transaction_id").asc())
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole_bucket = Window.partitionBy(key, "_b")
    rows = rows.withColumns({
        "_pos": F.row_number().over(in_bucket),
        "_cnt": F.count(F.lit(1)).over(whole_bucket),
        "_in_cum": F.sum("value_eth_sanitized").over(running),
        "_in_raw": F.sum("value_eth").over(running),
        "_in_prev": F.lag(ts).over(in_bucket),
    })

    buckets = (stg.withColumn("_b", _time_bucket(ts, bucket_seconds))
               .withColumn("value_eth_sanitized", sanitized)
               .groupBy(key, "_b")
               .agg(F.sum("value_eth_sanitized").alias("_b_cum"), F.sum("value_eth").alias("_b_raw"),
                    F.count(F.lit(1)).alias("_b_cnt"), F.max(ts).alias("_b_last")))
    order = Window.partitionBy(key).orderBy("_b")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = (buckets
               .withColumns({
                   "_off_cum": F.coalesce(F.sum("_b_cum").over(before), F.lit(0).cast(AMOUNT)),
                   "_off_raw": F.sum("_b_raw").over(before),
                   "_after": F.sum("_b_cnt").over(Window.partitionBy(key)) - F.sum("_b_cnt").over(upto),
                   "_prev_last": F.lag("_b_last").over(order),
               })
               .select(F.col(key).alias("_k"), F.col("_b").alias("_kb"), "_off_cum", "_off_raw", "_after",
                       "_prev_last"))

    joined = rows.join(offsets, (rows[key] == offsets["_k"]) & (rows["_b"] == offsets["_kb"]), "inner").drop("_k", "_kb")
    raw = F.when(F.col("_in_raw").isNull() & F.col("_off_raw").isNull(), F.lit(None).cast(AMOUNT)) \
        .otherwise(exact_add(F.coalesce("_in_raw", F.lit(0)), F.coalesce("_off_raw", F.lit(0))))
    return (with_unpacked(joined, texts)
            .withColumns({
                "cumulative_volume_eth": exact_add(F.col("_in_cum"), F.col("_off_cum")),
                "running_volume_eth": raw,
                "txn_rank_desc": (F.col("_after") + F.col("_cnt") - F.col("_pos") + 1).cast("int"),
                "prev_tx_timestamp": F.when(F.col("_pos") == 1, F.col("_prev_last")).otherwise(F.col("_in_prev")),
            })
            .drop("_b", "_pos", "_cnt", "_in_cum", "_in_raw", "_in_prev",
                  "_off_cum", "_off_raw", "_after", "_prev_last"))


def ods_transactions(stg: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Staged rows plus sanitised value, running volume, recency rank and
    previous transaction time per wallet."""
    out = wallet_running_values(stg, bucket_seconds)
    return out.select(*STG_TX_COLUMNS, "value_eth_sanitized", "cumulative_volume_eth",
                      "txn_rank_desc", "prev_tx_timestamp")


def cumulative_volume(stg: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    return wallet_running_values(stg, bucket_seconds).select(
        "transaction_id", "wallet_address", "value_eth_sanitized", "cumulative_volume_eth")


def recency_rank(stg: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    return wallet_running_values(stg, bucket_seconds).select("transaction_id", "wallet_address", "txn_rank_desc")


def previous_transaction(stg: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    return wallet_running_values(stg, bucket_seconds).select(
        "transaction_id", "wallet_address", "prev_tx_timestamp")


def running_volume_raw(stg: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Running sum of the unsanitised value with the previous transaction time."""
    return wallet_running_values(stg, bucket_seconds).select(
        "transaction_id", "wallet_address", "transaction_timestamp", "value_eth",
        "running_volume_eth", "prev_tx_timestamp")


# ------------------------------------------------------------ wallet marts

def wallet_transaction_totals(stg: DataFrame) -> DataFrame:
    """Per wallet address: count, sent, received, volume, first and last time.

    Aggregated before any join, so partial aggregation combines a hot wallet
    on the map side. Sums ignore NULL terms and are NULL when all are NULL.
    """
    v = F.col("value_eth")
    zero = F.lit(0).cast(AMOUNT)
    return stg.groupBy("wallet_address").agg(
        F.count("transaction_id").alias("actual_tx_count"),
        F.sum(F.when(F.col("from_address") == F.col("wallet_address"), v).otherwise(zero)).alias("total_sent_eth"),
        F.sum(F.when(F.col("to_address") == F.col("wallet_address"), v).otherwise(zero)).alias("total_received_eth"),
        F.sum(v).alias("total_volume_eth"),
        F.min("transaction_timestamp").alias("first_transaction_at"),
        F.max("transaction_timestamp").alias("last_transaction_at"),
        F.lit(True).alias("_matched"),
    )


def merged_totals(totals: DataFrame) -> DataFrame:
    """One row per wallet address from totals of separate sets of its rows."""
    return totals.groupBy("wallet_address").agg(
        *[F.sum(c).alias(c) for c in ("actual_tx_count", "total_sent_eth", "total_received_eth", "total_volume_eth")],
        F.min("first_transaction_at").alias("first_transaction_at"),
        F.max("last_transaction_at").alias("last_transaction_at"), F.lit(True).alias("_matched"))


def _wallets_with_totals(ods_w: DataFrame, stg_t: DataFrame) -> DataFrame:
    return _join_totals(ods_w, wallet_transaction_totals(stg_t.filter(F.col("wallet_address").isNotNull())))


def _join_totals(ods_w: DataFrame, totals: DataFrame) -> DataFrame:
    joined = ods_w.join(totals, "wallet_address", "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    zero = F.lit(0).cast(AMOUNT)
    return joined.withColumns({
        "actual_tx_count": F.coalesce("actual_tx_count", F.lit(0).cast("bigint")),
        "total_sent_eth": F.when(matched, F.col("total_sent_eth")).otherwise(zero),
        "total_received_eth": F.when(matched, F.col("total_received_eth")).otherwise(zero),
    })


def int_wallet_transactions(ods_w: DataFrame, stg_t: DataFrame) -> DataFrame:
    """Per operational wallet, totals of the transactions on its address.

    ``stg_t`` may be staged or operational transactions: only staged columns
    are read. A wallet with no match has count, sent and received 0 and
    volume NULL.
    """
    return (_wallets_with_totals(ods_w, stg_t)
            .withColumnRenamed("transaction_count", "expected_tx_count")
            .select(*INT_WALLET_COLUMNS))


def _activity(df: DataFrame, run_ts) -> DataFrame:
    return df.withColumns({
        "net_balance_eth": exact_sub(F.col("total_received_eth"), F.col("total_sent_eth")),
        "is_active": F.col("actual_tx_count") > 0,
        "dbt_updated_at": ts_lit(run_ts),
    })


def fct_wallet_activity(int_wallet: DataFrame, run_ts) -> DataFrame:
    """Wallet totals plus exact net balance, activity flag and run time."""
    return _activity(int_wallet, run_ts).select(*FCT_COLUMNS)


def activity_from_totals(ods_w: DataFrame, totals: DataFrame, run_ts) -> DataFrame:
    """The activity fact of some wallets from ready totals per address."""
    return _activity(_join_totals(ods_w, totals).withColumnRenamed("transaction_count", "expected_tx_count"),
                     run_ts).select(*FCT_COLUMNS)


def dim_wallets(ods_w: DataFrame, fct: DataFrame) -> DataFrame:
    """Wallet attributes joined with activity totals on ``wallet_id``."""
    acts = fct.select("wallet_id", "actual_tx_count", "total_sent_eth", "total_received_eth", "net_balance_eth",
                      "is_active", "first_transaction_at", "last_transaction_at")
    return ods_w.join(acts, "wallet_id", "left").select(*DIM_COLUMNS)


def wallet_marts(ods_w: DataFrame, stg_t: DataFrame, run_ts):
    """``(fct_wallet_activity, dim_wallets)`` from one wallet-totals plan.

    The dimension is the fact's wallet rows with their attributes, so both
    come from the same join instead of joining the fact back to the wallets.
    """
    base = _activity(_wallets_with_totals(ods_w, stg_t).withColumn("expected_tx_count", F.col("transaction_count")),
                     run_ts)
    return base.select(*FCT_COLUMNS), base.select(*DIM_COLUMNS)


def wallet_daily_activity(stg: DataFrame) -> DataFrame:
    """Per wallet and day: count, sent, received and volume."""
    v = F.col("value_eth")
    zero = F.lit(0).cast(AMOUNT)
    return (stg.filter(F.col("transaction_timestamp").isNotNull())
            .groupBy("wallet_address", F.to_date("transaction_timestamp").alias("activity_date"))
            .agg(F.count(F.lit(1)).alias("tx_count"),
                 F.sum(F.when(F.col("from_address") == F.col("wallet_address"), v).otherwise(zero)).alias("sent_eth"),
                 F.sum(F.when(F.col("to_address") == F.col("wallet_address"), v).otherwise(zero)).alias("received_eth"),
                 F.sum(v).alias("volume_eth")))


def wallet_daily_balance(daily_activity: DataFrame) -> DataFrame:
    """Per wallet and day: net flow (received minus sent) and the running net
    balance over the wallet's days so far.

    Runs on the per-day grain, so a wallet's window holds one row per active
    day however many transactions it has. A day whose sent or received sum
    is NULL has a NULL flow, which the running balance skips.
    """
    flow = exact_sub(F.col("received_eth"), F.col("sent_eth"))
    w = Window.partitionBy("wallet_address").orderBy("activity_date").rowsBetween(Window.unboundedPreceding, 0)
    return (daily_activity.withColumn("net_flow_eth", flow)
            .withColumn("net_balance_eth", F.sum("net_flow_eth").over(w).cast(AMOUNT))
            .select("wallet_address", "activity_date", "tx_count", "net_flow_eth", "net_balance_eth"))


# ------------------------------------------------------------- daily marts

def daily_aggregates(stg: DataFrame, distinct_wallets: bool = True) -> DataFrame:
    """Per calendar day over rows with a time (see ``int_daily_transactions``)."""
    v = F.col("value_eth")
    aggs = [F.count(F.lit(1)).alias("transaction_count")]
    if distinct_wallets:
        aggs += [F.count_distinct(packed("wallet_address")).alias("unique_wallets"),
                 F.count_distinct(packed("from_address")).alias("unique_senders"),
                 F.count_distinct(packed("to_address")).alias("unique_receivers")]
    aggs += [F.sum(v).alias("total_volume_eth"),
             F.try_divide(F.sum(v).cast("double"), F.count(v)).alias("avg_transaction_value_eth"),
             F.sum(F.when(F.col("is_error"), 1).otherwise(0)).cast("bigint").alias("failed_transactions"),
             F.sum("gas_used").alias("total_gas_used"),
             # exact integer sum, divided once: independent of partition order
             F.try_divide(F.sum("gas_used").cast("double"), F.count("gas_used")).alias("avg_gas_used")]
    return (stg.filter(F.col("transaction_timestamp").isNotNull())
            .groupBy(F.to_date("transaction_timestamp").alias("transaction_date"))
            .agg(*aggs))


def int_daily_transactions(stg: DataFrame) -> DataFrame:
    """Per day: rows, exact distinct wallets, senders and receivers, volume,
    mean value, failures (NULL flag is not a failure) and gas."""
    return daily_aggregates(stg).select(*DAILY_COLUMNS)


def failure_rate_pct(failed: Column, total: Column) -> Column:
    """``failed / total * 100`` rounded half up to 2 places, in exact integer arithmetic."""
    num = F.lit(20000) * failed.cast("bigint") + total.cast("bigint")
    den = F.lit(2) * total.cast("bigint")
    hundredths = ((num - F.pmod(num, den)) / den).cast("bigint")
    return (hundredths.cast("decimal(20,0)") / F.lit(100)).cast("decimal(5,2)")


def daily_transaction_summary(daily: DataFrame, run_ts) -> DataFrame:
    """Daily aggregates plus successes, failure rate and run time."""
    return daily.withColumns({
        "successful_transactions": F.col("transaction_count") - F.col("failed_transactions"),
        "failure_rate_pct": failure_rate_pct(F.col("failed_transactions"), F.col("transaction_count")),
        "dbt_updated_at": ts_lit(run_ts),
    }).select(*SUMMARY_COLUMNS)


def transactions_append_rows(stg: DataFrame, run_ts) -> DataFrame:
    return stg.select(*STG_TX_COLUMNS, ts_lit(run_ts).alias("dbt_updated_at"))
