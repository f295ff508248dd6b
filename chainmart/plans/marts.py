"""Model, report, check and monitor jobs over the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmart.operators import anomalies as AN
from chainmart.operators import discovery as D
from chainmart.operators import models as M
from chainmart.operators import quality as Q
from chainmart.operators import reports as P
from chainmart.plans import inputs as I
from chainmart.session import new_output_dir
from chainmart.sources import raw as R
from chainmart.sources.warehouse import write_table
from chainmart.tables import DEFAULT_RUN_TS

# Relative error asked of the approximate distinct counts; the estimates
# must stay within 5%, so the standard error is kept five times smaller.
APPROX_RSD = 0.01
#: Sketches of 2**14 registers are off by under 1 % as a rule.
SKETCH_BITS = 14


# ------------------------------------------------------------------ models

def stg_wallets(spark: SparkSession, base: str) -> DataFrame:
    """Warehouse wallets renamed, addresses lower-cased."""
    return I.stg_wallets(spark, base)


def ods_wallets(spark: SparkSession, base: str) -> DataFrame:
    """Staged wallets after validation that keeps invalid addresses."""
    return I.ods_wallets(spark, base)


def stg_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Staged transactions, one per hash, latest load kept."""
    return I.stg_transactions(spark, base)


def ods_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Staged transactions with per-wallet running values."""
    return M.ods_transactions(I.stg_transactions(spark, base))


def cumulative_volume(spark: SparkSession, base: str) -> DataFrame:
    return M.cumulative_volume(I.stg_transactions(spark, base))


def recency_rank(spark: SparkSession, base: str) -> DataFrame:
    return M.recency_rank(I.stg_transactions(spark, base))


def previous_transaction(spark: SparkSession, base: str) -> DataFrame:
    return M.previous_transaction(I.stg_transactions(spark, base))


def running_volume_raw(spark: SparkSession, base: str) -> DataFrame:
    return M.running_volume_raw(I.stg_transactions(spark, base))


def int_wallet_transactions(spark: SparkSession, base: str) -> DataFrame:
    return M.int_wallet_transactions(I.ods_wallets(spark, base), I.stg_transactions(spark, base))


def int_daily_transactions(spark: SparkSession, base: str) -> DataFrame:
    return M.int_daily_transactions(I.stg_transactions(spark, base))


def wallet_daily_activity(spark: SparkSession, base: str) -> DataFrame:
    return M.wallet_daily_activity(I.stg_transactions(spark, base))


def wallet_daily_balance(spark: SparkSession, base: str) -> DataFrame:
    """Per wallet and day: net flow and running net balance."""
    return M.wallet_daily_balance(M.wallet_daily_activity(I.stg_transactions(spark, base)))


def wallet_activity_mart(spark: SparkSession, base: str, run_ts=DEFAULT_RUN_TS, out_dir: str | None = None) -> DataFrame:
    """Per wallet activity: counts, sent, received, volume, net; written in full."""
    fct = M.fct_wallet_activity(M.int_wallet_transactions(I.ods_wallets(spark, base), I.stg_transactions(spark, base)),
                                run_ts)
    out_dir = out_dir or new_output_dir(spark, "wallet_activity_mart")
    return write_table(fct, f"{out_dir}/fct_wallet_activity")


def wallet_dimension(spark: SparkSession, base: str, run_ts=DEFAULT_RUN_TS, out_dir: str | None = None) -> DataFrame:
    """Wallet attributes with activity totals; written in full."""
    _, dim = M.wallet_marts(I.ods_wallets(spark, base), I.stg_transactions(spark, base), run_ts)
    out_dir = out_dir or new_output_dir(spark, "wallet_dimension")
    return write_table(dim, f"{out_dir}/dim_wallets")


def daily_transaction_summary(spark: SparkSession, base: str, run_ts=DEFAULT_RUN_TS,
                              out_dir: str | None = None) -> DataFrame:
    """Daily summary over staged transactions, rebuilt in full and written."""
    summary = M.daily_transaction_summary(M.int_daily_transactions(I.stg_transactions(spark, base)), run_ts)
    out_dir = out_dir or new_output_dir(spark, "daily_transaction_summary")
    return write_table(summary, f"{out_dir}/daily_transaction_summary")


def expected_vs_actual_counts(spark: SparkSession, base: str) -> DataFrame:
    """Wallets whose stored count disagrees with the transactions held."""
    iw = M.int_wallet_transactions(I.ods_wallets(spark, base), I.stg_transactions(spark, base))
    return (iw.filter(F.col("expected_tx_count").isNull()
                      | (F.col("expected_tx_count").cast("bigint") != F.col("actual_tx_count")))
            .select("wallet_id", "wallet_address", "expected_tx_count", "actual_tx_count",
                    (F.col("actual_tx_count") - F.col("expected_tx_count")).cast("bigint").alias("difference")))


def raw_warehouse_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Raw store against staged warehouse rows, by hash: counts per status."""
    from chainmart.operators.merge import first_per_key
    raw = first_per_key(I.scanned_transactions(spark, base), "hash",
                        [F.col("fetched_at").desc_nulls_last(), F.col("doc_id").desc()])
    r = raw.select("hash", F.col("value_eth").alias("_rv"), F.lower("wallet_address").alias("_rw"),
                   F.lit(True).alias("_r"))
    s = I.stg_transactions(spark, base).select(F.col("transaction_hash").alias("hash"), F.col("value_eth").alias("_sv"),
                                               F.col("wallet_address").alias("_sw"), F.lit(True).alias("_s"))
    j = r.join(s, "hash", "full_outer")
    status = (F.when(F.col("_s").isNull(), F.lit("raw_only"))
              .when(F.col("_r").isNull(), F.lit("warehouse_only"))
              .when(~F.col("_rv").eqNullSafe(F.col("_sv")) | ~F.col("_rw").eqNullSafe(F.col("_sw")),
                    F.lit("value_mismatch"))
              .otherwise(F.lit("match")))
    return j.groupBy(status.alias("status")).agg(F.count(F.lit(1)).cast("bigint").alias("hashes"))


# ------------------------------------------------------------- approximate

def approx_daily_unique_wallets(spark: SparkSession, base: str) -> DataFrame:
    """Approximate daily distinct wallets, senders and receivers (HyperLogLog++)."""
    stg = I.stg_transactions(spark, base).filter(F.col("transaction_timestamp").isNotNull())
    return (stg.groupBy(F.to_date("transaction_timestamp").alias("transaction_date"))
            .agg(F.approx_count_distinct("wallet_address", APPROX_RSD).cast("double").alias("approx_wallets"),
                 F.approx_count_distinct("from_address", APPROX_RSD).cast("double").alias("approx_senders"),
                 F.approx_count_distinct("to_address", APPROX_RSD).cast("double").alias("approx_receivers")))


def approx_wallet_counterparties(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct counterparties per wallet address, by sketches that hold a few bytes for a few of them."""
    stg = I.stg_transactions(spark, base).filter(F.col("wallet_address").isNotNull())
    cp = F.when(F.col("from_address") == F.col("wallet_address"), F.col("to_address")).otherwise(F.col("from_address"))
    cp = F.when((cp != "") & (cp != F.col("wallet_address")), cp)
    return (stg.groupBy("wallet_address")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(cp, SKETCH_BITS)).cast("double").alias("approx_counterparties")))


def discovery_rounds(spark: SparkSession, base: str, max_rounds: int = 5) -> DataFrame:
    """Tracked addresses expanded along staged transactions, with their round."""
    tracked = I.stg_wallets(spark, base).select(F.col("wallet_address").alias("address"))
    return D.discovery_rounds(tracked, I.stg_transactions(spark, base), max_rounds).select(
        "address", F.col("round").cast("int").alias("round"))


# ------------------------------------------------------------------ reports

def wallet_stats(spark: SparkSession, base: str) -> DataFrame:
    return P.wallet_stats(I.dw_wallets(spark, base), I.dw_transactions(spark, base))


def overall_stats(spark: SparkSession, base: str) -> DataFrame:
    return P.overall_stats(I.dw_wallets(spark, base), I.dw_transactions(spark, base))


def load_statistics(spark: SparkSession, base: str) -> DataFrame:
    return P.load_statistics(I.dw_wallets(spark, base), I.dw_transactions(spark, base))


def warehouse_statistics(spark: SparkSession, base: str) -> DataFrame:
    return P.warehouse_statistics(I.dw_wallets(spark, base), I.dw_transactions(spark, base))


def recently_loaded_count(spark: SparkSession, base: str, now="2024-04-29 12:00:00", minutes: int = 5) -> DataFrame:
    return P.recently_loaded_count(I.dw_transactions(spark, base), now, minutes)


def table_counts(spark: SparkSession, base: str) -> DataFrame:
    return P.table_counts(I.raw_wallet_docs(spark, base), I.raw_transaction_docs(spark, base))


def raw_stats(spark: SparkSession, base: str) -> DataFrame:
    return P.raw_stats(I.raw_wallet_docs(spark, base), R.parse_raw_transactions(I.raw_transaction_docs(spark, base)))


def top_wallets_by_volume(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return P.top_wallets_by_volume(I.dw_transactions(spark, base), k)


def list_wallets(spark: SparkSession, base: str, limit: int = 100) -> DataFrame:
    return P.list_wallets(R.parse_raw_wallets(I.raw_wallet_docs(spark, base)), limit)


def page_transactions(spark: SparkSession, base: str, limit: int = 100, skip: int = 0) -> DataFrame:
    return P.page_transactions(R.parse_raw_transactions(I.raw_transaction_docs(spark, base)), limit, skip)


def account_history(spark: SparkSession, base: str, start_block: int = 0, end_block: int = 99999999,
                    page: int = 1, size: int = 100) -> DataFrame:
    return P.account_history(I.stg_transactions(spark, base), I.stg_wallets(spark, base),
                             start_block, end_block, page, size)


# ------------------------------------------------------------------- checks

def check_unique(spark: SparkSession, base: str) -> DataFrame:
    """Duplicated hashes of the source transaction table."""
    return Q.check_unique(I.dw_transactions(spark, base), "hash").select(
        F.col("value").cast("string").alias("value"), F.col("occurrences").cast("bigint").alias("occurrences"))


def check_not_null(spark: SparkSession, base: str) -> DataFrame:
    """NULL counts of the declared source columns."""
    tables = {"wallets": I.dw_wallets(spark, base), "transactions": I.dw_transactions(spark, base)}
    checks = [(t, c) for t, c in Q.NOT_NULL_CHECKS if t in tables]
    return Q.check_not_null(tables, checks)


def check_accepted_values(spark: SparkSession, base: str) -> DataFrame:
    """Staged ``is_error`` values outside true and false."""
    return Q.check_accepted_values(I.stg_transactions(spark, base), "is_error", [True, False]).select(
        "value", F.col("occurrences").cast("bigint").alias("occurrences"))


def check_relationships(spark: SparkSession, base: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Activity-fact wallet ids missing from the wallet dimension."""
    ods_w, stg_t = I.ods_wallets(spark, base), I.stg_transactions(spark, base)
    fct = M.fct_wallet_activity(M.int_wallet_transactions(ods_w, stg_t), run_ts)
    dim = M.dim_wallets(ods_w, fct)
    return Q.check_relationships(fct, "wallet_id", dim, "wallet_id").select(
        "wallet_id", F.col("occurrences").cast("bigint").alias("occurrences"))


# ----------------------------------------------------------------- monitors

def score_anomalies(spark: SparkSession, base: str, sensitivity: float = 3.0, training: int = 14,
                    min_points: int = 7) -> DataFrame:
    return AN.score_anomalies(I.monitor_history(spark, base), sensitivity, training, min_points)


def volume_anomalies(spark: SparkSession, base: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    return AN.volume_anomalies(I.stg_wallets(spark, base), I.monitor_history(spark, base), run_ts)


def freshness_anomalies(spark: SparkSession, base: str) -> DataFrame:
    return AN.freshness_anomalies(I.stg_transactions(spark, base))


def event_freshness_anomalies(spark: SparkSession, base: str, now=DEFAULT_RUN_TS) -> DataFrame:
    return AN.event_freshness_anomalies(I.stg_transactions(spark, base), now)


def load_delay_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Per load day: the longest way of a transaction into the warehouse, scored."""
    return AN.update_delay_anomalies(I.stg_transactions(spark, base), "transaction_timestamp", "loaded_at")


def transaction_volume_monitor(spark: SparkSession, base: str) -> DataFrame:
    """Transactions per day, of the whole table and of each wallet, scored; silent days count 0."""
    found = AN.daily_count_anomalies(I.stg_transactions(spark, base), "transaction_timestamp", ["wallet_address"])
    level = F.when(F.col("dimension").isNull(), F.lit("table")).otherwise(F.lit("wallet"))
    return found.select(level.alias("level"), F.col("dimension_value").alias("wallet_address"), *found.columns[2:])


def all_columns_anomalies(spark: SparkSession, base: str) -> DataFrame:
    return AN.all_columns_anomalies(I.stg_transactions(spark, base))


def column_anomalies(spark: SparkSession, base: str) -> DataFrame:
    return AN.column_anomalies(I.stg_transactions(spark, base))


def dimension_anomalies(spark: SparkSession, base: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    ods_w, stg_t = I.ods_wallets(spark, base), I.stg_transactions(spark, base)
    fct = M.fct_wallet_activity(M.int_wallet_transactions(ods_w, stg_t), run_ts)
    return AN.dimension_anomalies(fct, I.monitor_history(spark, base), run_ts)
