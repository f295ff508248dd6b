"""Whole-warehouse jobs: build and test, full reload, incremental marts."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainmart.functions.addresses import ascii_lower
from chainmart.operators import activity as A
from chainmart.operators import anomalies as AN
from chainmart.operators import merge as G
from chainmart.operators import models as M
from chainmart.operators import quality as Q
from chainmart.operators import repair as RP
from chainmart.plans import inputs as I
from chainmart.plans import stores
from chainmart.session import new_output_dir, shared_dir, side_by_side
from chainmart.sources import raw as R
from chainmart.sources import warehouse as W
from chainmart.sources.warehouse import write_table
from chainmart.tables import DEFAULT_RUN_TS, EPOCH, mark_time, ts_lit

MODEL_ORDER = ["stg_wallets", "stg_transactions", "ods_wallets", "ods_transactions", "int_wallet_transactions",
               "int_daily_transactions", "fct_wallet_activity", "dim_wallets", "daily_transaction_summary",
               "transactions_append"]
MARTS = ["fct_wallet_activity", "dim_wallets", "daily_transaction_summary", "transactions_append"]

# Incremental run times of the two-run scenarios.
FIRST_RUN_TS = "2024-04-28 00:00:00"
SECOND_RUN_TS = "2024-05-03 00:00:00"


# -------------------------------------------------------- build and test

def build_models(wallets: DataFrame, transactions: DataFrame, run_ts, out_dir: str) -> dict[str, DataFrame]:
    """Build the ten models in lineage order.

    Staged, operational and intermediate models are written once per run and
    read back, so that every later model and check reads them instead of
    recomputing the deduplication, the windows, the joins and the distinct
    counts; the four marts are written in full. Branches that need only the
    staged transactions are built side by side.
    """
    m: dict[str, DataFrame] = {}

    def write(name: str, model: DataFrame) -> None:
        m[name] = write_table(model, f"{out_dir}/{name}")

    def wallet_marts() -> None:
        write("int_wallet_transactions", M.int_wallet_transactions(m["ods_wallets"], m["stg_transactions"]))
        write("fct_wallet_activity", M.fct_wallet_activity(m["int_wallet_transactions"], run_ts))
        write("dim_wallets", M.dim_wallets(m["ods_wallets"], m["fct_wallet_activity"]))

    def daily_marts() -> None:
        write("int_daily_transactions", M.int_daily_transactions(m["stg_transactions"]))
        write("daily_transaction_summary", M.daily_transaction_summary(m["int_daily_transactions"], run_ts))

    m["stg_wallets"] = M.stg_wallets(wallets)
    m["ods_wallets"] = M.ods_wallets(m["stg_wallets"])
    write("stg_transactions", M.stg_transactions(transactions))
    side_by_side(transactions.sparkSession, wallet_marts, daily_marts,
                 lambda: write("ods_transactions", M.ods_transactions(m["stg_transactions"])),
                 lambda: write("transactions_append", M.transactions_append_rows(m["stg_transactions"], run_ts)))
    return m


def run_checks(models: dict[str, DataFrame], wallets: DataFrame, transactions: DataFrame,
               history: DataFrame | None, run_ts) -> DataFrame:
    """All declared checks of a build, one row per check with its status.

    Each group of checks (uniqueness, not-null, accepted values,
    relationships, each monitor) runs as its own distributed query and
    yields at most a few dozen rows; only those rows are gathered into the
    51-row report, so no giant union plan has to be analysed. The groups run
    side by side. Monitors of the same table share one pass over it.
    """
    spark = wallets.sparkSession
    shared_dir(spark)
    tables = dict(models)
    tables["wallets"] = wallets
    tables["transactions"] = transactions
    if history is None:
        history = spark.createDataFrame([], "metric_id string, table_name string, column_name string, "
                                            "metric_name string, dimension string, dimension_value string, "
                                            "bucket_start timestamp_ntz, bucket_end timestamp_ntz, "
                                            "metric_value double, updated_at timestamp_ntz")
    stg_t, fct = models["stg_transactions"], models["fct_wallet_activity"]

    def not_null() -> list[tuple]:
        return [(r["table_name"], r["column_name"], "not_null", "error", r["null_rows"])
                for r in Q.check_not_null(tables, Q.NOT_NULL_CHECKS).collect()]

    def accepted_values() -> list[tuple]:
        unknown = Q.check_accepted_values(stg_t, "is_error", [True, False]).count()
        return [("stg_transactions", "is_error", "accepted_values", "error", unknown)]

    def relationships() -> list[tuple]:
        orphans = Q.check_relationships(fct, "wallet_id", models["dim_wallets"], "wallet_id").count()
        return [("fct_wallet_activity", "wallet_id", "relationships", "error", orphans)]

    def flagged(check: str, scored: DataFrame, bucket: str | None) -> tuple:
        table_name, column_name, _, severity = next(m for m in Q.MONITORS if m[2] == check)
        return table_name, column_name, check, severity, Q.newest_bucket_flags(scored, bucket).collect()[0]["failures"]

    def run_monitors() -> list[tuple]:
        return [flagged("volume_anomalies", AN.volume_anomalies(models["stg_wallets"], history, run_ts), "bucket_end"),
                flagged("dimension_anomalies", AN.dimension_anomalies(fct, history, run_ts), None)]

    def freshness_monitors() -> list[tuple]:
        days = AN.daily_freshness(stg_t).checkpoint()
        return [flagged("freshness_anomalies", AN.score_silences(days), "bucket_date"),
                flagged("event_freshness_anomalies", AN.score_event_delays(days, run_ts), "bucket_date")]

    def column_monitors() -> list[tuple]:
        profile = AN.daily_profile(stg_t, AN.PROFILED_COLUMNS).checkpoint()
        return [flagged("all_columns_anomalies", AN.score_profile(profile), "bucket_date"),
                flagged("column_anomalies", AN.score_column(profile, "value_eth"), "bucket_date")]

    groups = side_by_side(spark, lambda: Q.unique_failures(tables), not_null, accepted_values, relationships,
                          run_monitors, freshness_monitors, column_monitors)
    rows = [row for group in groups for row in group]
    report = spark.createDataFrame(
        rows, "table_name string, column_name string, check_name string, severity string, failures bigint")
    return Q.with_status(report).select(*Q.REPORT_COLUMNS)


def _history_or_none(spark, base):
    """The stored measurements, or None when there is no such table yet; an unreadable one is an error."""
    try:
        return I.monitor_history(spark, base)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _row_counts(tables: dict[str, DataFrame], names, label: str) -> DataFrame:
    """One row per table with its row count; each count is its own small job."""
    spark = next(iter(tables.values())).sparkSession
    rows = [(n, int(tables[n].count())) for n in names]
    return spark.createDataFrame(rows, f"{label} string, row_count bigint")


def transform_and_test(spark: SparkSession, base: str, run_ts=DEFAULT_RUN_TS, out_dir: str | None = None) -> DataFrame:
    """Build all ten models, write the marts, run the declared checks, write
    the quality report; return each model's row count."""
    out_dir = out_dir or new_output_dir(spark, "transform_and_test")
    wallets, transactions = I.dw_wallets(spark, base), I.dw_transactions(spark, base)
    models = build_models(wallets, transactions, run_ts, out_dir)
    write_table(run_checks(models, wallets, transactions, _history_or_none(spark, base), run_ts),
                f"{out_dir}/quality_report")
    return _row_counts(models, MODEL_ORDER, "model_name")


def quality_report(spark: SparkSession, base: str, run_ts=DEFAULT_RUN_TS, out_dir: str | None = None) -> DataFrame:
    """The 51 declared checks after a build, with failures and status; written."""
    out_dir = out_dir or new_output_dir(spark, "quality_report")
    wallets, transactions = I.dw_wallets(spark, base), I.dw_transactions(spark, base)
    models = build_models(wallets, transactions, run_ts, out_dir)
    return write_table(run_checks(models, wallets, transactions, _history_or_none(spark, base), run_ts),
                       f"{out_dir}/quality_report")


def reload_and_build(scanned_transactions: DataFrame, scanned_wallets: DataFrame, dw_transactions: DataFrame,
                     dw_wallets: DataFrame, history: DataFrame | None, run_ts, out_dir: str) -> dict[str, DataFrame]:
    """Load both scanned raw stores in full into the warehouse, then build the
    models and run the checks; returns every table written."""
    # parse the raw documents once; quarantine and batch both read the written rows
    tx_conf = write_table(W.conform_transactions(scanned_transactions, run_ts), f"{out_dir}/conformed_transactions")
    w_conf = write_table(W.conform_wallets(scanned_wallets, run_ts), f"{out_dir}/conformed_wallets")
    W.split_rejects(tx_conf, f"{out_dir}/rejected_transactions")
    W.split_rejects(w_conf, f"{out_dir}/rejected_wallets")
    tx = write_table(G.load_transactions(dw_transactions, G.transaction_batch(tx_conf), run_ts),
                     f"{out_dir}/dw_transactions")
    wallets = write_table(G.load_wallets(dw_wallets, G.wallet_batch(w_conf), run_ts), f"{out_dir}/dw_wallets")
    models = build_models(wallets, tx, run_ts, f"{out_dir}/models")
    write_table(run_checks(models, wallets, tx, history, run_ts), f"{out_dir}/quality_report")
    return {"dw_wallets": wallets, "dw_transactions": tx, **models}


def refresh_warehouse(spark: SparkSession, base: str, run_ts=DEFAULT_RUN_TS, out_dir: str | None = None) -> DataFrame:
    """Full reload of both warehouse tables from the raw stores, then the marts
    and the checks; row counts per table."""
    out_dir = out_dir or new_output_dir(spark, "refresh_warehouse")
    tables = reload_and_build(I.scanned_transactions(spark, base), I.scanned_wallets(spark, base),
                              I.dw_transactions(spark, base), I.dw_wallets(spark, base), _history_or_none(spark, base),
                              run_ts, out_dir)
    return _row_counts(tables, ["dw_wallets", "dw_transactions", "fct_wallet_activity", "dim_wallets",
                                "daily_transaction_summary"], "table_name")


def land_replies(replies: DataFrame, transaction_docs: DataFrame, wallet_docs: DataFrame, dw_transactions: DataFrame,
                 dw_wallets: DataFrame, history: DataFrame | None, run_ts, out_dir: str) -> DataFrame:
    """Landed replies through both raw stores and the warehouse to the marts.

    The stores are given parsed, and written in the same shape to
    ``raw_transactions`` and ``raw_wallets``: a run over what an earlier run
    wrote gives the same rows. Returns the wallet activity mart.
    """
    outcomes, stored = stores.apply_replies(replies, transaction_docs, out_dir)
    asked = (outcomes.filter((F.col("action") == "txlist") & F.col("wallet_address").isNotNull())
             .groupBy(F.lower("wallet_address").alias("address")).agg(F.min("landed_at").alias("added_at")))
    known = wallet_docs.select("address").filter(F.col("address").isNotNull()).distinct()
    added = (asked.join(known, "address", "left_anti")
             .withColumns({"last_updated": F.col("added_at"), "transaction_count": F.lit(0)}))
    wallets = write_table(
        G.refresh_fetch_counts(wallet_docs.unionByName(added, allowMissingColumns=True), outcomes).drop("refreshed"),
        f"{out_dir}/raw_wallets")
    return reload_and_build(
        stored, R.with_address(wallets), dw_transactions, dw_wallets, history, run_ts, out_dir)["fct_wallet_activity"]


def landing_to_marts(spark: SparkSession, base: str, run_ts=DEFAULT_RUN_TS, out_dir: str | None = None) -> DataFrame:
    """All landed replies taken to the rebuilt marts and checks in one run."""
    return land_replies(
        I.responses(spark, base), R.parse_raw_transactions(I.raw_transaction_docs(spark, base)),
        R.parse_raw_wallets(I.raw_wallet_docs(spark, base)), I.dw_transactions(spark, base), I.dw_wallets(spark, base),
        _history_or_none(spark, base), run_ts, out_dir or new_output_dir(spark, "landing_to_marts"))


# ------------------------------------------------------ incremental marts

def incremental_daily_summary(stored: DataFrame | None, stg: DataFrame, run_ts) -> DataFrame:
    """Next state of the incrementally maintained daily summary.

    Days on or after the newest stored day are recomputed from ``stg`` and
    replace the stored rows; older stored days stay frozen. With no stored
    table every day is built.
    """
    fresh = M.daily_transaction_summary(M.int_daily_transactions(stg), run_ts)
    if stored is None:
        return fresh
    newest = stored.agg(F.max("transaction_date")).collect()[0][0]
    if newest is None:
        return fresh
    keep = stored.filter(F.col("transaction_date") < F.lit(newest))
    return keep.unionByName(fresh.filter(F.col("transaction_date") >= F.lit(newest)))


def _first_run_rows(spark, base) -> tuple[DataFrame, DataFrame]:
    tx = I.dw_transactions(spark, base)
    cut = mark_time(I.sync_marks(spark, base), "transactions")
    first = tx if cut is None else tx.filter(F.col("loaded_at") <= ts_lit(cut))
    return first, tx


def daily_summary_incremental(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Second incremental run of the daily summary after a first run over the
    rows loaded by the transaction sync mark."""
    out_dir = out_dir or new_output_dir(spark, "daily_summary_incremental")
    first, everything = _first_run_rows(spark, base)
    run1 = write_table(incremental_daily_summary(None, M.stg_transactions(first), FIRST_RUN_TS), f"{out_dir}/run1")
    run2 = incremental_daily_summary(run1, M.stg_transactions(everything), SECOND_RUN_TS)
    return write_table(run2, f"{out_dir}/run2")


def transactions_append_run(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Second run of the append-only mart: staged rows above the stored maximum id."""
    out_dir = out_dir or new_output_dir(spark, "transactions_append_run")
    first, everything = _first_run_rows(spark, base)
    path = f"{out_dir}/transactions_append"
    write_table(M.transactions_append_rows(M.stg_transactions(first), FIRST_RUN_TS), path)
    stored_max = spark.read.parquet(path).agg(F.max("transaction_id")).collect()[0][0] or 0
    new = M.transactions_append_rows(M.stg_transactions(everything), SECOND_RUN_TS).filter(
        F.col("transaction_id") > F.lit(stored_max))
    new.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def wallet_activity_incremental(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The wallet activity mart after a second run that takes in only the rows
    loaded since the transaction sync mark and what the first run stored."""
    out_dir = out_dir or new_output_dir(spark, "wallet_activity_incremental")
    cut = mark_time(I.sync_marks(spark, base), "transactions")
    old = F.lit(False) if cut is None else F.coalesce("loaded_at", ts_lit(EPOCH)) <= ts_lit(cut)
    wallets, transactions = I.dw_wallets(spark, base), I.dw_transactions(spark, base)

    staged = write_table(M.stg_transactions(transactions.filter(old)), f"{out_dir}/run1/staged")
    totals = write_table(A.address_totals(staged), f"{out_dir}/run1/totals")
    first_wallets = M.ods_wallets(M.stg_wallets(wallets.filter(old)))
    mart = write_table(M.activity_from_totals(first_wallets, totals, FIRST_RUN_TS), f"{out_dir}/run1/mart")
    stored = A.StoredActivity(staged, totals, mart)

    new = write_table(M.stg_transactions(transactions.filter(~old)), f"{out_dir}/run2/staged")
    lost = write_table(A.replaced_addresses(stored, new), f"{out_dir}/run2/replaced")
    totals = write_table(A.updated_totals(stored, new, lost), f"{out_dir}/run2/totals")
    new_wallets = M.ods_wallets(M.stg_wallets(wallets.filter(~old)))
    return write_table(A.updated_mart(stored, totals, new, lost, new_wallets, SECOND_RUN_TS), f"{out_dir}/run2/mart")


def stale_daily_summary_days(spark: SparkSession, base: str) -> DataFrame:
    """Days where the incremental summary disagrees with a full recomputation."""
    stored = daily_summary_incremental(spark, base)
    actual = M.daily_transaction_summary(M.int_daily_transactions(I.stg_transactions(spark, base)), SECOND_RUN_TS)
    s = stored.select("transaction_date", F.col("transaction_count").alias("stored_count"),
                      F.col("failed_transactions").alias("_sf"), F.col("total_volume_eth").alias("stored_volume"))
    a = actual.select("transaction_date", F.col("transaction_count").alias("actual_count"),
                      F.col("failed_transactions").alias("_af"), F.col("total_volume_eth").alias("actual_volume"))
    j = s.join(a, "transaction_date", "full_outer")
    differs = (~F.col("stored_count").eqNullSafe(F.col("actual_count")) | ~F.col("_sf").eqNullSafe(F.col("_af"))
               | ~F.col("stored_volume").eqNullSafe(F.col("actual_volume")))
    return (j.filter(differs)
            .select("transaction_date", "stored_count", "actual_count", "stored_volume", "actual_volume",
                    (F.coalesce("actual_count", F.lit(0)) - F.coalesce("stored_count", F.lit(0)))
                    .cast("bigint").alias("missing_rows")))


def last_writers(changes: list[tuple], first_run: dt.date, last_run: dt.date) -> dict[dt.date, dt.date]:
    """For each day stored after the last run, the run that wrote it last.

    ``changes`` holds (run, day, n): from that run on, n more (or fewer) staged rows are dated that day. A run
    replaces the newest stored day and adds later ones. If no row is dated that day or later any more, the day is
    gone and the next run starts from the stored day before it.
    """
    by_run: dict[dt.date, list[tuple]] = {}
    for run, day, n in changes:
        by_run.setdefault(run, []).append((day, n))
    rows: Counter = Counter()
    written: dict[dt.date, dt.date] = {}
    for run in (first_run + dt.timedelta(days=i) for i in range((last_run - first_run).days + 1)):
        for day, n in by_run.get(run, []):
            rows[day] += n
        newest = max(written, default=dt.date.min)
        written = ({day: writer for day, writer in written.items() if day < newest}
                   | {day: run for day, n in rows.items() if n > 0 and day >= newest})
    return written


def daily_summary_replayed_runs(spark: SparkSession, base: str, first_run="2024-01-02", last_run="2024-05-10"
                                ) -> DataFrame:
    """The incremental daily summary after a run at every midnight.

    Not replayed run by run: a copy of a hash is staged from the run after its own load up to the run after the next
    copy's load. So the rows a day has at each run follow from one pass over the table; from these counts, at most
    one per day and run, ``last_writers`` finds the run that last wrote each day. A second pass summarises each day
    as that run saw it.
    """
    first, last = dt.date.fromisoformat(first_run), dt.date.fromisoformat(last_run)
    order = Window.partitionBy("hash").orderBy(F.col("loaded_at").asc(), F.col("id").asc())
    copies = (I.dw_transactions(spark, base).filter(F.col("loaded_at").isNotNull())
              .withColumn("_next", F.lead("loaded_at").over(order))
              .filter(F.col("timestamp").isNotNull()).withColumn("_d", F.to_date("timestamp")))

    def run_after(load: str) -> Column:
        return F.greatest(F.date_add(F.to_date(load), 1), F.lit(first))

    comes = F.struct(run_after("loaded_at").alias("run"), F.lit(1).alias("n"))
    goes = F.struct(F.when(F.col("_next").isNotNull(), run_after("_next")).alias("run"), F.lit(-1).alias("n"))
    changes = (copies.select("_d", F.inline(F.array(comes, goes))).filter(F.col("run") <= F.lit(last))
               .groupBy("run", "_d").agg(F.sum("n").alias("n")).filter(F.col("n") != 0))
    writers = last_writers([tuple(r) for r in changes.select("run", "_d", "n").collect()], first, last)
    cutoffs = spark.createDataFrame([(day, dt.datetime.combine(run, dt.time())) for day, run in writers.items()],
                                    "_d date, written_at timestamp_ntz")

    chosen = (copies.join(cutoffs, "_d")
              .filter((F.col("loaded_at") < F.col("written_at"))
                      & (F.col("_next").isNull() | (F.col("_next") >= F.col("written_at")))))
    return (chosen.groupBy(F.col("_d").alias("transaction_date"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("transaction_count"),
                 F.count_distinct(ascii_lower("wallet_address")).cast("bigint").alias("unique_wallets"),
                 F.sum("value_eth").alias("total_volume_eth"),
                 F.sum(F.when(F.col("is_error"), 1).otherwise(0)).cast("bigint").alias("failed_transactions"),
                 F.max("written_at").alias("written_at")))


# ------------------------------------------------------------------- repair

def repair_warehouse(spark: SparkSession, base: str, run_ts=DEFAULT_RUN_TS, out_dir: str | None = None) -> DataFrame:
    """Repair both warehouse tables until their declared checks pass; returns what was changed.

    Writes the repaired tables, the rows that were taken out with a reason (``wallets_set_aside`` and
    ``transactions_set_aside``) and the results of the uniqueness and not-null checks (``checks``).
    """
    out_dir = out_dir or new_output_dir(spark, "repair_warehouse")
    run = ts_lit(run_ts)
    plans = {"wallets": (I.dw_wallets(spark, base), "address", ["id", "address"], {"loaded_at": run, "transaction_count": F.lit(0)}),
             "transactions": (I.dw_transactions(spark, base), "hash", ["timestamp", "id", "hash"], {"loaded_at": run})}
    tables, logs = {}, []
    for name, (rows, key, required, defaults) in plans.items():
        judged = write_table(RP.judge_rows(rows, key, required, defaults), f"{out_dir}/{name}_judged")
        tables[name] = write_table(RP.repaired(judged, defaults), f"{out_dir}/dw_{name}.parquet")
        judged.filter(F.col("_action").isin("merged", "quarantined")).write.mode("overwrite").parquet(f"{out_dir}/{name}_set_aside")
        logs.append(RP.change_log(judged, name))
    unique = Q.unique_failures(tables, [c for c in Q.UNIQUE_CHECKS if c[0] in tables])
    nulls = Q.check_not_null(tables, [c for c in Q.NOT_NULL_CHECKS if c[0] in tables]).select(
        "table_name", "column_name", F.lit("not_null").alias("check_name"), F.lit("error").alias("severity"), F.col("null_rows").alias("failures"))
    checks = spark.createDataFrame(unique, "table_name string, column_name string, check_name string, severity string, failures bigint")
    Q.with_status(checks.unionByName(nulls)).write.mode("overwrite").parquet(f"{out_dir}/checks")
    return logs[0].unionByName(logs[1])
