"""Anomaly monitors.

Every monitor turns a table into metric series (a value per time bucket) and
scores each point against the points just before it in its series:

    z = (value - mean(training)) / stddev_samp(training)

with ``training`` the up-to-``training`` preceding points. With fewer than
``min_points`` the point is not scored; with zero spread any different value
is flagged. Series are small (one point per bucket), so the scoring window
is cheap; the expensive part, building the metrics, is a grouped aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainmart.tables import EPOCH, micros_between, ts_lit

SERIES = ["table_name", "column_name", "metric_name", "dimension", "dimension_value"]
SCORE_COLUMNS = ["training_avg", "training_stddev", "z_score", "is_anomalous"]


def latest_measurements(history: DataFrame, keys=SERIES, bucket: str = "bucket_end") -> DataFrame:
    """One row per series and bucket: the latest ``updated_at``, then greatest id."""
    w = Window.partitionBy(*keys, bucket).orderBy(F.col("updated_at").desc(), F.col("metric_id").desc())
    return history.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def score(points: DataFrame, keys, bucket: str, value: str = "metric_value", sensitivity: float = 3.0,
          training: int = 14, min_points: int = 7, tolerance: float = 0.0) -> DataFrame:
    """Adds training_avg, training_stddev, z_score and is_anomalous per point.

    A z_score within ``tolerance`` of the sensitivity isn't flagged, so that rounding doesn't decide.
    """
    w = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(-training, -1)
    v = F.col(value).cast("double")
    n = F.count(v).over(w)
    avg = F.avg(v).over(w)
    sd = F.stddev_samp(v).over(w)
    scored = points.withColumns({"_n": n, "_avg": avg, "_sd": sd})
    enough = F.col("_n") >= min_points
    z = F.when(enough & (F.col("_sd") != 0), (v - F.col("_avg")) / F.col("_sd"))
    flagged = (F.when(~enough, F.lit(False))
               .when(F.col("_sd") == 0, F.coalesce(v != F.col("_avg"), F.lit(False)))
               .otherwise(F.coalesce(F.abs(z) > sensitivity + tolerance, F.lit(False))))
    return scored.withColumns({
        "training_avg": F.when(enough, F.col("_avg")),
        "training_stddev": F.when(enough, F.col("_sd")),
        "z_score": z,
        "is_anomalous": flagged,
    }).drop("_n", "_avg", "_sd")


def score_anomalies(history: DataFrame, sensitivity: float = 3.0, training: int = 14,
                    min_points: int = 7) -> DataFrame:
    """Score every stored measurement against its series' preceding points."""
    pts = latest_measurements(history)
    return score(pts, SERIES, "bucket_end", sensitivity=sensitivity, training=training,
                 min_points=min_points).select(*SERIES, "bucket_end", "metric_value", *SCORE_COLUMNS)


# ----------------------------------------------------------- volume


def volume_anomalies(stg_w: DataFrame, history: DataFrame, run_ts, **kw) -> DataFrame:
    """This run's staged-wallet row count scored against the per-run history."""
    hist = latest_measurements(history.filter((F.col("table_name") == "stg_wallets")
                                              & (F.col("metric_name") == "row_count")))
    run = ts_lit(run_ts)
    old = hist.filter(F.col("bucket_end") != run).select("bucket_end", "metric_value")
    new = stg_w.agg(F.count(F.lit(1)).cast("double").alias("metric_value")).select(
        run.alias("bucket_end"), "metric_value")
    pts = old.unionByName(new).withColumn("_s", F.lit(0))
    return (score(pts, ["_s"], "bucket_end", **kw).filter(F.col("bucket_end") == run)
            .select("bucket_end", "metric_value", *SCORE_COLUMNS))


def daily_counts(rows: DataFrame, time: str, dimensions: list[str]) -> DataFrame:
    """Rows per day: of the whole table, and of every value of each dimension column.

    Returns dimension and dimension_value (both NULL for the whole table), bucket_date and metric_value. A series has
    every day from its own first to the last of the table; days without rows count 0. They are filled in from each
    day to the next one of the series, so values are neither collected nor crossed with a calendar. Rows without a time
    count nowhere, NULL values of a dimension only in the whole table.
    """
    dated = rows.filter(F.col(time).isNotNull()).withColumn("bucket_date", F.to_date(time))
    whole = dated.groupBy("bucket_date").agg(F.count(F.lit(1)).alias("n"))
    last = whole.agg(F.max("bucket_date")).first()[0]
    counts = whole.select(F.lit(None).cast("string").alias("dimension"), F.lit(None).cast("string").alias("dimension_value"), "bucket_date", "n")
    for column in dimensions:
        counts = counts.unionByName(dated.filter(F.col(column).isNotNull()).groupBy(F.col(column).cast("string").alias("dimension_value"), "bucket_date")
                                    .agg(F.count(F.lit(1)).alias("n")).withColumn("dimension", F.lit(column)))
    following = F.lead("bucket_date").over(Window.partitionBy("dimension", "dimension_value").orderBy("bucket_date"))
    until = F.coalesce(F.date_sub(following, 1), F.lit(last).cast("date"))
    filled = counts.withColumn("_until", until).select("dimension", "dimension_value", "n", F.posexplode(F.sequence("bucket_date", "_until")).alias("_i", "bucket_date"))
    return filled.select("dimension", "dimension_value", "bucket_date", F.when(F.col("_i") == 0, F.col("n")).otherwise(0).cast("double").alias("metric_value"))


def daily_count_anomalies(rows: DataFrame, time: str, dimensions: list[str], **kw) -> DataFrame:
    """Daily row counts (see ``daily_counts``), each series scored: silent days and vanished values are flagged too."""
    keys = ["dimension", "dimension_value"]
    return score(daily_counts(rows, time, dimensions), keys, "bucket_date", tolerance=1e-9, **kw).select(
        *keys, "bucket_date", "metric_value", *SCORE_COLUMNS)


# -------------------------------------------------------- dimension


def dimension_anomalies(fct: DataFrame, history: DataFrame, run_ts, **kw) -> DataFrame:
    """Wallet count per ``is_active`` value this run, scored per value.

    A value absent from a run counts as 0 for that run. Runs are pivoted into
    a map of value -> count and exploded over the known values, so no spine
    join is needed.
    """
    run = ts_lit(run_ts)
    hist = latest_measurements(history.filter((F.col("table_name") == "fct_wallet_activity")
                                              & (F.col("metric_name") == "dimension")
                                              & (F.col("dimension") == "is_active")))
    old = hist.filter(F.col("bucket_end") != run).select(
        "bucket_end", "dimension_value", F.col("metric_value").cast("double").alias("metric_value"))
    new = (fct.groupBy(F.col("is_active").cast("string").alias("dimension_value"))
           .agg(F.count(F.lit(1)).cast("double").alias("metric_value"))
           .select(run.alias("bucket_end"), "dimension_value", "metric_value"))
    # a measurement without a dimension value belongs to no is_active series
    pts = old.unionByName(new).filter(F.col("dimension_value").isNotNull())
    values = sorted(r[0] for r in pts.select("dimension_value").distinct().collect() if r[0] is not None)
    runs = pts.groupBy("bucket_end").agg(
        F.map_from_entries(F.collect_list(F.struct("dimension_value", "metric_value"))).alias("_m"))
    filled = runs.select("bucket_end", F.explode(F.array(*[F.lit(v) for v in values])).alias("dimension_value"),
                         "_m").select("bucket_end", "dimension_value",
                                      F.coalesce(F.try_element_at(F.col("_m"), F.col("dimension_value")),
                                                 F.lit(0.0)).alias("metric_value"))
    return (score(filled, ["dimension_value"], "bucket_end", **kw).filter(F.col("bucket_end") == run)
            .select("dimension_value", "metric_value", *SCORE_COLUMNS))


# -------------------------------------------------------- freshness


def _day_spine(pts: DataFrame) -> DataFrame:
    """Every date from the first owner day to the last calendar date of the
    points, flagged ``_in_span`` from the first calendar date on."""
    b = pts.agg(F.min("_d").alias("lo"), F.min(F.to_date("t")).alias("first"),
                F.max(F.to_date("t")).alias("hi"))
    return (b.select(F.explode(F.sequence("lo", "hi")).alias("bucket_date"), "first")
            .withColumn("_in_span", F.col("bucket_date") >= F.col("first")).drop("first"))


def _seconds(a: Column, b: Column) -> Column:
    """``b - a`` in seconds as a double."""
    return micros_between(a, b).cast("double") / 1e6


def daily_freshness(stg: DataFrame) -> DataFrame:
    """Per day of the span: longest gap ending in the day, and the latest time
    at or before the day's end.

    Gaps are found inside one-minute groups, so no task sorts more than a
    minute of rows; the first point of a minute looks back to the last point
    of the latest earlier non-empty minute, taken from a per-minute table
    (one row per active minute). A point exactly at midnight closes the
    previous day.
    """
    ts = F.col("transaction_timestamp")
    pts = stg.select(ts.alias("t")).filter(F.col("t").isNotNull())
    # the day whose interval (start, end] holds the point
    owner_day = F.to_date(F.col("t") - F.expr("INTERVAL 1 MICROSECOND"))
    hour = F.floor((micros_between(ts_lit(EPOCH), F.col("t")) - 1) / 60_000_000)
    pts = pts.withColumn("_h", hour).withColumn("_d", owner_day)
    hours = pts.groupBy("_h").agg(F.max("t").alias("_h_last"), F.first("_d").alias("_d"))
    hours = hours.withColumn("_prev_last", F.lag("_h_last").over(Window.orderBy("_h")))
    in_hour = Window.partitionBy("_h").orderBy("t")
    gaps = (pts.withColumn("_prev", F.lag("t").over(in_hour))
            .join(hours.select("_h", "_prev_last"), "_h")
            .withColumn("_gap", _seconds(F.coalesce("_prev", "_prev_last"), F.col("t"))))
    day_gap = gaps.groupBy("_d").agg(F.max("_gap").alias("_gap"))
    day_last = hours.groupBy("_d").agg(F.max("_h_last").alias("_last"))
    spine = _day_spine(pts)
    frame = (spine.join(day_gap, spine["bucket_date"] == day_gap["_d"], "left").drop("_d")
             .join(day_last, spine["bucket_date"] == day_last["_d"], "left").drop("_d"))
    upto = Window.orderBy("bucket_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    frame = (frame.withColumn("_last_le", F.max("_last").over(upto))
             .withColumn("_end", F.date_add("bucket_date", 1).cast("timestamp_ntz")))
    return frame.filter(F.col("_in_span")).drop("_in_span")


def score_silences(days: DataFrame, **kw) -> DataFrame:
    """The longest silence per day of ``daily_freshness``, scored against preceding days."""
    end_gap = _seconds(F.col("_last_le"), F.col("_end"))
    pts = days.select("bucket_date", F.greatest(F.col("_gap"), end_gap).alias("freshness_seconds"),
                      F.lit(0).alias("_s"))
    return score(pts, ["_s"], "bucket_date", value="freshness_seconds", **kw).select(
        "bucket_date", "freshness_seconds", *SCORE_COLUMNS)


def score_event_delays(days: DataFrame, now, **kw) -> DataFrame:
    """The time since the newest event per day of ``daily_freshness``, scored against preceding days."""
    cut = F.least(F.col("_end"), ts_lit(now))
    pts = days.select("bucket_date", _seconds(F.col("_last_le"), cut).alias("delay_seconds"), F.lit(0).alias("_s"))
    return score(pts, ["_s"], "bucket_date", value="delay_seconds", **kw).select(
        "bucket_date", "delay_seconds", *SCORE_COLUMNS)


def freshness_anomalies(stg: DataFrame, **kw) -> DataFrame:
    """Per day: the longest silence between consecutive transaction times,
    the day's end counting as a point, scored against preceding days."""
    return score_silences(daily_freshness(stg), **kw)


def event_freshness_anomalies(stg: DataFrame, now, **kw) -> DataFrame:
    """Per day: time from the newest event so far to the earlier of the day's
    end and ``now``, scored against preceding days."""
    return score_event_delays(daily_freshness(stg), now, **kw)


def update_delay_anomalies(rows: DataFrame, event: str, update: str, **kw) -> DataFrame:
    """Per day of ``update``: the largest delay since ``event`` in seconds, scored against preceding days.

    Days without a row that has both times are absent; a delay is negative where updates come before their events.
    """
    delays = rows.filter(F.col(event).isNotNull() & F.col(update).isNotNull()).groupBy(F.to_date(update).alias("bucket_date")).agg(
        F.max(_seconds(F.col(event), F.col(update))).alias("delay_seconds"))
    return score(delays.withColumn("_s", F.lit(0)), ["_s"], "bucket_date", value="delay_seconds", **kw).select(
        "bucket_date", "delay_seconds", *SCORE_COLUMNS)


# ------------------------------------------------------ column profiles

STRING_COLUMNS = ["transaction_hash", "wallet_address", "from_address", "to_address"]
NUMBER_COLUMNS = ["transaction_id", "value_eth", "gas_used", "gas_price", "block_number"]
BOOLEAN_COLUMNS = ["is_error"]
TIME_COLUMNS = ["transaction_timestamp", "loaded_at"]
PROFILED_COLUMNS = {**dict.fromkeys(STRING_COLUMNS, "string"), **dict.fromkeys(NUMBER_COLUMNS, "number"),
                    **dict.fromkeys(BOOLEAN_COLUMNS, "boolean"), **dict.fromkeys(TIME_COLUMNS, "time")}


def _profile_metrics(columns: dict[str, str]):
    """(column, metric, aggregate expression) for a day's rows."""
    rows = F.count(F.lit(1))
    pct = lambda n: n.cast("double") / rows * 100.0
    out = []
    for c, kind in columns.items():
        col = F.col(c)
        nulls = F.count_if(col.isNull())
        out += [(c, "null_count", nulls.cast("double")), (c, "null_percent", pct(nulls))]
        if kind == "string":
            ln = F.length(col)
            empty = F.count_if(col == "")
            out += [(c, "min_length", F.min(ln).cast("double")), (c, "max_length", F.max(ln).cast("double")),
                    (c, "average_length", F.avg(ln).cast("double")),
                    (c, "missing_count", empty.cast("double")), (c, "missing_percent", pct(empty))]
        elif kind == "number":
            d = col.cast("double")
            zeros = F.count_if(col == 0)
            out += [(c, "min", F.min(d)), (c, "max", F.max(d)), (c, "average", F.avg(d)),
                    (c, "zero_count", zeros.cast("double")), (c, "zero_percent", pct(zeros)),
                    (c, "standard_deviation", F.stddev_samp(d)), (c, "variance", F.var_samp(d))]
        elif kind == "boolean":
            out += [(c, "count_true", F.count_if(col).cast("double")),
                    (c, "count_false", F.count_if(~col).cast("double"))]
    return out


def daily_profile(stg: DataFrame, columns: dict[str, str]) -> DataFrame:
    """One wide aggregate per day, unpivoted to (bucket_date, column, metric, value)."""
    metrics = _profile_metrics(columns)
    aliases = [f"m{i}" for i in range(len(metrics))]
    wide = (stg.filter(F.col("transaction_timestamp").isNotNull())
            .groupBy(F.to_date("transaction_timestamp").alias("bucket_date"))
            .agg(*[expr.alias(a) for (_, _, expr), a in zip(metrics, aliases)]))
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(m).alias("metric_name"),
                                 F.col(a).cast("double").alias("metric_value"))
                        for (c, m, _), a in zip(metrics, aliases)])
    return wide.select("bucket_date", F.inline(entries))


def score_profile(profile: DataFrame, **kw) -> DataFrame:
    """Every series of a ``daily_profile``, scored."""
    return score(profile, ["column_name", "metric_name"], "bucket_date", **kw).select(
        "bucket_date", "column_name", "metric_name", "metric_value", "z_score", "is_anomalous")


def score_column(profile: DataFrame, column: str, metrics=("average", "null_count"), **kw) -> DataFrame:
    """Chosen metrics of one column of a ``daily_profile``, each series scored."""
    chosen = profile.filter((F.col("column_name") == column) & F.col("metric_name").isin(*metrics))
    return score_profile(chosen, **kw).drop("column_name")


def all_columns_anomalies(stg: DataFrame, **kw) -> DataFrame:
    """Daily profile of every staged transaction column, every series scored."""
    return score_profile(daily_profile(stg, PROFILED_COLUMNS), **kw)


def column_anomalies(stg: DataFrame, column: str = "value_eth", metrics=("average", "null_count"), **kw) -> DataFrame:
    """Chosen daily metrics of one column, each series scored."""
    return score_column(daily_profile(stg, {column: "number"}), column, metrics, **kw)
