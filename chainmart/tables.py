"""Table access and shared literals.

A table folder holds one Parquet file or folder per table, named
``<table>.parquet``. Jobs receive the folder as an argument.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Default run time of the jobs that stamp rows, as UTC wall-clock text.
DEFAULT_RUN_TS = "2024-05-03 00:00:00"

EPOCH = "1970-01-01 00:00:00"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def ts_lit(value) -> Column:
    """A ``timestamp_ntz`` literal from text or a naive datetime."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if not isinstance(value, str):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


# Last whole epoch second that a timestamp in microseconds can hold.
MAX_EPOCH_SECONDS = (2 ** 63 - 1) // 10 ** 6 - 1


def epoch_seconds_to_ts(seconds: Column) -> Column:
    """Whole epoch seconds (not negative) as UTC ``timestamp_ntz``, independent
    of the session zone; NULL beyond what the type holds."""
    held = F.when(seconds <= MAX_EPOCH_SECONDS, seconds)
    return ts_lit(EPOCH) + F.make_dt_interval(F.floor(held / 86400).cast("int"), F.lit(0), F.lit(0),
                                              (held % 86400).cast("decimal(18,6)"))


def micros_between(a: Column, b: Column) -> Column:
    """Microseconds from ``a`` to ``b`` (``timestamp_ntz``). ``timestamp_diff``
    would take both through the session zone and its clock changes."""
    return ((b - a).cast("interval second").cast("decimal(20,6)") * 1_000_000).cast("bigint")


def ts_to_epoch_seconds(ts: Column) -> Column:
    """Seconds since the epoch of a ``timestamp_ntz`` as a double, zone-independent."""
    return micros_between(ts_lit(EPOCH), ts).cast("double") / 1e6


def mark_time(sync_marks: DataFrame, mark_id: str):
    """The stored time of one sync mark, or None when the row is absent.

    Only this single scalar reaches the driver; comparisons take it as a literal.
    """
    rows = (sync_marks.filter(F.col("mark_id") == mark_id)
            .agg(F.max("mark_time").alias("t")).collect())
    return rows[0]["t"] if rows else None
