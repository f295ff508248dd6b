"""Declared data-quality checks and the quality report.

Checks return failing rows (an empty result passes). The report runs all
declared checks of a build: uniqueness and not-null checks are answered by
one aggregate per kind over all tables, not one job per check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Declared uniqueness checks: (table, column).
UNIQUE_CHECKS = [
    ("wallets", "id"), ("wallets", "address"),
    ("transactions", "id"), ("transactions", "hash"),
    ("stg_wallets", "wallet_id"), ("stg_wallets", "wallet_address"),
    ("stg_transactions", "transaction_id"), ("stg_transactions", "transaction_hash"),
    ("int_daily_transactions", "transaction_date"),
    ("fct_wallet_activity", "wallet_id"),
    ("dim_wallets", "wallet_id"),
    ("daily_transaction_summary", "transaction_date"),
    ("transactions_append", "transaction_id"),
    ("ods_wallets", "wallet_id"), ("ods_wallets", "wallet_address"),
    ("ods_transactions", "transaction_id"), ("ods_transactions", "transaction_hash"),
]

# Declared not-null checks: (table, column).
NOT_NULL_CHECKS = [
    ("wallets", "id"), ("wallets", "address"), ("wallets", "transaction_count"), ("wallets", "loaded_at"),
    ("transactions", "id"), ("transactions", "hash"), ("transactions", "loaded_at"),
    ("stg_wallets", "wallet_id"), ("stg_wallets", "wallet_address"),
    ("stg_transactions", "transaction_id"), ("stg_transactions", "transaction_hash"),
    ("stg_transactions", "transaction_timestamp"),
    ("int_wallet_transactions", "wallet_id"), ("int_wallet_transactions", "wallet_address"),
    ("int_daily_transactions", "transaction_date"),
    ("fct_wallet_activity", "wallet_id"), ("fct_wallet_activity", "wallet_address"),
    ("dim_wallets", "wallet_id"),
    ("daily_transaction_summary", "transaction_date"),
    ("transactions_append", "transaction_id"), ("transactions_append", "transaction_hash"),
    ("ods_wallets", "wallet_id"), ("ods_wallets", "wallet_address"),
    ("ods_transactions", "transaction_id"), ("ods_transactions", "transaction_hash"),
    ("ods_transactions", "transaction_timestamp"),
]

# Declared monitors: (table, column, check name, severity).
MONITORS = [
    ("stg_wallets", None, "volume_anomalies", "error"),
    ("stg_transactions", None, "freshness_anomalies", "error"),
    ("stg_transactions", None, "event_freshness_anomalies", "warn"),
    ("stg_transactions", None, "all_columns_anomalies", "warn"),
    ("stg_transactions", "value_eth", "column_anomalies", "warn"),
    ("fct_wallet_activity", "is_active", "dimension_anomalies", "error"),
]

REPORT_COLUMNS = ["table_name", "column_name", "check_name", "severity", "failures", "status"]


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring more than once, with their counts."""
    return (df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") > 1))


def check_not_null(tables: dict[str, DataFrame], checks) -> DataFrame:
    """NULL row count per checked column, also of empty tables.

    One aggregate per table counts for all its checked columns.
    """
    by_table: dict[str, list[str]] = {}
    for t, c in checks:
        by_table.setdefault(t, []).append(c)
    parts = [tables[t].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).select(F.inline(F.array(*[
        F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("null_rows"))
        for c in cols]))) for t, cols in by_table.items()]
    counts = reduce(DataFrame.unionByName, parts)
    return counts.withColumn("passed", F.col("null_rows") == 0)


def check_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Non-NULL values outside the accepted list, with counts (as text)."""
    accepted = [str(v).lower() if isinstance(v, bool) else str(v) for v in values]
    text = F.lower(F.col(column).cast("string")) if df.schema[column].dataType.typeName() == "boolean" \
        else F.col(column).cast("string")
    return (df.filter(F.col(column).isNotNull() & ~text.isin(*accepted))
            .groupBy(text.alias("value")).agg(F.count(F.lit(1)).alias("occurrences")))


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Non-NULL child keys without a parent row, with the number of child rows."""
    keys = parent.select(F.col(field).alias(column)).filter(F.col(column).isNotNull()).distinct()
    return (child.filter(F.col(column).isNotNull()).join(keys, column, "left_anti")
            .groupBy(column).agg(F.count(F.lit(1)).alias("occurrences")))


def _short_value(column: str) -> Column:
    """A value as at most 16 bytes that tell it apart: its text, or the MD5 of a longer one."""
    text = F.col(column).cast("string")
    return F.when(F.octet_length(text) < 16, text.cast("binary")).otherwise(F.unhex(F.md5(text)))


def unique_failures(tables: dict[str, DataFrame], checks=UNIQUE_CHECKS) -> list[tuple]:
    """(table, column, "unique", "error", distinct duplicated values) per check.

    All checks are answered by one aggregate over the union of (number of
    the check, value), for which each table is read once; only the per-check
    counts reach the driver.
    """
    by_table: dict[str, list[tuple[int, str]]] = {}
    for i, (t, c) in enumerate(checks):
        by_table.setdefault(t, []).append((i, c))
    parts = [tables[t].select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("number"), _short_value(c).alias("value")) for i, c in columns])))
        .filter(F.col("value").isNotNull()) for t, columns in by_table.items()]
    dup = (reduce(DataFrame.unionByName, parts)
           .groupBy("number", "value").agg(F.count(F.lit(1)).alias("n"))
           .filter(F.col("n") > 1)
           .groupBy("number").agg(F.count(F.lit(1)).cast("bigint").alias("failures")))
    found = {r["number"]: r["failures"] for r in dup.collect()}
    return [(t, c, "unique", "error", int(found.get(i, 0))) for i, (t, c) in enumerate(checks)]


def with_status(df: DataFrame) -> DataFrame:
    return df.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass"))
                         .when(F.col("severity") == "warn", F.lit("warn")).otherwise(F.lit("fail")))


def newest_bucket_flags(scored: DataFrame, bucket: str | None) -> DataFrame:
    """Flagged points in the newest bucket of a monitor's output, as one count.

    ``bucket=None`` means the output already holds only the newest run.
    """
    flags = F.count_if(F.col("is_anomalous")).cast("bigint").alias("failures")
    if bucket is None:
        return scored.agg(flags)
    return (scored.groupBy(bucket).agg(flags)
            .agg(F.coalesce(F.max_by("failures", bucket), F.lit(0).cast("bigint")).alias("failures")))
