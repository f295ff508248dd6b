"""Hashed surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text that stands in for a NULL field inside a surrogate key, so that keys
# match those made by the SQL macro the warehouse models use.
SURROGATE_KEY_NULL = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*columns) -> Column:
    """Lower-case hex MD5 of the fields' texts joined by '-', NULL as a sentinel."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(SURROGATE_KEY_NULL))
             for c in columns]
    return F.md5(F.concat_ws("-", *parts))


def add_surrogate_key(df: DataFrame, fields, out: str = "surrogate_key") -> DataFrame:
    return df.withColumn(out, surrogate_key(*fields))
