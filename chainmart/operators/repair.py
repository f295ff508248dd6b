"""Repair of warehouse tables: one row per key, no missing values where none are allowed, and a log of every change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainmart.functions.addresses import ascii_lower
from chainmart.tables import EPOCH, ts_lit


def judge_rows(rows: DataFrame, key: str, required: list[str], defaults: dict[str, Column]) -> DataFrame:
    """Mark each row with what a repair does to it: _action, _kept_id and _reason, all NULL for sound rows.

    Rows without one of the ``required`` columns are quarantined. Of the others with the same ``key``, whatever its case,
    the one loaded last stays, then that with the greatest id; the rest is merged into it. In rows that stay, missing
    values take their ``defaults``; such rows are filled.
    """
    missing = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(f"{c} is missing")) for c in required])
    marked = rows.withColumn("_reason", missing)
    copies = Window.partitionBy(F.col("_reason").isNull(), ascii_lower(key)).orderBy(
        F.coalesce("loaded_at", ts_lit(EPOCH)).desc(), F.col("id").desc())
    marked = marked.withColumns({"_copy": F.row_number().over(copies), "_first": F.first("id").over(copies)})
    quarantined, merged = F.col("_reason").isNotNull(), F.col("_copy") > 1
    incomplete = F.greatest(*[F.col(c).isNull() for c in defaults], F.lit(False))
    action = F.when(quarantined, F.lit("quarantined")).when(merged, F.lit("merged")).when(incomplete, F.lit("filled"))
    reason = F.when(merged & ~quarantined, F.lit(f"same {key} as a later load")).otherwise(F.col("_reason"))
    return marked.withColumns({"_action": action, "_reason": reason, "_kept_id": F.when(~quarantined, F.col("_first"))}).drop("_copy", "_first")


def repaired(judged: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """The rows that stay, with their missing values filled in."""
    kept = judged.filter(F.col("_action").isNull() | (F.col("_action") == "filled")).drop("_action", "_reason", "_kept_id")
    return kept.withColumns({c: F.coalesce(F.col(c), value).cast(kept.schema[c].dataType) for c, value in defaults.items()})


def change_log(judged: DataFrame, table: str) -> DataFrame:
    """One row per row that was changed or taken out."""
    return judged.filter(F.col("_action").isNotNull()).select(
        F.lit(table).alias("table_name"), "id", F.col("_action").alias("action"), F.col("_kept_id").alias("kept_id"))
