"""Dense, ordered, rerun-stable row ids above a current maximum.

A global ``row_number`` would run in one task. Instead rows are
range-partitioned on the order key (balanced by sampling, so a hot key value
is split by the key's later columns), numbered inside each partition, and
shifted by the sizes of the partitions before them. Only one count per
partition reaches the driver. The partitioned rows are checkpointed to the
shared folder first, so the counts and the numbering see the same partitions
even if a task is retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainmart.session import shared_dir


def current_max_id(df: DataFrame, column: str = "id") -> int:
    """The largest id of a table, 0 when it is empty."""
    row = df.agg(F.max(column).alias("m")).collect()[0]
    return int(row["m"] or 0)


def assign_ids(rows: DataFrame, order: list[Column], start_after: int, id_col: str = "id",
               num_partitions: int | None = None) -> DataFrame:
    """Number ``rows`` ``start_after + 1, + 2, ...`` in ``order``.

    ``order`` must be a total order over ``rows`` (end it with a unique key)
    so that reruns give the same ids.
    """
    spark = rows.sparkSession
    shared_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    pid = F.spark_partition_id()
    ranged = (rows.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn("_pid", pid)
              .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)))
    ranged = ranged.checkpoint(eager=True)
    sizes = {r["_pid"]: r["c"] for r in ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("c")).collect()}
    offsets, total = [], 0
    for p in range(n):
        offsets.append(total)
        total += int(sizes.get(p, 0))
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), F.col("_pid") + 1)
    return (ranged.withColumn(id_col, F.lit(int(start_after)).cast("bigint") + offset + F.col("_pos") + 1)
            .drop("_pid", "_pos"))
