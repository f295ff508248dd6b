"""Follow funds from one address through later transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmart.session import shared_dir


def payments(stg: DataFrame) -> DataFrame:
    """Staged transactions that moved an amount between two known parties."""
    def known(c):
        return F.col(c).isNotNull() & (F.col(c) != "")

    return (stg.filter((F.col("value_eth") > 0) & ~F.coalesce("is_error", F.lit(False))
                       & known("from_address") & known("to_address"))
            .select("transaction_hash", "from_address", "to_address", "value_eth", "transaction_timestamp"))


def transfers(stg: DataFrame) -> DataFrame:
    """Payments whose time is known."""
    return payments(stg).filter(F.col("transaction_timestamp").isNotNull())


def busiest_sender(moves: DataFrame) -> str | None:
    """The sender of the most transfers, then the smallest address."""
    top = (moves.groupBy("from_address").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("from_address").asc()).limit(1).collect())
    return top[0]["from_address"] if top else None


def trace_funds(moves: DataFrame, source: str | None) -> DataFrame:
    """Every address that funds of ``source`` can have reached, and when first.

    A transfer carries funds when ``source`` sends it, or when its sender got
    carried funds strictly earlier. Each round passes on only the addresses
    whose earliest time has just improved, so the number of rounds is the
    number of hops of the longest earliest route. ``moves`` is read once a
    round and should be a written table.
    """
    spark = moves.sparkSession
    shared_dir(spark)
    moves = moves.filter(F.col("to_address") != F.lit(source))
    from_source = F.col("from_address") == F.lit(source)
    hops = moves.select(F.col("from_address").alias("address"), "to_address", "transaction_timestamp")
    reached = (moves.filter(from_source).groupBy(F.col("to_address").alias("address"))
               .agg(F.min("transaction_timestamp").alias("reached_at"))
               .withColumn("improved", F.lit(True)).checkpoint())
    while not reached.filter("improved").isEmpty():
        passed_on = (reached.filter("improved").join(hops, "address")
                     .filter(F.col("transaction_timestamp") > F.col("reached_at"))
                     .groupBy(F.col("to_address").alias("address"))
                     .agg(F.min("transaction_timestamp").alias("reached_at")))
        known = reached.select("address", "reached_at", F.col("reached_at").alias("before"))
        reached = (known.unionByName(passed_on.withColumn("before", F.lit(None).cast("timestamp_ntz")))
                   .groupBy("address").agg(F.min("reached_at").alias("reached_at"), F.max("before").alias("before"))
                   .select("address", "reached_at",
                           (F.col("before").isNull() | (F.col("reached_at") < F.col("before"))).alias("improved"))
                   .checkpoint())

    senders = reached.select(F.col("address").alias("from_address"), F.col("reached_at").alias("funded_at"))
    arrivals = reached.select(F.col("address").alias("to_address"), F.col("reached_at").alias("transaction_timestamp"))
    first = moves.join(arrivals, ["to_address", "transaction_timestamp"]).join(senders, "from_address", "left")
    carried = first.filter(from_source | (F.col("transaction_timestamp") > F.col("funded_at")))
    return (carried.groupBy(F.col("to_address").alias("address"), F.col("transaction_timestamp").alias("reached_at"))
            .agg(F.min(F.struct("transaction_hash", "from_address", "value_eth")).alias("first"))
            .select("address", "reached_at", "first.*"))
