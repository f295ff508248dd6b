"""How wallets behave: weekly retention and segments of similar activity."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainmart.operators.models import failure_rate_pct

SEGMENTS = 5
# Clusterings tried from different starting points; the tightest is kept.
STARTS = 6
COORDINATES = {"count_scale": "actual_tx_count", "sent_scale": "total_sent_eth", "received_scale": "total_received_eth"}


def wallet_retention(stg: DataFrame) -> DataFrame:
    """Per week of first activity, the wallets active again in each later week.

    Rows are first reduced to one per wallet and week; weeks start on Monday.
    """
    active = (stg.filter(F.col("wallet_address").isNotNull() & F.col("transaction_timestamp").isNotNull())
              .select("wallet_address", F.trunc(F.to_date("transaction_timestamp"), "week").alias("week")).distinct())
    cohort = F.min("week").over(Window.partitionBy("wallet_address"))
    weekly = (active.withColumn("cohort_week", cohort).groupBy("cohort_week", "week")
              .agg(F.count(F.lit(1)).alias("active_wallets")))
    # every wallet is active in its first week, so that week counts the cohort
    size = F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("active_wallets"))).over(
        Window.partitionBy("cohort_week"))
    return weekly.withColumn("cohort_size", size).select(
        "cohort_week", F.expr("int(datediff(week, cohort_week) div 7)").alias("weeks_since"), "cohort_size",
        "active_wallets", failure_rate_pct(F.col("active_wallets"), F.col("cohort_size")).alias("retention_pct"))


def _centres(points: DataFrame) -> list[list[float]]:
    """Centres of the tightest clustering of counted distinct points.

    Points are placed and ordered by their values, so that a seed picks the
    same starting points again; rounding hides the order of summation.
    """
    names = list(COORDINATES)
    few = points.select(*names).limit(SEGMENTS + 1).collect()
    if len(few) <= SEGMENTS:
        return sorted(list(r) for r in few)
    partitions = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = points.repartition(partitions, *names).sortWithinPartitions(*names)
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(placed).select("features", "wallets").persist()
    try:
        models = [KMeans(k=SEGMENTS, seed=seed, maxIter=40, weightCol="wallets").fit(vectors) for seed in range(STARTS)]
        best = min(models, key=lambda m: round(m.summary.trainingCost, 6))
        return sorted([round(float(x), 9) for x in centre] for centre in best.clusterCenters())
    finally:
        vectors.unpersist()


def wallet_segments(activity: DataFrame) -> DataFrame:
    """Active wallets in up to five segments of similar count, sent and received.

    Each measure ``x`` counts as ``log10(1 + x)``; NULL and negative ones as 0.
    Segments are numbered by rising mean transaction count. With at most five
    distinct points each is its own segment. ``activity`` is read several
    times and should be a written table.
    """
    scaled = {name: F.log10(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)) + 1)
              for name, c in COORDINATES.items()}
    wallets = activity.filter("is_active").select("wallet_id", "wallet_address", *[c.alias(n) for n, c in scaled.items()])
    centres = _centres(wallets.groupBy(*COORDINATES).agg(F.count(F.lit(1)).cast("double").alias("wallets")))
    if not centres:
        return wallets.select("wallet_id", "wallet_address", F.lit(1).alias("segment"))

    distances = F.array(*[sum(((F.col(n) - F.lit(x)) ** 2 for n, x in zip(COORDINATES, centre)), F.lit(0.0))
                          for centre in centres])
    near = (wallets.withColumn("_distances", distances)
            .withColumn("nearest", F.array_position("_distances", F.array_min("_distances")).cast("int")))
    means = near.groupBy("nearest").agg(F.avg("count_scale").alias("mean")).collect()
    ordered = [r["nearest"] for r in sorted(means, key=lambda r: (r["mean"], r["nearest"]))]
    segment = F.array_position(F.array(*[F.lit(n) for n in ordered]), F.col("nearest")).cast("int")
    return near.select("wallet_id", "wallet_address", segment.alias("segment"))
