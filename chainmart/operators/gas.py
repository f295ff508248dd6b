"""Gas fees per sender and month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainmart.functions.amounts import wei_to_eth

SENDER_MONTH = ["from_address", "month"]
# Gas prices are ranked within buckets of this many wei, so that the prices
# of one busy sender are spread over tasks.
BUCKET_WEI = 1_000_000_000


def gas_price_totals(stg: DataFrame) -> DataFrame:
    """Rows and gas per sender, month and gas price: all that the report needs."""
    gas = F.col("gas_used").cast("decimal(20,0)")
    return (stg.filter(F.col("from_address").isNotNull() & F.col("transaction_timestamp").isNotNull())
            .groupBy("from_address", F.trunc(F.to_date("transaction_timestamp"), "month").alias("month"), "gas_price")
            .agg(F.count(F.lit(1)).alias("transactions"), F.sum(gas).alias("gas"),
                 F.sum(F.when(F.col("is_error"), gas)).alias("failed_gas")))


def _fee(gas: str) -> Column:
    """Fee in wei of one price's gas; none without gas or price."""
    price = F.col("gas_price").cast("decimal(19,0)")
    return F.when(F.col(gas).isNull() | price.isNull(), F.lit(0).cast("decimal(38,0)")).otherwise(
        F.try_multiply(F.col(gas), price).cast("decimal(38,0)"))


def median_gas_prices(price_totals: DataFrame) -> DataFrame:
    """Exact median gas price per sender and month, from counted prices.

    The bucket that holds a middle rank is found from bucket counts; only its
    prices are ranked.
    """
    priced = (price_totals.filter(F.col("gas_price").isNotNull())
              .withColumn("bucket", F.floor(F.col("gas_price") / BUCKET_WEI)))
    group = Window.partitionBy(*SENDER_MONTH)
    upto = group.orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    buckets = (priced.groupBy(*SENDER_MONTH, "bucket").agg(F.sum("transactions").alias("n"))
               .withColumns({"total": F.sum("n").over(group), "before": F.sum("n").over(upto) - F.col("n")})
               .withColumns({"low": F.expr("(total + 1) div 2"), "high": F.expr("total div 2 + 1")})
               .filter((F.col("before") < F.col("high")) & (F.col("before") + F.col("n") >= F.col("low"))))
    in_bucket = Window.partitionBy(*SENDER_MONTH, "bucket").orderBy("gas_price").rowsBetween(Window.unboundedPreceding, 0)
    last = F.col("before") + F.sum("transactions").over(in_bucket)
    ranked = priced.join(buckets, [*SENDER_MONTH, "bucket"]).withColumn("last", last)

    def holds(rank: str) -> Column:
        return (F.col("last") >= F.col(rank)) & (F.col("last") - F.col("transactions") < F.col(rank))

    price = F.col("gas_price").cast("decimal(20,0)")
    return (ranked.groupBy(*SENDER_MONTH)
            .agg(F.max(F.when(holds("low"), price)).alias("lower"), F.max(F.when(holds("high"), price)).alias("upper"))
            .select(*SENDER_MONTH, ((F.col("lower") + F.col("upper")) / 2).cast("double").alias("median_gas_price")))


def gas_fee_report(price_totals: DataFrame) -> DataFrame:
    """Fees paid, fees lost on failed transactions and the median gas price.

    Fees are exact to the last wei; a fee total beyond ``decimal(38,18)`` is NULL.
    """
    fees = (price_totals.groupBy(*SENDER_MONTH)
            .agg(F.sum("transactions").alias("transaction_count"),
                 wei_to_eth(F.try_sum(_fee("gas"))).alias("fee_eth"),
                 wei_to_eth(F.try_sum(_fee("failed_gas"))).alias("failed_fee_eth")))
    return (fees.join(median_gas_prices(price_totals), SENDER_MONTH, "left")
            .select(*SENDER_MONTH, "transaction_count", "fee_eth", "failed_fee_eth", "median_gas_price"))
