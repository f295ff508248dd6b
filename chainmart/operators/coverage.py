"""Block ranges that the landed replies of a wallet never covered.

A reply holds at most the newest ``REPLY_LIMIT`` rows, so the lowest block of
a full reply may be cut off and everything below it is unknown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainmart.functions.amounts import is_plain_integer
from chainmart.sources.explorer import ENVELOPE, OK, outcomes_of

REPLY_LIMIT = 100
# Ranges are compared within buckets of this many blocks, so that a wallet
# fetched very often is spread over tasks.
BUCKET_BLOCKS = 100_000
GROUP = ["wallet_address", "action"]


def reply_ranges(parsed: DataFrame) -> DataFrame:
    """Per successful reply with a block number: what it covers.

    ``parsed`` holds replies from ``with_envelope``. A reply covers the blocks
    above ``after`` up to ``highest``. Block numbers that are missing, not
    plain integers or beyond a bigint are ignored.
    """
    ok = outcomes_of(parsed, extra=["_result"]).filter(F.col("outcome") == OK)
    texts = F.transform("_result", lambda element: F.from_json(element, ENVELOPE)["blockNumber"])
    blocks = F.transform(F.filter(texts, is_plain_integer), lambda text: text.try_cast("bigint"))
    return (ok.select(F.lower("wallet_address").alias("wallet_address"), "action",
                      F.array_min(blocks).alias("lowest"), F.array_max(blocks).alias("highest"),
                      (F.col("row_count") >= REPLY_LIMIT).alias("full"))
            .filter(F.col("highest").isNotNull())
            .select(*GROUP, F.when(F.col("full"), F.col("lowest")).otherwise(F.lit(-1)).cast("bigint").alias("after"),
                    "highest"))


def coverage_gaps(ranges: DataFrame) -> DataFrame:
    """The longest runs of blocks, from 0 to a group's highest, in no range."""
    ends = ranges.groupBy(*GROUP).agg(F.max("highest").alias("after")).withColumn("highest", F.col("after"))
    spans = (ranges.filter(F.col("after") < F.col("highest")).unionByName(ends)
             .groupBy(*GROUP, "after").agg(F.max("highest").alias("highest"))
             .withColumn("bucket", F.floor(F.col("after") / BUCKET_BLOCKS)))
    earlier_buckets = Window.partitionBy(*GROUP).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (spans.groupBy(*GROUP, "bucket").agg(F.max("highest").alias("highest"))
               .select(*GROUP, "bucket", F.max("highest").over(earlier_buckets).alias("carried")))
    earlier = Window.partitionBy(*GROUP, "bucket").orderBy("after").rowsBetween(Window.unboundedPreceding, -1)
    covered_to = F.greatest(F.lit(-1).cast("bigint"), F.col("carried"), F.max("highest").over(earlier))
    return (spans.join(carried, [*GROUP, "bucket"])
            .withColumn("covered_to", covered_to)
            .filter(F.col("after") > F.col("covered_to"))
            .select(*GROUP, (F.col("covered_to") + 1).alias("gap_start_block"), F.col("after").alias("gap_end_block")))
