"""How stored wallet records changed over time, rebuilt from the events that changed them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainmart.functions.addresses import request_valid


def wallet_record_history(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One version of a wallet's record per event that set something in it.

    ``requests`` are wallet requests, ``outcomes`` the classified transaction replies with their landing times. A valid
    registration sets the record anew. A fetch request or a reply adds a wallet that isn't stored yet. A successful reply
    sets the count and the time of the last update. So only registrations, successful replies and the first event of an
    address count, and each version follows from the newest event that set its times. Addresses are lower-cased; at
    equal times requests come first, then the order of arrival decides. Events of one address are sorted in one task,
    which may spill.
    """
    address = F.lower("address")
    valid = (F.col("kind") == "register") & request_valid(address)
    asked = requests.filter(valid | (F.col("kind") == "fetch")).select(
        address.alias("address"), F.col("requested_at").alias("at"), F.lit(0).alias("source"), F.col("request_id").alias("arrival"),
        valid.alias("anew"), F.lit(None).cast("int").alias("found"))
    told = outcomes.select(
        F.lower("wallet_address").alias("address"), F.col("landed_at").alias("at"), F.lit(1).alias("source"), F.col("seq").alias("arrival"),
        F.lit(False).alias("anew"), F.when(F.col("outcome") == "ok", F.col("row_count")).cast("int").alias("found"))
    in_order = Window.partitionBy("address").orderBy("at", "source", "arrival")
    events = asked.unionByName(told).filter(F.col("address").isNotNull()).withColumn("first", F.row_number().over(in_order) == 1)
    effective = events.filter(F.col("anew") | F.col("first") | F.col("found").isNotNull())
    added = F.last(F.when(F.col("anew") | F.col("first"), F.col("at")), ignorenulls=True).over(in_order)
    return effective.select(
        "address", F.row_number().over(in_order).alias("version"), F.col("at").alias("valid_from"), F.lead("at").over(in_order).alias("valid_to"),
        added.alias("added_at"), F.col("at").alias("last_updated"), F.coalesce("found", F.lit(0)).alias("transaction_count"))
