"""Counterparty discovery: parties seen in fetched data that could be tracked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmart.functions.addresses import ADDRESS_LENGTH


def discover_counterparties(elements: DataFrame) -> DataFrame:
    """Distinct lower-cased senders and receivers of exactly 42 characters."""
    parties = elements.select(F.explode(F.array(F.lower("from_address"), F.lower("to_address"))).alias("address"))
    return (parties.filter(F.col("address").isNotNull() & (F.length("address") == ADDRESS_LENGTH))
            .distinct())


def party_counts(transactions: DataFrame) -> DataFrame:
    """Per exact address, rows where it is sender or receiver (a self-transfer once).

    Parties are exploded and counted before meeting any address list, so a
    hot address is combined map-side; there is no OR join.
    """
    parties = transactions.select(
        F.explode(F.array_distinct(F.array("from_address", "to_address"))).alias("address"))
    return parties.filter(F.col("address").isNotNull()).groupBy("address").agg(F.count(F.lit(1)).alias("tx_count"))


def counterparty_tx_counts(addresses: DataFrame, transactions: DataFrame) -> DataFrame:
    counts = party_counts(transactions)
    return (addresses.join(counts, "address", "left")
            .select("address", F.coalesce("tx_count", F.lit(0)).cast("bigint").alias("tx_count")))


def discovery_rounds(tracked: DataFrame, transactions: DataFrame, max_rounds: int = 5) -> DataFrame:
    """Expand the tracked set round by round along transaction edges.

    ``tracked``: column ``address`` (round 0). ``transactions``: columns
    ``from_address`` and ``to_address``. In round r, the other parties of rows
    touching a tracked address join the set unless already tracked; parties
    must be non-empty and 42 characters long. Stops when a round adds nothing.

    Each round is a join of the edge list (both directions, deduplicated and
    cached once) with the newest frontier only; the frontier and the tracked
    set are checkpointed so that lineage stays one round deep.
    """
    spark = tracked.sparkSession
    from chainmart.session import shared_dir
    shared_dir(spark)
    a = transactions.select(F.col("from_address").alias("src"), F.col("to_address").alias("dst"))
    edges = (a.unionByName(a.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
             .filter(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.length("dst") == ADDRESS_LENGTH) & (F.col("src") != F.col("dst")))
             .distinct())
    edges = edges.checkpoint(eager=True)
    seen = tracked.select("address").filter(F.col("address").isNotNull()).distinct() \
        .withColumn("round", F.lit(0)).checkpoint(eager=True)
    frontier = seen.select("address")
    for r in range(1, max_rounds + 1):
        reached = (frontier.join(edges, frontier["address"] == edges["src"])
                   .select(F.col("dst").alias("address")).distinct())
        new = reached.join(seen.select("address"), "address", "left_anti").checkpoint(eager=True)
        if new.isEmpty():
            break
        seen = seen.unionByName(new.withColumn("round", F.lit(r))).checkpoint(eager=True)
        frontier = new
    return seen
