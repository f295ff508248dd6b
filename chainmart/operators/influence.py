"""Influence of addresses in the network of transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmart.session import shared_dir

# Share of an address's score that it passes on to those it sends to.
DAMPING = 0.85
# Rounds per checkpoint, and the largest relative change in the last of them
# at which the scores count as settled.
ROUNDS = 5
SETTLED = 5e-6


def links(payments: DataFrame) -> DataFrame:
    """Number of transfers per sender and receiver; transfers to oneself don't count."""
    return (payments.filter(F.col("from_address") != F.col("to_address"))
            .groupBy("from_address", "to_address").agg(F.count(F.lit(1)).alias("transfers")))


def _passed_on(flows: DataFrame, scores: DataFrame) -> DataFrame:
    """What each address receives from the senders in ``scores`` (address, score), link by link."""
    return (flows.join(scores.withColumnRenamed("address", "from_address"), "from_address")
            .select(F.col("to_address").alias("address"), (F.col("share") * F.col("score")).alias("score")))


def _relay_scores(flows: DataFrame, fixed: DataFrame) -> DataFrame:
    """Scores of the addresses that both receive and send, found by repetition.

    ``fixed`` holds the part of each score that never changes. Every round is
    one join and one sum. Scores only rise, and the change shrinks by at least
    the damping from round to round.
    """
    scores, change = fixed, 1.0
    while change > SETTLED:
        for _ in range(ROUNDS - 1):
            scores = fixed.unionByName(_passed_on(flows, scores)).groupBy("address").agg(F.sum("score").alias("score"))
        before = scores.select("address", F.lit(0.0).alias("score"), F.col("score").alias("before"))
        added = fixed.unionByName(_passed_on(flows, scores)).withColumn("before", F.lit(0.0))
        settled = (added.unionByName(before).groupBy("address")
                   .agg(F.sum("score").alias("score"), F.max("before").alias("before")).checkpoint())
        change = settled.agg(F.max(F.abs(F.col("score") - F.col("before")) / F.col("score"))).collect()[0][0] or 0.0
        scores = settled.select("address", "score")
    return scores


def address_influence(links: DataFrame) -> DataFrame:
    """Score of every address: high if it receives from addresses that score high.

    An address passes on 85 % of its score, divided by the number of its
    transfers to each receiver; the rest, and what addresses that send nothing
    hold, is spread evenly. That even part is the same for all, so scores are
    first found in units of it and then divided by their sum. Only addresses
    that both receive and send need repeated rounds: the others' scores follow
    from one pass. ``links`` is read every round and should be a written table.
    """
    shared_dir(links.sparkSession)
    sent = links.select(F.col("from_address").alias("address"), F.lit(0).cast("bigint").alias("received"), F.col("transfers").alias("sent"))
    received = links.select(F.col("to_address").alias("address"), F.col("transfers").alias("received"), F.lit(0).cast("bigint").alias("sent"))
    addresses = (sent.unionByName(received).groupBy("address")
                 .agg(F.sum("received").alias("transfers_in"), F.sum("sent").alias("transfers_out")).checkpoint())

    one = F.lit(1.0).alias("score")
    relays = addresses.filter((F.col("transfers_in") > 0) & (F.col("transfers_out") > 0))
    senders = addresses.select(F.col("address").alias("from_address"), "transfers_out",
                               (F.col("transfers_in") > 0).alias("from_relay"))
    receivers = addresses.select(F.col("address").alias("to_address"), (F.col("transfers_out") > 0).alias("to_relay"))
    flows = (links.join(senders, "from_address").join(receivers, "to_address")
             .select("from_address", "to_address", "from_relay", "to_relay",
                     (DAMPING * F.col("transfers") / F.col("transfers_out")).alias("share")).checkpoint())
    sources = addresses.filter(F.col("transfers_in") == 0).select("address", one)
    fixed = (relays.select("address", one)
             .unionByName(_passed_on(flows.filter("to_relay and not from_relay"), sources))
             .groupBy("address").agg(F.sum("score").alias("score")).checkpoint())
    found = sources.unionByName(_relay_scores(flows.filter("to_relay and from_relay"), fixed))

    ends = addresses.filter(F.col("transfers_out") == 0).select("address", one)
    scores = (found.unionByName(ends).unionByName(_passed_on(flows.filter("not to_relay"), found))
              .groupBy("address").agg(F.sum("score").alias("score")).checkpoint())
    total = scores.agg(F.sum("score")).collect()[0][0]
    return addresses.join(scores, "address").select("address", "transfers_in", "transfers_out",
                                                    (F.col("score") / F.lit(total)).alias("score"))
