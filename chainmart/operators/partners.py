"""Wallets that deal with largely the same counterparties."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainmart.functions.packing import unpacked, with_packed

# Partners known to equally many wallets are told apart in this many parts.
PARTS = 16
# Whole numbers of 64 bits that sum up a wallet's partners.
MARKS = [f"mark_{i}" for i in range(16)]


def wallet_partners(stg: DataFrame) -> DataFrame:
    """Distinct (wallet, partner): the other party of each of a wallet's transactions."""
    wallet, sender = F.col("wallet_address"), F.col("from_address")
    partner = F.when(sender == wallet, F.col("to_address")).otherwise(sender)
    return (stg.filter(wallet != "").select(wallet.alias("wallet"), partner.alias("partner"))
            .filter((F.col("partner") != "") & (F.col("partner") != F.col("wallet"))).distinct())


def _at_least(share: float, of: Column) -> Column:
    """The smallest whole number that is not below ``share`` of a count."""
    return F.ceil(F.lit(share) * of - F.lit(1e-9))


def _marks() -> list[Column]:
    """Every partner switches one bit: two sets differ in at least as many partners as their marks in bits."""
    bit = F.pmod(F.xxhash64("partner"), F.lit(64 * len(MARKS)))
    one = F.call_function("shiftleft", F.lit(1).cast("bigint"), (bit % 64).cast("int"))
    return [F.bit_xor(F.when(F.floor(bit / 64) == i, one).otherwise(F.lit(0).cast("bigint"))).alias(m) for i, m in enumerate(MARKS)]


def _rare_partners(partners: DataFrame, min_shared: int, min_similarity: float) -> DataFrame:
    """Per wallet, its rarest partners: all but so few that two similar wallets must share one of these.

    Partners are ordered by how many wallets they deal with, in slices, so
    that no wallet's partners are sorted in one task. ``size`` counts all
    partners of the wallet, ``before`` those in slices before this partner's
    and ``after`` those in later ones.
    """
    known_to = partners.groupBy("partner").agg(F.count(F.lit(1)).alias("wallets"))
    rows = (partners.join(known_to, "partner")
            .withColumn("part", F.when(F.col("wallets") > 1, F.pmod(F.xxhash64("partner"), F.lit(PARTS))).otherwise(0)))
    slices = rows.groupBy("wallet", "wallets", "part").agg(F.count(F.lit(1)).alias("n"), *_marks())
    wallet = Window.partitionBy("wallet")
    upto = F.sum("n").over(wallet.orderBy("wallets", "part").rowsBetween(Window.unboundedPreceding, 0))
    needed = F.greatest(F.lit(min_shared), _at_least(min_similarity, F.col("size")))
    slices = (slices.withColumns({"size": F.sum("n").over(wallet), "upto": upto, **{m: F.bit_xor(m).over(wallet) for m in MARKS}})
              .withColumns({"before": F.col("upto") - F.col("n"), "after": F.col("size") - F.col("upto")})
              .filter((F.col("before") <= F.col("size") - needed) & (F.col("wallets") > 1)))
    return rows.join(slices, ["wallet", "wallets", "part"]).select("wallet", "partner", "size", "before", "after", *MARKS)


def _candidates(rare: DataFrame, min_shared: int, min_similarity: float) -> DataFrame:
    """Pairs of wallets that share a rare partner and may share enough, with their sizes."""
    def side(x: str) -> DataFrame:
        return rare.select("partner", *[F.col(c).alias(f"{c}_{x}") for c in rare.columns if c != "partner"])

    size_a, size_b = F.col("size_a"), F.col("size_b")
    alike = (size_a >= _at_least(min_similarity, size_b)) & (size_b >= _at_least(min_similarity, size_a))
    needed = F.greatest(F.lit(min_shared), _at_least(min_similarity / (1 + min_similarity), size_a + size_b))
    # The rarest partner that two similar wallets share has all the others at or after it, in both orders.
    early = (F.col("before_a") <= size_a - needed) & (F.col("before_b") <= size_b - needed)
    differ = sum((F.bit_count(F.col(f"{m}_a").bitwiseXOR(F.col(f"{m}_b"))) for m in MARKS), F.lit(0))
    return (side("a").join(side("b"), "partner")
            .filter((F.col("wallet_a") < F.col("wallet_b")) & alike & early & (size_a + size_b - differ >= 2 * needed))
            .groupBy("wallet_a", "wallet_b", "size_a", "size_b")
            .agg(F.count(F.lit(1)).alias("found"), F.min(F.least("after_a", "after_b")).alias("after"))
            .filter(F.col("found") + F.col("after") >= needed).drop("found", "after"))


def related_wallets(partners: DataFrame, min_shared: int = 3, min_similarity: float = 0.2) -> DataFrame:
    """Pairs of wallets with at least ``min_shared`` partners in common that make up ``min_similarity`` of all theirs.

    Exact, also for partners that nearly every wallet deals with: these count,
    but only pairs that share a rarer partner as well are compared. Pairs that
    can't reach the minimum by their sizes, by a short sum of their partners or
    by what they share so far are dropped before their partners are counted.
    ``partners`` is read several times and should be a written table.
    """
    partners = with_packed(partners, ["wallet", "partner"])
    pairs = _candidates(_rare_partners(partners, min_shared, min_similarity), min_shared, min_similarity)
    wallet_a, wallet_b = [F.struct(F.col(f"size_{x}").alias("size"), F.col(f"wallet_{x}").alias("wallet")) for x in "ab"]
    smaller, larger = F.least(wallet_a, wallet_b), F.greatest(wallet_a, wallet_b)
    sides = pairs.select(smaller["wallet"].alias("wallet"), larger["wallet"].alias("other"), (F.col("size_a") + F.col("size_b")).alias("sizes"))
    others = partners.select(F.col("wallet").alias("other"), "partner")
    shared = (sides.join(partners, "wallet").join(others, ["other", "partner"])
              .groupBy("wallet", "other", "sizes").agg(F.count(F.lit(1)).alias("shared_partners")))
    similarity = F.col("shared_partners") / (F.col("sizes") - F.col("shared_partners"))
    a, b = unpacked("wallet"), unpacked("other")
    return (shared.withColumn("similarity", similarity)
            .filter((F.col("shared_partners") >= min_shared) & (F.col("similarity") >= min_similarity))
            .select(F.least(a, b).alias("wallet_a"), F.greatest(a, b).alias("wallet_b"), "shared_partners", "similarity"))
