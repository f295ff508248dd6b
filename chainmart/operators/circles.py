"""Money that returns to its sender through one or two others."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainmart.session import shared_dir
from chainmart.tables import EPOCH, micros_between, ts_lit

DAY_MICROS = 86_400_000_000
CELL = ["period", "band"]


def _times(amount: Column, n: int) -> Column:
    """``n`` times an amount, exact over the whole range of the type, as a comparable pair."""
    n = F.lit(n).cast("decimal(9,0)")
    rest = (amount % F.lit(1)).cast("decimal(19,18)") * n
    whole = F.floor(amount).cast("decimal(20,0)") * n + F.floor(rest)
    return F.struct(whole.cast("decimal(38,0)").alias("whole"), (rest % F.lit(1)).cast("decimal(19,18)").alias("rest"))


def _partners_of(pairs: DataFrame) -> DataFrame:
    """The pairs with ``up``: whether the sender has more partners in the cell than the receiver has."""
    ends = pairs.select(*CELL, F.explode(F.array("from_id", "to_id")).alias("party"))
    partners = ends.groupBy(*CELL, "party").agg(F.count(F.lit(1)).alias("n"))
    known = pairs
    for end in ("from", "to"):
        known = known.join(partners.select(*CELL, F.col("party").alias(f"{end}_id"), F.col("n").alias(f"{end}_n")), [*CELL, f"{end}_id"])
    return known.withColumn("up", F.struct("from_n", "from_id") > F.struct("to_n", "to_id"))


def rings(pairs: DataFrame) -> DataFrame:
    """Addresses ``a``, ``b`` and ``c`` where a sends to b, b to c and c to a within a cell; also a to b and b to a, with ``c`` NULL.

    One row per starting point. Each triangle is looked for at its address
    with the fewest partners only, so an exchange that deals with everybody
    doesn't join all its senders to all its receivers. ``pairs`` holds distinct
    (period, band, from_id, to_id) and whether a ring may start there.
    """
    known = _partners_of(pairs)
    into = known.filter("up").select(*CELL, F.col("from_id").alias("u"), F.col("to_id").alias("v"), F.col("starts").alias("uv"))
    out = known.filter("not up").select(*CELL, F.col("from_id").alias("v"), F.col("to_id").alias("w"), F.col("starts").alias("vw"))
    back = pairs.select(*CELL, F.col("from_id").alias("w"), F.col("to_id").alias("u"), F.col("starts").alias("wu"))
    found = into.join(out, [*CELL, "v"]).filter(F.col("u") != F.col("w")).join(back, [*CELL, "u", "w"])

    def start(a: str, b: str, c: str) -> Column:
        return F.struct(F.col(a).alias("a"), F.col(b).alias("b"), F.col(c).alias("c"), F.col(a + b).alias("starts"))

    three = found.select(*CELL, F.inline(F.array(start("u", "v", "w"), start("v", "w", "u"), start("w", "u", "v")))).filter("starts")
    two = (pairs.filter("starts").select(*CELL, F.col("from_id").alias("a"), F.col("to_id").alias("b"))
           .join(pairs.select(*CELL, F.col("from_id").alias("b"), F.col("to_id").alias("a")), [*CELL, "a", "b"]))
    return three.drop("starts").unionByName(two.withColumn("c", F.lit(None).cast("bigint")))


def circular_transfers(moves: DataFrame, days: int = 7, min_share: float | str = 0.5) -> DataFrame:
    """Chains of two or three transfers that end where they began, within ``days``.

    Each transfer is later than the one before, and each later amount lies
    between ``min_share`` of the first one and all of it. All chains are
    listed; they may share transfers.

    Transfers are laid out in cells: periods of ``days`` by bands of amounts
    as wide as the share allows. The later transfers of a chain lie in the
    first one's period or the next, and in its band or the one below. So rings
    of addresses are looked for cell by cell, and only their transfers are
    gathered, ring by ring. Chains are put together where these lie and never
    moved. Rings hold hashes of the addresses, which are compared themselves in
    the end. ``moves`` is read several times and should be a written table.
    """
    shared_dir(moves.sparkSession)
    share = Fraction(str(min_share))
    # A little wider than the share, so that rounded logarithms are never two bands apart.
    width = math.log(max(2.0, float(1 / share))) * (1 + 1e-6) if share else math.inf
    at = micros_between(ts_lit(EPOCH), F.col("transaction_timestamp"))
    period = F.floor(at / F.lit(days * DAY_MICROS))
    band = F.floor(F.log(F.col("value_eth").cast("double")) / F.lit(width)) if share else F.lit(0).cast("bigint")
    moves = (moves.filter(F.col("from_address") != F.col("to_address"))
             .select(period.alias("period"), band.alias("band"), F.xxhash64("from_address").alias("from_id"), F.xxhash64("to_address").alias("to_id"),
                     F.struct(F.col("transaction_hash").alias("hash"), F.col("value_eth").alias("value"), F.col("transaction_timestamp").alias("time"),
                              at.alias("at"), F.col("from_address").alias("sender"), F.col("to_address").alias("receiver")).alias("move")))

    def cells(later: int) -> Column:
        """A cell and the three next to it: those of later transfers (1), or of first ones (-1)."""
        return F.inline(F.array(*[F.struct((F.col("period") + later * p).alias("period"), (F.col("band") - later * b).alias("band"),
                                           F.lit(p + b == 0).alias("starts")) for p in (0, 1) for b in (0, 1)]))

    pairs = (moves.select("from_id", "to_id", cells(-1))
             .groupBy(*CELL, "from_id", "to_id").agg(F.max("starts").alias("starts")))
    found = rings(pairs).withColumn("ring", F.monotonically_increasing_id()).checkpoint()

    def gathered(ends: DataFrame, name: str) -> DataFrame:
        columns = [c for c in ends.columns if c not in (*CELL, "from_id", "to_id", "starts")]
        return ends.join(moves, [*CELL, "from_id", "to_id"]).select(*columns, F.col("move").alias(name))

    def fits(name: str, after: Column) -> Column:
        first, move = F.col("first"), F.col(name)
        return ((move["at"] > after["at"]) & (move["at"] - first["at"] <= days * DAY_MICROS) & (move["sender"] == after["receiver"])
                & (move["value"] <= first["value"]) & (_times(move["value"], share.denominator) >= _times(first["value"], share.numerator)))

    a, b, c = F.col("a"), F.col("b"), F.col("c")
    first = gathered(found.select("ring", *CELL, a.alias("from_id"), b.alias("to_id"), c.isNull().alias("direct")), "first").alias("f")
    middle = gathered(found.filter(c.isNotNull()).select("ring", b.alias("from_id"), c.alias("to_id"), cells(1)), "middle").alias("m")
    last = gathered(found.select("ring", F.coalesce(c, b).alias("from_id"), a.alias("to_id"), cells(1)), "last").alias("l")
    chains = (first.join(middle, (F.col("f.ring") == F.col("m.ring")) & fits("middle", F.col("first")), "left")
              .filter(F.col("direct") | F.col("middle").isNotNull())
              .join(last, (F.col("f.ring") == F.col("l.ring")) & fits("last", F.coalesce("middle", "first"))
                    & (F.col("last.receiver") == F.col("first.sender"))))
    return chains.select(F.col("first.sender").alias("address"), F.col("first.hash").alias("first_hash"), F.col("middle.hash").alias("middle_hash"),
                         F.col("last.hash").alias("last_hash"), F.col("first.value").alias("sent_eth"), F.col("last.value").alias("returned_eth"),
                         F.col("first.time").alias("sent_at"), F.col("last.time").alias("returned_at"))
