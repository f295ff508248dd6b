"""Mixing sources to target weights by hash thresholds, without sorting documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainmart.llm.corpus import KEYS, SPACE_WORD, same_document, staged, text_hash

#: Bits of the document hash that each histogram resolves; three of them tell 2**42 documents of a source apart.
LEVEL_BITS = 14
LEVELS = 3


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, repeats: float = 2.0) -> DataFrame:
    """Target size of each source. ``sizes`` has one row per source: source, source_size.

    The sources, by code point with null last, take ``weights`` in turn and share ``share`` times the total. No target
    exceeds ``repeats`` times its source; what is over goes to the others by weight. With a the size that a unit of
    weight gets, the sources with the least room for their weight are the full ones, so a follows from running sums.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    weighed = sizes.withColumn("weight", weight).withColumn("room", F.col("source_size") * repeats)
    by_room = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").isNull(), F.col("source").cast("binary"))
    before, after = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    unit = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("room").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    with_unit = weighed.withColumn("unit", F.when(F.col("room") >= unit * F.col("weight"), unit))
    # The first source in this order that isn't full sets the size for all that follow.
    level = F.first("unit", ignorenulls=True).over(by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.least("room", F.coalesce(level * F.col("weight"), F.col("room")))
    return with_unit.select("source", "source_size", target.alias("target"))


def _bucket(level: int) -> Column:
    return F.shiftrightunsigned("draw", 64 - LEVEL_BITS * (level + 1)).bitwiseAND((1 << LEVEL_BITS) - 1)


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, repeats: float = 2.0) -> DataFrame:
    """Choose how often each document is taken so that every source's words come near its target.

    A document's size is its number of words between ASCII white space, zero for null. A source is taken whole as often
    as its target allows, and once more those documents whose hash lies below the source's threshold, of which the last
    one is cut where the target is met. Sizes are summed
    by source and hash bucket; the threshold's bucket follows from running sums over the buckets, and only that bucket
    is divided further. The hash depends on doc_id and text, so reruns agree and rows that are equal go together.
    Returns doc_id, source, size, source_size, target, taken (words, repeats counted) and text_hash for each input row.
    """
    sized = staged(documents.select(
        "doc_id", "source", text_hash(), F.xxhash64("doc_id", "text").alias("draw"),
        F.coalesce(F.regexp_count("text", F.lit(SPACE_WORD)), F.lit(0)).cast("long").alias("size")), "document-sizes")
    null = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))  # so that joins match null sources too
    sized = sized.withColumn("key", null)
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = staged(source_targets(totals, weights, share, repeats).withColumn("key", null).withColumn("whole", whole.cast("int"))
                     .withColumn("left", F.col("target") - F.col("whole") * F.col("source_size")).drop("source"), "source-targets")

    bounds, rows = targets.select("key", "left"), sized.select("key", "draw", "size")
    for level in range(LEVELS):
        sums = rows.groupBy("key", _bucket(level).alias("bucket")).agg(F.sum("size").alias("n"))
        upto = F.sum("n").over(Window.partitionBy("key").orderBy("bucket"))
        passed = sums.withColumn("upto", upto).join(bounds, "key")
        # The boundary bucket is the first that would go past what is left; all before it are taken.
        edge = passed.filter(F.col("upto") > F.col("left")).groupBy("key").agg(
            F.min(F.struct("bucket", "n", (F.col("left") - F.col("upto") + F.col("n")).alias("left"))).alias("e"))
        edge = staged(edge.select("key", F.col("e.bucket").alias(f"b{level}"), F.col("e.left").alias("left"), F.col("e.n").alias("n")), "boundary")
        targets = targets.join(edge.select("key", f"b{level}", *([F.col("left").alias("over"), "n"] if level == LEVELS - 1 else [])), "key", "left")
        if level < LEVELS - 1:
            rows = rows.join(edge.select("key", f"b{level}"), "key").filter(_bucket(level) == F.col(f"b{level}")).drop(f"b{level}")
            bounds = edge.select("key", "left")

    # Of the documents left in the last boundary bucket, a single one as a rule, the mix takes just the words it still needs.
    more = F.floor(F.col("size") * F.col("over") / F.col("n"))
    for level in reversed(range(LEVELS)):
        edge = F.col(f"b{level}")
        more = (F.when(edge.isNull() | (_bucket(level) < edge), F.col("size")).when(_bucket(level) == edge, more).otherwise(0))
    taken = F.col("whole") * F.col("size") + F.when(F.col("left") > 0, more).otherwise(0)
    return (sized.join(targets, "key").withColumn("taken", taken.cast("long"))
            .select("doc_id", "source", "size", "source_size", "target", "taken", "text_hash"))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The documents that the mix takes, with ``taken``: how many of their words, repeats counted. It replaces a column of that name."""
    shares = mix_sources(documents).filter("taken > 0").select(*KEYS, "taken").distinct()
    return documents.join(shares, same_document(documents, shares)).select(*[documents[c] for c in documents.columns if c != "taken"], shares["taken"])
