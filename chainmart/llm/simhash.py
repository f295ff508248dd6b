"""SimHash near-duplicates found by covering locality-sensitive hashing.

Every bit position of a fingerprint gets a vector of r + 1 bits, and every non-zero vector v gives one table, which
looks only at the positions whose vector has an odd inner product with v. For any r positions some v is even with all
of them, so two fingerprints that differ in r bits or fewer agree in at least one table: no link can be missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmart.llm.corpus import KEYS, same_document, slices, small_table, staged, text_hash, with_key
from chainmart.llm.graph import components

BITS = 64
MASKS = pa.schema([("seen", pa.int64()), ("looks", pa.int64())])


def fingerprint(text: bytes, shingle: int, seed: int = 42, block: int = 1 << 16) -> int:
    """Bits that are set in over half of the hashes of all word shingles; zero without words."""
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(BITS, np.int64)
    hashed = xxhash.xxh64_intdigest
    for i in range(0, n, block):
        part = words[i:min(i + block, n) + shingle - 1]
        grams = map(b" ".join, zip(*(part[k:] for k in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
        h = np.array([hashed(g, seed) for g in grams], np.uint64)
        ones += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(sum(1 << b for b in np.flatnonzero(2 * ones > n).tolist()))


def fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, text_hash, fingerprint as a signed 64-bit number), one row for each input row."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = np.array([fingerprint(x, shingle) for x in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in KEYS), pa.array(found.view(np.int64))], names=[*KEYS, "fingerprint"])

    return with_key(documents).mapInArrow(task, "doc_id long, text_hash binary, fingerprint long")


def covering_masks(hidden: int, radius: int) -> list[int]:
    """Parts of the ``hidden`` bits such that any ``radius`` of these bits all lie outside at least one part."""
    places = [p for p in range(BITS) if hidden >> p & 1]
    vectors = 1 << radius + 1
    if len(places) >= vectors:
        return [sum(1 << p for k, p in enumerate(places) if (k % vectors & v).bit_count() % 2) for v in range(1, vectors)]
    return [sum(1 << p for p in places[k::radius + 1]) for k in range(radius + 1)]


def signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> BITS - 1 else bits


def similar_fingerprints(distinct: DataFrame, radius: int, crowd: int = 64) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints which differ in at most ``radius`` bits.

    Fingerprints that agree in all bits a table looks at share a bucket. Buckets of up to ``crowd`` members are
    compared in full. The members of a larger one agree in the bits seen so far, so the search goes on with covering
    tables over its hidden bits only: buckets shrink with each pass and no pair within the radius is lost. Once no
    more than ``radius`` bits are hidden, all members are near each other and one link each is enough.
    """
    spark, everything = distinct.sparkSession, (1 << BITS) - 1
    rows, plans, links = distinct.select("fingerprint", F.lit(0).cast("long").alias("seen")), [0], []
    while plans:
        tables = [(signed(seen), signed(seen | part)) for seen in plans for part in covering_masks(everything & ~seen, radius)]
        masks = F.broadcast(small_table(spark, [{"seen": a, "looks": b} for a, b in tables], MASKS))
        keyed = rows.join(masks, "seen").select("fingerprint", F.col("looks").alias("seen"), F.expr("fingerprint & looks").alias("key")).distinct()
        sizes = staged(keyed.groupBy("seen", "key").agg(F.count("*").alias("n"), F.min("fingerprint").alias("least")).filter("n > 1"), "buckets")
        last = F.bit_count(F.col("seen")) >= BITS - radius
        small = keyed.join(sizes.filter((F.col("n") <= crowd) & ~last), ["seen", "key"]).select("seen", "key", "fingerprint")
        near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius)
        links.append(small.withColumnRenamed("fingerprint", "a").join(small.withColumnRenamed("fingerprint", "b"), ["seen", "key"])
                     .filter(near).select("a", "b").distinct())
        links.append(keyed.join(sizes.filter(last), ["seen", "key"]).select(F.col("least").alias("a"), F.col("fingerprint").alias("b")).filter("a <> b"))
        large = sizes.filter((F.col("n") > crowd) & ~last)
        plans = [r.seen & everything for r in large.select("seen").distinct().collect()]
        if plans:
            rows = staged(keyed.join(large, ["seen", "key"]).select("fingerprint", "seen").distinct(), "crowded")
    found = links[0]
    for more in links[1:]:
        found = found.union(more)
    return found


def near_duplicates(documents: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by steps of at most ``radius`` differing bits.

    Texts are lower-cased (A-Z) and cut at ASCII white space; each shingle of ``shingle`` words counts as often as it
    occurs; shorter texts are one shingle; null texts and texts without words have fingerprint zero and are linked
    like any other. Returns doc_id, fingerprint (16 hex digits), component_id (the smallest doc_id of the group),
    text_hash and component (a number for the group) for each input row. Only distinct fingerprints are compared, so groups of copies cost one member.
    """
    marked = staged(fingerprints(documents, shingle), "fingerprints")
    distinct = staged(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = components(similar_fingerprints(distinct, radius))
    grouped = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    least = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(least, "root").select("fingerprint", "component_id", "root")
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id",
        "text_hash", F.col("root").alias("component"))


def without_near_duplicates(documents: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Keep one document of each group of near-duplicates: that with the smallest id, any id coming before null."""
    marks = near_duplicates(documents, shingle, radius)
    first = marks.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), *KEYS)).alias("one")).select("one.*")
    once = documents.join(first, same_document(documents, first), "left_semi")
    return once.select(F.struct("*").alias("document"), "doc_id", text_hash()).dropDuplicates([*KEYS]).select("document.*")
