"""Prefix trie of conversations, built as a z-fast trie.

A compacted trie keeps one node for each place where conversations part or end, with the turns since the node above on
its edge. Every prefix of a conversation has a digest. The trie is a table keyed by the digest at each node's handle,
the depth on its edge that most powers of two divide, so that a conversation finds where it leaves the trie by a binary
search over its own depths: a few joins, however long it is.

Conversations are inserted in batches. In each batch all those that leave the trie at one place with the same next turn
stand for one new edge, which a random one of them becomes; the others go on below it in the next batch. As it is chosen
at random, the rest of a branch halves each time, so even deep chains of branches need few batches. In the end the
edges are expanded into one node for each depth.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainmart.llm.corpus import SPACE_WORD, small_table, staged

#: The digest of no turns at all, where every conversation begins. Depths count it as 1.
ROOT = md5(b"").digest()
#: Ids that are joined into one string before the strings of a node are put together.
IDS = 4096


def _turn_chains(turns: DataFrame) -> DataFrame:
    """(conv_id, prefixes, upto): digests of each conversation's beginnings, and how many words these have."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    turn = F.struct("turn", role.alias("role"), F.md5(F.concat(F.length(role), F.lit(" "), role, text)).alias("digest"),
                    F.regexp_count(text, F.lit(SPACE_WORD)).cast("long").alias("words"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.when(F.col("has_turn"), turn))).alias("turns"))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chains, sums = [], []
            for digests, words in zip(batch.column("digests").to_pylist(), batch.column("words").to_pylist()):
                chains.append(list(accumulate(digests, lambda above, digest: md5(above + digest.encode()).digest(), initial=ROOT)))
                sums.append(list(accumulate(words, initial=0)))
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(chains, pa.list_(pa.binary())), pa.array(sums, pa.list_(pa.int64()))],
                                             names=["conv_id", "prefixes", "upto"])

    lists = grouped.select("conv_id", F.col("turns.digest").alias("digests"), F.col("turns.words").alias("words"))
    return lists.mapInArrow(task, "conv_id long, prefixes array<binary>, upto array<long>")


def _handle(low: Column, high: Column) -> Column:
    """The number in (low, high] that the highest power of two divides."""
    return high.bitwiseAND(F.call_function("shiftleft", F.lit(-1), F.length(F.bin(low.bitwiseXOR(high))) - 1))


def _with_keys(nodes: DataFrame) -> DataFrame:
    """Add the digests by which a node is found: at its handle, at the first turn of its edge and at its end.

    A node has the digest above its edge and the number of words up to there, the depths top and bottom, and the
    digests and numbers of words at depths top + 1 to bottom.
    """
    return nodes.select("above", "base", "top", "bottom", "edge", "upto", F.element_at("edge", _handle(F.col("top"), F.col("bottom")) - F.col("top")).alias("handle"),
                        F.element_at("edge", 1).alias("first"), F.element_at("edge", -1).alias("extent"))


def _exits(waiting: DataFrame, trie: DataFrame, longest: int) -> DataFrame:
    """Add to waiting sequences the node whose edge they leave or end on (null if they leave at a node) and how deep."""
    found = waiting.withColumn("low", F.lit(1)).withColumn("high", F.col("size"))
    handles = trie.select("handle", F.col("bottom").alias("b"), F.col("top").alias("t"), F.col("extent").alias("e"))
    for _ in range(longest.bit_length()):
        probe = F.when(F.col("low") < F.col("high"), _handle(F.col("low"), F.col("high")))
        found = found.withColumn("probe", probe).withColumn("handle", F.when(F.col("probe").isNotNull(), F.expr("prefixes[probe - 1]")))
        found = found.join(handles, "handle", "left")
        through = (F.col("b") <= F.col("size")) & (F.expr("get(prefixes, b - 1)") == F.col("e"))
        low = F.when(F.col("b").isNull(), F.col("low")).when(through, F.col("b")).otherwise(F.col("t"))
        high = F.when(F.col("probe").isNull(), F.col("high")).when(F.col("b").isNull(), F.col("probe") - 1).when(through, F.col("high")).otherwise(F.col("t"))
        found = found.withColumns({"low": low, "high": high}).drop("handle", "probe", "b", "t", "e")
    edges = trie.select("first", F.col("extent").alias("exit"), "edge")
    found = found.withColumn("first", F.expr("get(prefixes, low)")).join(edges, "first", "left")
    # Digests of prefixes are equal only up to the place where two conversations part.
    common = F.coalesce(F.size(F.array_intersect("prefixes", "edge")), F.lit(0))
    return found.withColumn("depth", F.col("low") + common).drop("first", "edge", "low", "high")


def build_trie(sequences: DataFrame) -> DataFrame:
    """Compacted trie of distinct sequences (end, prefixes, upto): a table of nodes."""
    root = small_table(sequences.sparkSession, [{"above": None, "base": 0, "top": 0, "bottom": 1, "edge": [ROOT], "upto": [0]}], pa.schema([
        ("above", pa.binary()), ("base", pa.int64()), ("top", pa.int32()), ("bottom", pa.int32()), ("edge", pa.list_(pa.binary())), ("upto", pa.list_(pa.int64()))]))
    trie, waiting = _with_keys(root), sequences.select("end", "prefixes", "upto", F.size("prefixes").alias("size"))
    while True:
        count, longest = waiting.agg(F.count("*"), F.max("size")).first()
        if not count:
            return trie
        left = staged(_exits(waiting, trie, longest), "trie-exits")
        # An edge is cut wherever a conversation parts from it or ends on it.
        cuts = left.filter("exit is not null").groupBy("exit").agg(F.collect_set("depth").alias("cuts"))
        kept = trie.join(cuts, trie["extent"] == cuts["exit"], "left")
        ends = F.array_sort(F.array_distinct(F.concat(F.coalesce("cuts", F.array().cast("array<int>")), F.array("bottom"))))
        kept = kept.withColumn("ends", ends).select("*", F.posexplode("ends").alias("i", "end"))
        kept = kept.withColumn("start", F.when(F.col("i") == 0, F.col("top")).otherwise(F.expr("get(ends, i - 1)"))).select(
            F.when(F.col("i") == 0, F.col("above")).otherwise(F.expr("get(edge, start - top - 1)")).alias("above"),
            F.when(F.col("i") == 0, F.col("base")).otherwise(F.expr("get(upto, start - top - 1)")).alias("base"),
            F.col("start").alias("top"), F.col("end").alias("bottom"), F.expr("slice(edge, start - top + 1, end - start)").alias("edge"),
            F.expr("slice(upto, start - top + 1, end - start)").alias("upto"))
        # One of those that go on with the same turn becomes the new edge.
        beyond = left.filter("depth < size").withColumn("next", F.expr("prefixes[depth]"))
        chosen = beyond.groupBy("next").agg(F.min(F.struct(F.xxhash64("end", F.lit(7)), "end")).alias("x")).select(F.col("x.end").alias("end"))
        fresh = beyond.join(chosen, "end", "left_semi").select(
            F.expr("prefixes[depth - 1]").alias("above"), F.expr("upto[depth - 1]").alias("base"), F.col("depth").alias("top"), F.col("size").alias("bottom"),
            F.expr("slice(prefixes, depth + 1, size - depth)").alias("edge"), F.expr("slice(upto, depth + 1, size - depth)").alias("upto"))
        waiting = staged(beyond.join(chosen, "end", "left_anti").select(*waiting.columns), "trie-waiting")
        trie = staged(_with_keys(kept.union(fresh)), "trie")


def _id_digests(chains: DataFrame) -> DataFrame:
    """(end, ends_sha256): SHA-256 of the ids that end at each sequence, ascending, joined by commas.

    Ids are sorted and joined in parts of a bounded range first. A task then reads the parts of a node in order and
    keeps only the state of the hash, however many conversations are equal.
    """
    ids = chains.filter("conv_id is not null").groupBy("end", F.expr(f"conv_id div {IDS}").alias("part")).agg(
        F.concat_ws(",", F.transform(F.sort_array(F.collect_set("conv_id")), lambda x: x.cast("string"))).alias("ids"))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for batch in batches:
            ends, digests = [], []
            for end, ids in zip(batch.column("end").to_pylist(), batch.column("ids").to_pylist()):
                if end == last:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    ends.append(last)
                    digests.append(state.hexdigest())
                last, state = end, sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(ends, pa.binary()), pa.array(digests, pa.string())], names=["end", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([last], pa.binary()), pa.array([state.hexdigest()])], names=["end", "ends_sha256"])

    return ids.repartition("end").sortWithinPartitions("end", "part").mapInArrow(task, "end binary, ends_sha256 string")


def conversation_trie(turns: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations as a node of their prefix trie, with what it shares.

    ``turns`` has conv_id, turn, role and text, in any order; turns are ordered by ``turn``, nulls first, ties by role,
    then text digest, and repeated rows are repeated turns. Null roles and texts are empty. A column ``has_turn`` may mark
    rows as false that only name a conversation without turns. Rows with a null conv_id form one conversation, which
    counts like any other but adds no id. Two turns are equal if role and text are.

    Returns for each node conv_id (smallest member), depth, parent_conv_id, n_convs (members), n_children, n_leaves and
    saved_tokens in its subtree (words that members after the first need not repeat) and ends_sha256 (of the ids of
    the members that end there). An empty table gives no nodes. A conversation is one row, and so bounded by a task's memory.
    """
    if "has_turn" not in turns.columns:
        turns = turns.withColumn("has_turn", F.lit(True))
    chains = staged(_turn_chains(turns).withColumn("end", F.element_at("prefixes", -1)), "conversation-chains")
    sequences = staged(chains.groupBy("end").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id"), F.first("prefixes").alias("prefixes"),
                                                 F.first("upto").alias("upto")), "distinct-conversations")
    trie = build_trie(sequences)

    # Every sequence meets the nodes on its own way. A sum over a subtree is a sum over the sequences through its top, if
    # each node below leaves its share to one of them.
    way = sequences.select("end", "n", "conv_id", F.explode("prefixes").alias("extent"), F.size("prefixes").alias("size"))
    own = (F.element_at("upto", -1) - F.col("base")).alias("words")
    members = staged(way.join(trie.select("extent", "bottom", own), "extent"), "trie-members")
    nodes = staged(members.groupBy("extent").agg(F.sum("n").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.max("size").alias("deepest"),
                                                 F.min("end").alias("keeper")), "trie-nodes")
    saved = F.when(F.col("keeper") == F.col("end"), (F.col("n_convs") - 1) * F.col("words")).otherwise(0)
    leaf = ((F.col("extent") == F.col("end")) & (F.col("deepest") == F.col("size"))).cast("long")
    below = Window.partitionBy("end").orderBy(F.desc("bottom"))
    sums = members.join(nodes.select("extent", "n_convs", "keeper", "deepest"), "extent").select(
        "extent", F.sum(saved).over(below).alias("saved"), F.sum(leaf).over(below).alias("leaves")).groupBy("extent").agg(
        F.sum("saved").alias("saved"), F.sum("leaves").alias("n_leaves"))

    children = trie.filter("above is not null").groupBy(F.col("above").alias("extent")).agg(F.count("*").alias("branches"))
    parents = nodes.select(F.col("extent").alias("above"), F.col("conv_id").alias("parent"))
    whole = (trie.join(nodes.select("extent", "n_convs", "conv_id"), "extent").join(sums, "extent").join(children, "extent", "left")
             .join(parents, "above", "left").join(_id_digests(chains), trie["extent"] == F.col("end"), "left"))

    # The edges expanded: all nodes on one have the same members and leaves.
    each = whole.select("*", F.posexplode("upto").alias("i", "now"))
    begins, ends = F.col("i") == 0, F.col("top") + F.col("i") + 1 == F.col("bottom")
    earlier = F.when(begins, 0).otherwise(F.expr("get(upto, i - 1)") - F.col("base"))
    return each.select(
        "conv_id", (F.col("top") + F.col("i")).cast("long").alias("depth"), F.when(begins, F.col("parent")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        "n_convs", F.when(ends, F.coalesce("branches", F.lit(0))).otherwise(1).cast("long").alias("n_children"), "n_leaves",
        (F.col("saved") - (F.col("n_convs") - 1) * earlier).alias("saved_tokens"),
        F.when(ends & F.col("ends_sha256").isNotNull(), F.col("ends_sha256")).otherwise(sha256(b"").hexdigest()).alias("ends_sha256"))
