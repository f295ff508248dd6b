"""Chat formatting: turns of a conversation become one training text with a loss mask.

The template writes ``<|turn|>role<|text|>...<|end|>`` for each block. Adjacent turns of one role share a block,
their texts set apart by ``<|next|>``, so the original turns can be read back. Control strings inside roles and
texts get a backslash after their first character (one more if they have some), which is undone exactly.
Only the assistants' texts are under the loss mask, not the marks around them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"

#: Beginnings of this template's marks, and the sentence and instruction marks of other common templates.
CONTROL = r"(\||/?s>|/?INST\])"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def format_chats(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Format conversations (conv_id, turn, role, text), one row per turn, as one row per conversation.

    Returns conv_id, formatted (the whole text) and segments (the same text cut into pieces, each with ``loss``:
    whether it is trained on). A conversation is one training example and so one row. Turns are ordered by
    ``turn``, nulls first; ties by role, then text; repeated rows stay repeated turns. Null roles and texts are
    empty. Rows with a null conv_id form one conversation. An empty table gives an empty result.
    """
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    with_starts = sorted_turns.select("conv_id", "turns", F.filter(
        F.sequence(F.lit(0), F.size("turns") - 1),
        lambda i: (i == 0) | (F.get("turns", i)["role"] != F.get("turns", i - 1)["role"])).alias("starts"))
    blocks = with_starts.select("conv_id", F.transform("starts", lambda start, k: F.struct(
        F.get("turns", start)["role"].alias("role"),
        F.slice("turns", start + 1, F.coalesce(F.get("starts", k + 1), F.size("turns")) - start)["text"].alias("texts"),
    )).alias("blocks"))

    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def pieces(block: Column) -> Column:
        no, loss = F.lit(False), block["role"] == trained_role
        texts = F.flatten(F.transform(block["texts"], lambda text, i: F.array(
            piece(F.when(i == 0, F.concat(F.lit(TURN), escaped(block["role"]), F.lit(TEXT))).otherwise(F.lit(NEXT)), no),
            piece(escaped(text), loss))))
        return F.concat(texts, F.array(piece(F.lit(END), no)))

    segments = blocks.select("conv_id", F.flatten(F.transform("blocks", pieces)).alias("segments"))
    return segments.select("conv_id", F.array_join(F.col("segments")["text"], "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The original turns (role, text) of a formatted conversation."""
    def turns(block: Column) -> Column:
        parts = F.split(block, r"<\|text\|>")
        texts = F.split(F.regexp_replace(F.get(parts, F.lit(1)), r"<\|end\|>$", ""), r"<\|next\|>")
        return F.transform(texts, lambda text: F.struct(unescaped(F.get(parts, F.lit(0))).alias("role"), unescaped(text).alias("text")))

    blocks = F.split(formatted, r"<\|turn\|>")
    return F.flatten(F.transform(F.slice(blocks, F.lit(2), F.size(blocks) - 1), turns))


def digest_chats(formatted: DataFrame) -> DataFrame:
    """Digests of formatted conversations, read back from the output: all turns, and the text under the loss mask."""
    back = formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), F.array_join(
        F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "").alias("loss_text"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
