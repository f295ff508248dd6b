"""Keyed merges of batches into stores.

Each merge is a pure function from the current table and a batch to the next
table; writing the result to a new folder is the caller's step. Conflict
rules differ per store:

* raw transactions: by hash, the newest writer wins field by field, and a
  written NULL overwrites;
* warehouse transactions: by hash, the first writer wins and a conflict only
  refreshes ``loaded_at``;
* warehouse wallets: by address, counts and times update, id and
  ``added_at`` stay;
* raw wallets: registration resets a known wallet; discovery refreshes its
  count; a fetch sets the count to the reply size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainmart.functions.addresses import request_valid
from chainmart.functions.packing import with_packed, with_unpacked
from chainmart.operators.ids import assign_ids, current_max_id
from chainmart.sources.warehouse import TX_COLUMNS, WALLET_COLUMNS
from chainmart.tables import ts_lit

TX_TEXTS = ["hash", "wallet_address", "from_address", "to_address"]

# ------------------------------------------------------------ helpers


def first_per_key(df: DataFrame, key, order: list[Column]) -> DataFrame:
    """The first row per key in ``order`` (a top-1 window, limited before the shuffle)."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def transaction_batch(conformed: DataFrame) -> DataFrame:
    """Loadable conformed rows, one per exact hash: earliest ``fetched_at``,
    then smallest ``doc_id``."""
    ok = conformed.filter(F.col("reject_reason").isNull())
    first = first_per_key(with_packed(ok, TX_TEXTS), "hash", [F.col("fetched_at").asc_nulls_last(), F.col("doc_id").asc()])
    return with_unpacked(first, TX_TEXTS)


def wallet_batch(conformed: DataFrame) -> DataFrame:
    """Loadable conformed wallets, one per exact address: latest
    ``last_updated``, then greatest ``doc_id``."""
    ok = conformed.filter(F.col("reject_reason").isNull())
    return first_per_key(ok, "address", [F.col("last_updated").desc_nulls_last(), F.col("doc_id").desc()])


# ------------------------------------------------ warehouse transactions


def new_transaction_ids(stored: DataFrame, batch: DataFrame, start_after: int | None = None) -> DataFrame:
    """Batch hashes the store lacks, numbered above the store's largest id in
    order of ``fetched_at`` (NULL last), then hash."""
    start = current_max_id(stored) if start_after is None else start_after
    new = batch.join(stored.select("hash").distinct(), "hash", "left_anti")
    return assign_ids(new, [F.col("fetched_at").asc_nulls_last(), F.col("hash").asc()], start)


def load_transactions(stored: DataFrame, batch: DataFrame, run_ts) -> DataFrame:
    """First writer wins by hash; matched stored rows only get ``loaded_at``.

    ``batch`` is one row per hash (see ``transaction_batch``). Replaying the
    same batch changes nothing but ``loaded_at``.
    """
    run = ts_lit(run_ts)
    hashes = batch.select("hash", F.lit(True).alias("_in_batch"))
    touched = (stored.join(hashes, "hash", "left")
               .withColumn("loaded_at", F.when(F.col("_in_batch"), run).otherwise(F.col("loaded_at")))
               .select(*TX_COLUMNS))
    new = new_transaction_ids(stored, batch).withColumn("loaded_at", run).select(*TX_COLUMNS)
    return touched.unionByName(new)


def merge_report(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """How a batch would split into inserted, changed and unchanged hashes.

    A matched hash is compared, NULL-safely, with its stored row of greatest id.
    """
    compared = ["wallet_address", "from_address", "to_address", "value_eth", "gas_used", "gas_price",
                "block_number", "is_error", "timestamp"]
    latest = first_per_key(stored, "hash", [F.col("id").desc()]).select(
        "hash", *[F.col(c).alias(f"_s_{c}") for c in compared], F.lit(True).alias("_stored"))
    j = batch.select("hash", *compared).join(latest, "hash", "left")
    same = F.lit(True)
    for c in compared:
        same = same & F.col(c).eqNullSafe(F.col(f"_s_{c}"))
    stored_flag = F.coalesce(F.col("_stored"), F.lit(False))
    counts = j.agg(F.count_if(~stored_flag).alias("inserted"),
                   F.count_if(stored_flag & ~same).alias("changed"),
                   F.count_if(stored_flag & same).alias("unchanged"))
    return counts.select(F.explode(F.array(
        *[F.struct(F.lit(k).alias("outcome"), F.col(k).cast("bigint").alias("key_count"))
          for k in ("inserted", "changed", "unchanged")])).alias("r")).select("r.*")


# ----------------------------------------------------- warehouse wallets


def load_wallets(stored: DataFrame, batch: DataFrame, run_ts) -> DataFrame:
    """Upsert by exact address: matched rows keep id and ``added_at`` and take
    count and ``last_updated`` from the batch; new addresses get ids in
    address order above the current maximum."""
    run = ts_lit(run_ts)
    b = batch.select("address", F.col("transaction_count").alias("_b_count"),
                     F.col("last_updated").alias("_b_updated"), F.lit(True).alias("_in_batch"))
    matched = F.coalesce(F.col("_in_batch"), F.lit(False))
    updated = (stored.join(b, "address", "left")
               .withColumn("transaction_count", F.when(matched, F.col("_b_count")).otherwise(F.col("transaction_count")))
               .withColumn("last_updated", F.when(matched, F.col("_b_updated")).otherwise(F.col("last_updated")))
               .withColumn("loaded_at", F.when(matched, run).otherwise(F.col("loaded_at")))
               .select(*WALLET_COLUMNS))
    start = current_max_id(stored)
    new = batch.join(stored.select("address").distinct(), "address", "left_anti")
    new = (assign_ids(new, [F.col("address").asc()], start)
           .withColumn("loaded_at", run)
           .select(*WALLET_COLUMNS))
    return updated.unionByName(new)


# ------------------------------------------------------ raw transactions

STRICT_SETS = ["wallet_address", "from_address", "to_address", "value_eth", "value_wei", "gas_used", "gas_price",
               "timestamp", "block_number", "is_error", "fetched_at"]
TOKEN_SETS = ["wallet_address", "from_address", "to_address", "value_eth", "gas_used", "gas_price",
              "timestamp", "block_number", "is_error", "fetched_at",
              "value_raw", "token_name", "token_symbol", "contract_address"]
UPSERT_COLUMNS = ["hash", "wallet_address", "from_address", "to_address", "value_eth", "value_wei", "value_raw",
                  "gas_used", "gas_price", "timestamp", "block_number", "is_error", "token_name", "token_symbol",
                  "contract_address", "fetched_at"]
_UPSERT_TYPES = {"value_eth": "decimal(38,18)", "value_wei": "decimal(38,0)", "gas_used": "bigint",
                 "gas_price": "bigint", "block_number": "bigint", "is_error": "boolean",
                 "timestamp": "timestamp_ntz", "fetched_at": "timestamp_ntz"}


def _writer_rows(df: DataFrame, sets, order: Column) -> DataFrame:
    cols = [F.col("hash")]
    for c in UPSERT_COLUMNS[1:]:
        t = _UPSERT_TYPES.get(c, "string")
        if isinstance(sets, dict):
            flag = F.col(sets[c]) if c in sets else F.lit(False)
        else:
            flag = F.lit(c in sets)
        value = F.col(c).cast(t) if c in df.columns else F.lit(None).cast(t)
        cols += [value.alias(c), flag.alias(f"set_{c}")]
    return df.select(*cols, order.alias("_order"))


def stored_writer_rows(parsed_docs: DataFrame) -> DataFrame:
    """Stored documents as writers, ordered by ``fetched_at`` then ``doc_id``."""
    docs = parsed_docs.filter(F.col("hash").isNotNull() & (F.col("hash") != ""))
    sets = {c: f"set_{c}" for c in UPSERT_COLUMNS[1:]}
    order = F.struct(F.lit(0).alias("g"), F.col("fetched_at").alias("t"), F.col("doc_id").alias("d"),
                     F.lit(None).cast("bigint").alias("s"), F.lit(None).cast("int").alias("p"))
    return _writer_rows(docs, sets, order)


def element_writer_rows(strict: DataFrame | None, token: DataFrame | None) -> DataFrame | None:
    """Accepted strict and token elements as writers, ordered by seq then position."""
    order = F.struct(F.lit(1).alias("g"), F.lit(None).cast("timestamp_ntz").alias("t"),
                     F.lit(None).cast("string").alias("d"), F.col("seq").alias("s"), F.col("position").alias("p"))
    parts = []
    if strict is not None:
        parts.append(_writer_rows(strict.filter(F.col("reject_reason").isNull() & F.col("hash").isNotNull()),
                                  STRICT_SETS, order))
    if token is not None:
        parts.append(_writer_rows(token.filter(F.col("reject_reason").isNull() & F.col("hash").isNotNull()),
                                  TOKEN_SETS, order))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def last_writer_wins(writers: DataFrame) -> DataFrame:
    """One row per exact hash; each field from the newest writer that sets it.

    Writers that do not set a field have a NULL ordering for it and are
    skipped by ``max_by``; a field nobody sets stays NULL.
    """
    aggs = []
    for c in UPSERT_COLUMNS[1:]:
        aggs.append(F.max_by(F.col(c), F.when(F.col(f"set_{c}"), F.col("_order"))).alias(c))
    return writers.groupBy("hash").agg(*aggs).select(*UPSERT_COLUMNS)


def upsert_raw_transactions(parsed_docs: DataFrame, strict: DataFrame | None, token: DataFrame | None) -> DataFrame:
    writers = stored_writer_rows(parsed_docs)
    new = element_writer_rows(strict, token)
    if new is not None:
        writers = writers.unionByName(new)
    return last_writer_wins(writers)


# ----------------------------------------------------------- raw wallets


def _with_news(docs: DataFrame, news: DataFrame) -> DataFrame:
    """Every document with the columns of ``news`` (one row per address), and a flag ``_first`` on the one with the
    smallest doc_id of each exact address.

    Documents without an address are spread by their doc_id, or they would all meet in one task.
    """
    key = F.coalesce("address", "doc_id").alias("_key")
    w = Window.partitionBy("address", "_key").orderBy(F.col("doc_id").asc_nulls_last())
    flagged = docs.select("*", key).withColumn("_first", F.col("address").isNotNull() & (F.row_number().over(w) == 1))
    return flagged.join(news.withColumn("_key", F.col("address")), ["address", "_key"], "left").drop("_key")


def register_wallets(docs: DataFrame, requests: DataFrame, run_ts) -> DataFrame:
    """Insert unknown registered addresses, reset known ones.

    ``docs`` are parsed raw wallets with missing addresses kept. A reset sets
    both times to the run time and count and balance to 0.
    """
    run = ts_lit(run_ts)
    addr = F.lower("address")
    wanted = (requests.filter((F.col("kind") == "register") & request_valid(addr))
              .select(addr.alias("address")).distinct())
    flagged = _with_news(docs, wanted.withColumn("_req", F.lit(True)))
    reset = F.col("_first") & F.coalesce(F.col("_req"), F.lit(False))
    existing = flagged.select(
        "doc_id", "address",
        F.when(reset, run).otherwise(F.col("added_at")).alias("added_at"),
        F.when(reset, run).otherwise(F.col("last_updated")).alias("last_updated"),
        F.when(reset, F.lit(0)).otherwise(F.col("transaction_count")).alias("transaction_count"),
        F.when(reset, F.lit(0.0)).otherwise(F.col("balance_eth")).alias("balance_eth"),
        reset.alias("registered"), F.lit(False).alias("is_new"))
    new = (wanted.join(docs.select("address").filter(F.col("address").isNotNull()).distinct(), "address", "left_anti")
           .select(F.lit(None).cast("string").alias("doc_id"), "address", run.alias("added_at"),
                   run.alias("last_updated"), F.lit(0).alias("transaction_count"), F.lit(0.0).alias("balance_eth"),
                   F.lit(True).alias("registered"), F.lit(True).alias("is_new")))
    return existing.unionByName(new)


def refresh_fetch_counts(docs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Set a wallet's count to the size of its latest ok txlist reply.

    ``outcomes`` carries ``landed_at``. Failures after the latest ok reply do
    not matter; wallets without a document are not added.
    """
    ok = outcomes.filter((F.col("action") == "txlist") & (F.col("outcome") == "ok"))
    latest = (ok.groupBy(F.lower("wallet_address").alias("address"))
              .agg(F.max_by(F.struct("row_count", "landed_at"), F.col("seq")).alias("_ok")))
    j = _with_news(docs, latest)
    hit = F.coalesce(F.col("_first") & F.col("_ok").isNotNull(), F.lit(False))
    return (j.withColumn("transaction_count",
                         F.when(hit, F.col("_ok.row_count")).otherwise(F.col("transaction_count")))
            .withColumn("last_updated", F.when(hit, F.col("_ok.landed_at")).otherwise(F.col("last_updated")))
            .withColumn("refreshed", hit)
            .drop("_first", "_ok"))


def upsert_discovered_wallets(docs: DataFrame, counts: DataFrame, run_ts) -> DataFrame:
    """Refresh or add discovered counterparties with their stored counts."""
    run = ts_lit(run_ts)
    c = counts.select("address", F.col("tx_count").alias("_n"), F.lit(True).alias("_seen"))
    j = _with_news(docs, c)
    hit = F.col("_first") & F.coalesce(F.col("_seen"), F.lit(False))
    existing = j.select(
        "doc_id", "address", "added_at",
        F.when(hit, run).otherwise(F.col("last_updated")).alias("last_updated"),
        F.when(hit, F.col("_n").cast("int")).otherwise(F.col("transaction_count")).alias("transaction_count"),
        "balance_eth", hit.alias("touched"))
    new = (counts.join(docs.select("address").filter(F.col("address").isNotNull()).distinct(), "address", "left_anti")
           .select(F.lit(None).cast("string").alias("doc_id"), "address", run.alias("added_at"),
                   run.alias("last_updated"), F.col("tx_count").cast("int").alias("transaction_count"),
                   F.lit(None).cast("double").alias("balance_eth"), F.lit(True).alias("touched")))
    return existing.unionByName(new)


def ensure_wallets(docs: DataFrame, requests: DataFrame, run_ts) -> DataFrame:
    """Unknown fetch-requested addresses (lower-cased, not validated) as new rows."""
    run = ts_lit(run_ts)
    wanted = (requests.filter((F.col("kind") == "fetch") & F.col("address").isNotNull())
              .select(F.lower("address").alias("address")).distinct())
    known = docs.select("address").filter(F.col("address").isNotNull()).distinct()
    return (wanted.join(known, "address", "left_anti")
            .select("address", run.alias("added_at"), run.alias("last_updated"),
                    F.lit(0).alias("transaction_count")))
