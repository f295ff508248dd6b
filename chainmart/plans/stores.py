"""Store jobs: fetch application, registrations, discovery and warehouse loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainmart.functions.addresses import normalized_address
from chainmart.functions.packing import with_packed, with_unpacked
from chainmart.operators import discovery as D
from chainmart.operators import merge as G
from chainmart.operators import normalize as N
from chainmart.operators import reports as P
from chainmart.operators.record_history import wallet_record_history as wallet_versions
from chainmart.plans import inputs as I
from chainmart.session import new_output_dir
from chainmart.sources import explorer as E
from chainmart.sources import raw as R
from chainmart.sources import warehouse as W
from chainmart.sources.warehouse import TX_COLUMNS, write_table
from chainmart.streaming.state import read_if_written
from chainmart.tables import DEFAULT_RUN_TS, mark_time, ts_lit

FETCHED_COLUMNS = ["hash", "wallet_address", "from_address", "to_address", "value_eth", "value_wei", "gas_used",
                   "gas_price", "timestamp", "block_number", "is_error", "fetched_at"]


def _wallet_store(spark, base) -> DataFrame:
    """The raw wallet documents, those without an address too; a missing count is 0."""
    parsed = R.parse_raw_wallets(I.raw_wallet_docs(spark, base))
    return parsed.withColumn("transaction_count", F.coalesce("transaction_count", F.lit(0)))


def apply_fetched_transactions(parsed_docs: DataFrame, strict: DataFrame) -> DataFrame:
    """The raw store after applying accepted strict elements.

    A hash found in accepted elements takes every column from its element in
    the reply with the highest seq; otherwise the stored document stands (the
    latest ``fetched_at``, then greatest ``doc_id``, of a hash stored twice).
    """
    stored = (parsed_docs.filter(F.col("hash").isNotNull() & (F.col("hash") != ""))
              .withColumn("is_error", F.coalesce("is_error", F.lit(False)))
              .select(*FETCHED_COLUMNS,
                      F.struct(F.lit(0).alias("g"), F.col("fetched_at").alias("t"), F.col("doc_id").alias("d"),
                               F.lit(None).cast("bigint").alias("s"), F.lit(None).cast("int").alias("p")).alias("_o")))
    fetched = (strict.filter(F.col("reject_reason").isNull() & F.col("hash").isNotNull())
               .select(*FETCHED_COLUMNS,
                       F.struct(F.lit(1).alias("g"), F.lit(None).cast("timestamp_ntz").alias("t"),
                                F.lit(None).cast("string").alias("d"), F.col("seq").alias("s"),
                                F.col("position").alias("p")).alias("_o")))
    newest = G.first_per_key(with_packed(stored.unionByName(fetched), G.TX_TEXTS), "hash", [F.col("_o").desc()])
    return with_unpacked(newest, G.TX_TEXTS).select(*FETCHED_COLUMNS)


def apply_replies(replies: DataFrame, transaction_docs: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Landed replies applied to the parsed raw transaction store.

    Writes one outcome per reply, the rejected elements with a reason and the
    new store; returns the outcomes and the store, whose document ids are its hashes.
    """
    # each body is parsed once; outcomes and elements both read the parsed replies
    parsed = write_table(E.with_envelope(replies.select("seq", "wallet_address", "action", "landed_at", "body")),
                         f"{out_dir}/parsed_replies")
    outcomes = write_table(E.outcomes_of(parsed, keep_landed_at=True), f"{out_dir}/fetch_outcomes")
    txlist = E.elements_of(parsed).filter(F.col("action") == "txlist")
    strict = write_table(N.normalize_transactions(txlist), f"{out_dir}/normalized")
    strict.filter(F.col("reject_reason").isNotNull()).write.mode("overwrite").parquet(f"{out_dir}/rejected")
    store = apply_fetched_transactions(transaction_docs, strict).withColumn("doc_id", F.col("hash"))
    return outcomes, write_table(store, f"{out_dir}/raw_transactions")


def fetch_wallet_transactions(spark: SparkSession, base: str, run_ts=DEFAULT_RUN_TS,
                              out_dir: str | None = None) -> DataFrame:
    """Apply every landed reply to the raw stores.

    Records one outcome per reply, adds unknown requested wallets, refreshes
    counts after successful fetches, keeps rejected elements with a reason
    and writes the raw transaction store, which is returned.
    """
    out_dir = out_dir or new_output_dir(spark, "fetch_wallet_transactions")
    resp = I.responses(spark, base)
    outcomes, result = apply_replies(resp, R.parse_raw_transactions(I.raw_transaction_docs(spark, base)), out_dir)

    docs = _wallet_store(spark, base)
    requested = resp.select(F.col("wallet_address").alias("address"), F.lit("fetch").alias("kind"))
    new_wallets = G.ensure_wallets(docs, requested, run_ts).select("address", "added_at", "last_updated", "transaction_count")
    store = docs.unionByName(new_wallets, allowMissingColumns=True)
    G.refresh_fetch_counts(store, outcomes).write.mode("overwrite").parquet(f"{out_dir}/raw_wallets")
    return result.select(*FETCHED_COLUMNS)


def upsert_raw_transactions(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Stored documents, then strict and token elements by seq: by hash, the
    newest writer of each field wins. Writes and returns the store."""
    out_dir = out_dir or new_output_dir(spark, "upsert_raw_transactions")
    parsed = R.parse_raw_transactions(I.raw_transaction_docs(spark, base))
    strict = N.normalize_transactions(I.elements(spark, base, "txlist"))
    token = N.normalize_token_transfers(I.elements(spark, base, "tokentx"))
    return write_table(G.upsert_raw_transactions(parsed, strict, token), f"{out_dir}/raw_transactions")


def register_wallets(spark: SparkSession, base: str, run_ts=DEFAULT_RUN_TS, out_dir: str | None = None) -> DataFrame:
    """Registration requests applied to the raw wallet store."""
    out_dir = out_dir or new_output_dir(spark, "register_wallets")
    out = G.register_wallets(_wallet_store(spark, base), I.wallet_requests(spark, base), run_ts)
    return write_table(out, f"{out_dir}/raw_wallets")


def monitored_wallets(spark: SparkSession, base: str, list_limit: int = 1000, fetch_limit: int = 100,
                      fallback: list[str] | None = None) -> DataFrame:
    """The wallets to fetch this run: listed, normalised, deduplicated, sorted.

    ``fallback`` addresses are used only when the wallet store cannot be
    read, not when it is empty.
    """
    try:
        docs = _wallet_store(spark, base).filter(F.col("address").isNotNull())
        listed = docs.orderBy(F.col("address").asc(), F.col("doc_id").asc()).limit(list_limit)
    except Exception:
        if fallback is None:
            raise
        listed = spark.createDataFrame([(a,) for a in fallback], "address string")
    chosen = listed.select(normalized_address("address").alias("address")).filter(F.col("address").isNotNull()) \
        .distinct()
    if fetch_limit > 0:
        chosen = chosen.orderBy("address").limit(fetch_limit)
    return chosen.select(F.row_number().over(Window.orderBy("address")).cast("int").alias("rank"), "address")


def refresh_fetch_counts(spark: SparkSession, base: str) -> DataFrame:
    """Counts set from each wallet's latest successful txlist reply."""
    outcomes = E.fetch_outcomes(I.responses(spark, base), keep_landed_at=True)
    return G.refresh_fetch_counts(_wallet_store(spark, base), outcomes).select(
        "doc_id", "address", "transaction_count", "last_updated", "refreshed")


def upsert_discovered_wallets(spark: SparkSession, base: str, run_ts=DEFAULT_RUN_TS,
                              out_dir: str | None = None) -> DataFrame:
    """Discovered counterparties added to or refreshed in the raw wallet store."""
    out_dir = out_dir or new_output_dir(spark, "upsert_discovered_wallets")
    counts = D.counterparty_tx_counts(D.discover_counterparties(I.elements(spark, base)),
                                      I.scanned_transactions(spark, base))
    out = G.upsert_discovered_wallets(_wallet_store(spark, base), counts, run_ts)
    return write_table(out, f"{out_dir}/raw_wallets").drop("balance_eth")


def ensure_wallets(spark: SparkSession, base: str, run_ts=DEFAULT_RUN_TS, store: str | None = None) -> DataFrame:
    """Unknown fetch-requested wallets, appended to the raw wallet store as documents, and returned.

    ``store`` is the folder of the store, which begins as a copy of the table folder's documents if there is nothing
    yet. A later run over the same store knows what this one added.
    """
    out_dir = new_output_dir(spark, "ensure_wallets")
    store = store or f"{out_dir}/raw_wallets.parquet"
    if read_if_written(spark, store) is None:
        I.raw_wallet_docs(spark, base).write.parquet(store)
    known = R.parse_raw_wallets(spark.read.parquet(store))
    new = write_table(G.ensure_wallets(known, I.wallet_requests(spark, base), run_ts), f"{out_dir}/new_wallets")
    R.wallet_documents(new).write.mode("append").parquet(store)
    return new


def wallet_record_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each wallet's stored record, from the requests and replies that changed it."""
    replies = I.responses(spark, base).filter(F.col("action") == "txlist")
    return wallet_versions(I.wallet_requests(spark, base), E.fetch_outcomes(replies, keep_landed_at=True))


def lookup_wallets(spark: SparkSession, base: str) -> DataFrame:
    """Lookup requests answered from the raw wallet store."""
    lookups = I.wallet_requests(spark, base).filter(F.col("kind") == "lookup")
    return P.lookup_wallets(lookups, I.scanned_wallets(spark, base))


# ---------------------------------------------------------- warehouse loads

def _transaction_batch(spark, base, run_ts) -> DataFrame:
    return G.transaction_batch(W.conform_transactions(I.scanned_transactions(spark, base), run_ts))


def _wallet_batch(spark, base, run_ts) -> DataFrame:
    return G.wallet_batch(W.conform_wallets(I.scanned_wallets(spark, base), run_ts))


def load_transactions(spark: SparkSession, base: str, run_ts=DEFAULT_RUN_TS, out_dir: str | None = None) -> DataFrame:
    """All conformed raw transactions loaded into the warehouse, first writer winning."""
    out_dir = out_dir or new_output_dir(spark, "load_transactions")
    conformed = write_table(W.conform_transactions(I.scanned_transactions(spark, base), run_ts),
                            f"{out_dir}/conformed")
    W.split_rejects(conformed, f"{out_dir}/rejected")
    out = G.load_transactions(I.dw_transactions(spark, base), G.transaction_batch(conformed), run_ts)
    return write_table(out, f"{out_dir}/dw_transactions")


def load_wallets(spark: SparkSession, base: str, run_ts=DEFAULT_RUN_TS, out_dir: str | None = None) -> DataFrame:
    """All conformed raw wallets upserted into the warehouse by address."""
    out_dir = out_dir or new_output_dir(spark, "load_wallets")
    conformed = write_table(W.conform_wallets(I.scanned_wallets(spark, base), run_ts), f"{out_dir}/conformed")
    W.split_rejects(conformed, f"{out_dir}/rejected")
    out = G.load_wallets(I.dw_wallets(spark, base), G.wallet_batch(conformed), run_ts)
    return write_table(out, f"{out_dir}/dw_wallets")


def assign_ids(spark: SparkSession, base: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Ids for the raw hashes the warehouse lacks, dense above its maximum."""
    batch = _transaction_batch(spark, base, run_ts)
    return G.new_transaction_ids(I.dw_transactions(spark, base), batch).select("hash", "id")


def merge_report(spark: SparkSession, base: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Inserted, changed and unchanged hashes of a full raw load."""
    return G.merge_report(I.dw_transactions(spark, base), _transaction_batch(spark, base, run_ts))


def incremental_sync(spark: SparkSession, base: str, run_ts=DEFAULT_RUN_TS, out_dir: str | None = None,
                     typed_store: str | None = None) -> DataFrame:
    """Load raw documents changed since the sync marks and advance the marks.

    Writes both warehouse tables and the marks; each mark becomes the largest
    time read for its table, saved after the write, and stays when its delta
    is empty. With ``typed_store``, the folder that ``typed_raw_documents``
    keeps, only the days since the marks are read; otherwise all documents are
    parsed. Returns the transaction table.
    """
    out_dir = out_dir or new_output_dir(spark, "incremental_sync")
    marks = I.sync_marks(spark, base)
    tx_mark = mark_time(marks, "transactions")
    wallet_mark = mark_time(marks, "wallets")

    # each delta is parsed once and written; the batch and the new marks read it back
    tx_delta = write_table(I.changed_transactions(spark, base, tx_mark, typed_store), f"{out_dir}/transaction_delta")
    wallet_delta = write_table(I.changed_wallets(spark, base, wallet_mark, typed_store), f"{out_dir}/wallet_delta")
    tx_batch = G.transaction_batch(W.conform_transactions(tx_delta, run_ts))
    wallet_batch = G.wallet_batch(W.conform_wallets(wallet_delta, run_ts))
    tx_read = tx_delta.agg(F.max("fetched_at")).collect()[0][0]
    wallet_read = wallet_delta.agg(F.max("last_updated")).collect()[0][0]

    tx = write_table(G.load_transactions(I.dw_transactions(spark, base), tx_batch, run_ts),
                     f"{out_dir}/dw_transactions")
    write_table(G.load_wallets(I.dw_wallets(spark, base), wallet_batch, run_ts), f"{out_dir}/dw_wallets")

    new_marks = marks
    for mark_id, t in (("transactions", tx_read), ("wallets", wallet_read)):
        if t is None:
            continue
        new_marks = (new_marks.filter(F.col("mark_id") != mark_id)
                     .unionByName(spark.range(1).select(F.lit(mark_id).alias("mark_id"), ts_lit(t).alias("mark_time"))))
    new_marks.write.mode("overwrite").parquet(f"{out_dir}/sync_marks")
    return tx.select(*TX_COLUMNS)
