"""Ingest jobs: landed replies and raw exports to typed rows, and column rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmart.functions import addresses as A
from chainmart.functions.amounts import eth_to_wei as eth_to_wei_col
from chainmart.functions.amounts import exact_sub
from chainmart.functions.keys import surrogate_key
from chainmart.operators import discovery as D
from chainmart.operators import normalize as N
from chainmart.plans import inputs as I
from chainmart.session import new_output_dir
from chainmart.sources import explorer as E
from chainmart.sources import typed_copy as T
from chainmart.sources import warehouse as W
from chainmart.tables import DEFAULT_RUN_TS, mark_time


# ------------------------------------------------------------ address rules

def normalize_addresses(spark: SparkSession, base: str) -> DataFrame:
    """Typed request addresses normalised: trimmed, lower-cased, 0x and 42 long."""
    return A.normalize_addresses(I.wallet_requests(spark, base).select("request_id", "address"))


def validate_addresses(spark: SparkSession, base: str) -> DataFrame:
    """Warehouse wallet addresses checked as 0x plus 40 hex digits, case kept."""
    return A.validate_addresses(I.dw_wallets(spark, base).select("id", "address"))


def validate_wallet_requests(spark: SparkSession, base: str) -> DataFrame:
    """Requests marked valid by the registration rule."""
    return A.validate_wallet_requests(I.wallet_requests(spark, base))


def invalid_address_report(spark: SparkSession, base: str) -> DataFrame:
    """Per table and address column, values failing each of the three rules."""
    targets = [("dw_wallets", "address", I.dw_wallets(spark, base)),
               ("dw_transactions", "wallet_address", None),
               ("dw_transactions", "from_address", None),
               ("dw_transactions", "to_address", None),
               ("wallet_requests", "address", I.wallet_requests(spark, base))]
    tx = I.dw_transactions(spark, base)
    parts = []
    for table_name, column, df in targets:
        df = tx if df is None else df
        c = F.col(column)
        present = c.isNotNull()
        parts.append(df.agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(~present).alias("null_values"),
            F.count_if(present & A.validated_address(c).isNull()).alias("fail_hex"),
            F.count_if(present & ~A.request_valid(F.lower(c))).alias("fail_prefix"),
            F.count_if(present & A.normalized_address(c).isNull()).alias("fail_normalize"),
        ).select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                 *[F.col(x).cast("bigint").alias(x) for x in
                   ("total_rows", "null_values", "fail_hex", "fail_prefix", "fail_normalize")]))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- amounts

def eth_to_wei(spark: SparkSession, base: str) -> DataFrame:
    """Warehouse amounts in wei, exactly."""
    return I.dw_transactions(spark, base).select("id", "value_eth", eth_to_wei_col("value_eth").alias("value_wei"))


def add_surrogate_key(spark: SparkSession, base: str) -> DataFrame:
    """MD5 surrogate key over hash and wallet address."""
    return I.dw_transactions(spark, base).select("id", surrogate_key("hash", "wallet_address").alias("surrogate_key"))


def scale_amounts(spark: SparkSession, base: str) -> DataFrame:
    """Token transfer amounts in whole units by each token's decimals."""
    return N.scale_amounts(I.elements(spark, base, "tokentx"))


# ------------------------------------------------------- explorer replies

def read_explorer_responses(spark: SparkSession, base: str) -> DataFrame:
    """One row per element of every successful landed reply, fields as text."""
    return E.explorer_elements(I.responses(spark, base))


def fetch_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Each landed reply classified as ok, rate_limited, api_error or malformed."""
    return E.fetch_outcomes(I.responses(spark, base))


def fetch_outcome_daily(spark: SparkSession, base: str) -> DataFrame:
    """Replies and returned rows per landing day, action and outcome."""
    o = E.fetch_outcomes(I.responses(spark, base), keep_landed_at=True)
    return (o.groupBy(F.to_date("landed_at").alias("landed_date"), "action", "outcome")
            .agg(F.count(F.lit(1)).cast("bigint").alias("responses"),
                 F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint").alias("rows_returned")))


def normalize_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Strict normalisation of txlist elements; malformed ones rejected alone."""
    return N.normalize_transactions(I.elements(spark, base, "txlist"))


def normalize_transactions_lenient(spark: SparkSession, base: str) -> DataFrame:
    """Lenient normalisation of txlist elements."""
    return N.normalize_transactions_lenient(I.elements(spark, base, "txlist"))


def normalize_token_transfers(spark: SparkSession, base: str) -> DataFrame:
    """Normalisation of tokentx elements by each token's decimals."""
    return N.normalize_token_transfers(I.elements(spark, base, "tokentx"))


def _distinct_token_transfers(spark: SparkSession, base: str) -> DataFrame:
    """Accepted token transfers, one per sighting identity, lowest seq kept."""
    t = N.normalize_token_transfers(I.elements(spark, base, "tokentx")).filter(F.col("reject_reason").isNull())
    t = t.withColumn("contract_address", F.lower("contract_address"))
    key = ["hash", "contract_address", "from_address", "to_address", "value_raw"]
    return t.groupBy(*key).agg(F.min_by(F.col("value_eth"), F.struct("seq", "position")).alias("value_eth"))


def token_wallet_net_flows(spark: SparkSession, base: str) -> DataFrame:
    """Per address and token contract: transfers, tokens received, sent and net.

    Each distinct transfer is exploded into its two parties (a self-transfer
    once) and aggregated per (address, contract), so a hot address is
    combined map-side.
    """
    t = _distinct_token_transfers(spark, base)
    parties = t.select("contract_address", "from_address", "to_address", "value_eth",
                       F.explode(F.array_distinct(F.array("from_address", "to_address"))).alias("address"))
    parties = parties.filter(F.col("address").isNotNull() & (F.col("address") != ""))
    v = F.col("value_eth")
    zero = F.lit(0).cast("decimal(38,18)")
    agg = parties.groupBy("address", "contract_address").agg(
        F.count(F.lit(1)).cast("bigint").alias("transfer_count"),
        F.try_sum(F.when(F.col("to_address") == F.col("address"), v).otherwise(zero)).alias("received"),
        F.try_sum(F.when(F.col("from_address") == F.col("address"), v).otherwise(zero)).alias("sent"))
    return agg.select("address", "contract_address", "transfer_count",
                      F.col("received").cast("decimal(38,18)").alias("received_amount"),
                      F.col("sent").cast("decimal(38,18)").alias("sent_amount"),
                      exact_sub(F.col("received").cast("decimal(38,18)"), F.col("sent").cast("decimal(38,18)")).alias("net_amount"))


def token_transfer_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per token contract: distinct transfers, summed amount, distinct parties.

    A transfer seen in several replies counts once, by its lowest-seq sighting.
    """
    first = _distinct_token_transfers(spark, base)

    def nonempty(c):
        return F.when(F.col(c) != "", F.col(c))

    return first.groupBy("contract_address").agg(
        F.count(F.lit(1)).cast("bigint").alias("transfer_count"),
        F.try_sum("value_eth").cast("decimal(38,18)").alias("total_amount"),
        F.count_distinct(nonempty("from_address")).cast("bigint").alias("unique_senders"),
        F.count_distinct(nonempty("to_address")).cast("bigint").alias("unique_receivers"))


def discover_counterparties(spark: SparkSession, base: str) -> DataFrame:
    """Distinct 42-character parties seen in fetched replies."""
    return D.discover_counterparties(I.elements(spark, base))


def counterparty_tx_counts(spark: SparkSession, base: str) -> DataFrame:
    """Stored raw transactions per discovered party (sender or receiver)."""
    return D.counterparty_tx_counts(D.discover_counterparties(I.elements(spark, base)),
                                    I.scanned_transactions(spark, base))


# ------------------------------------------------------------ raw exports

def scan_raw_wallets(spark: SparkSession, base: str) -> DataFrame:
    """Typed wallet rows from the raw export."""
    return I.scanned_wallets(spark, base)


def scan_raw_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Typed transaction rows with exact amounts from the raw export."""
    return I.scanned_transactions(spark, base)


def changed_transactions_since(spark: SparkSession, base: str, typed_store: str | None = None) -> DataFrame:
    """Raw transactions fetched after the stored transaction sync mark.

    With ``typed_store``, the folder that ``typed_raw_documents`` keeps, only the days since the mark are read;
    otherwise all exported documents are parsed.
    """
    wm = mark_time(I.sync_marks(spark, base), "transactions")
    return I.changed_transactions(spark, base, wm, typed_store)


def changed_wallets_since(spark: SparkSession, base: str, typed_store: str | None = None) -> DataFrame:
    """Raw wallets updated after the stored wallet sync mark (``typed_store`` as for the transactions)."""
    wm = mark_time(I.sync_marks(spark, base), "wallets")
    return I.changed_wallets(spark, base, wm, typed_store)


def typed_raw_documents(spark: SparkSession, base: str, typed_store: str | None = None, run: int = 0) -> DataFrame:
    """Bring the typed copies of both raw stores up to their exports; returns the documents held per table and day.

    Give each run a higher number than the one before; a repeated number replaces that run. Runs over the same
    ``typed_store`` parse only documents that are new or changed.
    """
    typed_store = typed_store or new_output_dir(spark, "typed_raw_documents")
    copies = {"raw_transactions": (T.transaction_copy(spark, typed_store), I.raw_transaction_docs(spark, base)),
              "raw_wallets": (T.wallet_copy(spark, typed_store), I.raw_wallet_docs(spark, base))}
    held = []
    for name, (copy, docs) in copies.items():
        copy.update(docs, run)
        held.append(copy.changed_since(None).groupBy(F.to_date(copy.time).alias("day"))
                    .agg(F.count(F.lit(1)).alias("documents")).select(F.lit(name).alias("table_name"), "day", "documents"))
    return held[0].unionByName(held[1])


def conform_transactions(spark: SparkSession, base: str, run_ts=DEFAULT_RUN_TS, out_dir: str | None = None) -> DataFrame:
    """Scanned raw transactions in warehouse shape; rejected rows quarantined."""
    out_dir = out_dir or new_output_dir(spark, "conform_transactions")
    out = W.write_table(W.conform_transactions(I.scanned_transactions(spark, base), run_ts).drop("fetched_at"),
                        f"{out_dir}/conformed")
    out.filter(F.col("reject_reason").isNotNull()).write.mode("overwrite").parquet(f"{out_dir}/rejected")
    out.filter(F.col("reject_reason").isNull()).write.mode("overwrite").parquet(f"{out_dir}/loadable")
    return out


def conform_wallets(spark: SparkSession, base: str, run_ts=DEFAULT_RUN_TS, out_dir: str | None = None) -> DataFrame:
    """Scanned raw wallets in warehouse shape; rejected rows quarantined."""
    out_dir = out_dir or new_output_dir(spark, "conform_wallets")
    out = W.write_table(W.conform_wallets(I.scanned_wallets(spark, base), run_ts), f"{out_dir}/conformed")
    out.filter(F.col("reject_reason").isNotNull()).write.mode("overwrite").parquet(f"{out_dir}/rejected")
    out.filter(F.col("reject_reason").isNull()).write.mode("overwrite").parquet(f"{out_dir}/loadable")
    return out


# ---------------------------------------------------------------- exports

def export_transactions_json(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Warehouse transactions as JSON lines, written and returned with ids."""
    docs = W.transactions_json(I.dw_transactions(spark, base))
    out_dir = out_dir or new_output_dir(spark, "export_transactions_json")
    W.export_json(docs, out_dir)
    back = spark.read.text(out_dir)
    return back.select(F.get_json_object("value", "$.id").cast("bigint").alias("id"), F.col("value").alias("json"))


def publish_transactions_by_day(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Warehouse transactions written partitioned by day, replacing the copy."""
    out_dir = out_dir or new_output_dir(spark, "publish_transactions_by_day")
    return W.publish_by_day(spark, I.dw_transactions(spark, base), out_dir)
