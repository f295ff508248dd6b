"""Raw document exports.

``raw_wallets`` and ``raw_transactions`` hold one extended-JSON document per
row (``doc_id``, ``doc``). Three writers share the transaction collection
(strict, lenient and token), so every field is read by value shape, not by
writer. Defaults apply whether a field is missing or JSON null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainmart.functions import extjson as X

# Fields a raw transaction document may carry, in store order.
RAW_TX_FIELDS = [
    "wallet_address", "from_address", "to_address", "value_eth", "value_wei", "value_raw",
    "gas_used", "gas_price", "timestamp", "block_number", "is_error",
    "token_name", "token_symbol", "contract_address", "fetched_at",
]

SCAN_TX_COLUMNS = ["doc_id", "hash", "wallet_address", "from_address", "to_address", "value_eth",
                   "gas_used", "gas_price", "timestamp", "block_number", "is_error", "fetched_at"]

SCAN_WALLET_COLUMNS = ["doc_id", "address", "added_at", "last_updated", "transaction_count"]


def parse_raw_wallets(raw: DataFrame) -> DataFrame:
    """Every wallet document with its typed fields, no default and no filter."""
    m = X.parse_doc("doc")
    d = F.col("doc")
    return (raw.select("doc_id", "doc", m.alias("_m"))
            .select("doc_id",
                    X.text_field(F.col("_m"), "address").alias("address"),
                    X.date_field(F.col("_m"), "added_at").alias("added_at"),
                    X.date_field(F.col("_m"), "last_updated").alias("last_updated"),
                    X.int_field(d, F.col("_m"), "transaction_count").alias("transaction_count"),
                    X.decimal_field(d, F.col("_m"), "balance_eth", "double").alias("balance_eth")))


def scan_raw_wallets(raw: DataFrame, keep_missing_address: bool = False) -> DataFrame:
    """Typed wallet rows; documents without a non-empty address are skipped
    unless ``keep_missing_address``. A missing count becomes 0."""
    return with_address(parse_raw_wallets(raw), keep_missing_address)


def wallet_documents(wallets: DataFrame) -> DataFrame:
    """Wallet rows as documents of the raw store; ids follow from the addresses."""
    doc_id = F.substring(F.md5("address"), 1, 24)

    def date(c: str) -> Column:
        return F.struct(F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'").alias("$date")).alias(c)

    doc = F.to_json(F.struct(F.struct(doc_id.alias("$oid")).alias("_id"), "address", date("added_at"), date("last_updated"), "transaction_count"))
    return wallets.select(doc_id.alias("doc_id"), doc.alias("doc"))


def with_address(parsed: DataFrame, keep_missing_address: bool = False) -> DataFrame:
    """Parsed wallet documents as wallet rows (see ``scan_raw_wallets``)."""
    if not keep_missing_address:
        parsed = parsed.filter(F.col("address").isNotNull() & (F.col("address") != ""))
    return parsed.select("doc_id", "address", "added_at", "last_updated",
                         F.coalesce("transaction_count", F.lit(0)).alias("transaction_count"))


def parse_raw_transactions(raw: DataFrame) -> DataFrame:
    """Every transaction document with all typed fields and, per field, a
    ``set_<field>`` flag telling whether the document holds the key."""
    m = F.col("_m")
    d = F.col("doc")
    typed = {
        "hash": X.text_field(m, "hash"),
        "wallet_address": X.text_field(m, "wallet_address"),
        "from_address": X.text_field(m, "from_address"),
        "to_address": X.text_field(m, "to_address"),
        "value_eth": X.decimal_field(d, m, "value_eth"),
        "value_wei": X.decimal_field(d, m, "value_wei", "decimal(38,0)"),
        "value_raw": X.text_field(m, "value_raw"),
        "gas_used": X.long_field(d, m, "gas_used"),
        "gas_price": X.long_field(d, m, "gas_price"),
        "timestamp": X.date_field(m, "timestamp"),
        "block_number": X.long_field(d, m, "block_number"),
        "is_error": X.bool_field(m, "is_error"),
        "token_name": X.text_field(m, "token_name"),
        "token_symbol": X.text_field(m, "token_symbol"),
        "contract_address": X.text_field(m, "contract_address"),
        "fetched_at": X.date_field(m, "fetched_at"),
    }
    flags = [X.has_key(m, f).alias(f"set_{f}") for f in RAW_TX_FIELDS]
    return (raw.select("doc_id", "doc", X.parse_doc("doc").alias("_m"))
            .select("doc_id", *[c.alias(n) for n, c in typed.items()], *flags))


def scan_raw_transactions(raw: DataFrame) -> DataFrame:
    """Typed transaction rows; documents without a non-empty hash are skipped.

    Amounts are exact decimals from the document's own text; a missing
    ``is_error`` is false. A hash stored twice keeps both rows.
    """
    parsed = parse_raw_transactions(raw)
    return (parsed.filter(F.col("hash").isNotNull() & (F.col("hash") != ""))
            .withColumn("is_error", F.coalesce("is_error", F.lit(False)))
            .select(*SCAN_TX_COLUMNS))


def changed_since(df: DataFrame, column: str, watermark) -> DataFrame:
    """Rows strictly after the watermark; all rows when there is none.

    The times lie inside the documents, so all of these are parsed first.
    """
    if watermark is None:
        return df
    from chainmart.tables import ts_lit
    return df.filter(F.col(column) > ts_lit(watermark))
