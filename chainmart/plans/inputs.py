"""Typed views of the input tables shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainmart.operators import models as M
from chainmart.sources import raw as R
from chainmart.sources.explorer import read_explorer_responses
from chainmart.sources.typed_copy import transaction_copy, wallet_copy
from chainmart.tables import read_table


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def dw_wallets(spark, base) -> DataFrame:
    return read_table(spark, base, "dw_wallets")


def dw_transactions(spark, base) -> DataFrame:
    return read_table(spark, base, "dw_transactions")


def stg_wallets(spark, base) -> DataFrame:
    return M.stg_wallets(dw_wallets(spark, base))


def ods_wallets(spark, base) -> DataFrame:
    return M.ods_wallets(stg_wallets(spark, base))


def stg_transactions(spark, base) -> DataFrame:
    return M.stg_transactions(dw_transactions(spark, base))


def responses(spark, base) -> DataFrame:
    return read_table(spark, base, "explorer_responses")


def elements(spark, base, action: str | None = None) -> DataFrame:
    """Elements of successful replies, with the reply's ``landed_at``."""
    e = read_explorer_responses(responses(spark, base))
    return e if action is None else e.filter(e["action"] == action)


def raw_wallet_docs(spark, base) -> DataFrame:
    return read_table(spark, base, "raw_wallets")


def raw_transaction_docs(spark, base) -> DataFrame:
    return read_table(spark, base, "raw_transactions")


def scanned_wallets(spark, base) -> DataFrame:
    return R.scan_raw_wallets(raw_wallet_docs(spark, base))


def scanned_transactions(spark, base) -> DataFrame:
    return R.scan_raw_transactions(raw_transaction_docs(spark, base))


def changed_transactions(spark, base, mark, typed_store: str | None = None) -> DataFrame:
    """Raw transactions fetched after ``mark``, from the typed copy if there is one."""
    if typed_store:
        return transaction_copy(spark, typed_store).changed_since(mark)
    return R.changed_since(scanned_transactions(spark, base), "fetched_at", mark)


def changed_wallets(spark, base, mark, typed_store: str | None = None) -> DataFrame:
    """Raw wallets updated after ``mark``, from the typed copy if there is one."""
    if typed_store:
        return wallet_copy(spark, typed_store).changed_since(mark)
    return R.changed_since(scanned_wallets(spark, base), "last_updated", mark)


def wallet_requests(spark, base) -> DataFrame:
    return read_table(spark, base, "wallet_requests")


def sync_marks(spark, base) -> DataFrame:
    return read_table(spark, base, "sync_marks")


def monitor_history(spark, base) -> DataFrame:
    return read_table(spark, base, "monitor_history")
