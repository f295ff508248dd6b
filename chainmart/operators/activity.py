"""The wallet activity mart maintained from newly loaded rows.

Between runs three tables are kept: the staged transactions, the totals per
wallet address (also of addresses that are no wallet yet) and the mart.
Counts, sums and first and last times of new rows merge into stored totals.
Only an address that lost a row, because its hash was loaded again, is
counted anew from its stored rows.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmart.operators import models as M


class StoredActivity(NamedTuple):
    staged: DataFrame
    totals: DataFrame
    mart: DataFrame


def address_totals(staged: DataFrame) -> DataFrame:
    """Totals of every address in staged rows, wallet or not."""
    return M.wallet_transaction_totals(staged.filter(F.col("wallet_address").isNotNull()))


def updated_totals(stored: StoredActivity, new: DataFrame, lost: DataFrame) -> DataFrame:
    """Totals after ``new`` staged rows, where the ``lost`` addresses had rows replaced."""
    left = (stored.staged.join(lost, "wallet_address", "left_semi")
            .join(new.select("transaction_hash"), "transaction_hash", "left_anti"))
    kept = stored.totals.join(lost, "wallet_address", "left_anti")
    return M.merged_totals(kept.unionByName(address_totals(new)).unionByName(address_totals(left)))


def replaced_addresses(stored: StoredActivity, new: DataFrame) -> DataFrame:
    """Addresses whose stored rows have a hash among the ``new`` ones."""
    return (stored.staged.join(new.select("transaction_hash"), "transaction_hash", "left_semi")
            .select("wallet_address").filter(F.col("wallet_address").isNotNull()).distinct())


def updated_mart(stored: StoredActivity, totals: DataFrame, new: DataFrame, lost: DataFrame, new_wallets: DataFrame,
                 run_ts) -> DataFrame:
    """Stored mart rows, those of touched addresses and of ``new_wallets`` built again."""
    touched = new.select("wallet_address").filter(F.col("wallet_address").isNotNull()).unionByName(lost).distinct()
    columns = ["wallet_id", "wallet_address", "transaction_count"]
    known = (stored.mart.join(touched, "wallet_address", "left_semi")
             .withColumnRenamed("expected_tx_count", "transaction_count").select(*columns))
    fresh = M.activity_from_totals(known.unionByName(new_wallets.select(*columns)), totals, run_ts)
    return stored.mart.join(touched, "wallet_address", "left_anti").select(*M.FCT_COLUMNS).unionByName(fresh)
