"""Incremental sync: marks advance to the largest time read, after the write;
a second run over its own output finds no delta and changes nothing."""

import os
import shutil

from pyspark.sql import functions as F

from chainmart.plans import inputs as I
from chainmart.plans import stores
from chainmart.sources import raw as R
from chainmart.tables import mark_time


def test_marks_advance_and_rerun_is_a_no_op(spark, tmp_path, sf001):
    out1 = str(tmp_path / "run1")
    first = stores.incremental_sync(spark, sf001, out_dir=out1)
    marks = spark.read.parquet(f"{out1}/sync_marks")
    old = I.sync_marks(spark, sf001)
    scanned = I.scanned_transactions(spark, sf001)
    delta_max = R.changed_since(scanned, "fetched_at", mark_time(old, "transactions")) \
        .agg(F.max("fetched_at")).collect()[0][0]
    assert mark_time(marks, "transactions") == delta_max
    assert mark_time(marks, "last_sync") == mark_time(old, "last_sync")
    wallets_max = R.changed_since(I.scanned_wallets(spark, sf001), "last_updated", mark_time(old, "wallets")) \
        .agg(F.max("last_updated")).collect()[0][0]
    assert mark_time(marks, "wallets") == wallets_max

    base2 = tmp_path / "base2"
    base2.mkdir()
    for t in ("raw_transactions", "raw_wallets"):
        shutil.copy(os.path.join(sf001, f"{t}.parquet"), base2 / f"{t}.parquet")
    for t in ("dw_transactions", "dw_wallets", "sync_marks"):
        shutil.copytree(f"{out1}/{t}", base2 / f"{t}.parquet")
    second = stores.incremental_sync(spark, str(base2), run_ts="2024-05-04 00:00:00", out_dir=str(tmp_path / "run2"))
    a = sorted(tuple(r) for r in first.collect())
    b = sorted(tuple(r) for r in second.collect())
    assert a == b
    assert spark.read.parquet(str(tmp_path / "run2" / "sync_marks")).count() == 3
