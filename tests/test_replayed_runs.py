"""The replayed midnight runs of the incremental daily summary against a
literal replay, run by run, on a small table with late loads and repeats."""

import datetime as dt
import os

from chainmart.operators import models as M
from chainmart.plans import warehouse as WH
from tests.brute import replay_daily_summary
from tests.fixtures import TX_SCHEMA
from tests.test_brute_force import random_transactions


def test_replayed_runs_match_literal_replay(spark, tmp_path):
    rows = random_transactions(seed=11, n=300)
    base = str(tmp_path)
    spark.createDataFrame(rows, TX_SCHEMA).write.parquet(os.path.join(base, "dw_transactions.parquet"))
    got = {r["transaction_date"]: tuple(r)[1:] for r in
           WH.daily_summary_replayed_runs(spark, base, "2024-01-02", "2024-01-25").collect()}
    want = replay_daily_summary(rows, dt.date(2024, 1, 2), dt.date(2024, 1, 25))
    assert got == want


def test_a_copy_replaced_before_any_run_moves_no_date(spark, tmp_path):
    """h1 is loaded twice on one day, first dated 20 January; no run ever stages that copy."""
    def row(i, name, day, loaded):
        return (i, name, "w", "w", "x", None, 1, 1, 1, False, dt.datetime(2024, 1, day), loaded)

    rows = [row(1, "h1", 20, dt.datetime(2024, 1, 3, 8)), row(2, "h1", 3, dt.datetime(2024, 1, 3, 9)),
            row(3, "h2", 4, dt.datetime(2024, 1, 4, 9))]
    spark.createDataFrame(rows, TX_SCHEMA).write.parquet(os.path.join(str(tmp_path), "dw_transactions.parquet"))
    got = WH.daily_summary_replayed_runs(spark, str(tmp_path), "2024-01-02", "2024-01-10").collect()
    assert sorted((r["transaction_date"].day, r["transaction_count"], r["written_at"].day) for r in got) == [
        (3, 1, 5), (4, 1, 10)]


def test_a_newest_day_that_loses_its_only_row_hands_over_to_the_day_before(spark, tmp_path):
    """h2, first dated 5 January, is dated back to the 1st: the run that drops the 5th freezes the 1st once more, and
    the next run starts from the 1st."""
    def row(i, name, day, loaded):
        return (i, name, f"w{i}", "w", "x", None, 1, 1, 1, False, dt.datetime(2024, 1, day), dt.datetime(2024, 1, loaded, 8))

    rows = [row(1, "h1", 1, 1), row(2, "h2", 5, 1), row(3, "h2", 1, 2)]
    spark.createDataFrame(rows, TX_SCHEMA).write.parquet(os.path.join(str(tmp_path), "dw_transactions.parquet"))
    for last_run, want in (("2024-01-02", [(1, 1, 2), (5, 1, 2)]), ("2024-01-03", [(1, 1, 2)]), ("2024-01-04", [(1, 2, 4)])):
        got = WH.daily_summary_replayed_runs(spark, str(tmp_path), "2024-01-02", last_run).collect()
        assert sorted((r["transaction_date"].day, r["transaction_count"], r["written_at"].day) for r in got) == want
