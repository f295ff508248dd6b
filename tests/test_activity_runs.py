"""The maintained activity mart against a full rebuild, and a repeated landing run."""

import datetime as dt
import os
import random
from decimal import Decimal

from pyspark.sql import functions as F

from chainmart.operators import models as M
from chainmart.plans import inputs as I
from chainmart.plans import warehouse as P
from chainmart.sources import raw as R
from chainmart.tables import DEFAULT_RUN_TS
from tests.fixtures import TX_SCHEMA

CUT = dt.datetime(2024, 4, 1)
WALLETS = ("id bigint, address string, transaction_count int, added_at timestamp_ntz, last_updated timestamp_ntz, "
           "loaded_at timestamp_ntz")
RUN1, RUN2 = dt.datetime(2024, 4, 28), dt.datetime(2024, 5, 3)


def test_incremental_activity_equals_a_full_rebuild(spark, tmp_path):
    rnd = random.Random(8)
    names = [f"0x{i}A" for i in range(14)]
    loads = [None, CUT - dt.timedelta(days=2), CUT]
    new_load = CUT + dt.timedelta(days=1)
    rows = []
    for i in range(160):
        late = i >= 140
        rows.append((i, f"h{rnd.randrange(90)}", rnd.choice([*names[:5 if late else 12], None]), rnd.choice(names),
                     rnd.choice(names), rnd.choice([Decimal("0.25"), Decimal(3), None]), 1, 1, 1, False,
                     rnd.choice([None, CUT - dt.timedelta(hours=rnd.randrange(999))]),
                     new_load if late else rnd.choice(loads)))
    wallets = [(i, n, i, None, None, new_load if i % 6 == 5 else rnd.choice(loads)) for i, n in enumerate(names)]
    base = str(tmp_path)
    transactions, wallet_rows = spark.createDataFrame(rows, TX_SCHEMA), spark.createDataFrame(wallets, WALLETS)
    transactions.write.parquet(f"{base}/dw_transactions.parquet")
    wallet_rows.write.parquet(f"{base}/dw_wallets.parquet")
    spark.createDataFrame([("transactions", CUT)], "mark_id string, mark_time timestamp_ntz").write.parquet(
        f"{base}/sync_marks.parquet")

    got = {r["wallet_id"]: r.asDict() for r in P.wallet_activity_incremental(spark, base, out_dir=f"{base}/out").collect()}
    full = M.fct_wallet_activity(
        M.int_wallet_transactions(I.ods_wallets(spark, base), I.stg_transactions(spark, base)), RUN2)
    stamps = {i: got[i].pop("dbt_updated_at") for i in got}
    assert got == {r["wallet_id"]: r.asDict() for r in full.drop("dbt_updated_at").collect()}

    new_hashes = {r[1] for r in rows if r[11] == new_load}
    winners = {}
    for r in sorted((r for r in rows if r[11] != new_load), key=lambda r: (r[11] or dt.datetime(1970, 1, 1), r[0])):
        winners[r[1]] = r[2]
    newest = {r[1]: r[2] for r in rows if r[11] == new_load}
    touched = {(a or "").lower() for a in [*newest.values(), *(winners.get(h) for h in new_hashes)]}
    assert stamps == {i: RUN2 if w[5] == new_load or w[1].lower() in touched else RUN1
                      for i, w in enumerate(wallets)}
    assert len(set(stamps.values())) == 2


def test_landing_again_on_the_written_stores_changes_nothing(spark, tmp_path):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    first = P.landing_to_marts(spark, base, out_dir=f"{tmp_path}/first")
    stores = {name: spark.read.parquet(f"{tmp_path}/first/{name}")
              for name in ("raw_transactions", "raw_wallets", "dw_transactions", "dw_wallets")}
    again = P.land_replies(I.responses(spark, base), stores["raw_transactions"], stores["raw_wallets"],
                           stores["dw_transactions"], stores["dw_wallets"], I.monitor_history(spark, base),
                           DEFAULT_RUN_TS, f"{tmp_path}/second")
    assert first.count() > 0
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0
    assert spark.read.parquet(f"{tmp_path}/first/quality_report").count() == 51
    assert spark.read.parquet(f"{tmp_path}/first/fetch_outcomes").count() == I.responses(spark, base).count()
    asked = {r[0].lower() for r in I.responses(spark, base).filter("action = 'txlist'").select("wallet_address").collect()}
    assert asked <= {r[0] for r in stores["raw_wallets"].select("address").collect()}
    balances = R.parse_raw_wallets(I.raw_wallet_docs(spark, base)).filter(F.col("balance_eth").isNotNull())
    assert stores["raw_wallets"].filter(F.col("balance_eth").isNotNull()).count() == balances.count()
