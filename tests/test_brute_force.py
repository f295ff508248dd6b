"""Spark jobs against straightforward Python versions on small random tables
with NULL times, NULL wallets, tied times, repeated hashes and late loads."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from chainmart.operators import discovery as DI
from chainmart.operators import models as M
from chainmart.operators.ids import assign_ids
from tests.fixtures import TX_SCHEMA

from pyspark.sql import functions as F


def random_transactions(seed=7, n=400):
    rnd = random.Random(seed)
    wallets = ["0x" + format(i, "040x") for i in range(6)] + [None]
    rows = []
    for i in range(1, n + 1):
        w = rnd.choice(wallets[:3] * 4 + wallets)  # a few hot wallets
        other = rnd.choice(wallets[:-1] + ["0x" + format(100 + rnd.randrange(20), "040x")])
        frm, to = (w, other) if rnd.random() < 0.5 else (other, w)
        ts = None if rnd.random() < 0.05 else dt.datetime(2024, 1, 1) + dt.timedelta(
            minutes=rnd.choice([0, 30, 60, 61, 600, 3000, 3001]) + rnd.randrange(3) * 1440)
        val = None if rnd.random() < 0.05 else Decimal(rnd.randrange(-50, 500)) / Decimal(100)
        h = f"h{rnd.randrange(n)}"
        loaded = None if rnd.random() < 0.05 else dt.datetime(2024, 1, 1) + dt.timedelta(
            hours=rnd.randrange(24 * 20))
        rows.append((i, h, w, frm, to, val, 21000, 1, i, rnd.random() < 0.1, ts, loaded))
    return rows


def staged(rows):
    best = {}
    for r in rows:
        key = (r[11] or dt.datetime(1970, 1, 1), r[0])
        if r[1] not in best or key > best[r[1]][0]:
            best[r[1]] = (key, r)
    return [v[1] for v in best.values()]


@pytest.mark.parametrize("bucket_seconds", [60, 3600, 10 ** 9])
def test_running_values_match_plain_windows(spark, bucket_seconds):
    rows = random_transactions()
    stg = M.stg_transactions(spark.createDataFrame(rows, TX_SCHEMA))
    got = {r["transaction_id"]: r for r in M.wallet_running_values(stg, bucket_seconds).collect()}
    groups = defaultdict(list)
    for r in staged(rows):
        groups[r[2]].append(r)
    far = dt.datetime(9999, 1, 1)
    for items in groups.values():
        items.sort(key=lambda r: (r[10] is None, r[10] or far, r[0]))
        cum, raw, prev = Decimal(0), None, None
        for pos, r in enumerate(items):
            v = r[5]
            cum += max(v or Decimal(0), Decimal(0))
            raw = raw if v is None else (v if raw is None else raw + v)
            g = got[r[0]]
            assert g["cumulative_volume_eth"] == cum
            assert g["running_volume_eth"] == raw
            assert g["txn_rank_desc"] == len(items) - pos
            assert g["prev_tx_timestamp"] == prev
            prev = r[10]
    assert len(got) == len(staged(rows))


def test_assign_ids_dense_ordered_and_stable(spark):
    rows = [(f"h{i:03d}", None if i % 7 == 0 else dt.datetime(2024, 1, 1 + i % 5)) for i in range(200)]
    df = spark.createDataFrame(rows, "hash string, fetched_at timestamp_ntz")
    order = [F.col("fetched_at").asc_nulls_last(), F.col("hash").asc()]
    a = {r["hash"]: r["id"] for r in assign_ids(df, order, 1000, num_partitions=7).collect()}
    b = {r["hash"]: r["id"] for r in assign_ids(df.repartition(3), order, 1000, num_partitions=4).collect()}
    expected = sorted(rows, key=lambda r: (r[1] is None, r[1] or dt.datetime.max, r[0]))
    assert a == b == {h: 1001 + i for i, (h, _) in enumerate(expected)}


def test_discovery_rounds_match_breadth_first_search(spark):
    rnd = random.Random(3)
    addr = ["0x" + format(i, "040x") for i in range(40)]
    edges = [(rnd.choice(addr), rnd.choice(addr + ["", None, "0xshort"])) for _ in range(60)]
    tracked0 = addr[:2]
    tx = spark.createDataFrame(edges, "from_address string, to_address string")
    got = {r["address"]: r["round"] for r in
           DI.discovery_rounds(spark.createDataFrame([(a,) for a in tracked0], "address string"), tx, 5).collect()}
    want = {a: 0 for a in tracked0}
    for r in range(1, 6):
        new = set()
        for f, t in edges:
            for mine, other in ((f, t), (t, f)):
                if mine in want and other and len(other) == 42 and other not in want:
                    new.add(other)
        if not new:
            break
        for a in new:
            want[a] = r
    assert got == want
