"""Analyst jobs against plain Python over small random rows made up for the test."""

import datetime as dt
import json
import random
import statistics
from collections import defaultdict
from decimal import Decimal

from chainmart.operators import behaviour as B
from chainmart.operators import coverage as C
from chainmart.operators import gas as G
from chainmart.operators import tracing as T
from chainmart.sources.explorer import with_envelope

STAGED = ("transaction_id bigint, transaction_hash string, wallet_address string, from_address string, "
          "to_address string, value_eth decimal(38,18), gas_used bigint, gas_price bigint, is_error boolean, "
          "transaction_timestamp timestamp_ntz")
START = dt.datetime(2024, 1, 1)


def staged_rows(n, parties, minutes, seed):
    rnd = random.Random(seed)
    names = [f"0x{i:02d}" for i in range(parties)]
    rows = []
    for i in range(n):
        rows.append((i, f"h{rnd.randrange(10 ** 6):06d}-{i}", rnd.choice([*names, None]), rnd.choice([*names, None, ""]),
                     rnd.choice([*names, None, ""]), rnd.choice([Decimal(0), Decimal("1.5"), Decimal(7), None]),
                     rnd.choice([21000, 50000, None]), rnd.choice([1, 10 ** 9, 3 * 10 ** 9 + 1, 10 ** 12, None]),
                     rnd.choice([True, False, False, None]),
                     rnd.choice([START + dt.timedelta(minutes=rnd.randrange(minutes))] * 9 + [None])))
    return rows


def gaps_by_block(replies):
    covered, highest = defaultdict(set), {}
    for wallet, action, blocks in replies:
        if not blocks:
            continue
        key = (wallet.lower(), action)
        covered[key] |= set(range(min(blocks) + 1 if len(blocks) >= C.REPLY_LIMIT else 0, max(blocks) + 1))
        highest[key] = max(highest.get(key, 0), max(blocks))
    found = set()
    for key, top in highest.items():
        missing = [b for b in range(top + 1) if b not in covered[key]]
        for b in missing:
            if b - 1 not in missing[:missing.index(b)]:
                end = b
                while end + 1 in missing:
                    end += 1
                found.add((*key, b, end))
    return found


def test_coverage_gaps_equal_a_walk_over_all_blocks(spark, monkeypatch):
    monkeypatch.setattr(C, "BUCKET_BLOCKS", 50)
    rnd = random.Random(3)
    replies = []
    for _ in range(60):
        low = rnd.randrange(500)
        size = rnd.choice([0, 3, 100, 100, 100, 120])
        width = rnd.choice([1, 20, 60])
        short = size in (0, 3)
        replies.append((rnd.choice(["0xA", "0xa", "0xB", "0xC"]), rnd.choice(["txlist", "tokentx"]),
                        [(low // 20 if short else low) + rnd.randrange(width) for _ in range(size)]))
    rows = [(i, w, a, START, json.dumps({"status": "1", "message": "OK", "result": [{"blockNumber": str(b)} for b in blocks]}))
            for i, (w, a, blocks) in enumerate(replies)]
    odd = [{"blockNumber": "-5"}, {"blockNumber": None}, {}, "text", {"blockNumber": "9" * 30}]
    rows += [(100, "0xD", "txlist", START, json.dumps({"status": "1", "result": odd})),
             (101, "0xD", "txlist", START, "not json"), (102, "0xD", "txlist", START, json.dumps({"status": "0", "result": []}))]
    parsed = with_envelope(spark.createDataFrame(
        rows, "seq bigint, wallet_address string, action string, landed_at timestamp_ntz, body string"))
    got = [tuple(r) for r in C.coverage_gaps(C.reply_ranges(parsed)).collect()]
    expected = gaps_by_block(replies)
    assert expected and len(got) == len(set(got)) and set(got) == expected


def test_gas_fees_are_exact_and_medians_are_true_medians(spark):
    rows = staged_rows(600, 4, 90 * 24 * 60, 1)
    groups = defaultdict(list)
    for r in rows:
        if r[3] is not None and r[9] is not None:
            groups[(r[3], r[9].date().replace(day=1))].append(r)

    def fee(members):
        return sum((Decimal(r[6] * r[7]).scaleb(-18) for r in members if r[6] is not None and r[7] is not None), Decimal(0))

    report = G.gas_fee_report(G.gas_price_totals(spark.createDataFrame(rows, STAGED)))
    assert dict(report.dtypes)["fee_eth"] == "decimal(38,18)"
    got = {(r[0], r[1]): tuple(r)[2:] for r in report.collect()}
    assert got == {k: (len(m), fee(m), fee([r for r in m if r[8]]),
                       float(statistics.median([r[7] for r in m if r[7] is not None]))) for k, m in groups.items()}


def test_gas_fees_without_any_price(spark):
    row = (1, "h", "w", "s", "t", None, 5, None, True, START)
    got = G.gas_fee_report(G.gas_price_totals(spark.createDataFrame([row], STAGED))).collect()
    assert [tuple(r) for r in got] == [("s", START.date(), 1, Decimal(0), Decimal(0), None)]


def traced(rows, source):
    """One pass in time order; transfers of one time don't feed each other."""
    reached = {}
    valid = [r for r in rows if r[3] and r[4] and r[5] and not r[8] and r[9] is not None]
    for when in sorted({r[9] for r in valid}):
        now = [r for r in valid if r[9] == when and (r[3] == source or r[3] in reached)]
        for r in sorted(now, key=lambda r: r[1], reverse=True):
            if r[4] != source and (r[4] not in reached or reached[r[4]][0] == when):
                if r[3] == source or reached[r[3]][0] < when:
                    reached[r[4]] = (when, r[1], r[3], r[5])
    return reached


def test_traced_funds_equal_a_pass_in_time_order(spark):
    for seed, parties, minutes in ((1, 60, 40), (2, 120, 5000), (5, 8, 6)):
        rows = staged_rows(500, parties, minutes, seed)
        moves = T.transfers(spark.createDataFrame(rows, STAGED))
        source = T.busiest_sender(moves)
        got = {r[0]: tuple(r)[1:] for r in T.trace_funds(moves, source).collect()}
        assert got and got == traced(rows, source)


def test_tracing_without_transfers_reaches_nobody(spark):
    moves = T.transfers(spark.createDataFrame([], STAGED))
    assert T.busiest_sender(moves) is None and T.trace_funds(moves, None).count() == 0


def test_retention_counts_wallets_by_first_week(spark):
    rows = staged_rows(150, 40, 60 * 24 * 60, 4)
    weeks = defaultdict(set)
    for r in rows:
        if r[2] is not None and r[9] is not None:
            weeks[r[2]].add(r[9].date() - dt.timedelta(days=r[9].weekday()))
    cohorts = defaultdict(list)
    for wallet in weeks.values():
        cohorts[min(wallet)].append(wallet)
    expected = set()
    for first, wallets in cohorts.items():
        for week in set().union(*wallets):
            active = sum(week in w for w in wallets)
            pct = (Decimal(active * 100) / len(wallets)).quantize(Decimal("0.01"), "ROUND_HALF_UP")
            expected.add((first, (week - first).days // 7, len(wallets), active, pct))
    got = [tuple(r) for r in B.wallet_retention(spark.createDataFrame(rows, STAGED)).collect()]
    assert len(got) == len(expected) and set(got) == expected


ACTIVITY = ("wallet_id bigint, wallet_address string, actual_tx_count bigint, total_sent_eth decimal(38,18), "
            "total_received_eth decimal(38,18), is_active boolean")


def test_segments_find_separate_groups(spark):
    rnd = random.Random(9)
    levels = [(1, 0, 0), (10, 0, 1000), (100, 1000, 0), (1000, 50, 50), (100000, 10 ** 6, 10 ** 6)]
    rows, group = [], {}
    for i in range(200):
        g = rnd.randrange(5)
        count, sent, received = (level + rnd.randrange(level // 10 + 1) for level in levels[g])
        rows.append((i, f"0x{i}", count, Decimal(sent), Decimal(received), True))
        group[i] = g + 1
    rows += [(900, "idle", 0, Decimal(0), Decimal(0), False)]
    activity = spark.createDataFrame(rows, ACTIVITY)
    assert {r["wallet_id"]: r["segment"] for r in B.wallet_segments(activity).collect()} == group


def test_few_distinct_points_are_segments_of_their_own(spark):
    rows = [(1, "a", 9, None, Decimal(-4), True), (2, "b", 2, Decimal(1), Decimal(1), True),
            (3, "c", 9, Decimal(0), None, True)]
    got = {r["wallet_id"]: r["segment"] for r in B.wallet_segments(spark.createDataFrame(rows, ACTIVITY)).collect()}
    assert got == {1: 2, 2: 1, 3: 2}
    assert B.wallet_segments(spark.createDataFrame([], ACTIVITY)).count() == 0
