"""The network of transfers against plain Python over small random rows made up for the test."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from chainmart.operators import circles, influence, partners
from chainmart.operators import tracing as T
from tests.test_analysis import STAGED, START, staged_rows


def valid(rows):
    return [r for r in rows if r[3] and r[4] and r[3] != r[4] and r[5] and r[5] > 0 and not r[8]]


def influence_by_hand(rows):
    moves = valid(rows)
    names = sorted({r[3] for r in moves} | {r[4] for r in moves})
    sent = Counter(r[3] for r in moves)
    score = dict.fromkeys(names, 1 / len(names))
    for _ in range(300):
        lost = sum(score[a] for a in names if not sent[a])
        new = dict.fromkeys(names, (0.15 + 0.85 * lost) / len(names))
        for r in moves:
            new[r[4]] += 0.85 * score[r[3]] / sent[r[3]]
        score = new
    received = Counter(r[4] for r in moves)
    return {a: (received[a], sent[a], score[a]) for a in names}


def one_way(n):
    """A chain, a pair that only pays each other, and one that pays many: no random graph has these."""
    pays = [(f"c{i}", f"c{i + 1}") for i in range(n)] + [("p", "q"), ("q", "p")] + [("hub", f"c{i}") for i in range(n)]
    return [(i, f"h{i}", None, a, b, Decimal(1), 1, 1, False, None) for i, (a, b) in enumerate(pays)]


@pytest.mark.parametrize("rows", [staged_rows(300, 60, 500, 1), staged_rows(60, 40, 500, 2), one_way(12)])
def test_influence_equals_repeated_passing_on(spark, rows):
    links = influence.links(T.payments(spark.createDataFrame(rows, STAGED)))
    got = {r[0]: tuple(r)[1:] for r in influence.address_influence(links).collect()}
    want = influence_by_hand(rows)
    assert {a: v[:2] for a, v in got.items()} == {a: v[:2] for a, v in want.items()}
    assert all(abs(got[a][2] / want[a][2] - 1) < 1e-3 for a in want)
    assert abs(sum(v[2] for v in got.values()) - 1) < 1e-9


def circles_by_hand(rows, days, share):
    moves = [r for r in valid(rows) if r[9] is not None]
    by_sender = defaultdict(list)
    for r in moves:
        by_sender[r[3]].append(r)
    found = []

    def fits(first, before, r):
        return before[9] < r[9] <= first[9] + dt.timedelta(days=days) and share * first[5] <= r[5] <= first[5]

    for first in moves:
        for second in (r for r in by_sender[first[4]] if fits(first, first, r)):
            if second[4] == first[3]:
                found.append((first[3], first[1], None, second[1], first[5], second[5], first[9], second[9]))
                continue
            found += [(first[3], first[1], second[1], r[1], first[5], r[5], first[9], r[9])
                      for r in by_sender[second[4]] if r[4] == first[3] and fits(first, second, r)]
    return found


def test_circles_equal_a_search_from_every_transfer(spark):
    kinds = set()
    for seed, parties, minutes, days in ((1, 12, 60 * 24 * 20, 7), (2, 14, 60 * 24 * 3, 1), (3, 5, 30, 7)):
        rows = staged_rows(260, parties, minutes, seed)
        rows = [(*r[:5], r[5] and random.Random(r[0]).choice([Decimal(2), Decimal(3), Decimal(4), Decimal("1.5")]), *r[6:]) for r in rows]
        got = [tuple(r) for r in circles.circular_transfers(T.transfers(spark.createDataFrame(rows, STAGED)), days).collect()]
        want = circles_by_hand(rows, days, Decimal("0.5"))
        assert want and len(got) == len(want) and set(got) == set(want)
        kinds |= {r[2] is None for r in want}
    assert kinds == {True, False}


def test_circle_limits_are_exact(spark):
    """Half of the amount after exactly seven days still counts; one base unit less or a microsecond more does not."""
    large = Decimal("98765432109876543210.000000000000000002")
    half = Decimal("49382716054938271605.000000000000000001")
    unit, week = Decimal("1e-18"), dt.timedelta(days=7)
    late = week + dt.timedelta(microseconds=1)
    cases = [("a", half, week), ("b", Decimal("49382716054938271605"), week), ("c", half, late), ("d", large, week)]
    rows = []
    for name, back, after in cases:
        rows += [(0, f"{name}1", None, name, f"{name}x", large, 1, 1, False, START),
                 (0, f"{name}2", None, f"{name}x", name, back, 1, 1, False, START + after)]
    rows += [(0, "e1", None, "e", "ex", unit, 1, 1, False, START), (0, "e2", None, "ex", "e", unit, 1, 1, False, START)]
    got = circles.circular_transfers(T.transfers(spark.createDataFrame(rows, STAGED)))
    assert {r["address"] for r in got.collect()} == {"a", "d"}


def test_triangles_with_a_busy_pair_are_gathered_only_where_all_three_pay(spark):
    """Two exchanges pay each other every hour; each of many customers closes one triangle with them."""
    hours = dt.timedelta(hours=1)
    moves = [(0, f"x{i}", None, "x", "y", Decimal(2), 1, 1, False, START + i * hours) for i in range(2000)]
    for i in range(40):
        moves += [(0, f"to{i}", None, "y", f"c{i}", Decimal(2), 1, 1, False, START + 50 * i * hours + hours / 2),
                  (0, f"back{i}", None, f"c{i}", "x", Decimal(2), 1, 1, False, START + 50 * i * hours + hours)]
    table = T.transfers(spark.createDataFrame(moves, STAGED))
    want = circles_by_hand(moves, 1, Decimal("0.5"))
    got = [tuple(r) for r in circles.circular_transfers(table, 1).collect()]
    assert want and len(got) == len(want) and set(got) == set(want)
    cells = [(p, 0, a, b, True) for p in range(3) for a, b in ((1, 2), (2, 3))] + [(2, 0, 3, 1, False), (1, 1, 3, 1, True)]
    found = circles.rings(spark.createDataFrame(cells, "period bigint, band bigint, from_id bigint, to_id bigint, starts boolean"))
    assert {tuple(r) for r in found.collect()} == {(2, 0, 1, 2, 3), (2, 0, 2, 3, 1)}


def test_related_wallets_equal_a_comparison_of_all_pairs(spark):
    for seed, wallets, others in ((1, 60, 40), (2, 80, 400), (3, 30, 8)):
        rnd = random.Random(seed)
        rows, sets = [], defaultdict(set)
        for w in range(wallets):
            habit = rnd.randrange(others)
            for _ in range(rnd.choice([1, 3, 5, 12, 40])):
                wallet = f"w{w}"
                partner = rnd.choice(["exchange", "exchange", f"p{(habit + rnd.randrange(8)) % others}", f"p{rnd.randrange(others)}", None, "", wallet])
                ends = rnd.choice([(wallet, partner), (partner, wallet), (partner, "elsewhere")])
                rows.append((0, "h", wallet, *ends, None, 1, 1, None, None))
                if partner and partner != wallet:
                    sets[wallet].add(partner)
                elif ends == (wallet, "elsewhere"):
                    sets[wallet].add("elsewhere")
        rows += [(0, "h", None, "w1", "p1", None, 1, 1, None, None), (0, "h", "", "w1", "p1", None, 1, 1, None, None)]
        want = {}
        for a, b in combinations(sorted(sets), 2):
            shared, union = len(sets[a] & sets[b]), len(sets[a] | sets[b])
            if shared >= 3 and 5 * shared >= union:
                want[a, b] = (shared, shared / union)
        known = partners.wallet_partners(spark.createDataFrame(rows, STAGED))
        got = partners.related_wallets(known).collect()
        assert want and len(got) == len(want) and {(r[0], r[1]): (r[2], r[3]) for r in got} == want


def test_only_wallets_that_may_be_related_are_compared_in_full(spark):
    """All wallets share two partners of 40; two of them share 20 more."""
    links = [(f"w{w}", p) for w in range(30) for p in ["hub", "exchange", *(f"p{w}-{i}" for i in range(18)), *(f"q{w // 2 if w < 2 else w}-{i}" for i in range(20))]]
    rare = partners._rare_partners(spark.createDataFrame(links, "wallet string, partner string"), 2, 0.04)
    assert rare.filter("partner = 'hub'").count() == 30
    found = partners._candidates(rare, 3, 0.2).select("wallet_a", "wallet_b").collect()
    assert [tuple(r) for r in found] == [("w0", "w1")]


def test_no_transfers_give_empty_results(spark):
    none = spark.createDataFrame([], STAGED)
    assert influence.address_influence(influence.links(T.payments(none))).count() == 0
    assert circles.circular_transfers(T.transfers(none)).count() == 0
    assert partners.related_wallets(partners.wallet_partners(none)).count() == 0
