"""Small hand-made tables (made up for the tests, not real chain data)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

A, B, C, D, X = ("0x" + ch * 40 for ch in "abcde")
Z = "0x" + "z" * 40
L = dt.datetime(2024, 1, 10, 0, 0, 0)

TX_SCHEMA = ("id bigint, hash string, wallet_address string, from_address string, to_address string, "
             "value_eth decimal(38,18), gas_used bigint, gas_price bigint, block_number bigint, "
             "is_error boolean, timestamp timestamp_ntz, loaded_at timestamp_ntz")
WALLET_SCHEMA = ("id bigint, address string, transaction_count int, added_at timestamp_ntz, "
                 "last_updated timestamp_ntz, loaded_at timestamp_ntz")


def t(day, hour, minute=0):
    return dt.datetime(2024, 1, day, hour, minute)


def golden_transactions():
    a_upper = "0x" + "A" * 40
    return [
        (1, "h1", A, A, B, Decimal("1.5"), 21000, 1, 100, False, t(1, 10), L),
        (2, "h2", a_upper, B, A, Decimal("2.000000000000000001"), 21000, 1, 101, False, t(1, 10), L),
        (3, "h3", A, A, A, Decimal("1"), 21000, 1, 102, False, t(2, 9), L),
        (4, "h4", A, A, None, Decimal("0.5"), 50000, 1, 103, True, t(2, 10), L),
        (5, "h5", B, X, B, Decimal("3"), 21000, 1, 104, False, t(2, 11), L),
        (6, "h5", B, X, B, Decimal("9"), 21000, 1, 104, False, t(2, 11), None),
        (7, "h7", B, B, X, Decimal("-1"), 21000, 1, 105, False, t(3, 8), L),
        (8, "h8", D, D, X, None, None, 1, 106, None, t(3, 9), L),
        (9, "h9", X, X, A, Decimal("4"), 21000, 1, 107, False, None, L),
    ]


def golden_wallets():
    return [(i + 1, addr, 0, L, L, L) for i, addr in enumerate([A, B, C, D, Z])]
