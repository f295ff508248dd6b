"""Literal Python versions of incremental jobs, used as test oracles."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal


def _staged(rows):
    best = {}
    for r in rows:
        key = (r[11] or dt.datetime(1970, 1, 1), r[0])
        if r[1] not in best or key > best[r[1]][0]:
            best[r[1]] = (key, r)
    return [v[1] for v in best.values()]


def replay_daily_summary(rows, first_run: dt.date, last_run: dt.date):
    """Run the incremental daily summary at every midnight, literally."""
    stored: dict = {}
    run = first_run
    while run <= last_run:
        cut = dt.datetime.combine(run, dt.time())
        seen = [r for r in rows if r[11] is not None and r[11] < cut]
        days: dict = {}
        for r in _staged(seen):
            if r[10] is None:
                continue
            d = days.setdefault(r[10].date(), {"n": 0, "w": set(), "v": None, "f": 0})
            d["n"] += 1
            if r[2] is not None:
                d["w"].add(r[2].lower())
            if r[5] is not None:
                d["v"] = r[5] if d["v"] is None else d["v"] + r[5]
            d["f"] += 1 if r[9] else 0
        newest = max(stored) if stored else None
        stored.pop(newest, None)
        for day, d in days.items():
            if newest is None or day >= newest:
                stored[day] = (d["n"], len(d["w"]), d["v"], d["f"], cut)
        run += dt.timedelta(days=1)
    return stored


__all__ = ["replay_daily_summary", "Decimal"]
