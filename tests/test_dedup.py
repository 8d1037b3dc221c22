"""keep_latest and keep_first against a brute-force Python version, on random
rows with repeated keys, tied versions, NULLs in tie-break columns and NULL keys."""

from __future__ import annotations

import datetime as dt
import random

from gridlake.functions.columns import keep_first, keep_latest

SCHEMA = "k1 string, k2 int, a double, b string, upd timestamp"
BASE = dt.datetime(2024, 1, 1)


def _rows(seed: int, n: int = 300):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        rows.append((rnd.choice(["x", "y", "z", None]), rnd.choice([1, 2, None]),
                     rnd.choice([None, 1.0, 2.0, 3.5, -1.0]), rnd.choice([None, "p", "q", "P"]),
                     BASE + dt.timedelta(hours=rnd.choice([0, 1, 2, 2]))))
    return rows


def _nulls_first(v):
    return (0, "") if v is None else (1, v)


def test_keep_latest_matches_brute_force(spark):
    for seed in range(4):
        rows = _rows(seed)
        got = sorted(tuple(r) for r in keep_latest(spark.createDataFrame(rows, SCHEMA), ["k1", "k2"], "upd").collect())
        best = {}
        for r in rows:
            if r[0] is None or r[1] is None:
                continue
            key = (r[0], r[1])
            rank = (-r[4].timestamp(), _nulls_first(r[2]), _nulls_first(r[3]))
            if key not in best or rank < best[key][0]:
                best[key] = (rank, r)
        want = sorted(v[1] for v in best.values())
        assert [tuple(r) for r in got] == [tuple(r) for r in want]


def test_keep_first_matches_brute_force(spark):
    rows = _rows(11)
    order = lambda t: tuple(map(_nulls_first, t))
    got = sorted((tuple(r) for r in keep_first(spark.createDataFrame(rows, SCHEMA), ["k1"], ["b", "a"]).collect()),
                 key=order)
    best = {}
    for r in rows:
        rank = (_nulls_first(r[3]), _nulls_first(r[2]), _nulls_first(r[1]), r[4])
        if r[0] not in best or rank < best[r[0]][0]:
            best[r[0]] = (rank, r)
    assert got == sorted((v[1] for v in best.values()), key=order)
