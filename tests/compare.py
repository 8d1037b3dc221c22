"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        f = float(v)
        if math.isnan(f):
            return ("nan", 0)
        return ("n", f)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("0", None)
    return ("s", str(v))


def _key(row):
    # Sort on a rounded form so tiny float noise does not reorder rows.
    out = []
    for v in row:
        t, x = v
        out.append((t, round(x, 6) if t == "n" else x))
    return tuple((a, "" if b is None else b) if a != "n" else (a, b) for a, b in out)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    ta, xa = a
    tb, xb = b
    if ta == "n" and tb == "n":
        return math.isclose(xa, xb, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same(df: DataFrame, con, sql: str, ordered: bool = False) -> int:
    """Assert the Spark result and the SQL result hold the same rows and columns."""
    got = spark_rows(df)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want = res.fetchall()
    assert df.columns == names, f"columns differ:\n spark {df.columns}\n sql   {names}"
    g = [tuple(_norm(v) for v in r) for r in got]
    w = [tuple(_norm(v) for v in r) for r in want]
    assert len(g) == len(w), f"row counts differ: spark {len(g)} vs sql {len(w)}"
    if not ordered:
        g.sort(key=_key)
        w.sort(key=_key)
    for i, (a, b) in enumerate(zip(g, w)):
        if not all(_close(x, y) for x, y in zip(a, b)):
            raise AssertionError(f"row {i} differs:\n spark {a}\n sql   {b}")
    return len(g)
