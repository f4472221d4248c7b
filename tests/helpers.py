"""Comparison of Spark results with DuckDB reference SQL and with hand-built rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from starworks.sources.schemas import SOURCE_NAMES


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def duckdb_rows(sql: str, root: str, names=SOURCE_NAMES) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for n in names:
        path = os.path.join(root, f"{n}.parquet")
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", v.normalize() if v == v else v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 9))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", decimal.Decimal(v).normalize())
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("o", v)


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same_rows(spark_df, sql: str, root: str, check_columns: bool = True) -> int:
    got_cols = spark_df.columns
    got = [tuple(r) for r in spark_df.collect()]
    exp_cols, exp = duckdb_rows(sql, root)
    if check_columns:
        assert got_cols == exp_cols, f"columns differ: {got_cols} vs {exp_cols}"
    g, e = normalized(got), normalized(exp)
    if g != e:
        gs, es = set(g), set(e)
        missing = [r for r in e if r not in gs][:5]
        extra = [r for r in g if r not in es][:5]
        raise AssertionError(
            f"rows differ: spark {len(g)} vs reference {len(e)}\n"
            f"missing from spark: {missing}\nunexpected in spark: {extra}"
        )
    return len(g)
