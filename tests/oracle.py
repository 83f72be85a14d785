"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is np.ma.masked:
        return None
    if isinstance(v, (list, np.ndarray)):
        return tuple(map(_norm, v))
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize(None) if v.tzinfo else v
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    try:
        import decimal

        if isinstance(v, decimal.Decimal):
            return float(v)
    except ImportError:
        pass
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, 0, ""))
        elif isinstance(v, bool):
            out.append((1, int(v), ""))
        elif isinstance(v, int):
            out.append((1, v, ""))
        elif isinstance(v, float):
            out.append((1, float(f"{v:.7g}"), ""))
        else:
            out.append((2, 0, str(v)))
    return tuple(out)


def _close(a, b, rel=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, data_dir: str, sql: str, rel: float = 1e-6) -> int:
    got = spark_df.toPandas()
    want = duckdb_result(data_dir, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    cols = list(got.columns)
    g = sorted(_rows(got, cols), key=_key)
    w = sorted(_rows(want, cols), key=_key)
    assert len(g) == len(w), f"row counts differ: spark {len(g)} vs sql {len(w)}"
    for a, b in zip(g, w):
        assert all(_close(x, y, rel) for x, y in zip(a, b)), f"rows differ:\n spark {a}\n sql   {b}"
    return len(g)


def assert_same_large(spark_df, data_dir: str, sql: str, out_dir: str, round_to: int = 6) -> int:
    """Like :func:`assert_same` for results too large to collect: diff inside DuckDB."""
    spark_df.write.mode("errorifexists").parquet(out_dir)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    con.execute(f"CREATE TABLE want AS {sql}")
    con.execute(f"CREATE TABLE got AS SELECT * FROM read_parquet('{out_dir}/*.parquet')")
    cols = [r[0] for r in con.execute("DESCRIBE want").fetchall()]
    got_cols = [r[0] for r in con.execute("DESCRIBE got").fetchall()]
    assert cols == got_cols, (got_cols, cols)
    types = dict((r[0], r[1]) for r in con.execute("DESCRIBE want").fetchall())
    def norm(c: str) -> str:
        if types[c] in ("DOUBLE", "FLOAT"):
            return f"round(CAST({c} AS DOUBLE), {round_to}) AS {c}"
        if types[c].startswith("TIMESTAMP"):
            return f"CAST(CAST({c} AS TIMESTAMP) AS VARCHAR) AS {c}"
        return f"CAST({c} AS VARCHAR) AS {c}"

    proj = ", ".join(norm(c) for c in cols)
    n_got = con.execute("SELECT count(*) FROM got").fetchone()[0]
    n_want = con.execute("SELECT count(*) FROM want").fetchone()[0]
    assert n_got == n_want, f"row counts differ: spark {n_got} vs sql {n_want}"
    extra = con.execute(f"SELECT count(*) FROM (SELECT {proj} FROM got EXCEPT ALL SELECT {proj} FROM want)").fetchone()[0]
    assert extra == 0, f"{extra} rows differ"
    return n_got
