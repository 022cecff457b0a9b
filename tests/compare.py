"""Compare a Spark result with a DuckDB result, order-insensitively."""

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("feed_messages", "vehicle_history", "feed_lines", "score_requests", "model_versions",
          "metrics_docs", "events")


class Result:
    """Rows fetched from DuckDB with their column names (NULL stays None, NaN stays NaN)."""

    def __init__(self, columns, rows):
        self.columns = columns
        self.rows = rows


def duck(sql: str, root: str) -> Result:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return Result(cols, cur.fetchall())


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "astimezone"):
        import datetime
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def _close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if a == "nan" or b == "nan":
            return a == b
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def rows_of(df: pd.DataFrame, columns):
    return [tuple(_norm(r[c]) for c in columns) for _, r in df.iterrows()]


def assert_same(spark_df, expected: Result, keys, tol=1e-9):
    columns = list(spark_df.columns)
    assert sorted(columns) == sorted(expected.columns), (columns, expected.columns)
    a = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    pos = [expected.columns.index(c) for c in columns]
    b = [tuple(_norm(r[i]) for i in pos) for r in expected.rows]
    assert len(a) == len(b), (len(a), len(b))
    idx = [columns.index(k) for k in keys]

    def key(r):
        return tuple((x is None, str(x)) for x in (r[i] for i in idx))
    a.sort(key=key)
    b.sort(key=key)
    for ra, rb in zip(a, b):
        assert all(_close(x, y, tol) for x, y in zip(ra, rb)), (ra, rb)
