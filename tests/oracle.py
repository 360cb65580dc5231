"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "user_actions", "user_profiles", "order_history", "user_comments", "order_future",
    "loan_applications", "bureau_loans", "bureau_balance", "previous_applications",
    "instalment_payments", "pos_cash_balance", "credit_card_balance", "mouse_tracks", "listings",
]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.generic):
        return v.item()
    if isinstance(v, pd.Timestamp):
        return v.date() if v == v.normalize() else v.to_pydatetime()
    return v


def _same(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10]
    return a == b


def compare(spark_df, con, sql: str, rel: float = 1e-6) -> list[str]:
    """Return a list of differences (empty when the two results agree)."""
    left = spark_df.toPandas()
    right = con.execute(sql).df()
    problems = []
    if list(left.columns) != list(right.columns):
        return [f"columns differ: {list(left.columns)} vs {list(right.columns)}"]
    if len(left) != len(right):
        problems.append(f"row counts differ: {len(left)} vs {len(right)}")
        return problems
    cols = list(left.columns)
    lrows = sorted((tuple(_norm(v) for v in r) for r in left.itertuples(index=False)), key=repr)
    rrows = sorted((tuple(_norm(v) for v in r) for r in right.itertuples(index=False)), key=repr)
    # Sort by the first columns that are exact (keys), so float noise does not reorder rows.
    key_idx = [i for i, c in enumerate(cols) if left[c].dtype.kind in "iuOb" or str(left[c].dtype).startswith("Int")]

    def key(r):
        return tuple(repr(r[i]) for i in key_idx) if key_idx else repr(r)

    lrows.sort(key=key)
    rrows.sort(key=key)
    for a, b in zip(lrows, rrows):
        for c, x, y in zip(cols, a, b):
            if not _same(x, y, rel):
                problems.append(f"{c}: {x!r} vs {y!r} in {a!r} / {b!r}")
                break
        if len(problems) > 5:
            break
    return problems
