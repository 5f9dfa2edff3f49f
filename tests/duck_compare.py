"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("quote_landing", "price_history", "topic_messages", "news_responses", "article_logits",
          "option_contracts", "yield_observations", "macro_history", "model_runs", "model_splits")


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, np.ndarray):
        return tuple(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp,)):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    return v


def rows(df: pd.DataFrame, cols):
    out = [tuple(_norm(v) for v in r) for r in df[list(cols)].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def same(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(spark_df: pd.DataFrame, duck_df: pd.DataFrame, rel=1e-9):
    cols = list(spark_df.columns)
    assert list(duck_df.columns) == cols, (list(duck_df.columns), cols)
    left, right = rows(spark_df, cols), rows(duck_df, cols)
    assert len(left) == len(right), (len(left), len(right))
    for x, y in zip(left, right):
        assert all(same(a, b, rel) for a, b in zip(x, y)), (x, y)
