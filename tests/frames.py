"""Helpers to compare Spark results with DuckDB results."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["train_log", "test_log", "raw_log_lines", "submissions", "ad_survey"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return pd.DataFrame.from_records(cur.fetchall(), columns=names, coerce_float=False)


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer():
            return int(v)
        return round(v, 9)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df[columns].astype(object).itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, duck_df: pd.DataFrame) -> None:
    got = pd.DataFrame.from_records([tuple(r) for r in spark_df.collect()], columns=spark_df.columns,
                                    coerce_float=False)
    assert list(got.columns) == list(duck_df.columns), (list(got.columns), list(duck_df.columns))
    cols = list(got.columns)
    a, b = rows(got, cols), rows(duck_df, cols)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert x == y, (x, y)
