"""Compare a Spark query with its DuckDB SQL as order-free multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "ad_examples", "example_lines", "example_deliveries", "ad_reports", "report_lines", "wide_lines",
    "experiment_configs", "scored_examples", "saved_vocab", "saved_weights",
)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of(records, columns) -> Counter:
    return Counter(tuple(_norm(r[c]) for c in columns) for r in records)


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> tuple[bool, str]:
    """(equal, message) for a Spark DataFrame against the SQL result."""
    columns = spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.collect()], columns)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    if names != columns:
        return False, f"columns differ: spark {columns} sql {names}"
    want = rows_of([dict(zip(names, r)) for r in res.fetchall()], columns)
    if got == want:
        return True, f"{sum(got.values())} rows"
    extra = list((got - want).items())[:3]
    missing = list((want - got).items())[:3]
    return False, f"spark {sum(got.values())} sql {sum(want.values())} rows; only spark {extra}; only sql {missing}"
