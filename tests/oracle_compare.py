"""Run a Spark job and its reference SQL over the same folder and compare.

Results are compared as multisets of rows: column names and order must
match; floats agree to a relative 1e-9 (absolute 1e-9 near zero);
timestamps and dates compare by their ISO text.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "postings",
    "stem_lookup",
    "job_zone_lookup",
    "state_fips",
    "boundary_areas",
    "summary_cells",
    "regression_points",
    "tag_scores",
    "tag_classes",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return ("f", value)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return ("f", float(value))
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat().replace("T", " ")
    if hasattr(value, "isoformat"):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    try:
        import decimal

        if isinstance(value, decimal.Decimal):
            return ("f", float(value))
    except ImportError:
        pass
    return value


def _key(row):
    return tuple(
        ("", round(v[1], 6)) if isinstance(v, tuple) and len(v) == 2 and v[0] == "f" else v
        for v in row
    )


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple) and a[:1] == ("f",) and b[:1] == ("f",):
        x, y = a[1], b[1]
        return abs(x - y) <= 1e-9 + 1e-9 * max(abs(x), abs(y))
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    return df.columns, rows


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    rows = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    return cols, rows


def compare(spark_df, con, sql: str) -> str | None:
    """None when equal; otherwise a short description of the difference."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(con, sql)
    if s_cols != d_cols:
        return f"columns differ: spark {s_cols} vs sql {d_cols}"
    if len(s_rows) != len(d_rows):
        only_s = Counter(map(_key, s_rows)) - Counter(map(_key, d_rows))
        only_d = Counter(map(_key, d_rows)) - Counter(map(_key, s_rows))
        return (
            f"row counts differ: spark {len(s_rows)} vs sql {len(d_rows)}; "
            f"spark only {list(only_s.items())[:3]}; sql only {list(only_d.items())[:3]}"
        )
    s_sorted = sorted(s_rows, key=lambda r: repr(_key(r)))
    d_sorted = sorted(d_rows, key=lambda r: repr(_key(r)))
    for a, b in zip(s_sorted, d_sorted):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            return f"rows differ: spark {a} vs sql {b}"
    return None
