"""Compare a Spark result with a DuckDB statement over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("ratings", "movies", "rating_lines", "panel_ratings")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> Counter:
    """Rows of a Spark result; dates become day numbers, as years past 9999 do not fit Python dates."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    cols = [F.unix_date(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.DateType) else F.col(f.name) for f in df.schema.fields]
    return Counter(tuple(_norm(x) for x in r) for r in df.select(*cols).collect())


def rows_of_duck(con, sql: str) -> Counter:
    described = con.execute(f"DESCRIBE {sql}").fetchall()
    dates = [name for name, kind, *_ in described if kind == "DATE"]
    if dates:
        replace = ", ".join(f"CAST({d} - DATE '1970-01-01' AS INTEGER) AS {d}" for d in dates)
        sql = f"SELECT * REPLACE ({replace}) FROM ({sql})"
    return Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql: str) -> None:
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
