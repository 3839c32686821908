"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("sales_temp", "products", "sales_aggr")


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if abs(v) < 1e9 else float(f"{v:.{digits + 6}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows, digits: int = 6):
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=_key)


def spark_rows(df):
    """Collect a Spark result with timestamps as UTC wall-clock times."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    rows = df.select(cols).collect()
    ts = {i for i, f in enumerate(df.schema.fields) if isinstance(f.dataType, T.TimestampType)}
    out = []
    for r in rows:
        vals = list(r)
        for i in ts:
            if vals[i] is not None:
                vals[i] = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=vals[i])
        out.append(tuple(vals))
    return df.columns, out


def diff(spark_df, tables_dir: str, sql: str, digits: int = 6):
    """Return (spark columns, duck columns, rows only in Spark, rows only in DuckDB)."""
    import collections

    scols, srows = spark_rows(spark_df)
    dcols, drows = duckdb_rows(tables_dir, sql)
    a = collections.Counter(normalise(srows, digits))
    b = collections.Counter(normalise(drows, digits))
    return scols, dcols, list((a - b).elements()), list((b - a).elements())
