"""Compare a Spark result with an independent DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
from pyspark.sql import DataFrame, types as T


def _norm(value, dtype):
    if value is None:
        return None
    if isinstance(dtype, T.StructType):
        vals = list(value.values()) if isinstance(value, dict) else list(value)
        return tuple(_norm(v, f.dataType) for v, f in zip(vals, dtype.fields))
    if isinstance(dtype, T.ArrayType):
        return tuple(_norm(v, dtype.elementType) for v in value)
    if isinstance(dtype, T.MapType):
        items = value.items() if isinstance(value, dict) else zip(value["key"], value["value"])
        return tuple(sorted((_norm(k, dtype.keyType), _norm(v, dtype.valueType)) for k, v in items))
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        f = float(value)
        if math.isnan(f):
            return "nan"
        return float(f"{f:.6g}")
    if isinstance(dtype, T.TimestampType) and isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)) and isinstance(value, (decimal.Decimal, float)):
        return int(value)
    if isinstance(dtype, T.BooleanType):
        return bool(value)
    return value


def _key(row):
    return tuple((v is None, repr(type(v)), v if v is not None else 0) for v in row)


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def normalized(rows, schema: T.StructType):
    out = [tuple(_norm(v, f.dataType) for v, f in zip(r, schema.fields)) for r in rows]
    return sorted(out, key=_key)


def _same(a, b) -> bool:
    """Equal, or floats on the two sides of a rounding edge."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_same, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1.01e-5)
    return a == b


def assert_matches_sql(df: DataFrame, tables_dir: str, sql: str) -> None:
    schema = df.schema
    got = normalized(df.collect(), schema)
    want = normalized(duckdb_rows(tables_dir, sql), schema)
    assert len(got) == len(want), f"row count {len(got)} != oracle {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert _same(g, w), f"row {i} differs:\n spark  {g}\n oracle {w}"
