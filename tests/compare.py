"""Helpers comparing a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, functions as F, types as T

TABLES = ["landed_snapshots", "state_history", "clean_observations"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the input tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _spark_normal(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            c = F.unix_micros(c)
        elif isinstance(f.dataType, T.DateType):
            c = c.cast("string")
        elif isinstance(f.dataType, T.ArrayType):
            c = F.when(c.isNotNull(), F.concat_ws(",", c.cast("array<string>")))
        cols.append(c.alias(f.name))
    return df.select(cols)


def _duck_normal(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = []
    for name, typ in zip(rel.columns, rel.types):
        t = str(typ).upper()
        q = f'"{name}"'
        if t.startswith("TIMESTAMP"):
            cols.append(f"epoch_us({q}) AS {q}")
        elif t == "DATE":
            cols.append(f"CAST({q} AS VARCHAR) AS {q}")
        elif t.endswith("[]"):
            cols.append(f"array_to_string({q}, ',') AS {q}")
        else:
            cols.append(q)
    out = con.sql(f"SELECT {', '.join(cols)} FROM ({sql})")
    return out.columns, out.fetchall()


def _norm_value(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0.0:
            return 0.0
        return v
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, int):
        return int(v)
    return v


def rows_of(df: DataFrame) -> tuple[list[str], Counter]:
    normal = _spark_normal(df)
    rows = [tuple(_norm_value(v) for v in r) for r in normal.collect()]
    return normal.columns, Counter(rows)


def assert_same(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, ignore: tuple = ()) -> int:
    """Assert the Spark result equals the SQL result as a multiset of rows."""
    keep = [c for c in df.columns if c not in ignore]
    s_cols, s_rows = rows_of(df.select(*[f"`{c}`" for c in keep]))
    d_cols, d_raw = _duck_normal(con, sql)
    idx = [d_cols.index(c) for c in keep]
    d_rows = Counter(tuple(_norm_value(r[i]) for i in idx) for r in d_raw)
    assert s_cols == keep and [d_cols[i] for i in idx] == keep, (s_cols, d_cols)
    only_spark = s_rows - d_rows
    only_duck = d_rows - s_rows
    assert not only_spark and not only_duck, (
        f"{sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_duck.values())} rows only in DuckDB, e.g. {list(only_duck)[:3]}"
    )
    return sum(s_rows.values())
