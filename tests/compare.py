"""Helpers that run reference SQL in DuckDB and compare results with Spark."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb
from pyspark.sql import DataFrame


def duckdb_with_tables(location: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``location`` as a view of the same name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(location, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalised(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, normalised(tuple(r) for r in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return list(rel.columns), normalised(rel.fetchall())


def assert_same(df: DataFrame, con, sql: str) -> int:
    """Spark result equals the DuckDB result as a multiset of rows with the same columns."""
    cols_s, rows_s = spark_rows(df)
    cols_d, rows_d = duck_rows(con, sql)
    assert cols_s == cols_d, f"columns differ: {cols_s} vs {cols_d}"
    if rows_s != rows_d:
        only_s = [r for r in rows_s if r not in rows_d][:5]
        only_d = [r for r in rows_d if r not in rows_s][:5]
        raise AssertionError(
            f"{len(rows_s)} Spark rows vs {len(rows_d)} DuckDB rows\nonly Spark: {only_s}\nonly DuckDB: {only_d}"
        )
    return len(rows_s)
