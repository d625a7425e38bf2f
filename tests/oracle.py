"""Comparison of Spark results with DuckDB running the SQL form of a query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW_NAMES = ["raw_shipments", "raw_customers", "raw_ports", "raw_events", "shipment_changes"]


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in RAW_NAMES:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalize(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def canonical(rows) -> list[tuple]:
    norm = [tuple(normalize(v) for v in row) for row in rows]
    return sorted(norm, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0)
                                            for v in r))


def assert_matches_sql(df, source_dir: str, sql: str) -> None:
    """The Spark DataFrame and the SQL agree on columns and on rows as a multiset."""
    cols, expected = duckdb_rows(source_dir, sql)
    assert list(df.columns) == cols, f"columns {df.columns} != {cols}"
    actual = [tuple(r) for r in df.collect()]
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a, e = canonical(actual), canonical(expected)
    for left, right in zip(a, e):
        assert left == right, f"first differing row:\n spark  {left}\n duckdb {right}"
