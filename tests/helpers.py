"""Shared helpers: comparing Spark results with DuckDB statements and building frames."""

from __future__ import annotations

import duckdb

INPUT_TABLES = ("sales_transactions", "customer_feed", "product_feed")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def same_multiset(a: list[tuple], b: list[tuple]) -> bool:
    return sorted(map(repr, a)) == sorted(map(repr, b))
