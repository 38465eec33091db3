"""Comparing Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["sales_order", "sales_order_item", "gazetteer", "geocoder_responses", "product_catalog",
          "competitor_offers", "categories", "product_changes", "customers", "address_changes", "shop_orders",
          "order_lines"]


def duckdb_rows(data_dir: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET preserve_insertion_order = true")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    result = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})")
    return [tuple(r) for r in result.fetchall()]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (Decimal, float)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def key(row):
    return tuple((x is None, str(x)) for x in row)


def multiset(rows) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in rows), key=key)


def diff(left, right, tolerance: float = 0.0):
    """Rows that differ between two sorted normalised lists; numbers may differ by ``tolerance``."""
    a, b = multiset(left), multiset(right)
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    bad = []
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if abs(u - v) > tolerance + 1e-9:
                    bad.append((x, y))
                    break
            elif u != v:
                bad.append((x, y))
                break
    return bad[:5] if bad else None
