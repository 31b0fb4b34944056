"""Order-insensitive comparison of a Spark result with rows from elsewhere."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from tests.conftest import tables_dir

TABLES = ["products", "locations", "customers", "order_headers", "order_lines", "order_feed",
          "doc_log", "doc_changes", "lexicon_lines", "sales_extract", "scraped_reviews", "post_cards", "web_pages"]


def duckdb_rows(sql: str, scale: str = "sf0.01", root: str | None = None) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    root = root or tables_dir(scale)
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet/*.parquet')"
                    if os.path.isdir(f"{root}/{t}.parquet")
                    else f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    kind = {int: "number", float: "number", Decimal: "number"}
    return tuple((v is None, kind.get(type(v), type(v).__name__), v if v is not None else 0) for v in row)


def _close(a, b, rel=1e-6, abs_=1e-6):
    """Equal, or nearly so where either side is a float; decimals must agree exactly."""
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(actual_cols, actual_rows, expected_cols, expected_rows, rel=1e-6):
    assert list(actual_cols) == list(expected_cols), (actual_cols, expected_cols)
    a = sorted([tuple(_norm(v) for v in r) for r in actual_rows], key=_key)
    e = sorted([tuple(_norm(v) for v in r) for r in expected_rows], key=_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        for j, (va, ve) in enumerate(zip(ra, re_)):
            assert _close(va, ve, rel=rel), f"row {i} column {actual_cols[j]}: {va!r} != {ve!r}\n{ra}\n{re_}"


def assert_matches_sql(df, sql: str, scale: str = "sf0.01", rel=1e-6, root: str | None = None):
    cols, rows = duckdb_rows(sql, scale, root)
    assert_same_rows(df.columns, [tuple(r) for r in df.collect()], cols, rows, rel=rel)
