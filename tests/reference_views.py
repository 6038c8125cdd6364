"""The listing tables as DuckDB views, for comparisons with reference SQL."""

from __future__ import annotations

import duckdb

TABLES = ("listings", "listing_files", "segment_runs")


def duck_views(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con
