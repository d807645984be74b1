"""Helpers for comparing a DataFrame with a DuckDB query result over the same data directory."""

import duckdb
import pytest
from pyspark.sql import DataFrame


def _fetch_sorted_rows(
    relation: duckdb.DuckDBPyRelation, sort_columns: list[str]
) -> list[tuple]:
    return relation.order(", ".join(f'"{name}"' for name in sort_columns)).fetchall()
