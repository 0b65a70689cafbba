"""Brute-force reference SQL (DuckDB dialect) that defines the expected results for a subset of `queries`."""

from __future__ import annotations

from importlib.resources import files


def _read_sql(name: str) -> str:
    return (files("claimtrail.llm") / "sql" / f"{name}.sql").read_text(encoding="utf-8")


EMBEDDING_DEDUP_SQL = _read_sql("embedding_dedup")
FILL_IN_MIDDLE_SQL = _read_sql("fill_in_middle")
SUBSTRING_DEDUP_SQL = _read_sql("substring_dedup")
SUFFIX_ARRAY_DEDUP_SQL = _read_sql("suffix_array_dedup")
TOP_K_SEARCH_SQL = _read_sql("top_k_search")
