"""Reference SQL kept beside the jobs: for queries whose result can be stated
in plain SQL, ``<query>.sql`` in this folder computes it over views named
after the tables. The test suite runs it in DuckDB and compares."""

from __future__ import annotations

from importlib import resources

TABLES = ("publications", "stop_words", "purchase_lines", "lookup_requests", "lookup_answer_log", "dump_lines", "trade_text_lines")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
