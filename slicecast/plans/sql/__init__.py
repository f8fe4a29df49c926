"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file is a self-contained query over views named after the input tables
(``traffic``, ``bid_log``, ...). The tests run it with DuckDB on the same Parquet
files and compare with the Spark job; it is a second, independent statement of
the same rules, written with joins where the job uses windows.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
