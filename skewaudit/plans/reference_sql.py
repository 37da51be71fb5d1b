"""DuckDB SQL stating what some jobs return, used to cross-check them.

Each ``sql/NAME.sql`` file computes job ``NAME`` over the tables registered
as views under their own names.
"""

from __future__ import annotations

import os

SQL_FOLDER = os.path.join(os.path.dirname(__file__), "sql")


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_FOLDER) if f.endswith(".sql"))


def sql_for(name: str) -> str:
    with open(os.path.join(SQL_FOLDER, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def all_sql() -> dict[str, str]:
    return {n: sql_for(n) for n in names()}
