"""DuckDB reference SQL for the queries whose result SQL can state exactly.

Each ``sql/<query>.sql`` file holds the final SELECT (or extra CTEs followed
by it) and is appended to ``sql/_prelude.sql``, which defines the shared
normalised and bronze relations over the landed tables registered as views.
The tests run these against the same Parquet tables and compare results.
"""

from __future__ import annotations

import os

_SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
_PRELUDE = "_prelude.sql"


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_SQL_DIR) if f.endswith(".sql") and not f.startswith("_"))


def with_prelude(body: str) -> str:
    """A query body preceded by the shared relations."""
    with open(os.path.join(_SQL_DIR, _PRELUDE)) as fh:
        prelude = fh.read()
    return prelude.rstrip() + "\n" + body


def reference_sql(name: str) -> str:
    with open(os.path.join(_SQL_DIR, f"{name}.sql")) as fh:
        return with_prelude(fh.read())


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in names()}
