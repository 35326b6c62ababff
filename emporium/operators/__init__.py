"""DataFrame operators grouped by domain.

Reference SQL for DuckDB sits beside the operators as `<query>.sql`, written
independently of the Spark code, so tests can compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB SQL stating what query `name` returns, over views named like the tables."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )
