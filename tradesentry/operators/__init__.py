"""DataFrame-to-DataFrame operators: validation, risk rules, PnL, log checks, analytics.

``reference_sql(name)`` returns an independent SQL statement (DuckDB dialect,
over views named after the stored tables) stating what the operator of the
same name computes with its default parameters; the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files(__name__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
