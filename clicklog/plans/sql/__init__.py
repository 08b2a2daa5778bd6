"""Reference SQL (DuckDB dialect) stating what several jobs return, one file per job.

Each file reads the log tables as views under their table names.  Tests run the
SQL and the Spark job over the same tables and compare the results.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def oracle_queries() -> dict[str, str]:
    """All reference SQL files by job name."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))
