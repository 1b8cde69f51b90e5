"""DuckDB statements of what some jobs return, kept beside the jobs as .sql files.

Each ``<job>.sql`` in the ``sql`` folder computes the same result as the job of
that name from the raw tables (registered as views under their table names).
The tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Job name -> SQL text for every .sql file shipped with the plans."""
    folder = resources.files("chainlens.plans") / "sql"
    out = {}
    if folder.is_dir():
        for item in sorted(folder.iterdir(), key=lambda p: p.name):
            if item.name.endswith(".sql"):
                out[item.name[:-4]] = item.read_text()
    return out
