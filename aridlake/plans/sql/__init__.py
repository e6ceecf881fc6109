"""Reference SQL (DuckDB dialect) stating what each job returns.

Each ``<job>.sql`` file holds the final query of one job; it may use the
shared definitions of ``star_base.sql`` (current stations, clean
station-days and notifications, the fact, the dashboard and the priority
list). The SQL reads the raw feeds as tables named after them and serves as
an independent statement of the results, used by the tests.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """Jobs that have reference SQL."""
    files = resources.files(__package__).iterdir()
    return sorted(f.name[:-4] for f in files
                  if f.name.endswith(".sql") and f.name != "star_base.sql")


def reference_sql(name: str) -> str:
    """Complete DuckDB statement for job ``name``."""
    base = "\n".join(line for line in _read("star_base").splitlines()
                     if not line.startswith("--"))
    body = _read(name).strip().rstrip(";")
    return f"WITH {base},\n__result AS (\n{body}\n)\nSELECT * FROM __result"
