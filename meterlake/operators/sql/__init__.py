"""Reference SQL, one file per query, stating each result over the landed tables.

The files are written for DuckDB with the tables registered as views under
their own names (``meter_readings``, ``reading_uploads``, ``meter_inspections``)
and serve as independent checks of the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def load_sql(name: str) -> str:
    """Text of ``<name>.sql`` from this folder."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )
