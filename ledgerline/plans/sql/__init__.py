"""Reference SQL (DuckDB dialect) stating what each report and job returns.

Each ``<name>.sql`` file computes, over the source tables registered as views under their
own names, the same rows as the library function of that name. The test suite runs both
and compares them.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The text of ``<name>.sql``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """Every statement shipped with the package."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
