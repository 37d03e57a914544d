"""Analyses composed from the operators.

Each subpackage holds DataFrame-level functions (taking and returning DataFrames) and job
functions of ``(spark, folder)`` that read the input tables from a dataset folder and return a
lazy result.  Where a result can be stated in SQL, the subpackage also holds a ``.sql`` file of the
same name that computes it over the raw tables; the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def sql_text(package: str, name: str) -> str:
    """The SQL file ``name.sql`` that sits beside the code of ``package``."""
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def sql_names(package: str) -> list[str]:
    """Names of all SQL files beside the code of ``package``."""
    return sorted(
        p.name[:-4] for p in resources.files(package).iterdir() if p.name.endswith(".sql")
    )
