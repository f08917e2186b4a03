"""End-to-end jobs built from the operators, and the named jobs that run them over a
folder of tables (one function per job, taking the session and the folder)."""

from importlib import resources


def sql_text(name: str) -> str:
    """Text of the check SQL ``<name>.sql`` kept beside the jobs (DuckDB dialect).

    Each statement states what a job returns over the named tables, as an
    independent check of the Spark plan.
    """
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
