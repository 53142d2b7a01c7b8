"""Registry of queries, jobs and their reference SQL statements."""

from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from aeromart import jobs, models, streaming
from aeromart.plans import (
    commercial,
    estimates,
    exploration,
    mart,
    network,
    operations,
    quality,
)

PACKAGES = (
    jobs,
    mart,
    exploration,
    quality,
    operations,
    commercial,
    network,
    estimates,
    models,
    streaming,
)


def queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all commands by name. Each takes a session, a source and, if it writes, a target."""
    return {
        name: getattr(package, name) for package in PACKAGES for name in package.__all__
    }


def sql_statements() -> dict[str, str]:
    """Load the reference DuckDB statements from the packaged `.sql` files, keyed by name.

    They are independent of the Spark code, so tests can cross-check the two implementations.
    """
    return {
        file.name.removesuffix(".sql"): file.read_text()
        for package in PACKAGES
        for file in files(package).iterdir()
        if file.name.endswith(".sql")
    }
