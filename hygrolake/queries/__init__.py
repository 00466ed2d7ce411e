"""Every job and report as a function of `(spark, data_dir)`, run on a snapshot of the input tables.

Each query starts with no prior state. It writes any output to a new directory under
`spark.checkpoint.dir` and reads its result back from there. Scheduled jobs use the CLI instead, or call
`plans`, `models` and `streaming` directly, with persistent paths and the current time.

The `sql` directory holds reference SQL for the queries, and the tests compare the results of both.
"""

from collections.abc import Callable
from importlib.resources import files
from inspect import getmembers, isfunction
from string import Template

from pyspark.sql import DataFrame

from hygrolake.queries import (
    alerts,
    lake,
    marts,
    models,
    panels,
    quality,
    series,
    streams,
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries by name: the public functions of this package's query modules."""
    return {
        name: function
        for module in (marts, quality, panels, series, alerts, lake, streams, models)
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_sql_definition(name: str) -> str:
    """Load the DuckDB SQL that computes `name` from the input tables. `$other` inlines another file as a subquery."""
    template = Template(
        files(__name__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
    )
    return template.substitute(
        {
            dependency: f"(\n{load_sql_definition(dependency)})"
            for dependency in template.get_identifiers()
        }
    )
