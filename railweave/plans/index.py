"""Registry of built-in queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from railweave.plans import (
    edits,
    ingest,
    merge,
    models,
    network,
    quality,
    shapes,
    stations,
    steps,
    streams,
    timetable,
)

QUERY_MODULES = (
    ingest,
    merge,
    stations,
    quality,
    timetable,
    network,
    shapes,
    edits,
    streams,
    models,
    steps,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
