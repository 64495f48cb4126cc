"""Normalise input tables to the fixed GTFS schema, trimming strings and casting types."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railweave.functions.numbers import parse_double, parse_int
from railweave.functions.text import trim_to_null
from railweave.schema import GTFS_COLUMNS

_PARSERS = {"int": parse_int, "double": parse_double}


def trim_strings(frame: DataFrame) -> DataFrame:
    """Trim string columns and replace blanks with null. ``feed`` is a directory name, so it is left unchanged."""
    string_columns = [
        name for name, dtype in frame.dtypes if dtype == "string" and name != "feed"
    ]
    return frame.withColumns({name: trim_to_null(name) for name in string_columns})


def nan_to_null(frame: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    return frame.withColumns(
        {
            name: F.nanvl(name, F.lit(None))
            for name, dtype in frame.dtypes
            if dtype == "double"
        }
    )


def conform_to_schema(
    frame: DataFrame, table: str, keys: Collection[str] = ("feed",)
) -> DataFrame:
    """Select ``keys`` and the table's columns in schema order. Missing columns are null; extra columns are dropped."""
    existing_columns = set(frame.columns)
    columns = [
        name if name in existing_columns else F.lit(None).cast(dtype).alias(name)
        for name, dtype in GTFS_COLUMNS[table].items()
    ]
    return frame.select(*keys, *columns)


def cast_columns(
    frame: DataFrame, table: str, null_tokens: Collection[str] = ()
) -> DataFrame:
    """Cast trimmed string columns to their schema types. Unparseable numbers become null; ids remain strings."""
    column_types = GTFS_COLUMNS[table]
    if null_tokens:
        frame = frame.replace(list(null_tokens), None, list(column_types))
    numeric_columns = {
        name: _PARSERS[dtype](F.col(name))
        for name, dtype in column_types.items()
        if dtype in _PARSERS
    }
    return frame.withColumns(numeric_columns)
