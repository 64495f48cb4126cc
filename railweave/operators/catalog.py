"""Feed metadata and schema checks based on file listings and CSV headers.

``files`` has one row per ``feed`` and ``file_name``, with the ``header`` as an array of column names.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railweave.functions.text import trimmed
from railweave.schema import (
    REQUIRED_COLUMNS,
    TABLE_TO_FILE,
    GTFS_COLUMNS,
    REQUIRED_FILES,
    FILE_TO_TABLE,
)


def column_presence(files: DataFrame, column: str, tables: Iterable[str]) -> DataFrame:
    """Flag per feed, as ``in_<table>``, whether each table's header has the column, even if its values are blank."""
    return files.groupBy("feed").agg(
        *(_declares_column(table, column).alias(f"in_{table}") for table in tables)
    )


def feeds_with_shapes(shapes: DataFrame) -> DataFrame:
    """Return feeds with at least one shape point, flagged ``has_shapes``. Header-only files do not count."""
    return shapes.select("feed").distinct().withColumn("has_shapes", F.lit(True))


def feed_catalog(files: DataFrame, shapes: DataFrame) -> DataFrame:
    """Summarize each feed: which files it has, whether it has shape data, and which tables declare ``agency_id``."""
    in_routes = _declares_column("routes", "agency_id")
    in_agency = _declares_column("agency", "agency_id")
    file_summary = files.groupBy("feed").agg(
        F.array_min(F.array(*map(_has_file, REQUIRED_FILES))).alias("complete"),
        _has_file("calendar.txt").alias("has_calendar"),
        _has_file("calendar_dates.txt").alias("has_calendar_dates"),
        _has_file("shapes.txt").alias("has_shapes_file"),
        F.when(in_routes & in_agency, "both")
        .when(in_routes, "routes")
        .when(in_agency, "agency")
        .otherwise("neither")
        .alias("agency_id_in"),
    )
    return (
        file_summary.join(feeds_with_shapes(shapes), "feed", "left")
        .fillna({"has_shapes": False})
        .select(*file_summary.columns[:-1], "has_shapes", "agency_id_in")
    )


def header_drift(files: DataFrame) -> DataFrame:
    """Find columns of GTFS files that are ``missing``, ``extra``, or only present ``padded`` with whitespace."""
    raw_columns = F.coalesce("header", F.array())
    trimmed_columns = F.array_remove(
        F.array_compact(F.transform(raw_columns, trimmed)), ""
    )
    expected_columns = _columns_of_file(GTFS_COLUMNS)
    findings = files.filter(F.col("file_name").isin(*FILE_TO_TABLE)).select(
        "feed",
        "file_name",
        F.array_except(expected_columns, trimmed_columns).alias("missing"),
        F.array_except(trimmed_columns, expected_columns).alias("extra"),
        F.array_except(
            F.array_intersect(expected_columns, trimmed_columns), raw_columns
        ).alias("padded"),
    )
    return findings.unpivot(["feed", "file_name"], None, "finding", "names").select(
        "feed", "file_name", F.explode("names").alias("column_name"), "finding"
    )


def find_missing_required_columns(files: DataFrame) -> DataFrame:
    """Find the key, coordinate and route type columns missing from each feed's files."""
    is_required = F.array_contains(
        _columns_of_file(REQUIRED_COLUMNS), F.col("column_name")
    )
    return (
        header_drift(files)
        .filter((F.col("finding") == "missing") & is_required)
        .drop("finding")
    )


def _has_file(name: str) -> Column:
    return F.bool_or(F.col("file_name") == name)


def _declares_column(table: str, column: str) -> Column:
    in_header = F.exists("header", lambda name: trimmed(name) == column)
    return F.count_if((F.col("file_name") == TABLE_TO_FILE[table]) & in_header) > 0


def _columns_of_file(columns_by_table: Mapping[str, Iterable[str]]) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("file_name") == TABLE_TO_FILE[table], F.lit(list(names)))
            for table, names in columns_by_table.items()
        )
    )
