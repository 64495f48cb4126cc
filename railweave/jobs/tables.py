"""Jobs that atomically write Parquet tables to a new folder and return a report on the output.

The jobs never modify their input or overwrite existing output, so they are safe to rerun.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railweave.config import DEFAULTS, Settings
from railweave.feeds import FeedSet, count_rows, union_with_label
from railweave.operators.catalog import find_missing_required_columns
from railweave.operators.merge import TRIP_FOREIGN_KEYS, merge_feeds, prune_unused_rows
from railweave.operators.stations import Stations, remap_stop_times
from railweave.schema import GTFS_COLUMNS, TABLES
from railweave.sources.archives import list_members
from railweave.sources.gtfs import LoadedFeeds
from railweave.storage.folders import write_parquet_tables
from railweave.storage.workspace import materialize


def write_loaded_feeds(loaded: LoadedFeeds, folder: str) -> DataFrame:
    """Write the eight typed tables, ``feed_files``, ``missing_columns`` (required columns only) and ``quarantine``.

    Returns row and null counts per feed and table, and whether the source file was ``present``.
    """
    tables = {
        **loaded.feeds,
        "feed_files": loaded.files,
        "missing_columns": find_missing_required_columns(loaded.files),
    }
    written = write_parquet_tables(tables | {"quarantine": loaded.faults}, folder)
    null_counts = {
        table: written[table].selectExpr(
            "feed",
            " + ".join(f"int(`{name}` IS NULL)" for name in columns) + " AS nulls",
        )
        for table, columns in GTFS_COLUMNS.items()
    }
    counts = (
        union_with_label(null_counts)
        .groupBy("feed", "table_name")
        .agg(F.count("*").alias("n_rows"), F.sum("nulls").alias("n_nulls"))
    )
    return (
        written["feed_files"]
        .withColumn("table_name", F.explode(F.lit(list(TABLES))))
        .groupBy("feed", "table_name")
        .agg(F.expr("bool_or(file_name = concat(table_name, '.txt')) AS present"))
        .join(counts, ["feed", "table_name"], "left")
        .fillna(0)
    )


def write_quarantine(loaded: LoadedFeeds, folder: str) -> DataFrame:
    """Write invalid records and their errors to the ``quarantine`` table and return it."""
    return write_parquet_tables({"quarantine": loaded.faults}, folder)["quarantine"]


def quarantine_invalid_records(loaded: LoadedFeeds, folder: str | None) -> FeedSet:
    """Write invalid records to ``folder``, if given, and return the loaded tables."""
    if folder:
        write_quarantine(loaded, folder)
    return loaded.feeds


def write_merged_feeds(
    feeds: FeedSet, files: DataFrame, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the eight merged tables and return ``rows_in`` and ``rows_out`` per feed and table."""
    return count_rows(
        rows_in=feeds,
        rows_out=write_parquet_tables(merge_feeds(feeds, files, settings), folder),
    )


def write_stations(
    merged: FeedSet, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the stations, crosswalk, remapped stop times and unlocated stops, and return the stations."""
    stations = Stations(materialize(merged["stops"]), settings)
    tables = {
        "stations": stations.as_stops(),
        "crosswalk": stations.crosswalk,
        "stop_times": remap_stop_times(merged["stop_times"], stations.crosswalk),
        "unlocated_stops": stations.unlocated,
    }
    return write_parquet_tables(tables, folder)["stations"]


def write_pruned_tables(merged: FeedSet, folder: str) -> DataFrame:
    """Write the calendars and shapes that trips reference.

    Returns the number of input rows, kept rows and dropped ids per feed and table.
    """
    pruned = prune_unused_rows(merged)
    written = write_parquet_tables(
        {table: pruned[table] for table in TRIP_FOREIGN_KEYS}, folder
    )
    ids_by_side = {
        side: union_with_label(
            {
                name: tables[name].selectExpr("feed", f"{key} AS id")
                for name, key in TRIP_FOREIGN_KEYS.items()
            }
        )
        for side, tables in {"in": merged, "kept": written}.items()
    }
    return (
        union_with_label(ids_by_side, "side")
        .groupBy("feed", "table_name", "id")
        .agg(
            F.expr("count_if(side = 'in') AS rows_in"),
            F.expr("count_if(side = 'kept') AS rows_kept"),
        )
        .groupBy("feed", "table_name")
        .agg(
            F.sum("rows_in").alias("rows_in"),
            F.sum("rows_kept").alias("rows_kept"),
            F.expr("count_if(id IS NOT NULL AND rows_kept = 0) AS ids_dropped"),
        )
    )


def write_member_list(deliveries: DataFrame, folder: str) -> DataFrame:
    """Write each delivery's archive ``members`` and the ``unreadable`` deliveries, and return the members."""
    listing = materialize(list_members(deliveries.select("delivery_id", "content")))
    members = listing.select(
        "delivery_id", "member_name", "table_name", "n_bytes", "sha256"
    )
    tables = {
        "members": members.filter("member_name IS NOT NULL"),
        "unreadable": members.filter("member_name IS NULL").select("delivery_id"),
    }
    return write_parquet_tables(tables, folder)["members"]
