"""Change data capture (CDC) for stops, and diffs between feed releases or crosswalk versions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railweave.feeds import FeedSet, union_with_label
from railweave.operators.normalize import nan_to_null, trim_strings
from railweave.operators.ordered import (
    Ordering,
    RunningAggregate,
    with_running_aggregates,
)
from railweave.storage.workspace import materialize

STOP_KEY = ["feed", "stop_id"]
STOP_VALUE_COLUMNS = ["stop_name", "stop_lat", "stop_lon"]

# Item types compared between releases, each mapped to its source table and grouping key.
RELEASE_ITEMS = {
    "route": ("routes", "route_id"),
    "trip": ("trips", "trip_id"),
    "timetable": ("stop_times", "trip_id"),
    "stop": ("stops", "stop_id"),
}

_HOUR_US = 3600 * 1_000_000


def is_valid_change() -> Column:
    """Check that a trimmed change record has a ``stop_id`` and is an upsert or a delete."""
    return F.expr(
        "(stop_id IS NOT NULL AND change_type IN ('upsert', 'delete')) IS TRUE"
    )


def get_latest_changes(changes: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest valid change per stop and ``extra_keys``, breaking ties by highest ``change_id``.

    This is a plain aggregation, so it also works on streaming DataFrames.
    """
    change_columns = [
        name
        for name in ("changed_at", "change_id", "change_type", *STOP_VALUE_COLUMNS)
        if name not in extra_keys
    ]
    latest = (
        changes.filter(is_valid_change())
        .groupBy(*STOP_KEY, *extra_keys)
        .agg(F.max(F.struct(*change_columns)).alias("edit"))
    )
    return latest.select(*STOP_KEY, *extra_keys, "edit.*")


def get_current_stops(changes: DataFrame) -> DataFrame:
    """Return each changed stop's current state. Deletes leave a tombstone so late changes cannot restore the stop."""
    is_deleted = F.col("change_type") == "delete"
    values = [
        F.when(~is_deleted, F.col(name)).alias(name) for name in STOP_VALUE_COLUMNS
    ]
    return get_latest_changes(changes).select(
        *STOP_KEY, "change_id", "changed_at", is_deleted.alias("deleted"), *values
    )


def apply_stop_changes(stops: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes to stops. Both inputs must be trimmed. ``change_id`` is null for unchanged rows."""
    changed = get_current_stops(changes)
    unchanged = stops.join(changed, STOP_KEY, "left_anti")
    upserted = changed.filter("NOT deleted").select(
        *STOP_KEY, *STOP_VALUE_COLUMNS, "change_id"
    )
    return upserted.unionByName(unchanged, allowMissingColumns=True)


def stop_history(changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of changed stops, with each version valid until the stop's next change."""
    deduplicated_changes = materialize(
        get_latest_changes(changes, "changed_at").withColumn(
            "instant", F.unix_micros("changed_at")
        )
    )
    return (
        with_running_aggregates(
            deduplicated_changes,
            Ordering(tuple(STOP_KEY), "instant", width=_HOUR_US),
            n_earlier=RunningAggregate(F.sum, F.expr("int(change_type = 'upsert')")),
            valid_to=RunningAggregate(F.min, F.col("changed_at"), ahead=True),
        )
        .filter("change_type = 'upsert'")
        .selectExpr(
            "change_id",
            *STOP_KEY,
            "int(coalesce(n_earlier, 0) + 1) AS version",
            *STOP_VALUE_COLUMNS,
            "changed_at AS valid_from",
            "valid_to",
        )
    )


def diff_crosswalks(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return stops whose station differs between two crosswalks, with null on a side where the stop is missing."""
    return (
        old.withColumnRenamed("station_id", "old_station_id")
        .join(new.withColumnRenamed("station_id", "new_station_id"), "stop_id", "full")
        .filter("NOT old_station_id <=> new_station_id")
    )


def diff_releases(old: FeedSet, new: FeedSet, feeds: DataFrame) -> DataFrame:
    """Return the routes, trips, timetables and stops that were added, removed or changed in the given ``feeds``.

    An item is unchanged if each of its distinct rows appears in both releases. Two aggregations
    check this without collecting an item's rows.
    """

    def flag_row_presence(table: str, key: str) -> DataFrame:
        combined = union_with_label(
            {"old": trim_strings(old[table]), "new": trim_strings(new[table])}, "side"
        )
        return (
            nan_to_null(combined.join(feeds, "feed", "left_semi"))
            .filter(f"{key} IS NOT NULL")
            .groupBy(*old[table].columns)
            .agg(
                F.expr("bool_or(side = 'old') AS in_old"),
                F.expr("bool_or(side = 'new') AS in_new"),
            )
            .selectExpr("feed", f"{key} AS item_id", "in_old", "in_new")
        )

    difference_expr = """CASE WHEN NOT bool_or(in_old) THEN 'added'
                         WHEN NOT bool_or(in_new) THEN 'removed'
                         WHEN bool_or(in_old <> in_new) THEN 'changed' END AS difference"""
    return (
        union_with_label(
            {
                kind: flag_row_presence(*table_and_key)
                for kind, table_and_key in RELEASE_ITEMS.items()
            },
            "kind",
        )
        .groupBy("feed", "kind", "item_id")
        .agg(F.expr(difference_expr))
        .filter("difference IS NOT NULL")
    )
