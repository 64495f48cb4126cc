"""Filter feeds to their rail service and merge their ids into one namespace.

Ids are scoped to a single feed, so ``feed`` is part of every join key, and rows are joined before
ids are prefixed. Pruning uses semi-joins, which preserve duplicate rows and never fan out.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railweave.config import DEFAULTS, Settings
from railweave.feeds import FeedSet
from railweave.functions.text import prefixed_id
from railweave.operators.catalog import column_presence, feeds_with_shapes
from railweave.operators.normalize import conform_to_schema, trim_strings
from railweave.storage.workspace import materialize

PREFIXED_IDS = ("route_id", "service_id", "trip_id", "stop_id", "shape_id")

# Tables that the merge does not prune, mapped to the foreign key by which trips reference them.
TRIP_FOREIGN_KEYS = {
    "calendar": "service_id",
    "calendar_dates": "service_id",
    "shapes": "shape_id",
}


def merge_feeds(
    feeds: FeedSet,
    files: DataFrame,
    settings: Settings = DEFAULTS,
    store_calls: bool = False,
) -> FeedSet:
    """Trim strings in all feeds, keep the selected routes and their related rows, and prefix the ids.

    Calendars and shapes are not pruned. ``files`` lists the feeds' headers, which determine where agency
    ids are reliable. Stops are pruned using the retained calls, so a job that needs both tables should set
    ``store_calls`` to read and prune the largest table only once.
    """
    selected = select_service(feeds.map(trim_strings), files, settings, store_calls)
    return FeedSet(
        lambda table: conform_to_schema(
            collapse_agencies(namespace_ids(selected[table], settings.id_separator)),
            table,
        )
    )


def select_service(
    feeds: FeedSet,
    files: DataFrame,
    settings: Settings = DEFAULTS,
    store_calls: bool = False,
) -> FeedSet:
    """Filter trimmed feeds to the selected routes and their agencies, trips, calls and stops. Ids are not prefixed."""

    def build_table(table: str) -> DataFrame:
        df = feeds[table]
        match table:
            case "routes":
                return filter_route_prefix(
                    filter_route_types(df, settings.route_types), settings.name_rules
                )
            case "trips":
                return default_shape_ids(
                    prune_trips(df, selected["routes"]),
                    feeds_with_shapes(feeds["shapes"]),
                )
            case "stop_times":
                calls = prune_stop_times(
                    df, prune_trips(feeds["trips"], selected["routes"])
                )
                return materialize(calls) if store_calls else calls
            case "stops":
                return prune_stops(df, selected["stop_times"])
            case "agency":
                used_agencies = prune_agencies(
                    *resolve_agency_ids(df, selected["routes"], files)
                )
                return override_agency_url(used_agencies, settings.publisher_url)
            case _:
                return df

    selected = FeedSet(build_table)
    return selected


def filter_route_types(routes: DataFrame, route_types: Collection[int]) -> DataFrame:
    """Keep routes of exactly these types; type 2 does not match extended rail codes such as 109."""
    return routes.filter(F.col("route_type").isin(list(route_types)))


def passes_name_rules(rules: Mapping[str, str]) -> Column:
    """Check whether a route's short name has its feed's required prefix. Feeds without a rule always pass."""
    if not rules:
        return F.lit(True)
    prefix = F.create_map(*(F.lit(text) for rule in rules.items() for text in rule))[
        F.col("feed")
    ]
    return F.coalesce(F.col("route_short_name").startswith(prefix), prefix.isNull())


def filter_route_prefix(routes: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Filter routes by short name prefix to select one carrier from a multi-carrier feed."""
    return routes.filter(passes_name_rules(rules))


def prune_trips(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Keep the trips on the given routes."""
    return trips.join(
        routes.select("feed", "route_id"), ["feed", "route_id"], "left_semi"
    )


def prune_stop_times(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Keep the stop times of the given trips."""
    return stop_times.join(
        trips.select("feed", "trip_id"), ["feed", "trip_id"], "left_semi"
    )


def prune_stops(stops: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Keep the stops referenced by ``stop_times``. Join keys are deduplicated before the shuffle."""
    return stops.join(
        stop_times.select("feed", "stop_id").distinct(),
        ["feed", "stop_id"],
        "left_semi",
    )


def prune_agencies(agency: DataFrame, routes: DataFrame) -> DataFrame:
    """Keep the agencies of the given routes. The join is null-safe, as a single-agency feed may leave the id blank."""
    agency_keys = routes.selectExpr(
        "feed AS route_feed", "agency_id AS route_agency"
    ).distinct()
    return agency.join(
        agency_keys,
        F.expr("feed = route_feed AND agency_id <=> route_agency"),
        "left_semi",
    )


def prune_unused_rows(feeds: FeedSet) -> FeedSet:
    """Drop the calendars and shapes that no trip references."""
    pruned = {
        table: feeds[table].join(
            feeds["trips"].select("feed", key).distinct(), ["feed", key], "left_semi"
        )
        for table, key in TRIP_FOREIGN_KEYS.items()
    }
    return feeds.replace(**pruned)


def resolve_agency_ids(
    agency: DataFrame, routes: DataFrame, files: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Resolve the agency-route join key, falling back to the feed code unless both files declare ``agency_id``."""
    presence = column_presence(files, "agency_id", ["agency", "routes"])

    def resolve(df: DataFrame) -> DataFrame:
        return (
            df.join(presence, "feed", "left")
            .withColumn(
                "agency_id", F.expr("if(in_agency AND in_routes, agency_id, feed)")
            )
            .select(*df.columns)
        )

    return resolve(agency), resolve(routes)


def route_operators(
    agency: DataFrame, routes: DataFrame, files: DataFrame
) -> DataFrame:
    """Look up the operator name of every trimmed route. ``n_names`` other than 1 means unknown or ambiguous."""
    agency, routes = resolve_agency_ids(agency, routes, files)
    operators = agency.groupBy(
        F.col("feed").alias("agency_feed"), F.col("agency_id").alias("operator_id")
    ).agg(
        F.count_distinct("agency_name").alias("n_names"),
        F.min("agency_name").alias("agency_name"),
    )
    return routes.join(
        operators, F.expr("feed = agency_feed AND agency_id <=> operator_id"), "left"
    ).selectExpr(
        "feed",
        "route_id",
        "agency_id",
        "coalesce(n_names, 0) AS n_names",
        "agency_name",
    )


def override_agency_url(agency: DataFrame, url: str) -> DataFrame:
    """Set every ``agency_url`` to the URL of the merged feed's publisher."""
    return agency.withColumn("agency_url", F.lit(url))


def default_shape_ids(trips: DataFrame, shape_presence: DataFrame) -> DataFrame:
    """Set ``shape_id`` to null for trips whose feed has no shapes."""
    return (
        trips.join(shape_presence, "feed", "left")
        .withColumn("shape_id", F.expr("if(has_shapes, shape_id, NULL)"))
        .drop("has_shapes")
    )


def namespace_ids(df: DataFrame, separator: str = "") -> DataFrame:
    """Prefix any route, service, trip, stop and shape id columns with the feed code."""
    id_columns = [name for name in PREFIXED_IDS if name in df.columns]
    return df.withColumns(
        {
            name: prefixed_id(F.col("feed"), F.col(name), separator)
            for name in id_columns
        }
    )


def collapse_agencies(df: DataFrame) -> DataFrame:
    """Set ``agency_id``, if present, to the feed code so that each feed appears as one agency."""
    return (
        df.withColumn("agency_id", F.col("feed")) if "agency_id" in df.columns else df
    )
