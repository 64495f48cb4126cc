"""Service calendar expansion and compaction. All functions expect trimmed tables.

Date sets are combined as bitmasks, one per nine-week *period*, and are only exploded into rows at the end.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railweave.feeds import union_all
from railweave.functions.times import format_gtfs_date, parse_gtfs_date
from railweave.parallel import hash_repartition
from railweave.schema import WEEKDAYS

SERVICE_KEY = ["feed", "service_id"]
SERVICE_DAY_KEY = [*SERVICE_KEY, "service_date"]

# GTFS exception types.
ADDED, REMOVED = 1, 2

# Periods start on a Monday, so a weekly pattern has the same mask in every period.
_EPOCH_MONDAY = "DATE '0001-01-01'"
_PERIOD_DAYS = 63
_MONDAY_MASK = sum(1 << day for day in range(0, _PERIOD_DAYS, 7))


def service_days(
    calendar: DataFrame,
    calendar_dates: DataFrame,
    start_date: date = date.min,
    end_date: date = date.max,
) -> DataFrame:
    """Return one row per service and active date from ``start_date`` to ``end_date``. Removals take precedence."""
    exceptions = (
        calendar_dates.filter("service_id IS NOT NULL")
        .select(
            *SERVICE_KEY,
            parse_gtfs_date("date").alias("service_date"),
            "exception_type",
        )
        .filter(f"service_date BETWEEN DATE '{start_date}' AND DATE '{end_date}'")
    )
    periods = _combine_masks(
        weekly=_build_weekly_masks(calendar, start_date, end_date),
        added=_build_day_masks(exceptions.filter(f"exception_type = {ADDED}")),
        removed=_build_day_masks(exceptions.filter(f"exception_type = {REMOVED}")),
    )
    return _explode_mask_to_dates(periods, "(weekly | added) & ~removed").select(
        *SERVICE_DAY_KEY
    )


def _build_weekly_masks(
    calendar: DataFrame, start_date: date = date.min, end_date: date = date.max
) -> DataFrame:
    """Build a ``mask`` of active days per weekly pattern and ``period``, clipping the date ranges first."""
    weekly_mask = " | ".join(
        f"if({day} = 1, {_MONDAY_MASK << offset}L, 0L)"
        for offset, day in enumerate(WEEKDAYS)
    )
    ranges = calendar.filter("service_id IS NOT NULL").select(
        *SERVICE_KEY,
        F.expr(weekly_mask).alias("weeks"),
        parse_gtfs_date("start_date").alias("start"),
        parse_gtfs_date("end_date").alias("end"),
    )
    clipped = ranges.distinct().selectExpr(
        *SERVICE_KEY,
        "weeks",
        f"if(start IS NULL, NULL, datediff(greatest(start, DATE '{start_date}'), {_EPOCH_MONDAY})) AS start",
        f"if(end IS NULL, NULL, datediff(least(end, DATE '{end_date}'), {_EPOCH_MONDAY})) AS end",
    )
    period_expr = f"explode(if(start <= end, sequence(start div {_PERIOD_DAYS}, end div {_PERIOD_DAYS}), NULL)) AS period"
    start_mask = f"shiftleft(-1L, int(greatest(start - period * {_PERIOD_DAYS}, 0)))"
    end_mask = f"~shiftleft(-1L, int(least(end + 1 - period * {_PERIOD_DAYS}, {_PERIOD_DAYS})))"
    return clipped.selectExpr("*", period_expr).selectExpr(
        *SERVICE_KEY, "period", f"weeks & {start_mask} & {end_mask} AS mask"
    )


def _build_day_masks(service_dates: DataFrame) -> DataFrame:
    """Encode each service date as a ``period`` and a single-bit ``mask``."""
    epoch_day = f"datediff(service_date, {_EPOCH_MONDAY})"
    period_expr = f"{epoch_day} div {_PERIOD_DAYS} AS period"
    mask_expr = f"shiftleft(1L, {epoch_day} % {_PERIOD_DAYS}) AS mask"
    return service_dates.selectExpr(*SERVICE_KEY, period_expr, mask_expr)


def _combine_masks(**masks: DataFrame) -> DataFrame:
    """Bitwise-OR each DataFrame's masks per service and period, into a column named after its keyword."""
    all_masks = union_all(
        df.withColumnRenamed("mask", name) for name, df in masks.items()
    )
    return all_masks.groupBy(*SERVICE_KEY, "period").agg(
        *(F.expr(f"coalesce(bit_or({name}), 0) AS {name}") for name in masks)
    )


def _explode_mask_to_dates(periods: DataFrame, mask_expr: str) -> DataFrame:
    """Explode each period into one row per set ``bit`` of the mask, with the corresponding ``service_date``."""
    return (
        hash_repartition(periods.filter(f"({mask_expr}) <> 0"), *SERVICE_KEY)
        .selectExpr("*", f"explode(sequence(0, {_PERIOD_DAYS - 1})) AS bit")
        .filter(f"getbit({mask_expr}, bit) = 1")
        .withColumn(
            "service_date",
            F.expr(f"date_add({_EPOCH_MONDAY}, int(period * {_PERIOD_DAYS} + bit))"),
        )
    )


def feed_validity(trips: DataFrame, service_dates: DataFrame, today: date) -> DataFrame:
    """Classify each feed by its trips as current, expired, future or without service, and find its longest gap."""
    previous_date = F.lag("service_date").over(
        Window.partitionBy("feed").orderBy("service_date")
    )
    gap_days = F.datediff("service_date", previous_date) - 1
    feed_stats = (
        service_dates.join(
            trips.select(*SERVICE_KEY).distinct(), SERVICE_KEY, "left_semi"
        )
        .select("feed", "service_date")
        .distinct()
        .withColumn("pause", F.coalesce(gap_days, F.lit(0)))
        .groupBy("feed")
        .agg(
            F.count("*").alias("n_days"),
            F.min("service_date").alias("first_day"),
            F.max("service_date").alias("last_day"),
            F.max("pause").alias("longest_gap"),
        )
    )
    status_expr = f"""CASE WHEN n_days IS NULL THEN 'no_service'
                      WHEN last_day < DATE '{today}' THEN 'expired'
                      WHEN first_day > DATE '{today}' THEN 'future'
                      ELSE 'current' END AS status"""
    return (
        trips.select("feed")
        .distinct()
        .join(feed_stats, "feed", "left")
        .selectExpr(
            "feed",
            status_expr,
            "coalesce(n_days, 0) AS n_days",
            "first_day",
            "last_day",
            "longest_gap",
        )
    )


def compact_calendars(service_dates: DataFrame) -> DataFrame:
    """Find the weekly pattern that needs the fewest exceptions for each service, and count those exceptions.

    A weekday is included if the service runs on more than half of its occurrences between the first and
    last service dates. ``weekdays`` has one digit per weekday, starting with Monday.
    """
    weekday_counts = F.array(
        *(F.expr(f"count_if(weekday(service_date) = {day})") for day in range(7))
    )
    service_stats = service_dates.groupBy(*SERVICE_KEY).agg(
        F.min("service_date").alias("start_date"),
        F.max("service_date").alias("end_date"),
        weekday_counts.alias("runs"),
    )
    n_occurrences = "(datediff(end_date, start_date) - pmod(day - weekday(start_date), 7) + 7) div 7"
    return service_stats.selectExpr(
        "*",
        f"transform(runs, (n, day) -> (n AS on, {n_occurrences} - n AS off)) AS week",
    ).selectExpr(
        *SERVICE_KEY,
        "start_date",
        "end_date",
        "array_join(transform(week, day -> if(day.on > day.off, '1', '0')), '') AS weekdays",
        "aggregate(week, 0L, (total, day) -> total + if(day.on > day.off, 0, day.on)) AS n_added",
        "aggregate(week, 0L, (total, day) -> total + if(day.on > day.off, day.off, 0)) AS n_removed",
    )


def build_calendar_tables(
    patterns: DataFrame, service_dates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build the ``calendar`` and ``calendar_dates`` tables that encode the dates using the compacted patterns."""
    calendar = patterns.select(
        *SERVICE_KEY,
        *(
            F.substring("weekdays", position, 1).cast("int").alias(day)
            for position, day in enumerate(WEEKDAYS, 1)
        ),
        format_gtfs_date("start_date").alias("start_date"),
        format_gtfs_date("end_date").alias("end_date"),
    )
    periods = _combine_masks(
        runs=_build_day_masks(service_dates), regular=_build_weekly_masks(calendar)
    )
    exception_type = F.expr(
        f"if(getbit(runs, bit) = 1, {ADDED}, {REMOVED}) AS exception_type"
    )
    return calendar, _explode_mask_to_dates(periods, "runs ^ regular").select(
        *SERVICE_KEY, format_gtfs_date("service_date").alias("date"), exception_type
    )
