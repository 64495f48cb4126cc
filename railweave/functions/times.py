"""Expressions for GTFS times of day and dates."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_S = 3600
DAY_S = 24 * HOUR_S

# Hours have at most two digits, which bounds the size of any group with one row per distinct time.
MAX_TIME_S = 100 * HOUR_S - 1

RUN_LABEL_FORMAT = "%Y%m%d %H-%M-%S"


def parse_gtfs_time(column: str) -> Column:
    """Parse ``H:MM:SS`` or ``HH:MM:SS`` as seconds since the start of the service day, returning null if invalid.

    Hours can exceed 23 for trains that run after midnight, so these are durations rather than timestamps.
    """
    return F.expr(rf"""CASE WHEN `{column}` RLIKE r'\A\d\d?:[0-5]\d:[0-5]\d\z'
                  THEN int(substring_index(`{column}`, ':', 1)) * 3600
                     + int(substring(`{column}`, -5, 2)) * 60
                     + int(substring(`{column}`, -2, 2)) END""")


def format_gtfs_time(column: str) -> Column:
    """Format seconds since the start of the service day as ``HH:MM:SS``."""
    return F.expr(f"""CASE WHEN `{column}` IS NOT NULL
                 THEN format_string('%02d:%02d:%02d', `{column}` div 3600, `{column}` div 60 % 60, `{column}` % 60)
            END""")


def parse_gtfs_date(column: str) -> Column:
    """Parse a ``YYYYMMDD`` string as a date, returning null for malformed input or nonexistent dates."""
    # Reference the column only once: this expression is inlined into date filters, which must fit codegen size limits.
    digits = F.regexp_extract(column, r"\A(?!0000)\d{8}\z", 0)
    return F.regexp_replace(digits, r"(....)(..)(..)", "$1-$2-$3").try_cast("date")


def format_gtfs_date(column: str) -> Column:
    """Format a date as ``YYYYMMDD``."""
    return F.replace(F.col(column).cast("string"), F.lit("-"))


def format_run_label(run_time: datetime) -> str:
    """Format the timestamp used in a run's folder and archive names. Labels sort chronologically."""
    return run_time.strftime(RUN_LABEL_FORMAT)
