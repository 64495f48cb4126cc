"""Read tables from a warehouse folder, where each is a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from railweave.feeds import FeedSet
from railweave.operators.normalize import trim_strings
from railweave.schema import SCHEMAS


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{folder}/{table}.parquet")


def read_feeds(spark: SparkSession, folder: str) -> FeedSet:
    """Read the eight GTFS tables."""
    return FeedSet(lambda table: read_table(spark, folder, table))


def read_trimmed_feeds(spark: SparkSession, folder: str) -> FeedSet:
    """Read the eight GTFS tables, trimming strings and converting blanks to null."""
    return read_feeds(spark, folder).map(trim_strings)


def read_inbox(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the manifest and the delivered archives."""
    return read_table(spark, folder, "feed_manifest"), read_table(
        spark, folder, "feed_archives"
    )


def stream_table(
    spark: SparkSession, folder: str, table: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Read a table as a stream that picks up newly added files."""
    # The file stream source treats a plain path as a directory; a glob pattern can also match a single file.
    pattern = f"{folder}/{{{table}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(pattern)
    )
