"""Publish feeds as GTFS archives and read them back for auditing."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railweave.feeds import FeedSet, get_feed_codes
from railweave.functions.times import format_run_label
from railweave.operators.normalize import trim_strings
from railweave.parallel import hash_repartition
from railweave.sinks.archives import pack_archives
from railweave.sources.archives import read_member_ranges
from railweave.sources.csv_records import split_records, unquote_field
from railweave.storage.commits import (
    committed_folder,
    get_committed_location,
    list_committed,
)
from railweave.storage.workspace import materialize

# Earliest timestamp the ZIP format supports; used for archives that are not tied to a run.
_ZIP_EPOCH = datetime(1980, 1, 1)


def write_snapshot(feed: FeedSet, root: str, run_time: datetime) -> DataFrame:
    """Publish a feed to ``<root>/<run label>/`` as eight text files and a ZIP archive containing them.

    The folder is committed once fully written. Returns the index for :func:`read_archive_records`.

    Raises:
        FileExistsError: If the run is already published.
    """
    spark = feed["routes"].sparkSession
    label = format_run_label(run_time)
    archive_name = F.lit(_archive_name(label))
    with committed_folder(spark, f"{root}/{label}") as staging:
        archives = spark.range(1, numPartitions=1).select(archive_name.alias("archive"))
        index = pack_archives(
            feed, archive_name, archives, staging, run_time, loose_files=True
        )
    return _with_paths(index, f"{root}/{label}")


def list_published_archives(spark: SparkSession, root: str) -> dict[str, str]:
    """Return a mapping from run label to ZIP path for the runs published in ``root``, oldest first."""
    return {
        label: f"{folder}/{_archive_name(label)}.zip"
        for label, folder in list_committed(spark, root).items()
    }


def repack_feeds(feeds: FeedSet, folder: str) -> DataFrame:
    """Write each feed to ``<feed>.zip`` in a new folder, trimming strings but otherwise leaving the data unchanged.

    The folder is committed once fully written. Returns the index for :func:`read_archive_records`.
    """
    archives = materialize(get_feed_codes(feeds).withColumnRenamed("feed", "archive"))
    with committed_folder(archives.sparkSession, folder) as staging:
        index = pack_archives(
            feeds.map(trim_strings), F.col("feed"), archives, staging, _ZIP_EPOCH
        )
    return _with_paths(index, folder)


def read_archive_records(index: DataFrame) -> DataFrame:
    """Read the indexed archive blocks in parallel and split them into records. Header records have ``start`` 0."""
    blocks = read_member_ranges(
        hash_repartition(index, "path", "file_name", "start")
    ).withColumn("first_record", F.lit(0))
    return split_records(blocks, ["archive", "file_name", "start"]).drop(
        "record_number"
    )


def describe_members(records: DataFrame, with_ids: bool = False) -> DataFrame:
    """Return the header, row count and empty field count for each file in each archive.

    ``with_ids`` adds the distinct count, minimum and maximum of the first column.
    """
    id_expr = (
        "if(start > 0, nullif(fields[0], ''), NULL)" if with_ids else "string(NULL)"
    )
    blank_count_expr = "sum(size(fields) - size(array_remove(fields, ''))) AS n_blank"
    counts_by_id = (
        records.selectExpr(
            "*", f"{id_expr} AS id", "if(start = 0, record, NULL) AS names"
        )
        .groupBy("archive", "file_name", "names", unquote_field("id").alias("id"))
        .agg(F.expr("count_if(start > 0) AS n_rows"), F.expr(blank_count_expr))
    )
    agg_exprs = [
        "max(names) AS header",
        "sum(n_rows) AS n_rows",
        "sum(n_blank) AS n_blank",
    ]
    if with_ids:
        agg_exprs += ["count(id) AS n_ids", "min(id) AS min_id", "max(id) AS max_id"]
    return counts_by_id.groupBy("archive", "file_name").agg(*map(F.expr, agg_exprs))


def _archive_name(label: str) -> str:
    return f"merged-gtfs {label}"


def _with_paths(index: DataFrame, target: str) -> DataFrame:
    folder = get_committed_location(index.sparkSession, target)
    return index.withColumn("path", F.concat(F.lit(f"{folder}/"), "zip_name")).drop(
        "zip_name"
    )
