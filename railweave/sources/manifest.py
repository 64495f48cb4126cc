"""Read and validate the manually maintained feed manifest, and resolve its entries to delivered archives."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railweave.parallel import hash_repartition

URL_SOURCE = "U"
FILE_SOURCE = "F"

_CSV_OPTIONS = {"header": True, "escape": '"', "multiLine": True}


def read_manifest(
    spark: SparkSession,
    path: str,
    file_format: str = "csv",
    column_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load a manifest from any Spark data source.

    ``column_mapping`` maps source column names to ``feed``, ``source_type`` and ``address``. Extra
    columns are kept, since a null in any of them marks an entry as incomplete.
    """
    manifest = (
        spark.read.format(file_format)
        .options(**_CSV_OPTIONS if file_format == "csv" else {})
        .load(path)
    )
    manifest = manifest.withColumnsRenamed(dict(column_mapping or {}))
    entry_id = (
        F.col("entry_id")
        if "entry_id" in manifest.columns
        else F.monotonically_increasing_id() + 1
    )
    string_cols = {
        name: F.col(name).cast("string") for name in ("feed", "source_type", "address")
    }
    return manifest.withColumns({"entry_id": entry_id.cast("bigint"), **string_cols})


def drop_incomplete(manifest: DataFrame) -> DataFrame:
    """Drop entries with a null in any column, including remarks."""
    return manifest.filter(_is_complete(manifest))


def split_by_source(manifest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the manifest into URL entries and file entries. Other source types are dropped."""
    source_type = F.col("source_type")
    return manifest.filter(source_type == URL_SOURCE), manifest.filter(
        source_type == FILE_SOURCE
    )


def archive_location() -> Column:
    """Return an entry's archive location: its URL, or its file address with ``.zip`` appended."""
    return F.expr(
        f"if(source_type = '{FILE_SOURCE}', concat(address, '.zip'), address)"
    )


def validate_manifest(manifest: DataFrame) -> DataFrame:
    """Return each entry with its ``location`` or a rejection ``status``: incomplete, skipped or repeated_code."""
    status = F.when(~_is_complete(manifest), "incomplete").when(
        ~F.col("source_type").isin(URL_SOURCE, FILE_SOURCE), "skipped"
    )
    entries = manifest.select(
        "entry_id", "feed", status.alias("status"), archive_location().alias("location")
    )
    duplicate_feeds = (
        entries.filter("status IS NULL").groupBy("feed").count().filter("count > 1")
    )
    return (
        entries.join(duplicate_feeds, "feed", "left")
        .withColumn(
            "status", F.expr("coalesce(status, if(count > 1, 'repeated_code', NULL))")
        )
        .selectExpr(
            "entry_id",
            "feed",
            "status",
            "if(status IS NULL, location, NULL) AS location",
        )
    )


def release_order() -> Column:
    """Return an oldest-to-newest sort key for deliveries: ``published_at`` (nulls first), then arrival order."""
    return F.struct("published_at", "delivery_id")


def resolve_entries(manifest: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Resolve each entry to the ``delivery_id`` of its latest release, or a ``status`` explaining why it has none.

    Only delivery metadata is read here. Content is joined later, for the selected deliveries only.
    """
    latest_deliveries = deliveries.groupBy("location").agg(
        F.max(release_order())["delivery_id"].alias("delivery_id")
    )
    return (
        validate_manifest(manifest)
        .join(latest_deliveries, "location", "left")
        .withColumn(
            "status",
            F.expr("coalesce(status, if(delivery_id IS NULL, 'not_found', NULL))"),
        )
        .select("entry_id", "feed", "status", "delivery_id")
    )


def attach_archives(entries: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Join each entry to its delivery's ``content`` or ``path``, dropping entries without a delivery.

    The result is repartitioned by feed to avoid skew, since many entries may share one delivery.
    """
    archives = deliveries.drop("location", "published_at", "received_at").join(
        entries, "delivery_id"
    )
    return (
        archives.hint("rebalance", "feed")
        if "content" in archives.columns
        else hash_repartition(archives, "feed")
    )


def get_latest_archives(manifest: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each valid entry's ``feed`` with the ``content`` or ``path`` of its latest release, even if unreadable."""
    resolved_entries = resolve_entries(manifest, deliveries).select(
        "feed", "delivery_id"
    )
    return attach_archives(resolved_entries, deliveries).drop("delivery_id")


def _is_complete(manifest: DataFrame) -> Column:
    return F.array_min(
        F.array(*(F.col(f"`{name}`").isNotNull() for name in manifest.columns))
    )
