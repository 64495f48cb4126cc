"""Streaming jobs that process feed archives delivered by publishers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railweave.config import DEFAULTS, Settings
from railweave.feeds import union_with_label
from railweave.operators.merge import merge_feeds
from railweave.sources.archives import inspect_archives
from railweave.sources.gtfs import load_archives
from railweave.sources.manifest import release_order, validate_manifest, attach_archives
from railweave.storage.store import KeyedStore, append_batch
from railweave.storage.workspace import materialize
from railweave.streaming.job import StreamJob, UpsertJob

INGESTED_TABLES = ("routes", "trips", "stop_times", "stops")


class LatestArchivesJob(UpsertJob):
    """Tracks the latest release per location. State stores the archive's hash, never its content."""

    key = ("location",)

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            stream.withColumn("sha256", F.sha2("content", 256))
            .groupBy("location")
            .agg(
                F.max(F.struct("published_at", "delivery_id", "sha256")).alias(
                    "newest"
                ),
                F.count("*").alias("n_deliveries"),
                F.max("received_at").alias("last_received_at"),
            )
            .select(
                "location",
                "newest.delivery_id",
                "newest.published_at",
                "newest.sha256",
                "n_deliveries",
                "last_received_at",
            )
        )


class FeedIngestJob(StreamJob):
    """Maintains merged routes, trips, stop times and stops from each manifest feed's latest valid release.

    A feed is replaced atomically across all four tables, so readers never see a mix of two releases.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        manifest: DataFrame,
        settings: Settings = DEFAULTS,
    ):
        super().__init__(spark, folder)
        self.listed = (
            validate_manifest(manifest)
            .filter("status IS NULL")
            .select("feed", "location")
        )
        self.settings = settings
        self._store = KeyedStore(spark, f"{folder}/tables", ["feed"])

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        inspected = materialize(inspect_archives(batch_df))
        rejected = inspected.filter("status <> 'ready'").withColumnRenamed(
            "status", "reason"
        )
        append_batch(rejected, f"{self.folder}/rejected", batch_id)

        releases = materialize(
            self._newer_releases(inspected.filter("status = 'ready'"))
        )
        archives = attach_archives(releases.select("feed", "delivery_id"), batch_df)
        loaded = load_archives(archives, [*INGESTED_TABLES, "shapes"], self.settings)
        append_batch(loaded.faults, f"{self.folder}/quarantine", batch_id)
        merged = merge_feeds(
            loaded.feeds, loaded.files, self.settings, store_calls=True
        )
        self._store.commit(
            batch_id, releases, **{table: merged[table] for table in INGESTED_TABLES}
        )

    def table(self, name: str) -> DataFrame:
        """Read one of the four merged tables by name."""
        return self._store.read(name)

    def rejected(self) -> DataFrame:
        """Return the rejected deliveries, each with its rejection ``reason``."""
        return self.spark.read.parquet(f"{self.folder}/rejected").drop("batch")

    def quarantine(self) -> DataFrame:
        """Return the invalid records from loaded releases, with the ``batch`` that loaded them."""
        return self.spark.read.parquet(f"{self.folder}/quarantine")

    def result(self) -> DataFrame:
        """Return each feed's current release and its row counts in the four tables."""
        counts = (
            union_with_label(
                {table: self.table(table).select("feed") for table in INGESTED_TABLES}
            )
            .groupBy("feed")
            .agg(
                *(
                    F.expr(f"count_if(table_name = '{table}') AS n_{table}")
                    for table in INGESTED_TABLES
                )
            )
        )
        return (
            self._store.read()
            .select("feed", "delivery_id")
            .join(counts, "feed", "left")
            .fillna(0)
        )

    def _newer_releases(self, valid_deliveries: DataFrame) -> DataFrame:
        """Return each feed's latest delivered release, unless the same or a newer one is already stored."""
        latest = valid_deliveries.groupBy("location").agg(
            F.max(release_order()).alias("release")
        )
        candidates = latest.join(self.listed, "location")
        if self._store.last_version() is not None:
            stored = self._store.read().select("feed", release_order().alias("stored"))
            candidates = candidates.join(stored, "feed", "left").filter(
                "stored IS NULL OR release > stored"
            )
        return candidates.select("feed", "release.*")
