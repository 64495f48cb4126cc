"""Incrementally refresh a store of extracted feeds by upserting whole feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railweave.config import DEFAULTS, Settings
from railweave.feeds import FeedSet, count_rows, get_feed_codes
from railweave.jobs.acquire import report_entries
from railweave.schema import TABLES
from railweave.sources.gtfs import load_archives
from railweave.sources.manifest import resolve_entries, attach_archives
from railweave.storage.store import KeyedStore, append_batch
from railweave.storage.workspace import materialize


class FeedStore:
    """Stores the eight GTFS tables for multiple feeds and tracks the delivery each feed was last loaded from."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._store = KeyedStore(spark, f"{folder}/feeds", ["feed"])

    def seed(self, feeds: FeedSet) -> None:
        """Initialize the store with a copy of the given feeds. No-op if the store is already populated."""
        self._store.commit(
            0,
            get_feed_codes(feeds).selectExpr("feed", "bigint(NULL) AS delivery_id"),
            **feeds,
        )

    def feeds(self) -> FeedSet:
        """Return a snapshot of the current tables. Later refreshes do not affect the returned DataFrames."""
        return FeedSet.of(
            self.spark, **{table: self._store.read(table) for table in TABLES}
        )

    def rejected_entries(self) -> DataFrame:
        """Return the rejected manifest entries with their rejection reasons. ``batch`` identifies the refresh."""
        return self.spark.read.parquet(f"{self.folder}/rejected_entries")

    def quarantine(self) -> DataFrame:
        """Return the invalid records from the loaded releases. ``batch`` identifies the refresh."""
        return self.spark.read.parquet(f"{self.folder}/quarantine")

    def refresh(
        self, manifest: DataFrame, deliveries: DataFrame, settings: Settings = DEFAULTS
    ) -> DataFrame:
        """Upsert the latest release of every ready feed in one commit. Feeds with an invalid release are unchanged.

        Releases that are already stored are skipped. Returns the ``outcome`` (replaced, added or kept)
        and the row counts before and after for each feed and table.
        """
        stored_releases = self._store.read()
        feeds_before = self.feeds()
        version = self._store.last_version() + 1
        entries = materialize(resolve_entries(manifest, deliveries))
        existing_entries, new_entries = (
            entries.join(stored_releases, ["feed", "delivery_id"], how)
            for how in ("left_semi", "left_anti")
        )
        loaded = load_archives(
            attach_archives(new_entries.drop("status"), deliveries), settings=settings
        )
        report = materialize(report_entries(new_entries, loaded.archives))
        new_releases = report.filter("status = 'ready'").select("feed", "delivery_id")
        ready_feeds = new_releases.select("feed").union(existing_entries.select("feed"))

        append_batch(
            report.filter("status <> 'ready'"),
            f"{self.folder}/rejected_entries",
            version,
        )
        append_batch(loaded.faults, f"{self.folder}/quarantine", version)
        self._store.commit(version, new_releases, **loaded.feeds)

        outcome_expr = "CASE WHEN was_stored AND is_ready THEN 'replaced' WHEN is_ready THEN 'added' ELSE 'kept' END"
        return (
            stored_releases.selectExpr("feed", "true AS was_stored")
            .join(ready_feeds.selectExpr("feed", "true AS is_ready"), "feed", "full")
            .select(
                "feed",
                F.explode(F.lit(list(TABLES))).alias("table_name"),
                F.expr(outcome_expr).alias("outcome"),
            )
            .join(
                count_rows(rows_before=feeds_before, rows_after=self.feeds()),
                ["feed", "table_name"],
                "left",
            )
            .fillna(0)
        )
