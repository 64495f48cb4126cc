"""Streaming jobs that process stop edits from publishers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railweave.config import DEFAULTS, Settings
from railweave.operators.changes import STOP_KEY, get_current_stops
from railweave.operators.normalize import trim_strings
from railweave.operators.projection import project_valid_points
from railweave.operators.station_review import assign_to_stations
from railweave.storage.store import append_batch
from railweave.storage.workspace import materialize
from railweave.streaming.job import StreamJob, UpsertJob

SESSION_GAP = "30 minutes"
WATERMARK_DELAY = "1 hour"


class CurrentStopsJob(UpsertJob):
    """Maintains the current state of every edited stop, including deleted stops."""

    key = tuple(STOP_KEY)

    def transform(self, stream: DataFrame) -> DataFrame:
        return get_current_stops(trim_strings(stream))


class EditSessionsJob(UpsertJob):
    """Sessionizes each feed's edits. A session ends when inactivity exceeds the session gap.

    The stream aggregates over tumbling windows as long as the gap, so a window never spans two sessions.
    Windows are merged into sessions at read time. This spreads a high-volume feed over many state keys
    and avoids retractions when a late edit bridges two sessions.
    """

    key = ("feed", "window_start")

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            stream.select("change_id", "feed", "changed_at", "received_at")
            .dropDuplicates(["change_id"])
            .groupBy(
                "feed",
                F.window("changed_at", SESSION_GAP)["start"].alias("window_start"),
            )
            .agg(
                F.min("changed_at").alias("first_at"),
                F.max("changed_at").alias("last_at"),
                F.count("*").alias("n_changes"),
                F.expr(
                    f"count_if(received_at > changed_at + INTERVAL {WATERMARK_DELAY}) AS n_late"
                ),
            )
        )

    def result(self) -> DataFrame:
        feed_window = Window.partitionBy("feed").orderBy("window_start")
        is_new_session = F.col("first_at") > F.lag("last_at").over(
            feed_window
        ) + F.expr(f"INTERVAL {SESSION_GAP}")
        return (
            super()
            .result()
            .withColumn("after_pause", is_new_session)
            .withColumn("session", F.count_if("after_pause").over(feed_window))
            .groupBy("feed", "session")
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.sum("n_changes").alias("n_changes"),
                F.sum("n_late").alias("n_late"),
            )
            .drop("session")
        )


class StopAssignmentJob(StreamJob):
    """Assigns each new or moved stop to the nearest existing station within ``reach_m``, once per edit."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        positions: DataFrame,
        settings: Settings = DEFAULTS,
    ):
        super().__init__(spark, folder)
        self.positions = positions
        self.settings = settings

    def transform(self, stream: DataFrame) -> DataFrame:
        upserts = trim_strings(stream).filter(
            "change_type = 'upsert' AND stop_id IS NOT NULL"
        )
        projected = project_valid_points(upserts, grid=self.settings.grid)
        return projected.select("change_id", *STOP_KEY, "x", "y").dropDuplicates(
            ["change_id"]
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        assigned = assign_to_stations(
            materialize(batch_df), self.positions, self.settings.reach_m
        )
        append_batch(assigned.drop("x", "y"), f"{self.folder}/assignments", batch_id)

    def result(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/assignments").drop("batch")
