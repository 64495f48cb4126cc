"""Models trained on the feeds. Each evaluated model writes ``predictions`` and holdout ``quality`` tables."""

from pyspark.sql import DataFrame, SparkSession

from railweave.models import route_mode, run_time, station_profiles, stop_match
from railweave.models.folds import ModelResult
from railweave.network import RailNetwork
from railweave.operators.normalize import trim_strings
from railweave.sources.warehouse import read_table, read_trimmed_feeds
from railweave.storage.folders import exists, write_parquet_tables
from railweave.storage.workspace import new_scratch_path


def route_mode_model(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Predict the probability that each route is rail, using only its timetable and stop coordinates."""
    result = route_mode.route_mode_model(read_trimmed_feeds(spark, data_dir))
    return _write(result, out or new_scratch_path(spark, "route-mode"))


def run_time_model(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return each hop's scheduled run time and the run time predicted from distances and other routes."""
    network = RailNetwork.open(spark, data_dir)
    calls, ordering = network.placed_calls()
    result = run_time.run_time_model(calls, network.stations.positions, ordering)
    return _write(result, out or new_scratch_path(spark, "run-time"))


def stop_match_model(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return each rail stop's predicted station alongside its fixed-radius assignment.

    If ``data_dir`` has a ``stop_survey`` table, the model also trains on it and is evaluated on its holdout rows.
    """
    network = RailNetwork.open(spark, data_dir)
    has_survey = exists(spark, f"{data_dir}/stop_survey.parquet")
    survey = (
        trim_strings(read_table(spark, data_dir, "stop_survey")) if has_survey else None
    )
    result = stop_match.stop_match_model(
        network.stop_times, network.merged["trips"], network.stations, survey
    )
    return _write(result, out or new_scratch_path(spark, "stop-match"))


def station_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into six groups by their time-of-day service profile."""
    return station_profiles.station_profile_clusters(
        RailNetwork.open(spark, data_dir).timed_calls()
    )


def _write(result: ModelResult, folder: str) -> DataFrame:
    return write_parquet_tables(result._asdict(), folder)["predictions"]
