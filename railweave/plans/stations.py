"""Plans that cluster the rail stops of all feeds into stations by distance and validate the clusters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from railweave.config import DEFAULTS, Settings
from railweave.jobs.tables import write_stations
from railweave.network import RailNetwork
from railweave.operators import station_review, stations
from railweave.operators.normalize import trim_strings
from railweave.operators.projection import (
    make_points,
    rename_to_lat_lon,
    project_points,
    unproject_points,
)
from railweave.sources.warehouse import read_table, read_trimmed_feeds
from railweave.storage.workspace import new_scratch_path

SWEEP_RADII_M = (50, 100, 130, 200, 300)


def consolidate_stations(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Cluster nearby rail stops into stations and write them with the crosswalk and remapped stop times."""
    merged = RailNetwork.open(spark, data_dir, settings).merged_with_stored_calls()
    return write_stations(merged, out or new_scratch_path(spark, "stations"), settings)


def station_crosswalk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Map each rail stop with valid coordinates to its station."""
    return RailNetwork.open(spark, data_dir, settings).stations.crosswalk


def station_stop_times(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the merged stop times with each feed's stop ids remapped to station ids."""
    network = RailNetwork.open(spark, data_dir, settings)
    return stations.remap_stop_times(
        network.merged["stop_times"], network.stations.crosswalk
    )


def project_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each stop to national grid metres and back to degrees, returning both coordinate pairs."""
    projected = project_points(
        make_points(read_trimmed_feeds(spark, data_dir)["stops"])
    )
    unprojected = unproject_points(
        projected.selectExpr("*", "x AS easting", "y AS northing")
    )
    return rename_to_lat_lon(unprojected, "back_lat", "back_lon").selectExpr(
        "feed", "stop_id", "easting AS x", "northing AS y", "back_lat", "back_lon"
    )


def proximity_pairs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all pairs of rail stops whose buffers intersect, with their distance."""
    network = RailNetwork.open(spark, data_dir, settings)
    return stations.proximity_pairs(network.stations.points, network.settings.reach_m)


def station_footprints(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the area and centre of each station's footprint, with its contributing stops and feeds."""
    return station_review.station_footprints(
        RailNetwork.open(spark, data_dir, settings).stations
    )


def station_candidates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the stations that each stop's buffer intersects, to identify ambiguous assignments."""
    return station_review.station_candidates(
        RailNetwork.open(spark, data_dir, settings).stations
    )


def radius_sweep(
    spark: SparkSession,
    data_dir: str,
    radii: Sequence[int] = SWEEP_RADII_M,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Measure how stop clustering varies with the buffer radius."""
    return station_review.radius_sweep(
        RailNetwork.open(spark, data_dir, settings).stations.points, radii
    )


def nearest_station(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the nearest station for each bus, tram or unused stop."""
    stops = read_trimmed_feeds(spark, data_dir)["stops"]
    return station_review.nearest_station(
        stops, RailNetwork.open(spark, data_dir, settings).stations
    )


def station_name_variants(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the name variants among stops clustered into the same station by distance alone."""
    return station_review.station_name_variants(
        RailNetwork.open(spark, data_dir, settings).stations
    )


def missed_station_merges(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find likely duplicate stations: pairs within one kilometre that have near-identical names."""
    return station_review.missed_station_merges(
        RailNetwork.open(spark, data_dir, settings).stations
    )


def stop_components(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find connected components of neighbouring rail stops, to identify sites split into several stations."""
    return station_review.stop_components(
        RailNetwork.open(spark, data_dir, settings).stations
    )


def fusion_errors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report which ground-truth stations in the survey the clustering splits, merges with others or misses."""
    survey = trim_strings(read_table(spark, data_dir, "stop_survey"))
    return station_review.fusion_errors(
        survey, RailNetwork.open(spark, data_dir, settings).stations
    )
