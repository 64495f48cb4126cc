"""Test physical plan properties that matter at scale."""

import contextlib
import io
import re

from pyspark.sql import DataFrame, DataFrameWriter

from railweave.config import Settings
from railweave.network import RailNetwork
from railweave.plans import merge
from railweave.sources.manifest import resolve_entries
from railweave.sources.warehouse import read_inbox


def plan_of(result: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        result.explain("formatted")
    return stdout.getvalue()


def test_merge_and_station_consolidation_avoid_python_broadcast_and_single_partition(
    spark, rough_dir, nothing_is_small, monkeypatch
):
    plans = []
    write_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **options):
        plans.append(plan_of(writer._df))
        write_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    network = RailNetwork.open(spark, rough_dir, Settings())
    results = [*network.merged.values(), network.stations.as_stops(), network.links]
    assert len(plans) >= 5
    for plan in [*plans, *map(plan_of, results)]:
        assert not re.search("Cartesian|Broadcast|SinglePartition|Python|InArrow", plan)


def test_route_type_filter_is_pushed_down(spark, small_dir):
    assert "EqualTo(route_type,2)" in plan_of(merge.merged_routes(spark, small_dir))


def test_merged_stops_prunes_stop_times_to_three_columns(spark, small_dir):
    assert "struct<feed:string,trip_id:string,stop_id:string>" in plan_of(
        merge.merged_stops(spark, small_dir)
    )


def test_resolve_entries_does_not_read_archive_content(spark, small_dir):
    assert "content" not in plan_of(resolve_entries(*read_inbox(spark, small_dir)))
