"""Test that streaming results are independent of arrival order, batching, restarts and replays."""

import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from railweave.network import RailNetwork
from railweave.plans.definitions import build_sql_definition
from railweave.sources.warehouse import stream_table
from railweave.streaming.deliveries import FeedIngestJob, LatestArchivesJob
from railweave.streaming.edits import (
    CurrentStopsJob,
    EditSessionsJob,
    StopAssignmentJob,
)
from tests.compare import assert_same_table, run_sql
from tests.datasets import (
    CARRIER_FEED,
    CITY_FEED,
    RUN_TIME,
    make_df,
    make_inbox,
    make_zip,
    collect_rows,
)


def crash_after_writing(job, stream):
    """Write one micro-batch and fail before the checkpoint commit, so the batch is replayed on restart."""
    original_write_batch = job.write_batch

    def write_and_fail(batch_df, batch_id):
        original_write_batch(batch_df, batch_id)
        raise RuntimeError("cut off")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="cut off"
    ):
        patch.setattr(job, "write_batch", write_and_fail)
        job.catch_up(stream)


@pytest.mark.parametrize(
    ("name", "table", "job_type"),
    [
        ("stream_newest_archives", "feed_archives", LatestArchivesJob),
        ("stream_current_stops", "stop_changes", CurrentStopsJob),
        ("stream_edit_sessions", "stop_changes", EditSessionsJob),
        ("stream_stop_assignment", "stop_changes", StopAssignmentJob),
    ],
)
def test_out_of_order_stream_matches_batch_result_after_crash(
    spark, rough_dir, tmp_path, name, table, job_type
):
    def create_job():
        extra_args = (
            [RailNetwork.open(spark, rough_dir).stations.positions]
            if job_type is StopAssignmentJob
            else []
        )
        return job_type(spark, f"{tmp_path}/job", *extra_args)

    source_table = pq.read_table(f"{rough_dir}/{table}.parquet")
    row_indices = list(range(source_table.num_rows)) * (
        2 if table == "stop_changes" else 1
    )
    random.Random(4).shuffle(row_indices)
    input_dir = tmp_path / f"{table}.parquet"
    input_dir.mkdir()
    for part, run_job in enumerate(
        [job_type.catch_up, crash_after_writing, job_type.catch_up]
    ):
        pq.write_table(
            source_table.take(row_indices[part::3]), input_dir / f"{part}.parquet"
        )
        result_df = run_job(create_job(), stream_table(spark, str(tmp_path), table))
    assert_same_table(result_df, run_sql(build_sql_definition(name), rough_dir))


def test_late_edit_merges_two_sessions(spark, tmp_path):
    def process_edits(*edits):
        minute = timedelta(minutes=1)
        times = [
            (change_id, RUN_TIME + event_min * minute, RUN_TIME + arrival_min * minute)
            for change_id, event_min, arrival_min in edits
        ]
        rows = [
            (change_id, "F", None, "review", None, None, None, event_ts, arrival_ts)
            for change_id, event_ts, arrival_ts in times
        ]
        make_df(spark, "stop_changes", rows).write.mode("append").parquet(
            f"{tmp_path}/stop_changes.parquet"
        )
        sessions_df = EditSessionsJob(spark, f"{tmp_path}/job").catch_up(
            stream_table(spark, str(tmp_path), "stop_changes")
        )
        return collect_rows(
            sessions_df.orderBy("first_at").select("n_changes", "n_late")
        )

    assert process_edits((1, 0, 60), (2, 30, 30), (3, 60.001, 61)) == [(2, 0), (1, 0)]
    assert process_edits((4, 45, 9000), (2, 30, 30)) == [(4, 1)]


def test_ingest_retains_latest_valid_release(spark, tmp_path):
    manifest, _ = make_inbox(spark, {"F": None})
    job = FeedIngestJob(spark, f"{tmp_path}/job", manifest)

    def deliver_archive(delivery_id, day_offset, content):
        timestamp = (
            None if day_offset is None else RUN_TIME + timedelta(days=day_offset)
        )
        row = (delivery_id, "https://feeds.example/F", timestamp, RUN_TIME, content)
        make_df(spark, "feed_archives", [row]).write.mode("append").parquet(
            f"{tmp_path}/feed_archives.parquet"
        )
        return stream_table(spark, str(tmp_path), "feed_archives")

    assert collect_rows(
        job.catch_up(deliver_archive(1, 5, make_zip(CARRIER_FEED)))
    ) == [("F", 1, 1, 1, 3, 2)]
    deliver_archive(2, 9, b"<html>an error page</html>")
    assert collect_rows(
        job.catch_up(deliver_archive(3, None, make_zip(CITY_FEED)))
    ) == [("F", 1, 1, 1, 3, 2)]

    stream = deliver_archive(4, 6, make_zip(CITY_FEED))
    crash_after_writing(job, stream)
    assert collect_rows(job.catch_up(stream)) == [("F", 4, 2, 2, 3, 3)]
    assert {row[2] for row in collect_rows(job.table("stops"))} == {
        "Bielsko Peron 2",
        "Zgierz",
        "Other",
    }
    assert collect_rows(job.rejected().select("delivery_id", "reason")) == [
        (2, "unreadable")
    ]
