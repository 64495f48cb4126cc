"""Test job output on disk, including after interruptions, reruns and malicious archives."""

import io
import zipfile
from datetime import timedelta
from pathlib import Path
from urllib.error import HTTPError
from urllib.parse import urlparse
from urllib.response import addinfourl

import pytest

from railweave.cli import main
from railweave.config import Settings
from railweave.feeds import FeedSet
from railweave.jobs import publish
from railweave.jobs.build import build_feed
from railweave.jobs.cleanup import process_archives_with_cleanup
from railweave.jobs.refresh import FeedStore
from railweave.jobs.tables import write_loaded_feeds
from railweave.operators.calendars import service_days
from railweave.plans import edits, quality, stations, timetable
from railweave.plans.definitions import build_sql_definition
from railweave.schema import TABLE_TO_FILE
from railweave.sinks import archives
from railweave.sources import fetch
from railweave.sources.gtfs import load_archives
from railweave.sources.manifest import read_manifest
from railweave.sources.warehouse import read_table
from railweave.storage import store
from railweave.storage.commits import COMMIT_MARKER
from tests import plain_ingest as plain
from tests.compare import assert_same_rows, assert_same_table, run_sql
from tests.datasets import (
    CARRIER_FEED,
    CITY_FEED,
    RUN_LABEL,
    RUN_TIME,
    make_df,
    make_inbox,
    make_zip,
    read_rows,
    collect_rows,
)

URL = "https://publisher.example/"

MERGED_PAIR = {
    "agency": [
        ("AA", "Rail One", URL, "Europe/Warsaw"),
        ("SKMW", "City Rail", URL, "Europe/Warsaw"),
    ],
    "routes": [("AAr1", "AA", "R1", 'A, "B"', 2), ("SKMWr1", "SKMW", "S1", None, 2)],
    "trips": [
        ("AAr1", "AAwk", "AAt1", None, "AAs1"),
        ("SKMWr1", "SKMWd1", "SKMWt1", "two\nlines", None),
    ],
    "stop_times": [
        ("AAt1", "23:50:00", "23:50:00", "n_AA1", 1),
        ("AAt1", "24:10:00", "24:10:00", "n_AA2", 2),
        ("AAt1", "24:30:00", "24:30:00", None, 3),
        ("SKMWt1", "6:00:00", "6:00:00", "n_AA1", 1),
        ("SKMWt1", None, "6:20:00", "n_SKMW2", 2),
    ],
    "stops": [
        ("n_AA1", "Bielsko-Biała", 52.0005, 19.0),
        ("n_AA2", "Łódź Kaliska", 52.1, 19.0),
        ("n_SKMW2", "Zgierz", 52.2, 19.0),
    ],
    "calendar": [
        ("AAwk", 1, 1, 1, 1, 1, 0, 0, "20250101", "20251231"),
        ("AAwe", 0, 0, 0, 0, 0, 1, 1, "20250101", "20251231"),
    ],
    "calendar_dates": [("SKMWd1", "20250312", 1)],
    "shapes": [
        ("AAs1", 52.0, 19.0, 1),
        ("AAs1", 52.1, 19.0, 2),
        ("AAs2", 52.0, 1e-5, 1),
        ("AAs2", None, 19.0, 2),
    ],
}


class SimulatedInterruption(Exception):
    """Raised to simulate an interrupted job."""


def stop(*_, **__):
    raise SimulatedInterruption


def read_files_recursively(directory):
    return {
        str(path.relative_to(directory)): path.read_bytes()
        for path in directory.rglob("*")
        if path.is_file()
    }


@pytest.mark.parametrize("n_lines", [0, 600_000])
def test_cli_builds_expected_feed(spark, tmp_path, capsys, n_lines):
    # Synthetic padding: up to 6 MB in a published value, and the same amount in an unpublished column.
    padding = 'a, "b"\r\ncd' * n_lines
    escaped_padding = padding.replace('"', '""')
    trips = CITY_FEED["trips.txt"].replace("lines", f"lines{escaped_padding}")
    stops = (
        CITY_FEED["stops.txt"]
        .replace("stop_name", "stop_name,note")
        .replace("Zgierz", f'Zgierz,"{escaped_padding}"')
    )
    merged_trips = [
        MERGED_PAIR["trips"][0],
        ("SKMWr1", "SKMWd1", "SKMWt1", f"two\nlines{padding}", None),
    ]
    (tmp_path / "web.zip").write_bytes(make_zip(CARRIER_FEED))
    (tmp_path / "city feed.zip").write_bytes(
        make_zip(CITY_FEED | {"trips.txt": trips, "stops.txt": stops})
    )
    (tmp_path / "list.csv").write_text(
        f"code,source_type,address,remark\nAA,U,{(tmp_path / 'web.zip').as_uri()},x\nSKMW,F,city feed,x\n"
        "GONE,F,nowhere,x\nBAD,U,no url at all,x\nLOWER,f,city feed,x\nDRAFT,F,city feed,\n"
    )
    options = ["--column", "code=feed", "--run-time", "2025-04-01T06:30"]
    command = ["build", f"{tmp_path}/list.csv", f"{tmp_path}/out", *options]
    main(command)

    exported_files = read_files_recursively(tmp_path / "out" / "exports" / RUN_LABEL)
    del exported_files[COMMIT_MARKER], exported_files[f".{COMMIT_MARKER}.crc"]
    content = exported_files.pop(f"merged-gtfs {RUN_LABEL}.zip")
    archive = plain.open_zip(content)
    assert {name: archive.read(name) for name in archive.namelist()} == exported_files
    assert {member.compress_type for member in archive.infolist()} == {
        zipfile.ZIP_STORED
    }
    assert b"0.00001" in exported_files["shapes.txt"]
    for table, rows in (MERGED_PAIR | {"trips": merged_trips}).items():
        assert_same_rows(plain.read_table(content, table), rows)

    sources_dir = tmp_path / "out" / "sources" / RUN_LABEL
    assert (sources_dir / "AA.zip").read_bytes() == make_zip(CARRIER_FEED)
    report = read_rows(f"{sources_dir}/_run", "report")
    rejected = {
        row["feed"]: row["status"] for row in report if row["status"] != "ready"
    }
    assert rejected == {
        "GONE": "not_found",
        "BAD": "not_found",
        "LOWER": "skipped",
        "DRAFT": "incomplete",
    }
    failures = read_rows(f"{sources_dir}/_run", "failed_transfers")
    assert {row["location"] for row in failures} == {"nowhere.zip", "no url at all"}
    faults = sorted(
        (row["table_name"], row["fault"])
        for row in read_rows(f"{sources_dir}/_run", "quarantine")
    )
    assert faults == [
        ("shapes", "bad_number"),
        *[("stop_times", "short_record")] * 2,
        *[("stops", "short_record")] * 2,
    ]

    main(["snapshots", f"{tmp_path}/out/exports"])
    assert capsys.readouterr().out.endswith(
        f"exports/{RUN_LABEL}/merged-gtfs {RUN_LABEL}.zip\n"
    )
    with pytest.raises(SystemExit):
        main(command)
    assert "exists already" in capsys.readouterr().err


def test_cli_lists_and_runs_queries(spark, small_dir, tmp_path, capsys):
    main(["list"])
    assert "consolidate_stations" in capsys.readouterr().out
    main(["run", "merged_routes", small_dir, "--result", f"{tmp_path}/routes.parquet"])
    assert_same_table(
        read_table(spark, str(tmp_path), "routes"),
        run_sql(build_sql_definition("merged_routes"), small_dir),
    )

    main(["run", "feed_validity", small_dir, "--day", "2040-01-01"])
    stdout = capsys.readouterr().out
    assert "expired" in stdout and "current" not in stdout
    with pytest.raises(SystemExit, match="does not take --day"):
        main(["run", "merged_routes", small_dir, "--day", "2040-01-01"])


def test_interrupted_build_publishes_nothing_and_restarts_from_same_sources(
    spark, tmp_path, monkeypatch
):
    manifest_df, deliveries_df = make_inbox(spark, {"SKMW": make_zip(CITY_FEED)})
    assemble_files = archives.assemble_files
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(
            archives, "assemble_files", lambda *args: stop(assemble_files(*args))
        )
        build_feed(manifest_df, deliveries_df, str(tmp_path), RUN_TIME)
    assert not read_files_recursively(tmp_path / "exports")

    _, new_deliveries_df = make_inbox(
        spark, {"SKMW": b"arrived in between"}, first_id=2
    )
    build = build_feed(
        manifest_df, deliveries_df.union(new_deliveries_df), str(tmp_path), RUN_TIME
    )
    counts = dict(collect_rows(build.members.select("file_name", "n_rows")))
    assert set(counts) == set(TABLE_TO_FILE.values())
    assert (counts["stop_times.txt"], counts["calendar.txt"], counts["shapes.txt"]) == (
        2,
        0,
        0,
    )


def test_archive_members_are_extracted_or_rejected_then_cleaned_up(spark, tmp_path):
    # Synthetic archive members: edge-case names and a corrupted readme.
    valid_members = CITY_FEED | {"docs/deep/notes.txt": "notes", "l" * 250: "long name"}
    rejected_members = dict.fromkeys(["../up.txt", "/root.txt"], "unsafe_name") | {
        "docs/readme.txt": "damaged"
    }
    rejected_members |= dict.fromkeys(
        ["n" * 400, "stops.txt/below", "./stops.txt", "d" * 400 + "/x"], "unstorable"
    )
    content = make_zip(
        rejected_members | valid_members | {"folder/": ""}, zipfile.ZIP_STORED
    ).replace(b"damaged", b"dameged")
    seen = {}

    def read_members(files_df):
        for row in files_df.collect():
            seen[row.file_name] = (
                row.refusal or Path(urlparse(row.path).path).read_text()
            )

    expected_summary = [
        (
            "F",
            len(rejected_members),
            len(valid_members),
            sum(map(len, valid_members.values())),
            len(content),
        )
    ]
    for callback in (read_members, stop):
        assert (
            collect_rows(
                process_archives_with_cleanup(
                    *make_inbox(spark, {"F": content}), str(tmp_path), callback
                )
            )
            == expected_summary
        )
    assert seen == valid_members | rejected_members
    assert sorted(path.name for path in tmp_path.iterdir()) == ["F.zip", "_run"]
    assert (
        load_archives(make_df(spark, "feed string, content binary", [("F", content)]))
        .feeds["stops"]
        .count()
        == 3
    )


def test_manifest_supports_multiline_remarks(spark, tmp_path):
    (tmp_path / "list.csv").write_text(
        'remark,feed,source_type,address\n"two\nlines",A,F,a\n'
    )
    assert collect_rows(read_manifest(spark, f"{tmp_path}/list.csv")) == [
        ("two\nlines", "A", "F", "a", 1)
    ]


@pytest.mark.parametrize(
    ("failures", "n_attempts", "error"),
    [
        ([503, 429], 3, None),
        ([503, 503, 503], 3, "HTTP Error 503"),
        ([404], 1, "HTTP Error 404"),
        ([b"cu"], 2, None),
    ],
)
def test_downloads_are_retried_on_transient_errors(
    tmp_path, monkeypatch, failures, n_attempts, error
):
    responses = [*failures, b"whole"]
    retry_delays = []

    def fake_urlopen(url, timeout):
        if isinstance(response := responses.pop(0), int):
            raise HTTPError(url, response, "made up", {}, None)
        return addinfourl(io.BytesIO(response), {"Content-Length": "5"}, url)

    monkeypatch.setattr(fetch, "urlopen", fake_urlopen)
    monkeypatch.setattr(fetch.time, "sleep", retry_delays.append)
    path, reported_error = fetch.fetch_with_retries(
        "https://feeds.example/a.zip", str(tmp_path), fetch.download
    )
    assert len(retry_delays) + 1 == n_attempts
    assert list(read_files_recursively(tmp_path).values()) == (
        [] if error else [b"whole"]
    )
    assert (
        (path is None and error in reported_error)
        if error
        else (reported_error is None and Path(path).exists())
    )


def test_missing_required_columns_and_malformed_files_are_reported(spark, tmp_path):
    content = make_zip(
        CITY_FEED | {"stops.txt": 'stop_id,stop_lon\n1,"19\n', "routes.txt": ""}
    )
    write_loaded_feeds(
        load_archives(make_df(spark, "feed string, content binary", [("F", content)])),
        f"{tmp_path}/out",
    )
    missing = {
        (row["file_name"], row["column_name"])
        for row in read_rows(f"{tmp_path}/out", "missing_columns")
    }
    assert missing == {
        ("stops.txt", "stop_lat"),
        ("routes.txt", "route_id"),
        ("routes.txt", "route_type"),
    }
    (fault,) = (
        row
        for row in read_rows(f"{tmp_path}/out", "quarantine")
        if row["table_name"] == "stops"
    )
    assert (fault["feed"], fault["record_number"], fault["fault"]) == (
        "F",
        1,
        "open_quote",
    )


def test_published_snapshots_are_immutable(spark, tmp_path):
    feed = FeedSet.of(
        spark, stops=make_df(spark, "stops", [("F", "1", "One", 52.0, 19.0)])
    )
    publish.write_snapshot(feed, str(tmp_path), RUN_TIME)
    original_files = read_files_recursively(tmp_path / RUN_LABEL)
    with pytest.raises(FileExistsError):
        publish.write_snapshot(FeedSet.of(spark), str(tmp_path), RUN_TIME)
    publish.write_snapshot(
        FeedSet.of(spark), str(tmp_path), RUN_TIME + timedelta(days=1)
    )
    assert read_files_recursively(tmp_path / RUN_LABEL) == original_files
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        RUN_LABEL,
        "20250402 06-30-00",
    ]


def test_refresh_replaces_feeds_atomically(spark, tmp_path, monkeypatch):
    def count_rows_per_feed():
        tables = feed_store.feeds()
        return [
            dict(collect_rows(tables[name].groupBy("feed").count()))
            for name in ("shapes", "stops")
        ]

    feed_store = FeedStore(spark, str(tmp_path))
    shapes_df = make_df(
        spark, "shapes", [(feed, "s", 52.0, 19.0, 1) for feed in ("OLD", "BROKEN")]
    )
    feed_store.seed(FeedSet.of(spark, shapes=shapes_df))
    sources = make_inbox(
        spark,
        {"OLD": make_zip(CITY_FEED), "BROKEN": b"cut", "NEW": make_zip(CARRIER_FEED)},
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(store, "write_parquet_tables", stop)
        feed_store.refresh(*sources)
    assert count_rows_per_feed() == [{"OLD": 1, "BROKEN": 1}, {}]

    for _ in range(2):
        feed_store.refresh(*sources)
        assert count_rows_per_feed() == [{"BROKEN": 1, "NEW": 4}, {"OLD": 3, "NEW": 3}]
    assert set(
        collect_rows(feed_store.rejected_entries().select("feed", "status"))
    ) == {("BROKEN", "unreadable")}


def test_station_job_writes_crosswalk_stop_times_and_unlocated_stops(
    spark, rough_dir, tmp_path
):
    stations.consolidate_stations(spark, rough_dir, f"{tmp_path}/out")
    table_to_query = {
        "crosswalk": "station_crosswalk",
        "stop_times": "station_stop_times",
        "unlocated_stops": "unlocated_stops",
    }
    for table, query_name in table_to_query.items():
        assert_same_table(
            spark.read.parquet(f"{tmp_path}/out/{table}.parquet"),
            run_sql(build_sql_definition(query_name), rough_dir),
        )


def test_station_job_uses_configured_radius(spark, small_dir):
    settings = Settings(radius_m=5000)
    expected = (
        stations.station_crosswalk(spark, small_dir, settings)
        .select("station_id")
        .distinct()
        .count()
    )
    assert (
        stations.consolidate_stations(spark, small_dir, settings=settings).count()
        == expected
    )


def test_every_stop_time_is_either_accepted_or_quarantined(spark, rough_dir, tmp_path):
    quarantined_df = quality.validate_stop_times(spark, rough_dir, f"{tmp_path}/out")
    accepted_df = spark.read.parquet(f"{tmp_path}/out/accepted.parquet")
    assert_same_table(
        accepted_df.unionByName(quarantined_df.drop("fault")),
        run_sql(build_sql_definition("clean_stop_times"), rough_dir),
    )


def test_extracts_are_partitioned_by_region(spark, rough_dir, tmp_path):
    for region in timetable.regional_extracts(
        spark, rough_dir, f"{tmp_path}/out"
    ).collect():
        partition_path = (
            f"region_lat={region.region_lat}/region_lon={region.region_lon}"
        )
        assert (
            spark.read.parquet(f"{tmp_path}/out/calls.parquet/{partition_path}").count()
            == region.n_calls
        )
        assert (
            spark.read.parquet(
                f"{tmp_path}/out/stations.parquet/{partition_path}"
            ).count()
            == region.n_stations
        )


def test_apply_stop_changes_is_idempotent(spark, rough_dir, tmp_path):
    first_run_df = edits.apply_stop_changes(spark, rough_dir, f"{tmp_path}/once")
    quarantined = read_rows(f"{tmp_path}/once", "quarantine")
    assert quarantined and not {row["change_id"] for row in quarantined} & {
        row[-1] for row in collect_rows(first_run_df)
    }
    read_table(spark, rough_dir, "stop_changes").write.parquet(
        f"{tmp_path}/once/stop_changes.parquet"
    )
    assert_same_rows(
        collect_rows(edits.apply_stop_changes(spark, f"{tmp_path}/once")),
        collect_rows(first_run_df),
    )


@pytest.mark.parametrize(
    "job", [edits.apply_stop_changes, edits.update_station_crosswalk]
)
def test_rerun_with_same_output_dir_returns_same_rows(spark, rough_dir, tmp_path, job):
    first_run_rows = collect_rows(job(spark, rough_dir, f"{tmp_path}/out"))
    assert first_run_rows
    assert_same_rows(
        collect_rows(job(spark, rough_dir, f"{tmp_path}/out")), first_run_rows
    )


def test_reusing_output_dir_with_different_input_raises(
    spark, small_dir, empty_dir, tmp_path
):
    edits.apply_stop_changes(spark, empty_dir, f"{tmp_path}/out")
    with pytest.raises(FileExistsError):
        edits.apply_stop_changes(spark, small_dir, f"{tmp_path}/out")
