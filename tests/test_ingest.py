"""Compare the archive ingestion queries with a plain Python reference implementation."""

import hashlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from railweave.plans import steps, streams
from railweave.plans.definitions import build_sql_definition
from railweave.schema import GTFS_COLUMNS, SCHEMAS, TABLES
from railweave.sinks.csv_text import read_csv_table
from tests import plain_ingest as plain
from tests.compare import assert_same_rows, run_sql
from tests.datasets import read_rows, collect_rows


@pytest.fixture(scope="module")
def manifest(small_dir):
    return read_rows(small_dir, "feed_manifest")


@pytest.fixture(scope="module")
def deliveries(small_dir):
    return read_rows(small_dir, "feed_archives")


@pytest.fixture(scope="module")
def ready(manifest, deliveries):
    return plain.get_ready_feeds(manifest, deliveries)


def parse_release_rows(releases: dict[str, dict], table: str) -> list[tuple]:
    return [
        (feed, *row)
        for feed, release in releases.items()
        for row in plain.read_table(release["content"], table)
    ]


def read_stored_rows(data_dir: str, table: str) -> list[tuple]:
    return [tuple(row.values()) for row in read_rows(data_dir, table)]


def write_unpacked_dataset(
    releases: dict[str, dict], template_dir: str, output_dir: Path
) -> str:
    """Write the releases as unpacked Parquet tables, using the schemas in `template_dir`."""
    rows_by_table = {table: parse_release_rows(releases, table) for table in TABLES}
    rows_by_table["feed_files"] = [
        (feed, name, plain.parse_csv(plain.open_zip(release["content"]).read(name))[0])
        for feed, release in releases.items()
        for name in ("agency.txt", "routes.txt")
    ]
    for table in SCHEMAS:
        schema = pq.read_schema(f"{template_dir}/{table}.parquet")
        records = [dict(zip(schema.names, row)) for row in rows_by_table.get(table, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{table}.parquet"
        )
    return str(output_dir)


def run_sql_definition(name: str, data_dir: str, table: str) -> list[tuple]:
    rows = (
        run_sql(build_sql_definition(name), data_dir)
        .select(list(GTFS_COLUMNS[table]))
        .to_pylist()
    )
    return [
        tuple(None if value != value else value for value in row.values())
        for row in rows
    ]


@pytest.mark.parametrize(("query", "table"), [(steps.apply_types, "shapes")])
def test_parsed_tables_match_reference_for_all_deliveries(
    spark, small_dir, deliveries, query, table
):
    assert_same_rows(
        collect_rows(query(spark, small_dir)),
        parse_release_rows({row["delivery_id"]: row for row in deliveries}, table),
    )


def test_stream_feed_ingest(spark, small_dir, manifest, deliveries, tmp_path):
    latest_releases = plain.get_ready_feeds(
        manifest,
        [row for row in deliveries if plain.verdict(row["content"]) == "ready"],
    )
    unpacked_dir = write_unpacked_dataset(latest_releases, small_dir, tmp_path)
    feed_columns = [
        run_sql(build_sql_definition(f"merged_{table}"), unpacked_dir)[
            "feed"
        ].to_pylist()
        for table in TABLES[1:5]
    ]
    expected = [
        (feed, row["delivery_id"], *(feeds.count(feed) for feeds in feed_columns))
        for feed, row in latest_releases.items()
    ]
    assert_same_rows(
        collect_rows(streams.stream_feed_ingest(spark, small_dir)), expected
    )
