"""Compare parallel reads of a single CSV file with a sequential read by the standard library."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark import TaskContext

from railweave.schema import REQUIRED_FILES
from railweave.sources import gtfs
from railweave.sources.csv_blocks import MAX_BUFFERED_VALUE_BYTES
from railweave.sources.csv_ranges import cut_stretch, split_at_record_boundaries
from railweave.sources.gtfs import list_feed_files, load_files
from tests.compare import assert_same_rows
from tests.datasets import make_df, collect_rows
from tests.plain_ingest import parse_csv


def write_feed_files(spark, tmp_path, **csv_by_table: str):
    """Write a synthetic feed and list its files. Required files default to empty."""
    (tmp_path / "F").mkdir()
    for name, text in (
        dict.fromkeys(REQUIRED_FILES, "")
        | {f"{table}.txt": csv_by_table[table] for table in csv_by_table}
    ).items():
        (tmp_path / "F" / name).write_bytes(text.encode())
    return list_feed_files(spark, str(tmp_path))


@pytest.mark.parametrize("range_bytes", [1, 7, 90])
def test_record_boundaries_match_sequential_reader_on_random_text(
    spark, tmp_path, range_bytes
):
    # Fuzz input: edge-case headers followed by random delimiters, quotes and letters.
    rng, contents = random.Random(range_bytes), {}
    for i in range(120):
        header = rng.choice(["a,b\n", '\ufeff"a\n""",b\r\n', "\r\n" * 9 + "a\r", '"a'])
        body = rng.choices(
            rng.choice([',,""\r\n ał\ufeff', '"\n', ',"\n' + "a" * 20]),
            k=rng.randrange(300),
        )
        path = tmp_path / f"{i}.txt"
        path.write_bytes(
            contents.setdefault(str(path), (header + "".join(body)).encode())
        )

    records_by_path = defaultdict(list)
    splits = collect_rows(
        split_at_record_boundaries(
            make_df(spark, "path string", list(zip(contents))), range_bytes
        )
    )
    for path, *split in splits:
        for block in cut_stretch(
            path, [parse_csv(contents[path])[0][0].strip()], *split
        ):
            records = [block.header] if block.header else parse_csv(b"\n" + block.data)
            records_by_path[path] += [
                (i, record[0]) for i, record in enumerate(records, block.first_record)
            ]
    assert len(splits) > 1.5 * len(contents)
    for path, data in contents.items():
        assert sorted(records_by_path[path]) == [
            (i, record[0]) for i, record in enumerate(parse_csv(data))
        ]


def test_rows_and_faults_do_not_depend_on_split_size(spark, tmp_path):
    stops = "".join(
        f'{n},"Gate\n{n},""old"",5\n",{"n/a" if n % 50 == 0 else 52},19\r\n'
        for n in range(300)
    )
    files_df = write_feed_files(
        spark,
        tmp_path,
        stops=f'stop_id,stop_name,stop_lat,stop_lon\r\n{stops}short\r\nlast,"never closed\n'
        + "1,2\n" * 200,
        shapes="shape_id,shape_pt_sequence\n"
        + "".join(f'"S\n",{n}\n' for n in range(200)),
    )
    unsplit = load_files(files_df)
    split = load_files(files_df, range_bytes=100)
    for table, n_rows in [("stops", 302), ("shapes", 200)]:
        assert len(rows := collect_rows(split.feeds[table])) == n_rows
        assert_same_rows(rows, collect_rows(unsplit.feeds[table]))
    assert Counter(faults := collect_rows(split.faults)) == Counter(
        collect_rows(unsplit.faults)
    )
    assert sorted(fault[2] for fault in faults) == [*range(1, 300, 50), 301, 302]
    assert split.files.count() == 6


def test_value_spanning_many_splits_is_not_truncated(spark, tmp_path):
    long_value = "\n".join(["x" * 1023] * (MAX_BUFFERED_VALUE_BYTES // 1000))
    files_df = write_feed_files(
        spark,
        tmp_path,
        stops=f'stop_id,note,stop_name\nA,"{long_value}",a\nB,,"{long_value}"\nC,,c',
    )
    stops_df = load_files(files_df, ["stops"], range_bytes=1 << 20).feeds["stops"]
    assert_same_rows(
        collect_rows(stops_df.selectExpr("stop_id", "length(stop_name)")),
        [("A", 1), ("B", len(long_value)), ("C", 1)],
    )


def test_large_file_read_is_balanced_across_tasks(spark, tmp_path, monkeypatch):
    def replace_records_with_partition_id(*args):
        for block in cut_stretch(*args):
            yield block._replace(
                data=b"%d\n"
                % TaskContext.get().partitionId()
                * block.data.count(b'"\n')
            )

    monkeypatch.setattr(gtfs, "cut_stretch", replace_records_with_partition_id)
    files_df = write_feed_files(
        spark, tmp_path, stops="stop_id,stop_name\n" + '1,"two\nlines"\n' * 20_000
    )
    partition_sizes = dict(
        collect_rows(
            load_files(files_df, ["stops"], range_bytes=1000)
            .feeds["stops"]
            .groupBy("stop_id")
            .count()
        )
    )
    assert (
        len(partition_sizes) == 8
        and sum(partition_sizes.values()) == 20_000
        and max(partition_sizes.values()) < 5000
    )
