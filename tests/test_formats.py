"""Tests for CSV parsing and ZIP layout, using the standard library as the reference."""

import csv
import io
import itertools
import random
import tracemalloc
import zipfile
import zlib
from collections import Counter, defaultdict
from datetime import datetime
from functools import partial
from unittest.mock import Mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from railweave.schema import GTFS_COLUMNS
from railweave.sinks.zip_layout import (
    ZIP64_THRESHOLD,
    ZipMember,
    crc32_combine,
    build_central_directory,
    build_local_header,
)
from railweave.sources.csv_blocks import BLOCK_SCHEMA, split_into_blocks
from railweave.sources.csv_records import split_records, unquote_field
from railweave.storage.task_files import escape_file_name
from tests.datasets import make_df, make_zip, collect_rows
from tests.plain_ingest import parse_csv

settings.register_profile(
    "repeatable", database=None, deadline=None, derandomize=True, max_examples=200
)
settings.load_profile("repeatable")

RECORDS = st.lists(
    st.lists(st.text(',"\r\n ał\ufeff', max_size=6), min_size=1, max_size=4),
    max_size=12,
)
STOP_COLUMNS = list(GTFS_COLUMNS["stops"])


def assert_splits_at_record_boundaries(data: bytes, block_bytes: int) -> None:
    header, *records = parse_csv(data)
    selected_columns = [header[1].strip(), "absent", header[0]]
    header_block, *blocks = split_into_blocks(
        lambda: io.BytesIO(data), selected_columns, block_bytes
    )
    actual = [
        (
            record_number,
            len(record) - block.n_fields,
            [dict(enumerate(record)).get(index, "") for index in block.places],
        )
        for block in blocks
        for record_number, record in enumerate(
            parse_csv(b"\n" + block.data), block.first_record
        )
    ]
    assert header_block.header == header
    assert actual == [
        (n, len(row) - len(header), [[*row, ""][1], "", row[0]])
        for n, row in enumerate(records, 1)
    ]


def read_with_spark(
    spark, files: list[bytes], block_bytes: int = 64
) -> list[tuple[list[str], Counter]]:
    """Parse each file as a stops file and return its header and a Counter of its untrimmed records."""
    blocks_by_file = [
        list(split_into_blocks(partial(io.BytesIO, data), STOP_COLUMNS, block_bytes))
        for data in files
    ]
    blocks_df = make_df(
        spark,
        f"number int, {BLOCK_SCHEMA}",
        [(n, *block) for n, blocks in enumerate(blocks_by_file) for block in blocks],
    )
    field_exprs = (
        f"get(fields, places[{index}]) AS {name}"
        for index, name in enumerate(STOP_COLUMNS)
    )
    records_df = split_records(blocks_df, ["number", "places"]).selectExpr(
        "number", *field_exprs
    )
    record_counts = defaultdict(Counter)
    for file_index, *values in collect_rows(
        records_df.withColumns({name: unquote_field(name) for name in STOP_COLUMNS})
    ):
        record_counts[file_index][tuple(value or None for value in values)] += 1
    return [
        (blocks[0].header, record_counts[file_index])
        for file_index, blocks in enumerate(blocks_by_file)
    ]


class SyntheticStream(io.RawIOBase):
    """Stream `start`, then `piece` repeated `n_pieces` times, then `end`, without materializing the whole file."""

    def __init__(self, start: bytes, piece: bytes, n_pieces: int, end: bytes):
        self.pieces = itertools.chain([start], itertools.repeat(piece, n_pieces), [end])
        self.pending = b""

    def read(self, size: int) -> bytes:
        self.pending = self.pending or next(self.pieces, b"")
        data, self.pending = self.pending[:size], self.pending[size:]
        return data


def split_and_measure_peak_memory(*stream_args) -> tuple[list, int]:
    tracemalloc.start()
    try:
        blocks = list(
            split_into_blocks(
                partial(SyntheticStream, *stream_args),
                STOP_COLUMNS,
                block_bytes=1 << 16,
                held_bytes=1 << 17,
            )
        )
        return blocks, tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@given(
    RECORDS,
    st.sampled_from(["\n", "\r\n"]),
    st.sampled_from(["utf-8", "utf-8-sig"]),
    st.integers(1, 64),
)
def test_well_formed_files_split_at_record_boundaries(
    records, line_end, encoding, block_bytes
):
    text = io.StringIO()
    csv.writer(text, lineterminator=line_end).writerows(
        [["a,1", " b", "c\nd"], *records * 40]
    )
    assert_splits_at_record_boundaries(text.getvalue().encode(encoding), block_bytes)


@given(st.text(',"\r\n a', max_size=40), st.integers(1, 64))
def test_malformed_files_split_at_record_boundaries(body, block_bytes):
    assert_splits_at_record_boundaries(("x,y\n" + body * 60).encode(), block_bytes)


@pytest.mark.parametrize("block_bytes", [5, 64, 10_000])
def test_csv_parsing_matches_stdlib_on_random_input(spark, block_bytes):
    # Fuzz input: random sequences of delimiters, quotes and letters.
    rng = random.Random(6)
    alphabets = [',,""\r\n ał😀\ufeff', ",,\r\na\\"] * 400
    bodies = [
        "".join(rng.choices(alphabet, k=rng.randrange(40))) * 30
        for alphabet in alphabets
    ]
    files = [
        f'stop_lon,"x,\n""y",\u00a0stop_id ,"stop_name"\r\n{body}'.encode()
        for body in bodies
    ]
    for data, (header, records) in zip(
        files, read_with_spark(spark, files, block_bytes)
    ):
        expected_header, *expected_records = parse_csv(data)
        padded_records = [
            [field or None for field in record] + [None] * 4
            for record in expected_records
        ]
        assert header == expected_header
        assert records == Counter(
            (record[2], record[3], None, record[0]) for record in padded_records
        )


def test_degenerate_files(spark):
    long_name = 'a "long", name\n' * 50_000
    cases = {
        b"": ([""], []),
        b"stop_id,b": (["stop_id", "b"], []),
        b"\n\r\nstop_id\n1": (["stop_id"], ["1"]),
        b"stop_id\n\xff\n": (["stop_id"], ["\ufffd"]),
        b'stop_id\n"'
        + long_name.replace('"', '""').encode()
        + b'"': (["stop_id"], [long_name]),
    }
    actual = [
        (header, [record[0] for record in records])
        for header, records in read_with_spark(spark, list(cases))
    ]
    assert actual == list(cases.values())


@pytest.mark.parametrize(
    ("start", "number"),
    [(b'stop_id,note\nA,x\n"', 2), (b'stop_id,note\nA,"', 1), (b'"stop', 0)],
)
def test_unterminated_quote_is_read_to_eof_in_bounded_memory(start, number):
    blocks, peak_bytes = split_and_measure_peak_memory(
        start, b'1,""plain""\n' * 5000, 800, b""
    )
    assert [(block.first_record, block.open_quote) for block in blocks] == [
        (n, n == number) for n in range(number + 1)
    ]
    assert (
        len(parse_csv(blocks[-1].data + b"\nnext")) == 1 + bool(number)
        and peak_bytes < 2 << 20
    )


@pytest.mark.parametrize(
    ("quote", "piece"),
    [(b"", b"x" * 60_000), (b'"', b'line, ""one""\r\n' * 4000)],
    ids=len,
)
def test_large_value_in_unselected_column_is_not_buffered(quote, piece):
    blocks, peak_bytes = split_and_measure_peak_memory(
        b"note,stop_id\nx,A\n" + quote, piece, 800, quote + b",B\ny,C"
    )
    assert [
        row[block.places[0]] for block in blocks for row in parse_csv(block.data)
    ] == ["A", "B", "C"]
    assert not any(block.open_quote for block in blocks) and peak_bytes < 1 << 20


@pytest.mark.parametrize("compression", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED])
def test_values_exceeding_buffer_are_read_in_full_from_one_extra_stream(compression):
    names = [f'{i}, "ł"\n' * 3000 if i % 2 else "x" * 9000 for i in range(8)]
    csv.writer(text := io.StringIO()).writerows([["stop_name"], *zip(names)])
    archive = zipfile.ZipFile(
        io.BytesIO(
            make_zip({"stops.txt": text.getvalue().encode("utf-8-sig")}, compression)
        )
    )
    open_member = Mock(side_effect=partial(archive.open, "stops.txt"))
    _, *blocks = split_into_blocks(
        open_member, ["stop_name"], block_bytes=500, held_bytes=2000
    )
    assert [
        parse_csv(block.data)[0][0] for block in blocks
    ] == names and open_member.call_count == 2


def test_parses_files_with_many_columns(spark):
    extra_columns = ",".join(f"x{i}" for i in range(500))
    ((header, records),) = read_with_spark(
        spark,
        [f'{extra_columns},stop_name,stop_id\n{extra_columns},"a, b",7\n'.encode()],
    )
    assert len(header) == 502 and records == {("7", "a, b", None, None): 1}


@given(st.binary(max_size=50), st.binary(max_size=5000))
def test_crc32_combine_matches_checksum_of_concatenation(first, second):
    assert crc32_combine(
        zlib.crc32(first), zlib.crc32(second), len(second)
    ) == zlib.crc32(first + second)


@pytest.mark.parametrize("zip64_from", [ZIP64_THRESHOLD, 50, 0])
def test_assembled_archive_is_valid_zip(zip64_from):
    contents = {"a.txt": b"short", "b.txt": b"long" * 40, "c.txt": b""}
    members = []
    data = b""
    for name, content in contents.items():
        members.append(
            ZipMember(
                name,
                len(data),
                len(content),
                zlib.crc32(content),
                datetime(2025, 4, 1, 6, 30, 10),
            )
        )
        data += build_local_header(members[-1], zip64_from) + content
    with zipfile.ZipFile(
        io.BytesIO(data + build_central_directory(members, len(data), zip64_from))
    ) as archive:
        assert {name: archive.read(name) for name in archive.namelist()} == contents
        assert archive.getinfo("b.txt").date_time == (2025, 4, 1, 6, 30, 10)


@given(st.sets(st.text("./\\_~2e Ł-\0", max_size=5) | st.just("x" * 300), max_size=20))
def test_feed_codes_escape_to_unique_safe_file_names(codes):
    names = {escape_file_name(code) for code in codes}
    assert len(names) == len(codes)
    assert all(
        name and name[0] != "_" and not set(name) & set("./\\\0") and len(name) < 250
        for name in names
    )


def test_safe_feed_codes_are_not_escaped():
    assert [escape_file_name(code) for code in ("KMŁ", "007", "PKP-IC_2")] == [
        "KMŁ",
        "007",
        "PKP-IC_2",
    ]
