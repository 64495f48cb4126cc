"""Read one large CSV file in parallel, even if its quoted values contain line breaks.

After a line break, a parser is in one of two states: at a record boundary or inside quotes. A file is therefore
divided into *ranges* at line breaks, and all ranges are scanned in parallel for both initial states. A window over
these few rows then propagates the actual state and record count from the start of the file to every range.
No heuristics are involved, so malformed files produce the same records as they would in a sequential read.
"""

import io
import re
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railweave.parallel import hash_repartition
from railweave.sources.csv_blocks import CsvBlock, split_into_blocks, scan_records
from railweave.sources.row_io import flat_map_rows
from railweave.storage.task_files import open_file

RANGE_BYTES = 32 << 20

_LINE_BREAK_RE = re.compile(rb"[\r\n]")
_SEARCH_BYTES = 1 << 16
_RANGE_SCAN_SCHEMA = "struct<start: bigint, n_records: bigint, ends_quoted: boolean>"


class _RangeScan(NamedTuple):
    """A range's earliest possible record ``start``, the number of records that start in it, and its final quote state."""

    start: int
    n_records: int
    ends_quoted: bool


def split_at_record_boundaries(
    files: DataFrame, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Return one row per input split of about ``range_bytes`` for the file at each ``path``.

    A split holds complete records from byte ``start`` to ``end`` and follows ``n_earlier`` records, including the header.
    A file of at most ``range_bytes`` is a single split and is not read here. Input rows are deduplicated.
    """

    def list_ranges(path: str) -> Iterator[tuple]:
        with open_file(path) as file:
            size = file.size()
        return ((offset, size) for offset in range(0, max(size, 1), range_bytes))

    def scan_file_range(path: str, offset: int, size: int) -> Iterator[tuple]:
        if size <= range_bytes:
            yield _RangeScan(0, 0, False), None
            return
        with open_file(path) as file:
            start = offset and _find_next_line_start(file, offset, offset + range_bytes)
            if start is not None:
                yield _scan_range(
                    file,
                    start,
                    _find_next_line_start(file, offset + range_bytes, size) or size,
                )

    ranges = flat_map_rows(
        hash_repartition(files, "path").distinct(),
        list_ranges,
        ["path"],
        "offset bigint, size bigint",
    )
    scan_schema = f"plain {_RANGE_SCAN_SCHEMA}, quoted {_RANGE_SCAN_SCHEMA}"
    scans = flat_map_rows(
        hash_repartition(ranges, "path", "offset"),
        scan_file_range,
        ["path", "offset", "size"],
        scan_schema,
    )
    return _resolve_splits(scans, files.columns)


def cut_stretch(
    path: str, columns: Sequence[str], start: int, end: int, n_preceding_records: int
) -> Iterator[CsvBlock]:
    """Yield the blocks of one split, with file-wide record numbers. Only the first split yields the header."""
    with open_file(path) as file:
        if not start:
            yield from split_into_blocks(
                partial(_ConcatenatedStream, file, [range(end)]), columns
            )
            return
        header = next(scan_records(partial(_ConcatenatedStream, file, [range(start)])))
        for block in split_into_blocks(
            partial(
                _ConcatenatedStream, file, [range(header.offset), range(start, end)]
            ),
            columns,
        ):
            if block.first_record:
                yield block._replace(
                    first_record=block.first_record + n_preceding_records - 1
                )


def _resolve_splits(scans: DataFrame, file_columns: Sequence[str]) -> DataFrame:
    """Select the scan matching each range's actual initial state, and start splits at record boundaries after the header.

    A range either preserves the quote state, flips it, or resets it to a fixed value regardless of its initial state.
    The actual state is therefore the value from the last reset, toggled once for each flip since then.
    """
    file_window = Window.partitionBy(*file_columns).orderBy("offset")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    unflipped_state = F.expr(
        "if(plain.ends_quoted = quoted.ends_quoted, plain.ends_quoted <> flipped, NULL)"
    )
    return (
        scans.withColumn(
            "flipped",
            F.expr("count_if(plain.ends_quoted > quoted.ends_quoted)").over(
                preceding_window
            )
            % 2
            == 1,
        )
        .withColumn(
            "last_set", F.last(unflipped_state, ignorenulls=True).over(preceding_window)
        )
        .withColumn(
            "survey", F.expr("if((last_set IS TRUE) <> flipped, quoted, plain)")
        )
        .withColumn(
            "n_earlier", F.zeroifnull(F.sum("survey.n_records").over(preceding_window))
        )
        .filter("offset = 0 OR survey.n_records > 0 AND n_earlier > 0")
        .withColumn("end", F.coalesce(F.lead("survey.start").over(file_window), "size"))
        .select(*file_columns, "survey.start", "end", "n_earlier")
    )


def _scan_range(
    file: pa.NativeFile, start: int, end: int
) -> tuple[_RangeScan, _RangeScan]:
    """Scan a range for both initial states: at a record boundary, and inside quotes."""
    # Prepend a line break so that a U+FEFF in the middle of a file is not mistaken for a byte-order mark.
    *_, unquoted = scan_records(
        partial(_ConcatenatedStream, file, [b"\n" * bool(start), range(start, end)])
    )
    quoted = list(
        scan_records(partial(_ConcatenatedStream, file, [b'"', range(start, end)]))
    )
    return (
        _RangeScan(start, unquoted.n_records, unquoted.in_quotes),
        _RangeScan(
            start + quoted[0].offset - 1, quoted[-1].n_records - 1, quoted[-1].in_quotes
        ),
    )


def _find_next_line_start(file: pa.NativeFile, start: int, end: int) -> int | None:
    """Return the offset just after the first line break between ``start`` and ``end``, or None if there is none."""
    end = min(end, file.size())
    for offset in range(start, end, _SEARCH_BYTES):
        if match := _LINE_BREAK_RE.search(
            file.read_at(min(_SEARCH_BYTES, end - offset), offset)
        ):
            return offset + match.end()
    return None


class _ConcatenatedStream(io.RawIOBase):
    """A stream that concatenates ``parts``, each either literal bytes or a byte range of a file."""

    def __init__(self, file: pa.NativeFile, parts: Sequence[bytes | range]):
        self._file = file
        self._parts = [part for part in parts if part]
        self._n_read = 0

    def read(self, n_bytes: int) -> bytes:
        data = b""
        while self._parts and (bytes_needed := n_bytes - len(data)):
            chunk = self._parts[0][:bytes_needed]
            remainder = self._parts[0][bytes_needed:]
            data += (
                self._file.read_at(len(chunk), chunk.start)
                if isinstance(chunk, range)
                else chunk
            )
            self._parts[:1] = [remainder] if remainder else []
        self._n_read += len(data)
        return data

    def tell(self) -> int:
        return self._n_read
