"""Split a CSV stream into *blocks* of complete records that any executor can parse.

Spark's CSV source assumes one column order for all files in a scan, cannot read inside archives, and
cannot split a file that has line breaks within quotes. The task that opens a file therefore only finds record
boundaries, and ``csv_records`` parses the blocks in parallel across the cluster.

Records may be of any length. A record longer than a block is read field by field, with the quote state
carried from one chunk of the stream to the next, and its unselected fields are never retained in memory.
"""

import codecs
import re
from collections.abc import Callable, Container, Iterator, Sequence
from contextlib import ExitStack
from typing import BinaryIO, NamedTuple

BLOCK_BYTES = 1 << 20
MAX_BUFFERED_VALUE_BYTES = 16 << 20
BLOCK_SCHEMA = "header array<string>, places array<int>, n_fields bigint, first_record bigint, data binary, open_quote boolean"

# A quote opens a quoted value only at the start of a field; anywhere else it is a literal character.
QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_RECORD_PATTERN = (
    rf'(?:[^"\r\n]++|(?<![^,\r\n])"{QUOTED_CONTENT_PATTERN}"|(?<=[^,\r\n])")++[\r\n]'
)
_RECORD_OR_REMAINDER_RE = re.compile(
    rf"[\r\n]*+(?:{_RECORD_PATTERN}|(.+))".encode(), re.DOTALL
)
_FIELD_PARTS_RE = re.compile(
    rf'(?:"({QUOTED_CONTENT_PATTERN})")?(.*)'.encode(), re.DOTALL
)
_QUOTED_CONTENT_RE = re.compile(QUOTED_CONTENT_PATTERN.encode())
_UNQUOTED_CONTENT_RE = re.compile(rb"[^,\r\n]*+")
_LINE_BREAKS_RE = re.compile(rb"[\r\n]*+")


class CsvBlock(NamedTuple):
    """Either a file's ``header`` (record 0) or the raw ``data`` of the records starting at ``first_record``.

    ``places`` holds the field index of each selected column in those records, or -1 if the column is missing
    from the file. A record matches the header if it has ``n_fields`` fields. ``open_quote`` marks a single-record
    block whose last value has an unterminated quote at the end of the file.
    """

    header: list[str] | None
    places: list[int]
    n_fields: int
    first_record: int
    data: bytes
    open_quote: bool = False


class ScanProgress(NamedTuple):
    """The number of bytes consumed, the number of records that start in them, and whether a quote is open."""

    offset: int
    n_records: int
    in_quotes: bool


def split_into_blocks(
    open_stream: Callable[[], BinaryIO],
    columns: Sequence[str],
    block_bytes: int = BLOCK_BYTES,
    held_bytes: int = MAX_BUFFERED_VALUE_BYTES,
) -> Iterator[CsvBlock]:
    """Yield a header block, even for an empty file, then all record blocks. ``columns`` lists the columns to select.

    At most ``held_bytes`` of a value are buffered before its end is found. A longer value is then re-read in full
    from a second stream. A value with an unterminated quote is truncated to that many bytes and closed, which
    bounds the memory cost of a missing quote in a huge file.
    """
    with _CsvScanner(open_stream, block_bytes, held_bytes) as scanner:
        scanner.find_record()
        header_fields, n_columns = scanner.single_record()
        header = list(map(_unquote_field, header_fields.values()))
        trimmed_header = [name.strip() for name in header]
        indices = [
            trimmed_header.index(name) if name in trimmed_header else -1
            for name in columns
        ]
        yield CsvBlock(header, indices, n_columns, 0, b"", scanner.in_quotes)

        record_number = 1
        while scanner.find_record():
            data, n_records = scanner.whole_records()
            if n_records:
                yield CsvBlock(None, indices, n_columns, record_number, data)
            else:
                fields, n_fields = scanner.single_record(wanted=indices)
                data = b"".join(fields.get(index, b"") + b"," for index in indices)
                n_dropped = n_fields - len(indices) - 1
                yield CsvBlock(
                    None,
                    list(range(len(indices))),
                    n_columns - n_dropped,
                    record_number,
                    data,
                    scanner.in_quotes,
                )
            record_number += n_records or 1


def scan_records(open_stream: Callable[[], BinaryIO]) -> Iterator[ScanProgress]:
    """Count records without retaining them. Yield progress after the first record (even if absent) and after each block."""
    with _CsvScanner(open_stream, BLOCK_BYTES, held_bytes=0) as scanner:
        total = int(scanner.find_record())
        scanner.single_record(wanted=())
        yield ScanProgress(scanner.offset, total, scanner.in_quotes)
        while scanner.find_record():
            _, n_records = scanner.whole_records()
            if not n_records:
                scanner.single_record(wanted=())
            total += n_records or 1
            yield ScanProgress(scanner.offset, total, scanner.in_quotes)


class _CsvScanner(ExitStack):
    """A cursor that tracks the offset and quote state in a CSV stream. Reads ahead by at most about one block."""

    def __init__(
        self, open_stream: Callable[[], BinaryIO], block_bytes: int, held_bytes: int
    ):
        super().__init__()
        self._open_stream = open_stream
        self._block_bytes = block_bytes
        self._held_bytes = held_bytes
        self._stream = self.enter_context(open_stream())
        self._second_stream = None
        self._buffer = self._stream.read(len(codecs.BOM_UTF8))
        self._buffer_offset = 0
        self._at = len(self._buffer) if self._buffer == codecs.BOM_UTF8 else 0
        self.in_quotes = False

    @property
    def offset(self) -> int:
        """The number of bytes consumed so far."""
        return self._buffer_offset + self._at

    def find_record(self) -> bool:
        """Skip empty lines and return whether a record follows."""
        for _ in self._run(_LINE_BREAKS_RE):
            pass
        return bool(self._peek())

    def whole_records(self) -> tuple[bytes, int]:
        """Read the records that end within the next block and return their raw bytes and count."""
        at_eof = False
        while (
            not at_eof
            and (bytes_needed := self._block_bytes - len(self._buffer) + self._at) > 0
        ):
            at_eof = not self._read(bytes_needed)
        lookahead = self._buffer[self._at :] + b"\n" * at_eof
        if b'"' in lookahead:
            # Append a sentinel byte so that there is always a remainder.
            *records, remainder = _RECORD_OR_REMAINDER_RE.findall(lookahead + b".")
            return self._take(len(lookahead) + 1 - len(remainder)), len(records)
        data = self._take(max(map(lookahead.rfind, b"\r\n")) + 1)
        lines = data.splitlines()
        return data, len(lines) - lines.count(b"")

    def single_record(
        self, wanted: Container[int] | None = None
    ) -> tuple[dict[int, bytes], int]:
        """Read one record and return its raw fields at the ``wanted`` indices (all by default) and its field count."""
        fields, index = {}, 0
        while True:
            if wanted is None or index in wanted:
                fields[index] = self._whole_field()
            else:
                for _ in self._field_pieces():
                    pass
            index += 1
            if self._take(1) != b",":
                return fields, index

    def _whole_field(self) -> bytes:
        start, buffered = self.offset, bytearray()
        for chunk in self._field_pieces():
            buffered += chunk[: self._held_bytes - len(buffered)]
        if self.in_quotes:
            return bytes(buffered) + b'"' * (buffered.count(b'"') % 2)
        n_bytes = self.offset - start
        if n_bytes == len(buffered):
            return bytes(buffered)
        # The second stream only moves forward, so a compressed file is decompressed at most twice.
        self._second_stream = self._second_stream or self.enter_context(
            self._open_stream()
        )
        while self._second_stream.read(
            min(start - self._second_stream.tell(), self._block_bytes)
        ):
            pass
        return self._second_stream.read(n_bytes)

    def _field_pieces(self) -> Iterator[bytes]:
        # An escaped quote ("") that spans a buffer boundary closes the value and then reopens it.
        while self._peek() == b'"':
            self.in_quotes = not self.in_quotes
            yield self._take(1)
            if self.in_quotes:
                yield from self._run(_QUOTED_CONTENT_RE)
        yield from self._run(_UNQUOTED_CONTENT_RE)

    def _run(self, pattern: re.Pattern) -> Iterator[bytes]:
        """Consume and yield the bytes matching ``pattern`` at the current offset, refilling the buffer as needed."""
        while self._peek():
            yield self._take(pattern.match(self._buffer, self._at).end() - self._at)
            if self._at < len(self._buffer):
                return

    def _peek(self) -> bytes:
        if self._at == len(self._buffer):
            self._read(self._block_bytes)
        return self._buffer[self._at : self._at + 1]

    def _take(self, n_bytes: int) -> bytes:
        chunk = self._buffer[self._at : self._at + n_bytes]
        self._at += len(chunk)
        return chunk

    def _read(self, n_bytes: int) -> bool:
        chunk = self._stream.read(n_bytes)
        self._buffer, self._buffer_offset, self._at = (
            self._buffer[self._at :] + chunk,
            self.offset,
            0,
        )
        return bool(chunk)


def _unquote_field(field: bytes) -> str:
    quoted, unquoted = _FIELD_PARTS_RE.match(field).groups(b"")
    return (quoted.replace(b'""', b'"') + unquoted).decode(errors="replace")
