"""Build the headers and central directory of an uncompressed ZIP from member sizes and checksums alone.

Field layouts follow the ZIP application note (APPNOTE.TXT, sections 4.3 and 4.5.3).
"""

import struct
from collections.abc import Sequence
from datetime import datetime
from itertools import accumulate
from typing import NamedTuple

# Sizes and offsets at or above this value are stored in ZIP64 records, and their 32-bit fields hold the marker.
ZIP64_THRESHOLD = _MARKER = 0xFFFF_FFFF

_VERSION, _VERSION_ZIP64 = 20, 45
_MADE_BY_UNIX = 3 << 8
_EXTERNAL_FILE_ATTRS = 0o100644 << 16
_CRC_POLYNOMIAL = 0xEDB8_8320


class ZipMember(NamedTuple):
    """Metadata for a file in an archive. ``offset`` is the position of its local file header."""

    name: str
    offset: int
    size: int
    crc: int
    modified: datetime


def build_local_header(
    member: ZipMember, zip64_threshold: int = ZIP64_THRESHOLD
) -> bytes:
    """Build the local file header that precedes a member's data."""
    is_zip64 = member.size >= zip64_threshold
    extra = struct.pack("<HHQQ", 1, 16, member.size, member.size) if is_zip64 else b""
    return (
        b"PK\x03\x04"
        + _pack_common_header_fields(member, is_zip64, extra)
        + member.name.encode()
        + extra
    )


def build_central_directory(
    members: Sequence[ZipMember], offset: int, zip64_threshold: int = ZIP64_THRESHOLD
) -> bytes:
    """Build the central directory and its end records. ``offset`` is where the last member ends."""
    entries = b""
    for member in members:
        is_zip64 = max(member.size, member.offset) >= zip64_threshold
        extra = (
            struct.pack("<HHQQQ", 1, 24, member.size, member.size, member.offset)
            if is_zip64
            else b""
        )
        entries += (
            b"PK\x01\x02"
            + struct.pack("<H", _MADE_BY_UNIX | _VERSION_ZIP64)
            + _pack_common_header_fields(member, is_zip64, extra)
        )
        entries += struct.pack(
            "<HHHII",
            0,
            0,
            0,
            _EXTERNAL_FILE_ATTRS,
            _MARKER if is_zip64 else member.offset,
        )
        entries += member.name.encode() + extra

    count = len(members)
    size = len(entries)
    is_zip64 = offset >= zip64_threshold
    if is_zip64:
        versions = (_VERSION_ZIP64, _VERSION_ZIP64)
        entries += b"PK\x06\x06" + struct.pack(
            "<QHHIIQQQQ", 44, *versions, 0, 0, count, count, size, offset
        )
        entries += b"PK\x06\x07" + struct.pack("<IQI", 0, offset + size, 1)
    return (
        entries
        + b"PK\x05\x06"
        + struct.pack(
            "<HHHHIIH", 0, 0, count, count, size, _MARKER if is_zip64 else offset, 0
        )
    )


def crc32_combine(first_crc: int, second_crc: int, second_size: int) -> int:
    """Compute the CRC-32 of two concatenated byte strings from their CRCs and the length of the second."""
    n_bits = 8 * second_size
    for power in range(n_bits.bit_length()):
        if n_bits >> power & 1:
            first_crc = _gf2_multiply(first_crc, _CRC_SHIFT_TABLE[power])
    return first_crc ^ second_crc


def _pack_common_header_fields(
    member: ZipMember, is_zip64: bool, extra: bytes
) -> bytes:
    modified = member.modified
    dos_time = modified.hour << 11 | modified.minute << 5 | modified.second // 2
    dos_date = (modified.year - 1980) << 9 | modified.month << 5 | modified.day
    size = _MARKER if is_zip64 else member.size
    version = _VERSION_ZIP64 if is_zip64 else _VERSION
    lengths = (len(member.name.encode()), len(extra))
    return struct.pack(
        "<HHHHHIIIHH",
        version,
        0,
        0,
        dos_time,
        dos_date,
        member.crc,
        size,
        size,
        *lengths,
    )


def _gf2_multiply(left: int, right: int) -> int:
    """Multiply two bit-reversed polynomials over GF(2), modulo the CRC polynomial."""
    product = 0
    for bit in reversed(range(32)):
        if left >> bit & 1:
            product ^= right
        right = right >> 1 ^ (_CRC_POLYNOMIAL if right & 1 else 0)
    return product


# Entry k is x^(2^k). Multiplying a CRC by it appends 2^k zero bits.
_CRC_SHIFT_TABLE = tuple(
    accumulate(range(63), lambda acc, _: _gf2_multiply(acc, acc), initial=1 << 30)
)
