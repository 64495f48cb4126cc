"""Standard-library reference implementation of manifest and archive ingestion, used to validate the Spark jobs."""

import csv
import io
import math
import re
import zipfile
from collections import Counter

from railweave.schema import GTFS_COLUMNS, REQUIRED_FILES

_DECIMAL_RE = re.compile(r"[-+]?(?=\.?[0-9])[0-9]*\.?[0-9]*(e[-+]?[0-9]+)?")


def open_zip(content: bytes | None) -> zipfile.ZipFile | None:
    try:
        return zipfile.ZipFile(io.BytesIO(content or b""))
    except zipfile.BadZipFile:
        return None


def verdict(content: bytes | None) -> str:
    archive = open_zip(content)
    if not archive:
        return "unreadable"
    return "ready" if set(REQUIRED_FILES) <= set(archive.namelist()) else "missing_file"


def resolve_entries(
    manifest: list[dict], deliveries: list[dict]
) -> list[tuple[dict, str, dict | None]]:
    """Return each manifest entry with its status and latest delivery."""
    valid_entries = [
        entry
        for entry in manifest
        if None not in entry.values() and entry["source_type"] in ("U", "F")
    ]
    feed_counts = Counter(entry["feed"] for entry in valid_entries)
    sorted_deliveries = sorted(
        deliveries,
        key=lambda d: (
            bool(d["published_at"]),
            d["published_at"] or 0,
            d["delivery_id"],
        ),
    )
    latest_by_location = {
        delivery["location"]: delivery for delivery in sorted_deliveries
    }

    def resolve_entry(entry: dict) -> tuple[str, dict | None]:
        if entry not in valid_entries:
            return "incomplete" if None in entry.values() else "skipped", None
        if feed_counts[entry["feed"]] > 1:
            return "repeated_code", None
        delivery = latest_by_location.get(
            entry["address"] + (".zip" if entry["source_type"] == "F" else "")
        )
        return (
            (verdict(delivery["content"]), delivery)
            if delivery
            else ("not_found", None)
        )

    return [(entry, *resolve_entry(entry)) for entry in manifest]


def get_ready_feeds(manifest: list[dict], deliveries: list[dict]) -> dict[str, dict]:
    return {
        entry["feed"]: delivery
        for entry, status, delivery in resolve_entries(manifest, deliveries)
        if status == "ready"
    }


def parse_csv(data: bytes) -> list[list[str]]:
    csv.field_size_limit(1 << 30)
    return [
        record
        for record in csv.reader(io.StringIO(data.decode("utf-8-sig"), newline=""))
        if record
    ]


def read_table(content: bytes | None, table: str) -> list[tuple]:
    """Return a table's records, trimmed and cast to its schema, or an empty list if the archive lacks its file."""
    archive = open_zip(content)
    if not archive or f"{table}.txt" not in archive.namelist():
        return []
    header, *records = parse_csv(archive.read(f"{table}.txt"))
    record_dicts = [
        dict(zip(map(str.strip, header), map(str.strip, record))) for record in records
    ]
    return [
        tuple(
            _cast_value(record.get(name), dtype)
            for name, dtype in GTFS_COLUMNS[table].items()
        )
        for record in record_dicts
    ]


def read_faults(content: bytes, table: str) -> list[tuple]:
    """Return (record number, fault, column, value) wherever parsing a table's file pads, truncates or nulls data."""
    archive = open_zip(content)
    if f"{table}.txt" not in archive.namelist():
        return []
    # Append a sentinel line: it parses as a separate record unless the file has an unterminated quote.
    *records, last_record = parse_csv(archive.read(f"{table}.txt") + b"\nend")
    faults = (
        [] if last_record == ["end"] else [(len(records), "open_quote", None, None)]
    )
    for record_number, record in enumerate(records[1:], 1):
        if len(record) != len(records[0]):
            faults.append(
                (
                    record_number,
                    "short_record" if len(record) < len(records[0]) else "long_record",
                    None,
                    None,
                )
            )
        for name, text in zip(map(str.strip, records[0]), map(str.strip, record)):
            if (
                text
                and _cast_value(text, GTFS_COLUMNS[table].get(name, "string")) is None
            ):
                faults.append((record_number, "bad_number", name, text))
    return faults


def _cast_value(text: str | None, dtype: str):
    if not text or dtype == "string":
        return text or None
    if not _DECIMAL_RE.fullmatch(text.lower()) or not math.isfinite(
        number := float(text)
    ):
        return None
    return (
        number
        if dtype == "double"
        else int(number) if number.is_integer() and -(2**31) <= number < 2**31 else None
    )
