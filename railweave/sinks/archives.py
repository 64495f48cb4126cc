"""Write each GTFS archive with parallel tasks, without shuffling its contents.

Consumers expect one file per table and one ZIP per feed, but no single task should have to sort, encode
or checksum a whole feed. Each task encodes its partition into a part file. In an uncompressed ZIP, every
offset can be computed from the preceding sizes, so only block metadata (sizes and checksums) is
shuffled. ``assemble_files`` then writes the blocks in order between the ZIP metadata records.
"""

import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from railweave.feeds import FeedSet, union_all
from railweave.parallel import run_concurrently
from railweave.schema import TABLE_TO_FILE, TABLES
from railweave.sinks.assembly import assemble_files
from railweave.sinks.csv_text import header_line, format_csv_record
from railweave.sinks.zip_layout import (
    ZipMember,
    crc32_combine,
    build_central_directory,
    build_local_header,
)
from railweave.storage.folders import passing_folder
from railweave.storage.task_files import create_file, escape_file_name
from railweave.storage.workspace import materialize, release_tables

BLOCK_BYTES = 2 << 20

_BLOCK_FIELDS = {
    "archive": pa.string(),
    "part": pa.string(),
    "part_offset": pa.int64(),
    "n_bytes": pa.int64(),
}
_ENCODED_BLOCK_SCHEMA = pa.schema(_BLOCK_FIELDS | {"crc": pa.int64()})
_LAYOUT_SCHEMA = pa.schema(
    _BLOCK_FIELDS
    | {"data": pa.binary(), "zip_name": pa.string(), "offset": pa.int64()}
    | {"file_name": pa.string(), "start": pa.int64()}
)


def pack_archives(
    feeds: FeedSet,
    archive: Column,
    archive_names: DataFrame,
    folder: str,
    modified_at: datetime,
    loose_files: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Write a flat ``<archive>.zip`` containing all eight GTFS files for each row of ``archive_names``.

    Args:
        feeds: The tables to write.
        archive: Column expression that assigns each row to an archive.
        archive_names: Distinct names in an ``archive`` column. An archive with no rows gets header-only files.
        folder: An unused output directory. The job fails unless it is shared by all executors.
        modified_at: Modification timestamp of the ZIP members.
        loose_files: Also write the members as plain files. Only for use with a single archive.
        block_bytes: Approximate number of bytes that a task encodes at a time.

    Returns:
        Block locations: ``archive``, ``zip_name``, ``file_name``, and ``start`` and ``n_bytes`` within that file.
    """
    header_lines = F.map_from_arrays(
        F.lit(list(TABLE_TO_FILE.values())), F.lit(list(map(header_line, TABLES)))
    )
    headers = archive_names.select(
        "archive", F.explode(header_lines).alias("file_name", "line")
    ).selectExpr(
        "archive",
        "file_name",
        "binary(line) AS data",
        "octet_length(line) AS n_bytes",
        "crc32(binary(line)) AS crc",
    )
    with passing_folder(archive_names.sparkSession, folder) as staging_dir:

        def encode_table(table: str) -> DataFrame:
            lines = feeds[table].select(
                archive.alias("archive"), format_csv_record(table).alias("line")
            )
            blocks = _write_parts(lines, staging_dir, block_bytes)
            return materialize(
                blocks.withColumn("file_name", F.lit(TABLE_TO_FILE[table]))
            )

        encoded_blocks = run_concurrently(
            archive_names.sparkSession, encode_table, TABLES
        )
        by_archive = union_all([headers, *encoded_blocks]).groupBy("archive")
        layout = materialize(
            by_archive.applyInArrow(
                lambda group: _plan_zip_layout(group, modified_at),
                from_arrow_schema(_LAYOUT_SCHEMA),
            )
        )
        release_tables(*encoded_blocks)
        target_exprs = [
            "(zip_name AS name, offset)",
            *(["(file_name AS name, start AS offset)"] if loose_files else []),
        ]
        segments = layout.selectExpr(
            f"inline(array({', '.join(target_exprs)}))",
            "data",
            "part",
            "part_offset",
            "n_bytes",
        )
        assemble_files(segments.where("name IS NOT NULL"), folder)
    return layout.where("file_name IS NOT NULL").select(
        "archive", "zip_name", "file_name", "start", "n_bytes"
    )


def _write_parts(lines: DataFrame, folder: str, block_bytes: int) -> DataFrame:
    """Write each partition to its own part file, in single-archive blocks, and return the block metadata.

    Each task attempt uses a unique file name, so the returned metadata matches its file even after retries.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part_path = f"{folder}/{uuid.uuid4().hex}"
        with create_file(part_path) as part_file:
            for chunk in _chunk_batches(batches, block_bytes):
                grouped, blocks = (
                    chunk.group_by("archive", use_threads=False).aggregate(
                        [("line", "list")]
                    ),
                    [],
                )
                for archive, text in zip(
                    grouped["archive"].to_pylist(),
                    pc.binary_join(grouped["line_list"], ""),
                ):
                    data = text.as_buffer()
                    blocks.append(
                        (
                            archive,
                            part_path,
                            part_file.tell(),
                            data.size,
                            zlib.crc32(data),
                        )
                    )
                    part_file.write(data)
                yield pa.record_batch(list(zip(*blocks)), schema=_ENCODED_BLOCK_SCHEMA)

    return lines.mapInArrow(write_partition, from_arrow_schema(_ENCODED_BLOCK_SCHEMA))


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.Table]:
    pending, pending_bytes = [], 0
    for batch in filter(len, batches):
        pending.append(batch)
        pending_bytes += batch["line"].nbytes
        if pending_bytes >= n_bytes:
            yield pa.Table.from_batches(pending)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.Table.from_batches(pending)


def _plan_zip_layout(block_metadata: pa.Table, modified_at: datetime) -> pa.Table:
    """Compute one archive's block offsets, local headers and central directory from block sizes and checksums."""
    archive = block_metadata["archive"][0].as_py()
    sort_keys = [(name, "ascending") for name in ("file_name", "part", "part_offset")]
    headers_first = block_metadata.sort_by(sort_keys, null_placement="at_start")
    rows, members, offset = [], [], 0
    for file_name, group in groupby(headers_first.to_pylist(), itemgetter("file_name")):
        blocks, size, crc = list(group), 0, 0
        for block in blocks:
            block["start"] = size
            size += block["n_bytes"]
            crc = crc32_combine(crc, block["crc"], block["n_bytes"])
        members.append(ZipMember(file_name, offset, size, crc, modified_at))
        local_header = build_local_header(members[-1])
        rows.append(
            {"offset": offset, "data": local_header, "n_bytes": len(local_header)}
        )
        rows += [
            block | {"offset": offset + len(local_header) + block["start"]}
            for block in blocks
        ]
        offset += len(local_header) + size
    central_directory = build_central_directory(members, offset)
    rows.append(
        {"offset": offset, "data": central_directory, "n_bytes": len(central_directory)}
    )
    archive_fields = {
        "archive": archive,
        "zip_name": f"{escape_file_name(archive)}.zip",
    }
    return pa.Table.from_pylist([row | archive_fields for row in rows], _LAYOUT_SCHEMA)
