"""Assemble single files of any size in parallel from byte ranges of part files.

Each file is split into equal-sized *segments*, each copied by one task. How they are merged depends on the file system:

* HDFS concatenates files without moving their blocks, so each segment is written as a separate file;
* S3, like any store with a Hadoop multipart uploader, receives each segment as one part of a multipart upload;
* on a mounted file system, each segment is written in place at its offset and then read back for verification.

A file is written as a single sequential stream only if the file system supports none of these.
"""

import errno
import zlib
from collections.abc import Callable, Iterable, Iterator
from importlib.resources import files
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railweave.parallel import hash_repartition
from railweave.sources.row_io import flat_map_rows
from railweave.storage.folders import (
    concatenate_files,
    has_capability,
    passing_folder,
    qualify_path,
    rename,
)
from railweave.storage.java_classes import add_java_class
from railweave.storage.task_files import (
    COPY_BUFFER_BYTES,
    appearing_at,
    create_file,
    open_file,
    resolve_arrow_path,
)
from railweave.storage.workspace import materialize, scratch_space

# A multiple of any page size, so that in-place writers never share a page, and above the minimum S3 part size.
SEGMENT_BYTES = 128 << 20

# The S3 limit on parts per multipart upload. Files that would exceed it use larger segments.
MAX_SEGMENTS = 10_000

_CONTENT_COLUMNS = ["offset", "n_bytes", "data", "part", "part_offset"]
_UPLOADS_CLASS = "'railweave.StoreUploads'"

# Error codes that object store mounts return for writes to an existing file.
_UNSUPPORTED_WRITE_ERRNOS = (errno.ENOTSUP, errno.EPERM, errno.EINVAL, errno.ESPIPE)


def assemble_files(
    pieces: DataFrame, folder: str, segment_bytes: int = SEGMENT_BYTES
) -> None:
    """Write the files described by the materialized DataFrame ``pieces``. Only these descriptors are shuffled.

    Each row describes a chunk of ``n_bytes`` at ``offset`` in the output file ``name``. The bytes are either inline
    in ``data`` or at ``part_offset`` in the file ``part`` on the same file system. Each file becomes visible only
    once it is complete, and all tasks are safe to retry.
    """
    spark = pieces.sparkSession
    folder = qualify_path(spark, folder)
    overflow_chunks = pieces.filter(f"offset + n_bytes > {segment_bytes}")
    if (
        strategy := _select_assembly_strategy(spark, folder)
    ) and not overflow_chunks.isEmpty():
        step_expr = f"{segment_bytes} * (1 + (size - 1) div {segment_bytes * MAX_SEGMENTS}) AS step"
        large = (
            overflow_chunks.groupBy("name")
            .agg(F.expr("max(offset + n_bytes) AS size"))
            .selectExpr("*", step_expr)
        )
        with scratch_space():
            if strategy(
                large,
                materialize(_split_into_segments(pieces.join(large, "name"))),
                folder,
            ):
                pieces = pieces.join(large, "name", "left_anti")
    _write_sequentially(pieces.withColumn("target", _target_path(folder)))


def _select_assembly_strategy(
    spark: SparkSession, folder: str
) -> Callable[[DataFrame, DataFrame, str], bool] | None:
    if folder.startswith("file:"):
        return _write_in_place
    if has_capability(spark, folder, "fs.capability.paths.concat"):
        return _write_and_concatenate
    if has_capability(spark, folder, "fs.capability.multipart.uploader"):
        return _write_multipart_upload
    return None


def _split_into_segments(pieces: DataFrame) -> DataFrame:
    """Assign each chunk to a ``segment``, splitting chunks that cross a multiple of their file's ``step``."""
    return (
        pieces.filter("n_bytes > 0")
        .withColumn(
            "segment",
            F.expr(
                "explode(sequence(offset div step, (offset + n_bytes - 1) div step))"
            ),
        )
        .withColumn("skipped", F.expr("greatest(0, segment * step - offset)"))
        .withColumn(
            "length", F.expr("least(n_bytes, (segment + 1) * step - offset) - skipped")
        )
        .selectExpr(
            "name",
            "segment",
            "offset + skipped AS offset",
            "length AS n_bytes",
            "substring(data, int(skipped) + 1, int(length)) AS data",
            "part",
            "part_offset + skipped AS part_offset",
        )
    )


def _write_and_concatenate(large: DataFrame, segments: DataFrame, folder: str) -> bool:
    spark = large.sparkSession
    with passing_folder(spark, folder) as temp_dir:
        _write_sequentially(
            segments.withColumn(
                "target", F.concat_ws(".", _target_path(temp_dir), "segment")
            )
        )
        for name, size, segment_size in large.toLocalIterator():
            segment_paths = [
                f"{temp_dir}/{name}.{offset // segment_size}"
                for offset in range(0, size, segment_size)
            ]
            concatenate_files(spark, segment_paths, f"{folder}/{name}")
    return True


def _write_multipart_upload(large: DataFrame, segments: DataFrame, folder: str) -> bool:
    """Upload segments as parts. Handles are materialized between steps, so executor loss only retries unfinished parts."""
    add_java_class(large.sparkSession, files("railweave.storage") / "StoreUploads.java")
    # Repartition by target, not by name: Spark optimizes away a repartition on the same keys as a preceding groupBy.
    targets = hash_repartition(
        large.withColumn("target", _target_path(folder)), "target"
    )
    uploads = materialize(
        targets.selectExpr("*", f"reflect({_UPLOADS_CLASS}, 'start', target) AS upload")
    )
    try:
        chunk_expr = "if(part IS NULL, base64(data), concat_ws(',', base64(binary(part)), part_offset, n_bytes))"
        sorted_chunks = F.expr(
            f"array_join(sort_array(collect_list((offset, {chunk_expr} AS piece))).piece, ' ') AS pieces"
        )
        parts = (
            segments.groupBy("name", "segment")
            .agg(sorted_chunks, F.sum("n_bytes").alias("length"))
            .join(uploads, "name")
        )
        is_last = "(segment + 1) * step >= size"
        put_expr = f"reflect({_UPLOADS_CLASS}, 'put', target, upload, int(segment + 1), {is_last}, pieces, length) AS handle"
        handles = materialize(
            hash_repartition(parts, "target", "segment").selectExpr(
                "target", "upload", "segment", put_expr
            )
        )
        sorted_handles = F.expr(
            "array_join(sort_array(collect_list((segment, handle))).handle, ' ') AS handles"
        )
        handles_by_upload = (
            hash_repartition(handles, "target")
            .groupBy("target", "upload")
            .agg(sorted_handles)
        )
        _run(
            handles_by_upload.selectExpr(
                f"reflect({_UPLOADS_CLASS}, 'complete', target, upload, handles)"
            )
        )
    except Exception:
        _run(
            uploads.selectExpr(
                f"try_reflect({_UPLOADS_CLASS}, 'abort', target, upload)"
            )
        )
        raise
    return True


def _write_in_place(large: DataFrame, segments: DataFrame, folder: str) -> bool:
    """Write segments in place and return True on success. Object store mounts may reject this or keep only one writer's data."""

    def preallocate(target: str, size: int) -> Iterator[tuple]:
        with open(resolve_arrow_path(target)[1], "ab") as file:
            yield (_write_if_supported(file.truncate, size) is not None,)

    def write_segment(target: str, offset: int, pieces: list[dict]) -> int:
        crc = 0
        with open(resolve_arrow_path(target)[1], "r+b") as file:
            file.seek(offset)
            for data in _iter_chunk_bytes(pieces):
                file.write(data)
                crc = zlib.crc32(data, crc)
        return crc

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (target, _), group in groupby(
            _iter_rows(batches), itemgetter("target", "segment")
        ):
            chunks = list(group)
            start = chunks[0]["offset"]
            end = chunks[-1]["offset"] + chunks[-1]["n_bytes"]
            crc = pa.array(
                [_write_if_supported(write_segment, target, start, chunks)], pa.int64()
            )
            yield pa.record_batch(
                {"target": [target], "start": [start], "end": [end], "crc": crc}
            )

    def compute_segment_crc(target: str, start: int, end: int) -> Iterator[tuple]:
        crc = 0
        with open_file(target) as file:
            for offset in range(start, min(end, file.size()), COPY_BUFFER_BYTES):
                crc = zlib.crc32(
                    file.read_at(min(COPY_BUFFER_BYTES, end - offset), offset), crc
                )
        yield (crc,)

    spark = large.sparkSession
    with passing_folder(spark, folder) as temp_dir:
        large, segments = (
            df.withColumn("target", _target_path(temp_dir)) for df in (large, segments)
        )
        if (
            flat_map_rows(large, preallocate, ["target", "size"], "reserved boolean")
            .filter("NOT reserved")
            .count()
        ):
            return False
        sorted_chunks = hash_repartition(
            segments, "target", "segment"
        ).sortWithinPartitions("target", "offset")
        written = materialize(
            sorted_chunks.mapInArrow(
                write_partition, "target string, start bigint, end bigint, crc bigint"
            )
        )
        checksums = flat_map_rows(
            hash_repartition(written, "target", "start"),
            compute_segment_crc,
            ["target", "start", "end"],
            "found bigint",
        )
        if checksums.filter("NOT crc <=> found").count():
            return False
        for name, target in large.select("name", "target").toLocalIterator():
            rename(spark, target, f"{folder}/{name}")
    return True


def _write_sequentially(pieces: DataFrame) -> None:
    """Write each ``target`` file sequentially in a single task."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for target, target_chunks in groupby(_iter_rows(batches), itemgetter("target")):
            with appearing_at(target) as temp_path, create_file(temp_path) as stream:
                stream.writelines(_iter_chunk_bytes(target_chunks))
        yield from ()

    sorted_chunks = hash_repartition(
        pieces.select("target", *_CONTENT_COLUMNS), "target"
    ).sortWithinPartitions("target", "offset")
    _run(sorted_chunks.mapInArrow(write_partition, "target string"))


def _iter_chunk_bytes(pieces: Iterable[dict]) -> Iterator[bytes]:
    for part_path, part_chunks in groupby(pieces, itemgetter("part")):
        if part_path is None:
            yield from map(itemgetter("data"), part_chunks)
        else:
            with open_file(part_path) as source:
                yield from (
                    source.read_at(chunk["n_bytes"], chunk["part_offset"])
                    for chunk in part_chunks
                )


def _write_if_supported[T](write_fn: Callable[..., T], *args) -> T | None:
    try:
        return write_fn(*args)
    except OSError as error:
        if error.errno not in _UNSUPPORTED_WRITE_ERRNOS:
            raise
        return None


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _target_path(folder: str) -> Column:
    return F.concat(F.lit(f"{folder}/"), "name")


def _run(df: DataFrame) -> None:
    df.write.format("noop").mode("append").save()
