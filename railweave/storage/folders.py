"""File utilities and atomic folder writes for any file system that Spark can write to."""

import posixpath
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

from railweave.parallel import run_concurrently


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that task code and Spark resolve it to the same location."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the non-hidden names in a folder in sorted order. Intended for folders of runs or versions."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith((".", "_")))


def find_subfolder(spark: SparkSession, folder: str, other_than: str) -> str | None:
    """Return the path of any subfolder not named ``other_than``, including hidden ones, or None if there is none."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    listing = (
        file_system.listStatusIterator(hadoop_path)
        if file_system.exists(hadoop_path)
        else None
    )
    while listing and listing.hasNext():
        status = listing.next()
        if status.isDirectory() and status.getPath().getName() != other_than:
            return status.getPath().toString()
    return None


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, creating parent folders as needed. ``target`` must not already exist."""
    (file_system, source_path), (_, target_path) = resolve_hadoop_path(
        spark, source
    ), resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


@contextmanager
def staged_folder(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a unique hidden staging path and rename it to ``target`` on success.

    Raises:
        FileExistsError: If ``target`` exists. Existing output is never overwritten.
    """
    if exists(spark, target):
        raise FileExistsError(target)
    staging_path = posixpath.join(
        posixpath.dirname(qualify_path(spark, target)), f".staging-{uuid.uuid4().hex}"
    )
    file_system, hadoop_path = resolve_hadoop_path(spark, staging_path)
    try:
        yield staging_path
        file_system.mkdirs(hadoop_path)
        if exists(spark, target):
            raise FileExistsError(target)
        rename(spark, staging_path, target)
    except BaseException:
        file_system.delete(hadoop_path, True)
        raise


@contextmanager
def passing_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a unique hidden temporary folder in ``parent`` and delete it on exit."""
    folder = f"{qualify_path(spark, parent)}/.passing-{uuid.uuid4().hex}"
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)


def has_capability(spark: SparkSession, folder: str, capability: str) -> bool:
    """Return whether the file system declares the given Hadoop path capability for ``folder``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    return file_system.hasPathCapability(hadoop_path, capability)


def concatenate_files(spark: SparkSession, sources: Sequence[str], target: str) -> None:
    """Concatenate files from one folder, in order, into a new file ``target`` using the file system's native concat."""
    file_system, concat_path = resolve_hadoop_path(spark, f"{sources[0]}.joined")
    source_paths = spark.sparkContext._gateway.new_array(
        spark._jvm.org.apache.hadoop.fs.Path, len(sources)
    )
    for index, source in enumerate(sources):
        source_paths[index] = resolve_hadoop_path(spark, source)[1]
    file_system.create(concat_path).close()
    file_system.concat(concat_path, source_paths)
    rename(spark, f"{sources[0]}.joined", target)


def write_parquet_tables(
    tables: Mapping[str, DataFrame], folder: str, partition_by: list[str] | None = None
) -> dict[str, DataFrame]:
    """Atomically write the tables to a new folder as ``<name>.parquet`` and return DataFrames that read them back."""
    spark = next(iter(tables.values())).sparkSession
    with staged_folder(spark, folder) as staging_path:

        def write_table(name: str) -> None:
            tables[name].write.parquet(
                f"{staging_path}/{name}.parquet", partitionBy=partition_by
            )

        run_concurrently(spark, write_table, tables)
    return {
        name: spark.read.schema(df.schema).parquet(f"{folder}/{name}.parquet")
        for name, df in tables.items()
    }


def write_or_verify_tables(
    tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write tables like :func:`write_parquet_tables`, but accept an existing folder that contains exactly the same rows."""
    spark = next(iter(tables.values())).sparkSession
    if not exists(spark, folder):
        return write_parquet_tables(tables, folder)
    if not all(exists(spark, f"{folder}/{name}.parquet") for name in tables):
        raise FileExistsError(folder)
    existing = {
        name: spark.read.schema(df.schema).parquet(f"{folder}/{name}.parquet")
        for name, df in tables.items()
    }

    def matches_existing(name: str) -> bool:
        return (
            tables[name]
            .exceptAll(existing[name])
            .union(existing[name].exceptAll(tables[name]))
            .isEmpty()
        )

    if not all(run_concurrently(spark, matches_existing, tables)):
        raise FileExistsError(folder)
    return existing


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
