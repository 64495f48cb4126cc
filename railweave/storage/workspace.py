"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table cuts a plan's lineage and outlives lost executors. Unlike a cached frame it also
tells the optimiser its true size, so Spark broadcasts it only while it is small.

Every such table has an owner. A loop calls ``release`` on the state that it has superseded, a job or
micro-batch runs inside ``scratch_space``, and whatever is left goes when the application ends. Only
tables that ``materialize`` wrote in this process are ever removed.
"""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from railweave.storage.folders import resolve_hadoop_path

_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scopes: ContextVar[tuple[list[DataFrame], ...]] = ContextVar(
    "scratch_tables", default=()
)


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="railweave-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_root(spark)}/railweave-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    frame: DataFrame,
    partition_by: str | None = None,
    options: Mapping[str, int | str] | None = None,
) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back. ``options`` are passed to the Parquet writer."""
    spark = frame.sparkSession
    path = new_scratch_path(spark, "table")
    frame.write.options(**(options or {})).parquet(path, partitionBy=partition_by)
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    table = spark.read.schema(frame.schema).parquet(path)
    _table_paths[table] = path
    if scopes := _scopes.get():
        scopes[-1].append(table)
    return table


def release_tables(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``; they must not be read afterwards. Other DataFrames are ignored."""
    for table in tables:
        if path := _table_paths.pop(table, None):
            file_system, hadoop_path = resolve_hadoop_path(table.sparkSession, path)
            file_system.delete(hadoop_path, True)
            file_system.cancelDeleteOnExit(hadoop_path)


def replace_materialized(previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """Materialize the next iteration's state, then release the previous iteration's table."""
    next_df = materialize(next_df)
    release_tables(previous_df)
    return next_df


@contextmanager
def scratch_space() -> Iterator[None]:
    """Track the tables materialized in this scope and release them on exit."""
    scoped_tables: list[DataFrame] = []
    token = _scopes.set((*_scopes.get(), scoped_tables))
    try:
        yield
    finally:
        _scopes.reset(token)
        release_tables(*scoped_tables)


def retain_in_parent_scope(table: DataFrame) -> DataFrame:
    """Keep a table beyond the current ``scratch_space``, transferring ownership to the parent scope if there is one."""
    *parent_scopes, current_scope = _scopes.get()
    current_scope.remove(table)
    if parent_scopes:
        parent_scopes[-1].append(table)
    return table
