"""Load zipped or extracted GTFS feeds into trimmed, typed tables.

Each file is split into raw blocks, which are materialized with one partition folder per table. Each table is then a
scan of its own blocks, which Spark splits by size. Individual records are never shuffled, nor written before casting.
"""

from collections.abc import Collection, Iterator, Sequence
from fnmatch import fnmatchcase

from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railweave.config import DEFAULTS, Settings
from railweave.feeds import FeedSet
from railweave.parallel import hash_repartition
from railweave.schema import (
    TABLE_TO_FILE,
    GTFS_COLUMNS,
    REQUIRED_FILES,
    FILE_TO_TABLE,
    TABLES,
)
from railweave.sources.archives import read_archive_blocks
from railweave.sources.csv_blocks import BLOCK_SCHEMA, CsvBlock
from railweave.sources.csv_ranges import (
    RANGE_BYTES,
    cut_stretch,
    split_at_record_boundaries,
)
from railweave.sources.csv_records import find_parse_errors, parse_typed_rows
from railweave.sources.row_io import flat_map_rows
from railweave.storage.task_files import resolve_arrow_path
from railweave.storage.workspace import materialize

# Spark reads thousands of rows per batch. With rows of about 1 MB, small row groups are needed to bound memory use.
_BLOCK_PARQUET_OPTIONS = {
    "compression": "snappy",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 8,
    "parquet.enable.dictionary": False,
}


class LoadedFeeds:
    """Loaded GTFS tables, along with file metadata, parse errors and archive statuses.

    Every DataFrame starts with the ``keys`` columns that identify a feed. Tables that were not read are empty.
    """

    def __init__(self, blocks: DataFrame, keys: Sequence[str], settings: Settings):
        partition_sql = "CASE WHEN withdrawn THEN 'withdrawn' WHEN first_record > 0 THEN file_name ELSE 'about' END"
        self._keys = list(keys)
        self._null_tokens = settings.null_tokens
        self._stored = self._sound = materialize(
            blocks.withColumn("part", F.expr(partition_sql)),
            "part",
            _BLOCK_PARQUET_OPTIONS,
        )
        if not (withdrawn := self._stored.filter("part = 'withdrawn'")).isEmpty():
            self._sound = self._stored.join(
                withdrawn.select(*keys), self._keys, "left_anti"
            )
        self.feeds = FeedSet(self._table)

    @property
    def files(self) -> DataFrame:
        """The ``file_name`` and ``header`` of each file that was read."""
        return self._sound.filter("part = 'about' AND header IS NOT NULL").select(
            *self._keys, "file_name", "header"
        )

    @property
    def faults(self) -> DataFrame:
        """Malformed records and unparseable values; see :func:`find_parse_errors`."""
        return find_parse_errors(self._sound, self._keys, self._null_tokens)

    @property
    def archives(self) -> DataFrame:
        """The input archive rows with ``status`` and ``n_bytes``, excluding their content."""
        archive_statuses = self._stored.filter(
            "part IN ('about', 'withdrawn') AND status IS NOT NULL"
        )
        return archive_statuses.drop(
            "file_name", *CsvBlock._fields, "withdrawn", "part"
        )

    def _table(self, table: str) -> DataFrame:
        blocks = self._sound.filter(F.col("part") == TABLE_TO_FILE[table])
        return parse_typed_rows(blocks, table, self._keys, self._null_tokens)


def load_archives(
    archives: DataFrame, tables: Collection[str] = TABLES, settings: Settings = DEFAULTS
) -> LoadedFeeds:
    """Load tables from every ready archive. Each row of ``archives`` is one ``feed``; optional files may be missing."""
    return LoadedFeeds(read_archive_blocks(archives, tables), ["feed"], settings)


def scan_archives(
    archives: DataFrame, table: str, settings: Settings = DEFAULTS
) -> LoadedFeeds:
    """Read one table from every archive where its file is intact, even if other members are missing or corrupt.

    All columns except ``content`` and ``path`` (e.g. a delivery ID) identify the archive and are prepended to each record.
    """
    keys = [name for name in archives.columns if name not in ("content", "path")]
    return LoadedFeeds(
        read_archive_blocks(archives, [table], whole_feeds=False), keys, settings
    )


def list_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``feed``, ``file_name`` and ``path`` of each text file in ``<folder>/<feed>/``."""

    def list_folder(feed_folder: str) -> Iterator[tuple]:
        file_system, fs_path = resolve_arrow_path(feed_folder)
        for file_info in file_system.get_file_info(FileSelector(fs_path)):
            if file_info.is_file and fnmatchcase(file_info.base_name, "[!._]*.txt"):
                yield file_info.base_name, f"{feed_folder}/{file_info.base_name}"

    # Spark's scan skips empty files, so use it only to discover feed folders, then list those on the executors.
    paths = spark.read.format("binaryFile").load(f"{folder}/[!._]*/*.txt")
    feed_folders = paths.select(
        F.regexp_replace("path", "/[^/]*$", "").alias("home")
    ).distinct()
    files = flat_map_rows(
        hash_repartition(feed_folders, "home"),
        list_folder,
        ["home"],
        "file_name string, path string",
    )
    return files.select(
        F.substring_index("home", "/", -1).alias("feed"), "file_name", "path"
    )


def load_files(
    files: DataFrame,
    tables: Collection[str] = TABLES,
    settings: Settings = DEFAULTS,
    range_bytes: int = RANGE_BYTES,
) -> LoadedFeeds:
    """Load extracted feeds, given the ``feed``, ``file_name`` and ``path`` of their files.

    Files larger than ``range_bytes`` are split across tasks so that one large feed does not become a straggler.

    Raises:
        ValueError: If a feed is missing any of the five required files.
    """
    file_counts = files.groupBy("feed").agg(
        F.count_if(F.col("file_name").isin(*REQUIRED_FILES)).alias("n_required")
    )
    if incomplete := file_counts.filter(
        F.col("n_required") < len(REQUIRED_FILES)
    ).first():
        raise ValueError(
            f"feed {incomplete.feed} lacks one of {', '.join(REQUIRED_FILES)}"
        )

    def read_split_blocks(
        file_name: str, path: str, *split_args: int
    ) -> Iterator[CsvBlock]:
        return cut_stretch(
            path, list(GTFS_COLUMNS[FILE_TO_TABLE[file_name]]), *split_args
        )

    selected_files = files.filter(
        F.col("file_name").isin([TABLE_TO_FILE[table] for table in tables])
    )
    splits = split_at_record_boundaries(
        selected_files.select("feed", "file_name", "path"), range_bytes
    )
    split_cols = ["path", "start", "end", "n_earlier"]
    blocks = flat_map_rows(
        hash_repartition(splits, "path", "start"),
        read_split_blocks,
        ["file_name", *split_cols],
        BLOCK_SCHEMA,
        drop=split_cols,
    )
    return LoadedFeeds(
        blocks.selectExpr("*", "string(NULL) AS status", "false AS withdrawn"),
        ["feed"],
        settings,
    )
