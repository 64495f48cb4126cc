"""Parallelism utilities: concurrent jobs, repartitioning before fan-out, and salting of skewed keys."""

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

MAX_CONCURRENT_JOBS = 8

# Join work is split into this many buckets per partition, so that hash partitioning balances the load.
SHARES_PER_PARTITION = 8

# Keys below these thresholds are not worth splitting, however small the other keys are.
MIN_SALTED_ROWS = 32
MIN_TILED_PAIRS = 10_000

# Target rows per sort or aggregation task when the task count scales with the data size.
ROWS_PER_TASK = 400_000

# Column holding the partition id assigned by SharedPartitioning.
PARTITION_COLUMN = "_part"

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
SCREEN_WORDS = 1 << 18


def run_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run one Spark action per item concurrently in the caller's job group, and wait for all to finish."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]


def hash_repartition(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows across all shuffle partitions before a step with high fan-out.

    The partition count is explicit because AQE would otherwise coalesce partitions that are still small.
    """
    return df.repartition(shuffle_partitions(df), *keys)


def shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(df: DataFrame, n_rows: int) -> int:
    """Estimate the partitions needed for ``n_rows`` to use every core and stay within ``ROWS_PER_TASK``."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_rows / ROWS_PER_TASK),
    )


class SharedPartitioning:
    """A partitioning reused across joins and aggregations, so that a large table is shuffled only once.

    Rows are partitioned by ``group_col``, and large groups are salted by ``unit_col``. Co-partitioned DataFrames
    are joined and grouped without a shuffle if the join or grouping keys include ``keys``. If a single unit is too
    large for one task, partitioning is skipped and ``keys`` is empty: Spark then shuffles each step by its own keys.
    """

    def __init__(self, rows: DataFrame, group_col: str, unit_col: str):
        self.group, self.unit = group_col, unit_col
        self.n_parts = estimate_num_partitions(rows, n_rows := rows.count())
        bucket_size = ROWS_PER_TASK // SHARES_PER_PARTITION
        salt_counts = rows.groupBy(group_col).agg(
            F.ceil(F.count("*") / bucket_size).alias("_salts")
        )
        skewed_groups = (
            salt_counts.filter("_salts > 1")
            .withColumn("_key", F.xxhash64(group_col))
            .collect()
            if n_rows > bucket_size
            else []
        )
        self.salts = [
            {"_key": row["_key"], "_salts": row["_salts"]} for row in skewed_groups
        ]
        large_groups = [
            row[group_col]
            for row in skewed_groups
            if row["_salts"] > SHARES_PER_PARTITION
        ]
        unit_counts = (
            rows.filter(F.col(group_col).isin(large_groups))
            .groupBy(group_col, unit_col)
            .count()
        )
        self.keys = (
            []
            if large_groups
            and not unit_counts.filter(f"count > {ROWS_PER_TASK}").isEmpty()
            else ["_part"]
        )

    def label(self, df: DataFrame) -> DataFrame:
        """Add the partition id column (``keys``) to a DataFrame that has the group and unit columns."""
        if not self.keys:
            return df
        salted = (
            _with_salt_counts(df, [self.group], self.salts)
            if self.salts
            else df.withColumn("_salts", F.lit(1))
        )
        partition_expr = f"int(pmod(hash({self.group}) + pmod(xxhash64({self.unit}), _salts), {self.n_parts}))"
        return salted.select(
            *df.columns, F.expr(f"coalesce({partition_expr}, 0) AS _part")
        )

    def move(self, df: DataFrame) -> DataFrame:
        """Repartition a DataFrame by its existing partition id column (``keys``)."""
        return df.repartitionById(self.n_parts, "_part") if self.keys else df

    def place(self, df: DataFrame) -> DataFrame:
        """Assign partition ids and repartition by them."""
        return self.move(self.label(df))

    def look_up(
        self, rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Partition ``rows`` and join a lookup table. Each partition receives only the lookup rows it needs."""
        join_keys = [key, *self.keys]
        required_keys = self.label(rows).select(*join_keys).distinct()
        lookup = self.move(required_keys.join(table.hint("shuffle_hash"), key))
        return self.place(rows).join(lookup.hint("shuffle_hash"), join_keys, how)


def bloom_anti_join(
    rows: DataFrame, exclusions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti-join materialized tables, shuffling only the rows whose ``keys`` may be in ``exclusions``.

    A single-hash Bloom filter over the excluded keys lets all other rows bypass the shuffle.
    """
    key_hash = F.xxhash64(*keys)
    word = F.pmod(F.shiftright(key_hash, 6), F.lit(SCREEN_WORDS))
    bit = F.pmod(key_hash, F.lit(64)).cast("int")
    bits = exclusions.select(word.alias("_word"), bit.alias("_bit"))
    bloom_filter = bits.groupBy("_word").agg(
        F.expr("bit_or(shiftleft(1L, _bit)) AS _mask")
    )
    with_mask = rows.join(F.broadcast(bloom_filter), word == F.col("_word"), "left")
    may_match = F.getbit("_mask", bit).eqNullSafe(1)
    false_positives = (
        with_mask.filter(may_match)
        .select(*rows.columns)
        .join(exclusions.select(*keys), list(keys), "left_anti")
    )
    return (
        with_mask.filter(~may_match).select(*rows.columns).unionByName(false_positives)
    )


def join_salted(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    n_rows: str | None = None,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, salting skewed keys so that none sends too many ``rows`` to one task.

    Each skewed key gets salt buckets in proportion to its row count. Its rows are assigned to buckets by hashing
    the ``spread_by`` columns, and its ``table`` rows are replicated to every bucket. Rows are counted first, unless
    ``table`` has one row per key with the count in the column named by ``n_rows``.
    """
    key_hash = F.xxhash64(*keys).alias("_key")
    key_counts = (
        table.select(key_hash, F.col(n_rows).alias("count"))
        if n_rows
        else rows.groupBy(key_hash).count()
    )
    skewed_keys = _find_skewed_keys(
        key_counts.withColumnRenamed("count", "work"), MIN_SALTED_ROWS
    )
    if not skewed_keys:
        return rows.join(table, list(keys), how)
    salts = [{"_key": row["_key"], "_salts": row.n_shares} for row in skewed_keys]
    salted = _with_salt_counts(rows, keys, salts).withColumn(
        "_salt", F.expr(f"pmod(xxhash64({spread_by}), _salts)")
    )
    replicated = _with_salt_counts(table, keys, salts).withColumn(
        "_salt", F.expr("explode(sequence(0, _salts - 1))")
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def skew_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join DataFrames of distinct rows, balancing the *output* size across tasks.

    A key with many rows on both sides has a small input but a huge output, which AQE does not detect. Rows are
    therefore counted per key, and each skewed key's cross product is split into a grid of nearly square tiles.
    Each left row is replicated across one grid row and each right row across one grid column, so every pair is
    produced exactly once and replication grows only with the square root of the tile count. The partition
    count is fixed to prevent small tiles from being coalesced back into one task.
    """
    key_hash = F.xxhash64(*keys).alias("_key")
    sides = left.select(key_hash, F.lit(True).alias("is_left")).union(
        right.select(key_hash, F.lit(False))
    )
    counts = sides.groupBy("_key").agg(
        F.expr("count_if(is_left) AS n_left"), F.expr("count_if(!is_left) AS n_right")
    )
    grids = []
    for row in _find_skewed_keys(
        counts.selectExpr("*", "(n_left + 1D) * (n_right + 1) - 1 AS work"),
        MIN_TILED_PAIRS,
    ):
        height = min(
            row.n_shares,
            math.ceil(math.sqrt(row.n_shares * (row.n_left + 1) / (row.n_right + 1))),
        )
        grids.append(
            {
                "_key": row["_key"],
                "_height": height,
                "_width": math.ceil(row.n_shares / height),
            }
        )
    if not grids:
        return hash_repartition(left, *keys).join(right, list(keys))

    def replicate_to_tiles(rows: DataFrame, tiles_expr: str) -> DataFrame:
        replicated = _with_salt_counts(rows, keys, grids).withColumn(
            "_tile", F.explode(F.expr(tiles_expr))
        )
        # Hide the keys from the optimizer: it would drop a constant key from the join, causing another shuffle.
        opaque = replicated.select(
            *rows.drop(*keys).columns, "_tile", F.inline(F.array(F.struct(*keys)))
        )
        return hash_repartition(opaque, *keys, "_tile")

    row_start = f"pmod(xxhash64({', '.join(left.columns)}), _height) * _width"
    left_tiled = replicate_to_tiles(
        left, f"sequence({row_start}, {row_start} + _width - 1)"
    )
    column_start = f"pmod(xxhash64({', '.join(right.columns)}), _width)"
    right_tiled = replicate_to_tiles(
        right, f"sequence({column_start}, _height * _width - 1, _width)"
    )
    return left_tiled.join(right_tiled, [*keys, "_tile"]).drop("_tile")


def _find_skewed_keys(key_stats: DataFrame, min_bucket_size: int) -> list[Row]:
    """Collect the keys whose ``work`` exceeds one bucket, with the number of buckets each needs (``n_shares``).

    The result has fewer rows than the total bucket count, regardless of the data size.
    """
    n_buckets = SHARES_PER_PARTITION * shuffle_partitions(key_stats)
    bucket_size = key_stats.select(
        F.greatest(F.sum("work") / n_buckets, F.lit(min_bucket_size))
    ).scalar()
    return (
        key_stats.withColumn("n_shares", F.ceil(F.col("work") / bucket_size))
        .filter("n_shares > 1")
        .collect()
    )


def _with_salt_counts(
    rows: DataFrame, keys: Sequence[str], salt_counts: list[dict[str, int]]
) -> DataFrame:
    """Join the ``salt_counts`` columns on the key hash ``_key``, defaulting to 1 for unmatched keys."""
    lookup = F.broadcast(
        rows.sparkSession.createDataFrame(pa.Table.from_pylist(salt_counts))
    )
    return (
        rows.join(lookup, F.xxhash64(*keys) == F.col("_key"), "left")
        .fillna(1, lookup.columns)
        .drop("_key")
    )
