"""Helpers for selecting documents by id without shuffling their text, and for building small literal tables."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# With a few numeric columns per row, the broadcast hash table takes tens of megabytes.
MAX_BROADCAST_IDS = 1_000_000


def join_by_doc_id(docs: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
    """Join a narrow lookup table to documents on ``doc_id``, broadcasting it if small and shuffling otherwise."""
    return docs.join(
        F.broadcast(lookup) if lookup.count() <= MAX_BROADCAST_IDS else lookup,
        "doc_id",
        how,
    )


def bloom_semi_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Prefilter for an exact join: keep rows whose ``key`` is in ``lookup`` (null-safe), plus some false positives.

    Does not shuffle ``df``. The Bloom filter has at most ``MAX_BROADCAST_IDS`` 64-bit words, giving a false
    positive rate of about 1% at five million lookup keys, and higher beyond that.
    """
    return _with_bloom_test(df, lookup, key).filter("passes").select("row.*")


def bloom_anti_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return exactly the rows that ``bloom_semi_join`` filters out."""
    return _with_bloom_test(df, lookup, key).filter("NOT passes").select("row.*")


def _with_bloom_test(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    word_index = F.pmod(F.xxhash64(key), F.lit(MAX_BROADCAST_IDS))
    bits = F.expr(
        " | ".join(f"shiftleft(1L, hash(`{key}`, {seed}))" for seed in range(3))
    )
    bloom = lookup.groupBy(word_index.alias("word")).agg(F.bit_or(bits).alias("mask"))
    hashed = df.select(
        F.struct("*").alias("row"), word_index.alias("word"), bits.alias("bits")
    )
    return hashed.join(F.broadcast(bloom), "word", "left").selectExpr(
        "row", "(bits & mask) <=> bits AS passes"
    )


def is_held_out(doc_id: Column, n_folds: int = 5, fold: int = 0) -> Column:
    """Return whether a document is in the fold held out from training. Null ids are never held out."""
    return (F.crc32(doc_id.cast("string").cast("binary")) % n_folds).eqNullSafe(fold)


def sample_labels(labels: DataFrame, max_labels: int) -> DataFrame:
    """Sample up to ``max_labels`` rows of ``doc_id`` and ``good``, deterministically by id hash.

    Ignores ``quality`` values other than 0 or 1, null ids, and ids with conflicting labels.
    """
    return (
        labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(
            F.expr("min(quality) = 1 AS good"),
            F.expr("min(quality) = max(quality) AS agreed"),
        )
        .filter("agreed")
        .select("doc_id", "good")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labels)
    )


def literal_array(rows: Iterable[Mapping], fields: str) -> Column:
    """Convert Python records to a literal array of structs with the given fields."""
    return F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{fields}>>")


def create_literal_table(
    spark: SparkSession, rows: Iterable[Mapping], fields: str
) -> DataFrame:
    """Create a DataFrame from Python records. Unlike ``createDataFrame``, this needs no Python on the executors."""
    return spark.range(1, numPartitions=1).select(F.inline(literal_array(rows, fields)))
