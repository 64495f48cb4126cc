"""Compress vectors to one byte per subvector, using codebooks trained on all rows with Lloyd's algorithm.

This is product quantisation (Jégou, Douze and Schmid, TPAMI 2011) in integers, so the result is exact
and does not depend on partitioning. Each subvector's assignment and distance are cached between iterations.
If its centroid has not moved, no other unchanged centroid can be closer, so it is compared only with the
*active* centroids: those that moved (Kaukoranta, Fränti and Nevalainen, IEEE TIP 2000).

Vectors are never shuffled. Only the codebooks and their aggregates, at most 256 per
dimension, are collected to the driver.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railweave.llm.batches import iter_chunks
from railweave.storage.workspace import materialize, replace_materialized

MAX_CODEBOOK_SIZE = 256

# Integers below this are exact as doubles, for which matrix multiplication is much faster.
_MAX_EXACT_DOUBLE_INT = 1 << 53


class CompressedVectors(NamedTuple):
    """The vector ``codes`` and the integer ``codebooks``, indexed by subvector, centroid and dimension."""

    codes: DataFrame
    codebooks: np.ndarray
    scale: int

    def decoded(self, code: Column) -> Column:
        """Reconstruct a vector from its code, in the units of the input."""
        centroids = F.from_json(
            F.lit(str((self.codebooks / self.scale).tolist())),
            "array<array<array<double>>>",
        )
        indexes = (
            F.conv(F.hex(F.substring(code, part + 1, 1)), 16, 10)
            for part in range(len(self.codebooks))
        )
        return F.concat(
            *(centroids[part][index.cast("int")] for part, index in enumerate(indexes))
        )


def compress_vectors(
    vectors: DataFrame,
    n_parts: int = 4,
    n_entries: int = MAX_CODEBOOK_SIZE,
    n_iterations: int = 4,
    scale: int = 1024,
    carried: Sequence[str] = (),
) -> CompressedVectors:
    """Train codebooks on the ``embedding`` column and encode each row.

    Components are quantised to ``floor(scale * x)``. Codebooks are initialised from the ``n_entries`` rows with
    the smallest ``vec_id``, or all rows if there are fewer. Each iteration assigns subvectors to the nearest
    centroid (lowest index on ties) and updates each non-empty cluster's centroid to the floor of its mean.

    ``codes`` has ``vec_id``, the passthrough columns in ``carried``, the ``code`` (one byte per subvector), its
    squared ``error``, and ``n_compared``, the number of distances computed in the last assignment step.

    Null vectors and those with a null or non-finite component are dropped. The rest are zero-padded to the
    maximum length, rounded up to a multiple of ``n_parts``. Components that could overflow the 64-bit error
    are clipped and their rows flagged as ``clipped``. Duplicate rows are each counted and encoded;
    null ids sort last. Empty input gives no codes and empty codebooks.
    """
    if not 0 < n_entries <= MAX_CODEBOOK_SIZE:
        raise ValueError(f"a codebook has between 1 and {MAX_CODEBOOK_SIZE} entries")
    state, subvector_dim = _quantize_vectors(vectors, n_parts, scale, carried)
    seeds = (
        state.orderBy(F.asc_nulls_last("vec_id"), "vector")
        .limit(n_entries)
        .select("vector")
        .collect()
    )
    codebooks = (
        np.array([seed.vector for seed in seeds], np.int64)
        .reshape(len(seeds), n_parts, subvector_dim)
        .swapaxes(0, 1)
    )

    state = materialize(
        _assign_codes(state, codebooks, np.ones(codebooks.shape[:2], bool))
    )
    for _ in range(n_iterations):
        centroids = _compute_centroids(state, codebooks)
        moved = (centroids != codebooks).any(axis=2)
        codebooks = centroids
        if not moved.any():
            break
        state = replace_materialized(state, _assign_codes(state, codebooks, moved))

    code_sql = "unhex(array_join(transform(entries, entry -> lpad(hex(entry), 2, '0')), '')) AS code"
    error_sql = (
        "aggregate(distances, 0L, (total, distance) -> total + distance) AS error"
    )
    codes = state.selectExpr(
        "vec_id",
        *(["carried.*"] if carried else []),
        code_sql,
        error_sql,
        "clipped",
        "n_compared",
    )
    return CompressedVectors(codes, codebooks, scale)


def update_assignments(
    subvectors: np.ndarray,
    assignments: np.ndarray,
    distances: np.ndarray,
    codebook: np.ndarray,
    moved: np.ndarray,
) -> np.ndarray:
    """Update ``assignments`` and ``distances`` in place. Return the number of distances computed per subvector."""
    active = np.flatnonzero(moved)
    is_stale = moved[assignments]
    assignments[is_stale], distances[is_stale] = _find_nearest_centroids(
        subvectors[is_stale], codebook
    )
    if len(active):
        unchanged = np.flatnonzero(~is_stale)
        nearest, distance = _find_nearest_centroids(
            subvectors[unchanged], codebook[active]
        )
        candidate = active[nearest]
        cached_distance = distances[unchanged]
        reassign = (distance < cached_distance) | (
            (distance == cached_distance) & (candidate < assignments[unchanged])
        )
        assignments[unchanged[reassign]], distances[unchanged[reassign]] = (
            candidate[reassign],
            distance[reassign],
        )
    return np.where(is_stale, len(codebook), len(active))


def _find_nearest_centroids(
    subvectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each subvector's nearest centroid index (lowest on ties) and squared distance."""
    max_abs = int(
        max(np.abs(subvectors).max(initial=0), np.abs(centroids).max(initial=0))
    )
    dtype = (
        np.float64
        if subvectors.shape[1] * (2 * max_abs) ** 2 < _MAX_EXACT_DOUBLE_INT
        else np.int64
    )
    partial_distances = subvectors.astype(dtype) @ (-2 * centroids.T).astype(dtype) + (
        centroids**2
    ).sum(axis=1)
    return partial_distances.argmin(axis=1), partial_distances.min(axis=1).astype(
        np.int64
    ) + (subvectors**2).sum(axis=1)


def _quantize_vectors(
    vectors: DataFrame, n_parts: int, scale: int, carried: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return valid rows with an integer ``vector`` and assignments initialised to 0, and the subvector dimension."""
    passthrough_cols = [F.struct(*carried).alias("carried")] if carried else []
    valid_vectors = vectors.select(
        "vec_id", F.col("embedding").cast("array<double>"), *passthrough_cols
    ).filter("forall(embedding, x -> abs(x) < double('inf'))")
    subvector_dim = math.ceil(
        (valid_vectors.agg(F.max(F.size("embedding"))).first()[0] or 0) / n_parts
    )
    limit = math.isqrt((2**63 - 1) // max(subvector_dim * n_parts, 1)) // 2
    quantize_sql = f"transform(embedding, x -> int(floor(greatest(-{limit}D, least({limit}D, {scale} * x)))))"
    quantized = valid_vectors.withColumns(
        {
            "clipped": F.expr(f"exists(embedding, x -> abs({scale} * x) > {limit})"),
            "vector": F.expr(
                f"{quantize_sql} || array_repeat(0, {subvector_dim * n_parts} - size(embedding))"
            ),
            "entries": F.lit([0] * n_parts),
            "distances": F.lit([0] * n_parts).cast("array<bigint>"),
            "n_compared": F.lit(0).cast("bigint"),
        }
    )
    return quantized.drop("embedding"), subvector_dim


def _assign_codes(
    state: DataFrame, codebooks: np.ndarray, moved: np.ndarray
) -> DataFrame:
    n_parts, _, subvector_dim = codebooks.shape

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "vector"):
            columns = dict(zip(chunk.column_names, chunk.columns))
            subvectors = np.array(columns["vector"].flatten(), np.int64).reshape(
                len(chunk), n_parts, subvector_dim
            )
            assignments, distances = (
                np.array(columns[name].flatten()) for name in ("entries", "distances")
            )
            columns["n_compared"] = sum(
                update_assignments(
                    subvectors[:, part],
                    assignments[part::n_parts],
                    distances[part::n_parts],
                    codebooks[part],
                    moved[part],
                )
                for part in range(n_parts)
            )
            offsets = np.arange(len(chunk) + 1, dtype=np.int32) * n_parts
            columns["entries"] = pa.ListArray.from_arrays(offsets, assignments)
            columns["distances"] = pa.ListArray.from_arrays(offsets, distances)
            yield pa.record_batch(columns)

    return state.mapInArrow(assign_batches, state.schema)


def _compute_centroids(state: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Recompute non-empty clusters' centroids as floored means, with partial aggregation before the shuffle."""
    subvector_dim = max(codebooks.shape[2], 1)
    sums = (
        state.select("entries", F.posexplode("vector").alias("place", "component"))
        .groupBy("place", F.expr(f"entries[int(place div {subvector_dim})] AS entry"))
        .agg(F.sum("component"), F.count("*"))
    )
    centroids = codebooks.copy()
    for position, centroid_id, total, n_rows in sums.collect():
        centroids[position // subvector_dim, centroid_id, position % subvector_dim] = (
            total // n_rows
        )
    return centroids
