"""Exact top-k inner-product search using the three-phase uniform threshold algorithm (Cao and Wang, PODC 2004).

The dimensions are split into m slices. Each slice has a list of partial scores, which sum to the full score.

1. In each candidate block, every list reports its top entries and a *ceiling*, its highest unreported partial
   score. The k-th best score among the reported candidates is the *cutoff*, a lower bound on the true k-th score.
2. The cutoff is sent to the blocks whose ceilings sum to at least that value. Only lists whose ceiling reaches
   the *uniform threshold*, cutoff / m, are rescanned, and they report the entries that reach it. A candidate is
   pruned if its upper bound, using the ceiling or threshold for unreported partial scores, is below the cutoff.
3. Exact scores are computed for the few remaining candidates.

Queries and candidates are processed in tiles of one query block (``asking``) and one candidate block
(``offered``), so neither side is loaded in full and query-candidate pairs are never materialized as rows. The
slices of a block are co-located, so one task can run the last two phases without a shuffle between them.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from railweave.llm.batches import enumerate_runs
from railweave.parallel import shuffle_partitions, hash_repartition
from railweave.storage.workspace import materialize, release_tables

_MAX_SCORE = 2**63 - 1

# Per-task memory budget: 16 MB of vector components for each side, and 4 MB for each score matrix.
_MAX_BLOCK_COMPONENTS = 1 << 21
_SCORES_PER_BATCH = 1 << 19

# Blocks are not split below this many rows just to increase parallelism.
_MIN_BLOCK_SIZE = 4096

# A list reports the top 1/N of its entries, and at least k + 1 because one may be the query itself.
_ENTRIES_PER_LOOKUP = 128

# Each stored candidate row holds a whole block, so keep row groups small to limit reader memory.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 1 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}

_LONG_LIST_TYPE = pa.list_(pa.int64())
_TOP_K_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": _LONG_LIST_TYPE, "score": _LONG_LIST_TYPE}
)
_FIRST_PHASE_SCHEMA = pa.schema(
    [*_TOP_K_SCHEMA, ("ceilings", _LONG_LIST_TYPE), ("bound", pa.int64())]
)


class _VectorBlock(NamedTuple):
    """A block of vectors and their ids. In phase 2, ``limits`` holds each query's cutoff and per-list ceilings."""

    ids: np.ndarray
    vectors: np.ndarray
    limits: np.ndarray


@dataclass(frozen=True)
class _SearchPhases:
    k: int
    n_lists: int

    def gather_local_lists(
        self, queries: _VectorBlock, candidates: _VectorBlock
    ) -> pa.RecordBatch:
        """Run phase 1 and return each query's top k reported candidates.

        If any candidates are unreported, also return the ``ceilings`` and their sum, ``bound``.
        """
        n_queries = len(queries.ids)
        n_candidates = len(candidates.ids)
        n_unreported = n_candidates - max(
            self.k + 1, n_candidates // _ENTRIES_PER_LOOKUP
        )
        is_reported = np.full((n_queries, n_candidates), n_unreported <= 0)
        limits = [[None] * n_queries] * 2
        if n_unreported > 0:
            ceilings = []
            for query_slice, candidate_slice in self._slices(queries, candidates):
                scores = _partial_scores(query_slice, candidate_slice)
                order = np.argpartition(scores, n_unreported - 1)
                np.put_along_axis(is_reported, order[:, n_unreported:], True, axis=1)
                ceilings.append(
                    scores[np.arange(n_queries), order[:, n_unreported - 1]]
                )
            limits = [
                _clip_to_int64(np.column_stack(ceilings)).tolist(),
                _clip_to_int64(sum(ceilings)),
            ]
        return pa.record_batch(
            [*self._resolve(queries, candidates, is_reported), *limits],
            schema=_FIRST_PHASE_SCHEMA,
        )

    def collect_sufficient(
        self, queries: _VectorBlock, candidates: _VectorBlock
    ) -> pa.RecordBatch:
        """Run phases 2 and 3: prune candidates whose upper bound is below the cutoff and return the remaining top k."""
        limits = queries.limits.astype(
            object if np.abs(queries.limits).max() >= 2**53 else np.int64
        )
        cutoffs, *ceilings = np.hsplit(limits, 1 + self.n_lists)
        thresholds = -(-cutoffs // self.n_lists)
        upper_bounds = 0
        for ceiling, (query_slice, candidate_slice) in zip(
            ceilings, self._slices(queries, candidates)
        ):
            rescan_rows = np.flatnonzero(ceiling >= thresholds)
            scores = _partial_scores(query_slice[rescan_rows], candidate_slice)
            threshold = thresholds[rescan_rows]
            partial_bounds = np.repeat(
                ceiling.astype(np.result_type(ceiling, scores)),
                len(candidate_slice),
                axis=1,
            )
            partial_bounds[rescan_rows] = np.where(
                scores >= threshold, scores, threshold - 1
            )
            upper_bounds = upper_bounds + partial_bounds
        # Scores are clipped, so when the cutoff is the minimum value, every lower score ties with it.
        can_reach_cutoff = (upper_bounds >= cutoffs) | (cutoffs == -_MAX_SCORE)
        return pa.record_batch(
            self._resolve(queries, candidates, can_reach_cutoff), schema=_TOP_K_SCHEMA
        )

    def _resolve(
        self, queries: _VectorBlock, candidates: _VectorBlock, masks: np.ndarray
    ) -> list:
        """Return columns with each query's top k selected candidates and exact scores. Assumes sorted candidate ids."""
        top_ids, top_scores = [], []
        for query_id, vector, mask in zip(queries.ids, queries.vectors, masks):
            rows = np.flatnonzero(mask & (candidates.ids != query_id))
            scores = _clip_to_int64(candidates.vectors[rows] @ vector)
            top_indices = np.argsort(-scores, kind="stable")[: self.k]
            top_ids.append(candidates.ids[rows[top_indices]])
            top_scores.append(scores[top_indices])
        return [queries.ids, top_ids, top_scores]

    def _slices(self, *blocks: _VectorBlock) -> Iterator[tuple[np.ndarray, ...]]:
        return zip(
            *(np.array_split(block.vectors, self.n_lists, axis=1) for block in blocks)
        )


def _partial_scores(query_slice: np.ndarray, candidate_slice: np.ndarray) -> np.ndarray:
    return (query_slice @ candidate_slice.T).astype(
        object if query_slice.dtype == object else np.int64
    )


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    return np.clip(scores, -_MAX_SCORE, _MAX_SCORE).astype(np.int64)


def _cast_to_exact_dtype(*blocks: _VectorBlock) -> list[_VectorBlock]:
    """Cast two blocks to the fastest dtype that represents all of their inner products exactly."""
    bound = np.prod(
        [np.linalg.norm(block.vectors, axis=1).max(initial=0) for block in blocks]
    )
    return [
        block._replace(
            vectors=block.vectors.astype(np.float64 if bound < 2**52 else object)
        )
        for block in blocks
    ]


def quantize(embedding: Column, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``. Null and non-finite components become null.

    Values outside the range of a long are clipped to that range.
    """
    return F.transform(
        embedding,
        lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * scale)),
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    n_lists: int = 2,
    block_size: int = 32_768,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` candidates by inner product.

    Both inputs need a ``vec_id`` and an integer ``vector``. Self-matches are excluded, ties go to the smaller
    id, and a query with fewer than ``k`` candidates gets them all. Shorter or empty vectors are zero-padded.
    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the greatest
    vector. Scores outside the range of a long are clipped to that range. If either input is empty, the
    result is empty. Other columns are ignored.

    A block holds about ``block_size`` vectors, or fewer if they are high-dimensional; this does not affect the
    result. Phase 1 shuffles each side once per block of the other, so larger blocks reduce shuffle volume.
    """
    return ThresholdSearch(queries, candidates, k, n_lists, block_size).results()


class ThresholdSearch:
    """A ``top_k_search`` that materializes its packed candidate blocks and phase 1 results on construction."""

    def __init__(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        k: int,
        n_lists: int = 2,
        block_size: int = 32_768,
    ):
        self._phases = _SearchPhases(k, n_lists)
        self._queries = materialize(_filter_valid_vectors(queries))
        candidates = materialize(_filter_valid_vectors(candidates))
        n_query_blocks = _choose_block_count(self._queries, block_size)
        n_candidate_blocks = _choose_block_count(
            candidates,
            block_size,
            wanted=shuffle_partitions(candidates) / n_query_blocks,
        )
        self._blocks_per_query = n_query_blocks / max(self._queries.count(), 1)
        self._blocks = materialize(
            _pack_blocks(candidates, "offered", F.lit(n_candidate_blocks)),
            options=_SMALL_ROW_GROUP_OPTIONS,
        )
        release_tables(candidates)

        query_blocks = _replicate_blocks(
            _pack_blocks(self._queries, "asking", F.lit(n_query_blocks)),
            "offered",
            F.lit(n_candidate_blocks),
        )
        candidate_blocks = _replicate_blocks(
            self._blocks, "asking", F.lit(n_query_blocks)
        )
        self._gathered = materialize(
            _run_phase_on_tiles(
                query_blocks,
                candidate_blocks,
                self._phases.gather_local_lists,
                _FIRST_PHASE_SCHEMA,
            )
        )
        self._leaders = materialize(self._ranked(_explode_scores(self._gathered)))
        cutoffs = self._leaders.where(F.col("rank") == k).selectExpr(
            "query_id", "score AS cutoff"
        )
        self._unsettled = materialize(
            self._gathered.join(cutoffs, "query_id")
            .where("bound >= cutoff")
            .selectExpr(
                "query_id AS vec_id", "offered", "n_candidates", "cutoff", "ceilings"
            )
        )

    def results(self) -> DataFrame:
        """Run phases 2 and 3 and return the final ranking.

        Each candidate block is shuffled once per full block of queries that still need to search it, if any.
        """
        n_tiles = F.ceil(F.count("*") * self._blocks_per_query).alias("n_tiles")
        tile_counts = self._unsettled.groupBy("offered").agg(n_tiles)
        pending_queries = self._unsettled.join(self._queries, "vec_id").withColumn(
            "limits", F.expr("array(cutoff) || ceilings")
        )
        query_blocks = _pack_blocks(
            pending_queries.join(tile_counts, "offered"),
            "asking",
            F.col("n_tiles"),
            "offered",
        )
        candidate_blocks = _replicate_blocks(
            self._blocks.join(tile_counts, "offered"), "asking", F.col("n_tiles")
        ).drop("n_tiles")
        scores = _explode_scores(
            _run_phase_on_tiles(
                query_blocks,
                candidate_blocks,
                self._phases.collect_sufficient,
                _TOP_K_SCHEMA,
            )
        )
        return self._ranked(scores.unionByName(self._leaders.drop("rank")).distinct())

    def skipped_share(self) -> float:
        """Return the fraction of partial scores that phase 2 skips. Useful for tuning ``n_lists``."""
        n_lists = self._phases.n_lists
        n_rescanned_sql = f"size(filter(ceilings, ceiling -> cast(ceiling AS decimal(19)) * {n_lists} >= cutoff))"
        computed = self._unsettled.selectExpr(
            f"sum(double(n_candidates) * {n_rescanned_sql})"
        ).first()[0]
        total = self._gathered.selectExpr(
            f"sum(double(n_candidates)) * {n_lists}"
        ).first()[0]
        return 1 - computed / total if computed else 1.0

    def _ranked(self, scores: DataFrame) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return scores.select("query_id", rank.alias("rank"), "vec_id", "score").where(
            F.col("rank") <= self._phases.k
        )


def _run_phase_on_tiles(
    query_blocks: DataFrame,
    candidate_blocks: DataFrame,
    phase: Callable[[_VectorBlock, _VectorBlock], pa.RecordBatch],
    schema: pa.Schema,
) -> DataFrame:
    """Run ``phase`` on each tile, appending the candidate block's id (``offered``) and size (``n_candidates``)."""

    def process_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        queries, candidates = _cast_to_exact_dtype(*_read_blocks(tile))
        n_candidates, batches = len(candidates.ids), []
        batch_size = math.ceil(_SCORES_PER_BATCH / max(n_candidates, 1))
        for start in range(0, len(queries.ids) if n_candidates else 0, batch_size):
            batches.append(
                phase(
                    _VectorBlock(
                        *(values[start : start + batch_size] for values in queries)
                    ),
                    candidates,
                )
            )
        result = pa.Table.from_batches(batches, schema)
        result = result.append_column("offered", pa.repeat(key[1], len(result)))
        return result.append_column(
            "n_candidates", pa.repeat(n_candidates, len(result))
        )

    tiles = hash_repartition(
        query_blocks.unionByName(candidate_blocks), "asking", "offered"
    ).groupBy("asking", "offered")
    return tiles.applyInArrow(
        process_tile,
        from_arrow_schema(schema).add("offered", "long").add("n_candidates", "long"),
    )


def _explode_scores(phase_results: DataFrame) -> DataFrame:
    return phase_results.selectExpr("query_id", "inline(arrays_zip(vec_id, score))")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return (
        vectors.selectExpr(
            "bigint(vec_id) AS vec_id", "cast(vector AS array<long>) AS vector"
        )
        .where("vec_id IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")
        .groupBy("vec_id")
        .agg(
            F.max("vector").alias("vector"),
            F.expr("cast(array() AS array<long>) AS limits"),
        )
    )


def _choose_block_count(vectors: DataFrame, block_size: int, wanted: float = 1) -> int:
    """Return the block count the size limits require, raised towards ``wanted`` as ``_MIN_BLOCK_SIZE`` allows."""
    n_rows, n_components = vectors.selectExpr(
        "count(*)", "coalesce(sum(size(vector)), 0)"
    ).first()
    min_blocks = max(1, n_rows / block_size, n_components / _MAX_BLOCK_COMPONENTS)
    return math.ceil(max(min_blocks, min(wanted, n_rows / _MIN_BLOCK_SIZE)))


def _pack_blocks(
    vectors: DataFrame, side: str, n_blocks: Column, *group_cols: str
) -> DataFrame:
    """Pack vectors with distinct ids into one row per block, with the block id in the column named by ``side``."""
    members = F.sort_array(
        F.collect_list(F.struct("vec_id", "vector", "limits"))
    ).alias("members")
    block_id = F.pmod(F.xxhash64("vec_id"), n_blocks).alias(side)
    return vectors.groupBy(*group_cols, block_id).agg(
        members, F.lit(side).alias("side")
    )


def _replicate_blocks(
    blocks: DataFrame, other_side: str, n_other_blocks: Column
) -> DataFrame:
    """Replicate each block once per block of the other side."""
    return blocks.withColumn(
        other_side, F.explode(F.sequence(F.lit(0).cast("long"), n_other_blocks - 1))
    )


def _read_blocks(tile: pa.Table) -> Iterator[_VectorBlock]:
    """Yield a tile's query block, then its candidate block, truncated where one side has only zero padding left."""
    sides = [
        tile.filter(pc.field("side") == side)["members"]
        for side in ("asking", "offered")
    ]
    sides = [members.combine_chunks().flatten() for members in sides]
    lengths_by_side = [
        members.field("vector").value_lengths().to_numpy() for members in sides
    ]
    n_dims = min(lengths.max(initial=0) for lengths in lengths_by_side)
    for members, lengths in zip(sides, lengths_by_side):
        vectors = np.zeros((len(members), n_dims), np.int64)
        row_idx, col_idx = enumerate_runs(lengths)
        in_bounds = col_idx < n_dims
        vectors[row_idx[in_bounds], col_idx[in_bounds]] = (
            members.field("vector").flatten().to_numpy()[in_bounds]
        )
        limits = (
            members.field("limits")
            .flatten()
            .to_numpy()
            .reshape(len(members), -1 if len(members) else 0)
        )
        yield _VectorBlock(members.field("vec_id").to_numpy(), vectors, limits)
