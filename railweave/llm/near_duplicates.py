"""Near-duplicate clustering using LSH on min-max signatures, with matches verified on exact shingle sets.

Identical sets are first deduplicated to one representative. Buckets are then processed in passes that only
compare members of different clusters. Large buckets are split into blocks. Initially, comparisons stay
within each block and each document gets one candidate, which merges a large group of near duplicates in
linear time. Later passes compare the remaining pairs across blocks, with increasing limits, until no pair
is deferred. On completion, any two members of a bucket are in the same cluster or are known not to match.
"""

import itertools
from collections.abc import Iterator
from functools import lru_cache, partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railweave.llm.batches import normalize_documents, iter_chunks
from railweave.llm.components import find_connected_components
from railweave.llm.minmax import SimilarityConfig, fold_bitmap, compute_sketches
from railweave.llm.selection import join_by_doc_id
from railweave.parallel import join_salted, hash_repartition
from railweave.storage.workspace import materialize, release_tables

# The growth factors raise two limits on each pass: candidates per document, and blocks compared with all others.
_CANDIDATE_GROWTH_FACTOR = 512
_CANDIDATES_PER_SLICE = 32
_BLOCK_GROWTH_FACTOR = 16

_SKETCH_CHUNK_BYTES = 256 << 10


def cluster_near_duplicates(
    docs: DataFrame,
    resemblance: SimilarityConfig = SimilarityConfig(),
    block_size: int = 1024,
) -> DataFrame:
    """Cluster documents by ``text``, returning ``n_shingles``, ``component_id`` and ``kept`` per ``doc_id``.

    ``component_id`` is the smallest id in the cluster, and ``kept`` flags the document with that id.
    Words are split on ASCII whitespace, with A to Z lowercased. A null text or one without words forms a
    singleton cluster. Texts are never truncated. Rows with a null id are dropped. Rows that share an id
    are treated as one document, with the matches of all its texts and the size of the largest set.
    Set sizes and equality use 64-bit shingle hashes; matches are verified on the actual words.
    ``block_size`` limits the rows that a task compares at once and does not affect the result.
    Other columns are ignored, and empty input produces empty output.
    """
    texts = normalize_documents(docs).filter("doc_id IS NOT NULL")
    sketches = materialize(_sketch_documents(texts, resemblance))
    non_empty = sketches.filter("n_shingles > 0")
    shingle_sets = materialize(
        non_empty.groupBy("set_id").agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("n_copies"),
            *(
                F.first(name).alias(name)
                for name in ("n_shingles", "buckets", "parity")
            ),
        )
    )
    representatives = shingle_sets.filter("n_copies > 1").selectExpr(
        "set_id", "n_copies", "doc_id AS other_id"
    )
    duplicates = join_salted(
        non_empty.select("set_id", "doc_id"),
        representatives,
        ["set_id"],
        "doc_id",
        "n_copies",
    )
    exact_edges = materialize(
        duplicates.filter("doc_id <> other_id").select("doc_id", "other_id").distinct()
    )
    components = _cluster_shingle_sets(
        shingle_sets, exact_edges, texts, resemblance, block_size
    )
    release_tables(shingle_sets)
    return (
        sketches.groupBy("doc_id")
        .agg(F.max("n_shingles").alias("n_shingles"))
        .transform(_with_component, components)
        .selectExpr(
            "doc_id", "n_shingles", "component_id", "doc_id = component_id AS kept"
        )
    )


def drop_near_duplicates(
    docs: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, for the smallest ``doc_id`` in each cluster. Null ids are dropped.

    If several rows share that id, the one with the longest text in bytes is kept. Ties are broken by a hash
    of all columns, so the result is independent of row order and task retries.
    """
    representative_ids = (
        cluster_near_duplicates(docs, resemblance).filter("kept").select("doc_id")
    )
    return (
        docs.selectExpr("bigint(doc_id) AS doc_id", "struct(*) AS row")
        .groupBy("doc_id")
        .agg(
            F.expr(
                "max_by(row, (octet_length(row.text), xxhash64(string(row)))) AS row"
            )
        )
        .join(representative_ids, "doc_id", "left_semi")
        .select("row.*")
    )


def _sketch_documents(texts: DataFrame, resemblance: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches, "text", _SKETCH_CHUNK_BYTES):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **compute_sketches(batch["text"], resemblance),
                }
            )

    schema = "doc_id long, n_shingles long, set_id binary, buckets array<long>, parity binary"
    return texts.mapInArrow(sketch_batches, schema)


def _cluster_shingle_sets(
    shingle_sets: DataFrame,
    exact_edges: DataFrame,
    texts: DataFrame,
    resemblance: SimilarityConfig,
    block_size: int,
) -> DataFrame:
    """Return the ``component_id`` of each ``doc_id`` that is not the smallest in its cluster."""
    members = _find_shared_buckets(shingle_sets)
    member_texts = materialize(
        join_by_doc_id(
            texts, members.select("doc_id").distinct(), "left_semi"
        ).distinct()
    )
    bitmaps = shingle_sets.select("doc_id", "n_shingles", "parity")
    components = exact_edges
    for pass_number in itertools.count():
        tiles = _assign_to_tiles(
            members.join(bitmaps, "doc_id"), pass_number, block_size
        )
        candidates = materialize(
            _generate_candidate_pairs(
                tiles, resemblance, _CANDIDATE_GROWTH_FACTOR**pass_number
            )
        )
        verified_edges = materialize(
            _verify_candidate_pairs(candidates, member_texts, resemblance)
        )
        if pass_number == 0 or not verified_edges.isEmpty():
            previous_components = components
            components = find_connected_components(verified_edges.union(components))
            release_tables(previous_components)
        has_deferred_pairs = candidates.agg(F.bool_or("unfinished")).first()[0]
        release_tables(candidates, verified_edges)
        if not has_deferred_pairs:
            release_tables(members, member_texts)
            return components
        previous_members = members
        members = _find_multi_cluster_buckets(members, components)
        release_tables(previous_members)


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "doc_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )


def _find_shared_buckets(shingle_sets: DataFrame) -> DataFrame:
    """Return the members of multi-document buckets. No clusters exist yet, so all are flagged ``outsider``."""
    entries = shingle_sets.selectExpr("doc_id", "explode(buckets) AS bucket")
    bucket_sizes = materialize(
        entries.groupBy("bucket")
        .agg(F.count("*").alias("n_members"))
        .filter("n_members > 1")
    )
    members = join_salted(entries, bucket_sizes, ["bucket"], "doc_id", "n_members")
    singleton_exprs = [
        "doc_id AS component_id",
        "n_members AS n_outsiders",
        "true AS outsider",
    ]
    members = materialize(members.selectExpr("*", *singleton_exprs))
    release_tables(bucket_sizes)
    return members


def _find_multi_cluster_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of multi-cluster buckets. ``outsider`` flags those not in the bucket's largest cluster."""
    entries = materialize(
        _with_component(members.select("bucket", "doc_id"), components)
    )
    bucket_stats = materialize(
        entries.groupBy("bucket", "component_id")
        .count()
        .groupBy("bucket")
        .agg(
            F.expr("sum(count) AS n_members"),
            F.expr("sum(count) - max(count) AS n_outsiders"),
            F.expr("max((count, component_id)).component_id AS largest"),
        )
    )
    unresolved = join_salted(
        entries, bucket_stats, ["bucket"], "doc_id", "n_members"
    ).filter("n_outsiders > 0")
    unresolved = materialize(
        unresolved.withColumn("outsider", F.expr("component_id <> largest")).drop(
            "largest"
        )
    )
    release_tables(entries, bucket_stats)
    return unresolved


def _assign_to_tiles(
    members: DataFrame, pass_number: int, block_size: int
) -> DataFrame:
    """Replicate each member to its tiles. A tile is a pair of blocks, at least one of which has ``outsider`` rows.

    If a bucket has more ``outsider`` blocks than the pass allows, each block is only paired with itself.
    """
    hash_expr = f"xxhash64(doc_id, bucket, {pass_number})"
    paired_blocks_expr = (
        "if(whole, sequence(0L, if(outsider, n_blocks, n_outer) - 1), array(block))"
    )
    return (
        members.withColumn("n_outer", F.ceil(F.col("n_outsiders") / block_size))
        .withColumn(
            "n_blocks",
            F.expr(f"n_outer + ceil((n_members - n_outsiders) / {block_size})"),
        )
        .withColumn("whole", F.col("n_outer") <= _BLOCK_GROWTH_FACTOR**pass_number)
        .withColumn(
            "block",
            F.expr(f"""CASE WHEN NOT whole THEN pmod({hash_expr}, n_blocks)
                         WHEN outsider THEN pmod({hash_expr}, n_outer)
                         ELSE n_outer + pmod({hash_expr}, n_blocks - n_outer) END"""),
        )
        .withColumn("other_block", F.explode(F.expr(paired_blocks_expr)))
        .withColumn(
            "tile",
            F.expr(
                "least(block, other_block) * n_blocks + greatest(block, other_block)"
            ),
        )
        .select(
            "bucket",
            "tile",
            "whole",
            "doc_id",
            "component_id",
            "outsider",
            "n_shingles",
            "parity",
        )
    )


def _generate_candidate_pairs(
    tiles: DataFrame, resemblance: SimilarityConfig, limit: int
) -> DataFrame:
    """Return up to ``limit`` candidates per ``doc_id`` as ``partners``. ``unfinished`` flags deferred pairs."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "other_id": pa.int64(), "unfinished": pa.bool_()}
    )
    compare = partial(_compare_tile, resemblance=resemblance, limit=limit + 1)

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        pairs = (
            pair
            for _, tile in itertools.groupby(rows, itemgetter(0, 1))
            for pair in compare(list(tile))
        )
        for pair_batch in itertools.batched(pairs, 10_000):
            yield pa.record_batch(list(zip(*pair_batch)), schema=schema)

    return (
        hash_repartition(tiles, "bucket", "tile")
        .sortWithinPartitions("bucket", "tile", "doc_id")
        .mapInArrow(compare_tiles, "doc_id long, other_id long, unfinished boolean")
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set("other_id")).alias("found"),
            F.bool_or("unfinished").alias("unfinished"),
        )
        .selectExpr(
            "doc_id",
            f"filter(found, (id, place) -> place < {limit}) AS partners",
            f"unfinished OR size(found) > {limit} AS unfinished",
        )
    )


def _compare_tile(
    rows: list[tuple], resemblance: SimilarityConfig, limit: int
) -> Iterator[tuple[int, int | None, bool]]:
    """Pair each ``outsider`` with the ``limit`` smallest ids in other clusters that pass size and bitmap filters."""
    _, _, is_exhaustive, *columns, bitmaps = zip(*rows)
    ids, clusters, is_outsider, sizes = map(np.array, columns)
    widths = np.array([len(bitmap) for bitmap in bitmaps])
    if not is_exhaustive[0]:
        yield int(ids[0]), None, True
    for width in set(widths.tolist()):
        # Compare each pair at the smaller of its two bitmap widths.
        passes_size_filter = (
            resemblance.min_percent * sizes <= 100 * sizes[widths == width].max()
        )
        active = np.flatnonzero((widths >= width) & passes_size_filter)
        folded = np.array([fold_bitmap(bitmaps[row], width) for row in active])
        at_width = widths[active] == width
        in_largest = ~is_outsider[active]
        active_clusters = clusters[active]
        for i in np.flatnonzero(~in_largest):
            row = active[i]
            others = np.flatnonzero(
                (in_largest | (active < row))
                & (at_width | at_width[i])
                & (active_clusters != clusters[row])
            )
            if len(others):
                min_difference = np.bitwise_count(folded[others] ^ folded[i]).sum(
                    axis=1, dtype=np.int64
                )
                others = active[others]
                min_difference = np.maximum(
                    min_difference, np.abs(sizes[others] - sizes[row])
                )
                candidates = others[
                    resemblance.may_link(min_difference, sizes[others] + sizes[row])
                ]
                yield from (
                    (int(ids[row]), other_id, False)
                    for other_id in ids[candidates[:limit]].tolist()
                )


def _verify_candidate_pairs(
    candidates: DataFrame, texts: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Return the candidate pairs (``doc_id``, ``other_id``) whose exact Jaccard similarity meets the threshold."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_shingles = lru_cache(maxsize=4)(resemblance.shingles)
        for batch in iter_chunks(batches, "text"):
            pairs = zip(batch["text"].to_pylist(), batch["other_text"].to_pylist())
            is_match = [
                resemblance.links(get_shingles(text), get_shingles(other_text))
                for text, other_text in pairs
            ]
            yield batch.select(["doc_id", "other_id"]).filter(pa.array(is_match))

    binary_texts = texts.selectExpr("doc_id", "binary(text) AS text")
    # Split long candidate lists into slices, replicating the document's text once per additional slice.
    pairs = candidates.selectExpr(
        "doc_id", "posexplode(partners) AS (place, other_id)"
    ).selectExpr("doc_id", "other_id", f"place div {_CANDIDATES_PER_SLICE} AS slice")
    replicated_texts = join_by_doc_id(
        binary_texts, pairs.select("doc_id", "slice").filter("slice > 0").distinct()
    )
    texts_by_slice = binary_texts.selectExpr("*", "0L AS slice").unionByName(
        replicated_texts
    )
    pairs = join_salted(
        pairs, binary_texts.toDF("other_id", "other_text"), ["other_id"], "doc_id"
    )
    text_pairs = hash_repartition(pairs, "doc_id", "slice").join(
        texts_by_slice, ["doc_id", "slice"]
    )
    return text_pairs.mapInArrow(verify_batches, "doc_id long, other_id long")
