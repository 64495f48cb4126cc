"""Pack tokenized documents into fixed-length training sequences using an island-model genetic algorithm."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from railweave.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    normalize_documents,
    enumerate_runs,
    iter_chunks,
)
from railweave.llm.bpe import ENCODING_CHUNK_BYTES, Tokenizer
from railweave.llm.genetic import Island
from railweave.parallel import hash_repartition
from railweave.storage.workspace import materialize

_ISLAND_SCHEMA = "shard long, island int, piece_keys array<long>, lengths array<int>, population array<array<int>>"


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings for packing. The cost per piece is constant, so total cost is linear in the input.

    Pieces are hash-partitioned into shards of about ``shard_size``. Each shard is packed by a ring of ``n_islands``
    populations, which produce ``n_children`` per epoch and then migrate their best packing to the next island.
    """

    shard_size: int = 4096
    n_islands: int = 3
    n_epochs: int = 2
    population: int = 4
    n_children: int = 16
    seed: int = 0


def tokenize_and_split(
    docs: DataFrame, tokenizer: Tokenizer, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split documents that exceed ``capacity`` tokens.

    Only a document's first piece can be shorter than ``capacity``. Returns ``doc_id``, ``piece``,
    ``start``, ``length`` and ``ids`` (little-endian uint32). A null or empty text produces one piece
    containing only ``eos_id``. Rows with null or duplicate ids are processed too, and texts are
    never truncated. Other columns are ignored, and empty input produces empty output.
    """
    shared_tokenizer = tokenizer.share(docs.sparkSession)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_tokenizer = Tokenizer.receive(shared_tokenizer)
        for batch in iter_chunks(batches, "text", ENCODING_CHUNK_BYTES):
            encoded = worker_tokenizer.encode(batch["text"])
            offsets = encoded.offsets.to_numpy().astype(np.int64)
            token_ids = np.insert(
                encoded.values.to_numpy(), offsets[1:], eos_id
            ).astype("<u4")
            n_full, first_length = np.divmod(np.diff(offsets), capacity)
            doc_idx, piece_idx = enumerate_runs(n_full + 1)
            end = first_length[doc_idx] + 1 + piece_idx * capacity
            length = np.minimum(end, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids": to_binary_array(token_ids, sizes_to_offsets(length)),
                }
            )

    return normalize_documents(docs).mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and a contiguous ``offset``.

    Existing columns with these two names are replaced and all others are preserved; only keys and lengths are
    sent to the islands. No shard uses more sequences than best-fit decreasing would. Duplicate rows are
    packed like any others. A row whose length is null or outside 1 to ``capacity`` gets nulls.
    """
    input_pieces = pieces.drop("sequence_id", "offset")
    keyed = materialize(
        input_pieces.select(
            F.struct("*").alias("row"),
            F.monotonically_increasing_id().alias("piece_key"),
        )
    )
    short_pieces = keyed.selectExpr("piece_key", "row.length").where(
        F.col("length").between(1, capacity - 1)
    )
    placements = _select_best_placements(
        _evolve_islands(short_pieces, capacity, config)
    )
    # A full-length piece is its own sequence, so it needs no shuffle.
    is_full = F.col("row.length").eqNullSafe(capacity)
    full_pieces = keyed.where(is_full).selectExpr(
        "row.*", "piece_key AS sequence_id", "0L AS offset"
    )
    return full_pieces.union(
        keyed.where(~is_full)
        .join(placements, "piece_key", "left")
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame, capacity: int) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' concatenated ``ids``, their ``offsets`` and ``doc_ids``.

    Only pieces shorter than ``capacity`` are shuffled, so shuffle cost does not grow with document
    length. Pieces with a null ``sequence_id`` are dropped, and empty input produces empty output.
    """
    piece = F.struct("offset", "ids", "doc_id")
    full_pieces = packed.where(F.col("length") == capacity).select(
        "sequence_id", F.array(piece).alias("pieces")
    )
    short_pieces = packed.where(F.col("length") < capacity).where(
        "sequence_id IS NOT NULL"
    )
    return full_pieces.union(
        short_pieces.groupBy("sequence_id").agg(F.sort_array(F.collect_list(piece)))
    ).selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (head, tail) -> concat(head, tail)) AS ids",
        "pieces.offset AS offsets",
        "pieces.doc_id AS doc_ids",
    )


def _evolve_islands(
    pieces: DataFrame, capacity: int, config: EvolutionConfig
) -> DataFrame:
    n_shards = max(1, -(-pieces.count() // config.shard_size))
    islands = (
        pieces.groupBy(F.pmod(F.xxhash64("piece_key"), F.lit(n_shards)).alias("shard"))
        .agg(
            F.expr(
                "sort_array(collect_list((int(length) AS length, piece_key))) AS pieces"
            )
        )
        .selectExpr(
            "shard",
            f"explode(sequence(0, {config.n_islands - 1})) AS island",
            "pieces.piece_key AS piece_keys",
            "pieces.length AS lengths",
            "cast(array() AS array<array<int>>) AS population",
        )
    )
    for epoch in range(config.n_epochs):
        islands = _run_epoch(islands, capacity, config, epoch)
    return islands


def _run_epoch(
    islands: DataFrame, capacity: int, config: EvolutionConfig, epoch: int
) -> DataFrame:
    """Evolve each island together with its incoming migrant. A migrant is a row with a population but no pieces."""
    schema = to_arrow_schema(StructType.fromDDL(_ISLAND_SCHEMA))

    def evolve_island(group: pa.Table) -> pa.Table:
        state, *migrants = sorted(
            group.to_pylist(), key=lambda row: row["lengths"] is None
        )
        rng = np.random.default_rng(
            [config.seed, epoch, state["shard"], state["island"]]
        )
        island = Island(np.array(state["lengths"]), capacity, rng)
        parents = [
            np.array(packing, np.int32)
            for row in (state, *migrants)
            for packing in row["population"]
        ]
        parents = parents or island.found(config.population)
        state["population"] = island.evolve(
            parents, config.population, config.n_children
        )
        next_island = (state["island"] + 1) % config.n_islands
        elite = {
            "shard": state["shard"],
            "island": next_island,
            "population": state["population"][:1],
        }
        return pa.Table.from_pylist([state, elite], schema)

    return (
        hash_repartition(islands, "shard", "island")
        .groupBy("shard", "island")
        .applyInArrow(evolve_island, _ISLAND_SCHEMA)
    )


def _select_best_placements(islands: DataFrame) -> DataFrame:
    """Place each shard's pieces using the elite with the fewest bins. A sequence's id is its first piece's key."""
    return (
        islands.where("lengths IS NOT NULL")
        .selectExpr("*", "population[0] AS bins")
        .groupBy("shard")
        .agg(
            F.expr(
                "min_by(arrays_zip(piece_keys, lengths, bins), (array_max(bins), island)) AS pieces"
            )
        )
        .selectExpr("shard", "inline(pieces) AS (piece_key, length, bin)")
        .selectExpr(
            "piece_key",
            "min(piece_key) OVER (PARTITION BY shard, bin ORDER BY piece_key) AS sequence_id",
            "sum(length) OVER (PARTITION BY shard, bin ORDER BY piece_key) - length AS offset",
        )
    )
