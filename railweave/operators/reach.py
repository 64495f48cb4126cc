"""Count the stations reachable from each station within a time limit, without materializing all pairs.

A path either avoids all *hubs*, the few high-degree stations, or passes through one. Hub-free paths stay close to
their origin, so each tile of origins receives its reachable edges and searches them in one task. Paths via a hub
depend only on the origin's *access vector*, its travel times to the hubs, so they are counted once per distinct
vector, partitioned by target tile. The local counts correct the via-hub counts for stations near the origin.
The choice of hubs affects only performance, never the result.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railweave.feeds import union_all
from railweave.operators.graph import distances_within
from railweave.operators.tiles import tile_stations
from railweave.parallel import run_concurrently, hash_repartition
from railweave.storage.workspace import materialize

STATIONS_PER_TILE = 2048
HUB_DEGREE_THRESHOLD = 64

_MAX_HUBS = 64
_ACCESSES_PER_TASK = 20_000
_CELLS_AT_ONCE = 1 << 20

_METRIC_COLUMNS = ["n_near", "n_within", "total"]
_METRIC_DDL = ", ".join(f"{name} bigint" for name in _METRIC_COLUMNS)


def count_reachable_stations(
    edges: DataFrame, stations: DataFrame, near: int, limit: int
) -> DataFrame:
    """Count the other stations reachable from each ``station_id`` within ``near`` and within ``limit``.

    The counts are ``n_near`` and ``n_within``; ``total`` sums the travel times to the stations within ``limit``.
    ``edges`` connect ``stations`` and must have a non-negative integer ``weight``.
    """
    nodes, n_tiles = tile_stations(stations, STATIONS_PER_TILE)
    short_edges = edges.filter(f"weight <= {limit}")
    for endpoint in ("source", "target"):
        short_edges = short_edges.join(
            nodes.selectExpr(f"station_id AS {endpoint}", "node"), endpoint
        ).drop(endpoint)
        short_edges = short_edges.withColumnRenamed("node", endpoint)
    short_edges = materialize(short_edges)
    hub_candidates = (
        short_edges.groupBy("source")
        .count()
        .filter(f"count >= {HUB_DEGREE_THRESHOLD}")
        .orderBy(F.desc("count"), "source")
    )
    hubs = materialize(hub_candidates.limit(_MAX_HUBS).select("source"))
    local_edges = short_edges.join(hubs, "source", "left_anti")

    def find_reachable_nodes(search: tuple[DataFrame, DataFrame]) -> DataFrame:
        search_edges, seeds = search
        return distances_within(search_edges, limit, seeds).unionByName(
            seeds.withColumn("distance", F.lit(0))
        )

    # Treat each tile as a single origin, with a negative id to avoid colliding with station node ids.
    seeds = nodes.selectExpr("-1 - tile AS origin", "node"), hubs.selectExpr(
        "source AS origin", "source AS node"
    )
    tile_reach, hub_distances = run_concurrently(
        edges.sparkSession, find_reachable_nodes, zip((local_edges, short_edges), seeds)
    )
    tile_reach = tile_reach.selectExpr("-1 - origin AS tile", "node").distinct()
    hub_distances = hub_distances.withColumnRenamed("origin", "hub")
    tile_edges = tile_reach.withColumnRenamed("node", "source").join(
        local_edges, "source"
    )
    local_metrics = materialize(
        union_all(
            [
                nodes.selectExpr("tile", "node AS origin"),
                tile_edges,
                tile_reach.join(hub_distances, "node"),
            ]
        )
        .repartitionById(n_tiles, "tile")
        .groupBy("tile")
        .applyInArrow(
            lambda table: _count_local_reachable(table, near, limit),
            f"node int, access binary, {_METRIC_DDL}",
        )
    )

    access_vectors = (
        local_metrics.filter("length(access) > 0")
        .groupBy("access")
        .agg(F.min("node").alias("model"))
    )
    access_vectors = materialize(access_vectors)
    n_salts = 1 + access_vectors.count() // _ACCESSES_PER_TASK
    queries = access_vectors.selectExpr(
        "*",
        f"model % {n_salts} AS lane",
        f"explode(sequence(0, {n_tiles - 1})) AS tile",
    )
    targets = hub_distances.join(nodes.select("node", "tile"), "node")
    targets = targets.selectExpr("*", f"explode(sequence(0, {n_salts - 1})) AS lane")
    via_hub_metrics = (
        hash_repartition(union_all([queries, targets]), "tile", "lane")
        .groupBy("tile", "lane")
        .applyInArrow(
            lambda table: _count_reachable_via_hubs(table, near, limit),
            f"model int, {_METRIC_DDL}",
        )
        .groupBy("model")
        .agg(*(F.sum(name).alias(f"{name}_beyond") for name in _METRIC_COLUMNS))
    )
    return (
        local_metrics.join(
            access_vectors.join(via_hub_metrics, "model"), "access", "left"
        )
        .join(nodes, "node")
        .selectExpr(
            "station_id",
            *(
                f"{name} + coalesce({name}_beyond, 0) AS {name}"
                for name in _METRIC_COLUMNS
            ),
        )
    )


def _count_local_reachable(table: pa.Table, near: int, limit: int) -> pa.Table:
    """Compute each origin's access vector and the correction that hub-free paths add to its via-hub metrics."""
    (origins,), hub_distances = _columns_to_numpy(table, "origin"), _columns_to_numpy(
        table, "hub", "node", "distance"
    )
    sources, targets, weights = _columns_to_numpy(
        table.sort_by("source"), "source", "target", "weight"
    )
    nodes = np.unique(np.concatenate([origins, sources, targets, hub_distances[1]]))
    hubs, hub_matrix = _build_hub_matrix(*hub_distances, nodes, limit)
    hubs, hub_matrix = hubs[np.isin(hubs, nodes)], hub_matrix[np.isin(hubs, nodes)]
    indptr = np.append(np.searchsorted(sources, nodes), len(sources))
    targets = np.searchsorted(nodes, targets)
    access_vectors = []
    metrics = []
    batch_size = max(1, _CELLS_AT_ONCE // len(nodes))
    for offset in range(0, len(origins), batch_size):
        seeds = np.searchsorted(nodes, origins[offset : offset + batch_size])
        times = _compute_shortest_times(seeds, indptr, targets, weights, limit)
        to_hubs, via_hubs = times[:, np.searchsorted(nodes, hubs)], np.full_like(
            times, limit + 1
        )
        for to_hub, from_hub in zip(to_hubs.T, hub_matrix):
            np.minimum(via_hubs, to_hub[:, None] + from_hub, out=via_hubs)
        np.minimum(times, via_hubs, out=times)
        times[np.arange(len(seeds)), seeds] = limit + 1
        metrics.append(
            _compute_reach_metrics(times, near, limit)
            - _compute_reach_metrics(via_hubs, near, limit)
        )
        access_vectors += [
            np.stack([hubs, row])[:, row <= limit].astype("<i4").tobytes()
            for row in to_hubs
        ]
    return pa.table(
        [origins, pa.array(access_vectors, pa.binary()), *np.hstack(metrics)],
        ["node", "access", *_METRIC_COLUMNS],
    )


def _count_reachable_via_hubs(table: pa.Table, near: int, limit: int) -> pa.Table:
    """Compute each access vector's reach metrics over the tile's stations, using only paths via a hub."""
    hub_distances = _columns_to_numpy(table, "hub", "node", "distance")
    queries = table.filter(pc.field("model").is_valid())
    hubs, hub_matrix = _build_hub_matrix(
        *hub_distances, np.unique(hub_distances[1]), limit
    )
    times_by_hub = dict(zip(hubs.tolist(), hub_matrix))
    metrics = np.zeros((3, len(queries)), np.int64)
    for i, access_vector in enumerate(queries["access"].to_pylist()):
        entries = zip(*np.frombuffer(access_vector, "<i4").reshape(2, -1).tolist())
        if times := [
            times_by_hub[hub] + time for hub, time in entries if hub in times_by_hub
        ]:
            metrics[:, i] = _compute_reach_metrics(
                np.minimum.reduce(times), near, limit
            )
    return pa.table([queries["model"], *metrics], ["model", *_METRIC_COLUMNS]).filter(
        pc.field("n_within") > 0
    )


def _compute_shortest_times(
    seeds: np.ndarray,
    indptr: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    limit: int,
) -> np.ndarray:
    """Return the shortest time from each seed to each node, capped at ``limit + 1``.

    The graph is in CSR format: ``indptr`` holds the offset of each node's first outgoing edge.
    """
    n_nodes = len(indptr) - 1
    times = np.full(len(seeds) * n_nodes, limit + 1, np.int32)
    frontier = np.arange(len(seeds)) * n_nodes + seeds
    times[frontier] = 0
    while len(frontier):
        nodes = frontier % n_nodes
        degrees = indptr[nodes + 1] - indptr[nodes]
        edges = np.repeat(indptr[nodes + 1] - np.cumsum(degrees), degrees) + np.arange(
            degrees.sum()
        )
        cells = np.repeat(frontier - nodes, degrees) + targets[edges]
        candidate_times = np.repeat(times[frontier], degrees) + weights[edges]
        is_shorter = candidate_times < times[cells]
        np.minimum.at(times, cells[is_shorter], candidate_times[is_shorter])
        updated_cells = np.sort(cells[is_shorter])
        frontier = updated_cells[np.diff(updated_cells, prepend=-1) > 0]
    return times.reshape(len(seeds), n_nodes)


def _build_hub_matrix(
    hub_ids: np.ndarray,
    node_ids: np.ndarray,
    distances: np.ndarray,
    nodes: np.ndarray,
    limit: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hubs and the matrix of travel times from each hub to ``nodes``."""
    hubs, hub_indices = np.unique(hub_ids, return_inverse=True)
    times = np.full((len(hubs), len(nodes)), limit + 1, np.int32)
    times[hub_indices, np.searchsorted(nodes, node_ids)] = distances
    return hubs, times


def _compute_reach_metrics(times: np.ndarray, near: int, limit: int) -> np.ndarray:
    in_range = times <= limit
    return np.stack(
        [
            values.sum(axis=-1, dtype=np.int64)
            for values in (times <= near, in_range, times * in_range)
        ]
    )


def _columns_to_numpy(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [column.to_numpy() for column in table.select(names).drop_null().columns]
