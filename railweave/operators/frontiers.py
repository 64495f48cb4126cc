"""Supersteps for concurrent breadth-first searches from many pivots, over a graph partitioned into tiles.

A node's id is ``tile * capacity + local_id``. Each pivot in a connected component has its own *slot*, and its state
for a node is stored in *cell* ``slot * capacity + local_id`` of that node's tile. Each row is a *message* holding a
tile's data of one ``kind``, as compressed arrays of ``keys`` and ``numbers``. A superstep shuffles messages by tile
and traverses intra-tile edges locally, so only cross-tile edges require communication for each pivot.

The message kinds are:

- ``inner`` and ``outer``: CSR adjacency lists, whose targets are local ids and other tiles' node ids respectively.
- ``level``: the frontier cells at one ``depth``, with their shortest-path counts.
- ``share``: the cells last visited by the backward pass, with their accumulated credit per path.
- ``offer``: the path counts or shares sent to this tile's cells by another tile.
- ``credit``: the accumulated credits, stored in the cells of slot 0 for all even slots and of slot 1 for all odd ones.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from railweave.feeds import union_all

_CELLS_AT_ONCE = 1 << 18

_MESSAGE_DDL = "tile int, kind string, depth int, keys binary, numbers binary"
_MESSAGE_SCHEMA = pa.schema(
    {
        "tile": pa.int32(),
        "kind": pa.string(),
        "depth": pa.int32(),
        "keys": pa.binary(),
        "numbers": pa.binary(),
    }
)
_EDGE_TYPES = {"inner": np.uint16, "outer": np.int64}

Cells = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TiledBfs:
    """BFS supersteps over tiles of at most ``capacity`` nodes (up to 65,536), each run in ``n_tasks`` tasks."""

    capacity: int
    n_tasks: int

    def start(self, edges: DataFrame, pivots: DataFrame) -> DataFrame:
        """Build the adjacency messages for ``edges`` and level 0 for ``pivots``, which have a ``node`` and ``slot``."""
        capacity = self.capacity
        tiled_edges = edges.selectExpr(
            f"int(source div {capacity}) AS tile",
            f"source % {capacity} AS place",
            "target",
        )
        pivot_cells = pivots.selectExpr(
            f"int(node div {capacity}) AS tile",
            f"slot * {capacity} + node % {capacity} AS cell",
        )
        return self._by_tile(union_all([tiled_edges, pivot_cells]), _init_tile)

    def step_out(self, messages: DataFrame, depth: int) -> DataFrame:
        """Expand the frontier to ``depth``. ``messages`` must contain the two preceding levels."""
        return self._by_tile(messages, _step_forward, depth)

    def step_back(self, messages: DataFrame, level: DataFrame, depth: int) -> DataFrame:
        """Propagate shares one step towards the pivots, to the ``level`` at ``depth``, and credit its nodes."""
        return self._by_tile(messages.unionByName(level), _step_backward, depth)

    def credits(self, messages: DataFrame) -> DataFrame:
        """Return each ``node``'s ``credit``, separately for odd slots (``in_half``) and even slots."""
        schema = "node bigint, in_half boolean, credit double"
        return self._by_tile(
            messages.filter("kind = 'credit'"), _emit_credits, types=schema
        )

    def _by_tile(
        self, rows: DataFrame, step_fn: Callable, *args: int, types: str = _MESSAGE_DDL
    ) -> DataFrame:
        capacity = self.capacity
        tiles = rows.repartitionById(self.n_tasks, "tile").groupBy("tile")
        return tiles.applyInArrow(
            lambda key, group: step_fn(key[0].as_py(), group, capacity, *args), types
        )


def _init_tile(tile: int, rows: pa.Table, capacity: int) -> pa.Table:
    edges = (
        rows.select(["place", "target"])
        .drop_null()
        .sort_by([("place", "ascending"), ("target", "ascending")])
    )
    local_ids = edges["place"].to_numpy()
    targets = edges["target"].to_numpy()
    bounds = np.arange(capacity + 1)
    is_local = targets // capacity == tile
    messages = [
        _make_message(
            tile,
            "inner",
            np.searchsorted(local_ids[is_local], bounds),
            targets[is_local] % capacity,
        ),
        _make_message(
            tile,
            "outer",
            np.searchsorted(local_ids[~is_local], bounds),
            targets[~is_local],
        ),
    ]
    cells = np.sort(rows["cell"].drop_null().to_numpy())
    path_counts = np.ones(len(cells))
    messages += [
        _make_message(tile, "level", cells, path_counts, 0),
        *_build_outgoing_messages(messages, cells, path_counts, capacity),
    ]
    return pa.Table.from_pylist(messages, _MESSAGE_SCHEMA)


def _step_forward(tile: int, rows: pa.Table, capacity: int, depth: int) -> pa.Table:
    messages, discovered = rows.to_pylist(), []
    frontier = _read(messages, "level", depth - 1)
    previous_frontier = _read(messages, "level", depth - 2)
    for cell_range, sums in _sum_incoming_messages(messages, frontier, capacity):
        # Any already visited neighbour of the frontier must be in one of the last two levels.
        sums[_slice_cells(frontier, cell_range)[0]] = sums[
            _slice_cells(previous_frontier, cell_range)[0]
        ] = 0
        new_cells = np.flatnonzero(sums != 0)
        discovered.append((new_cells + cell_range.start, sums[new_cells]))
    cells, path_counts = _concat_cells(discovered)
    output = [message for message in messages if message["kind"] != "offer"]
    if len(cells):
        output += [
            _make_message(tile, "level", cells, path_counts, depth),
            *_build_outgoing_messages(messages, cells, path_counts, capacity),
        ]
    return pa.Table.from_pylist(output, _MESSAGE_SCHEMA)


def _step_backward(tile: int, rows: pa.Table, capacity: int, depth: int) -> pa.Table:
    messages = rows.to_pylist()
    cells, path_counts = _read(messages, "level", depth)
    incoming_shares = np.zeros(len(cells))
    weights = depth * path_counts
    for cell_range, sums in _sum_incoming_messages(
        messages, _read(messages, "share"), capacity
    ):
        receivers, incoming_view = _slice_cells((cells, incoming_shares), cell_range)
        incoming_view[:] = sums[receivers]
    shares = 1 / weights + incoming_shares
    credits = np.bincount(
        *_concat_cells(
            [
                _read(messages, "credit"),
                (cells % (2 * capacity), 2 * weights * incoming_shares),
            ]
        )
    )
    credited_cells = np.flatnonzero(credits != 0)
    output = [message for message in messages if message["kind"] in _EDGE_TYPES]
    output += [
        _make_message(tile, "credit", credited_cells, credits[credited_cells]),
        _make_message(tile, "share", cells, shares),
    ]
    return pa.Table.from_pylist(
        [*output, *_build_outgoing_messages(messages, cells, shares, capacity)],
        _MESSAGE_SCHEMA,
    )


def _emit_credits(tile: int, rows: pa.Table, capacity: int) -> pa.Table:
    cells, credits = _read(rows.to_pylist(), "credit")
    return pa.table(
        [tile * capacity + cells % capacity, cells >= capacity, credits],
        ["node", "in_half", "credit"],
    )


def _sum_incoming_messages(
    messages: list[dict], senders: Cells, capacity: int
) -> Iterator[tuple[range, np.ndarray]]:
    """Yield the total each cell receives from other tiles and from local ``senders``, a few slots at a time."""
    edges, (remote_cells, remote_values) = _read(messages, "inner"), _read(
        messages, "offer"
    )
    order = np.argsort(remote_cells, kind="stable")
    remote_updates = (remote_cells[order], remote_values[order])
    block_size = capacity * max(1, _CELLS_AT_ONCE // capacity)
    for block in np.flatnonzero(
        np.bincount(np.concatenate([senders[0], remote_cells]) // block_size)
    ):
        cell_range = range(block * block_size, (block + 1) * block_size)
        slot_offsets, local_ids, edge_values = _traverse_edges(
            edges, *_slice_cells(senders, cell_range), capacity
        )
        yield cell_range, np.bincount(
            *_concat_cells(
                [
                    (slot_offsets + local_ids, edge_values),
                    _slice_cells(remote_updates, cell_range),
                ]
            ),
            minlength=block_size,
        )


def _build_outgoing_messages(
    messages: list[dict], cells: np.ndarray, values: np.ndarray, capacity: int
) -> Iterator[dict]:
    """Yield messages that send the cells' values to their neighbours in other tiles."""
    edges = _read(messages, "outer")
    degrees = np.diff(edges[0])[cells % capacity]
    boundary_indices = np.flatnonzero(degrees > 0)
    for batch in (
        np.split(
            boundary_indices,
            _find_run_boundaries(
                np.cumsum(degrees[boundary_indices]) // _CELLS_AT_ONCE
            ),
        )
        if len(boundary_indices)
        else []
    ):
        slot_offsets, targets, edge_values = _traverse_edges(
            edges, cells[batch], values[batch], capacity
        )
        tiles, local_ids = np.divmod(targets, capacity)
        order = np.argsort(tiles, kind="stable")
        for indices in np.split(order, _find_run_boundaries(tiles[order])):
            yield _make_message(
                int(tiles[indices[0]]),
                "offer",
                slot_offsets[indices] + local_ids[indices],
                edge_values[indices],
            )


def _traverse_edges(
    edges: Cells, cells: np.ndarray, values: np.ndarray, capacity: int
) -> tuple[np.ndarray, ...]:
    """Return the slot offset, target and source cell value for each outgoing edge of the given cells."""
    (edge_offsets, targets), local_ids = edges, cells % capacity
    end_offsets = edge_offsets[local_ids + 1]
    degrees = end_offsets - edge_offsets[local_ids]
    source_indices = np.repeat(np.arange(len(cells)), degrees)
    edge_indices = (end_offsets - np.cumsum(degrees))[source_indices] + np.arange(
        len(source_indices)
    )
    return (
        (cells - local_ids)[source_indices],
        targets[edge_indices],
        values[source_indices],
    )


def _find_run_boundaries(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(values[1:] != values[:-1]) + 1


def _slice_cells(sorted_cells: Cells, cell_range: range) -> Cells:
    """Return the cells in ``cell_range``, relative to its start, and a view of their values."""
    selection = slice(
        *np.searchsorted(sorted_cells[0], [cell_range.start, cell_range.stop])
    )
    return sorted_cells[0][selection] - cell_range.start, sorted_cells[1][selection]


def _concat_cells(parts: list[Cells]) -> Cells:
    return (
        tuple(map(np.concatenate, zip(*parts)))
        if parts
        else (np.empty(0, np.int64), np.empty(0))
    )


def _make_message(
    tile: int, kind: str, keys: np.ndarray, values: np.ndarray, depth: int | None = None
) -> dict:
    key_deltas = np.diff(keys, prepend=0).astype(np.int32)
    values = values.astype(_EDGE_TYPES.get(kind, float))
    return {
        "tile": tile,
        "kind": kind,
        "depth": depth,
        "keys": _compress(key_deltas),
        "numbers": _compress(values),
    }


def _read(messages: list[dict], kind: str, depth: int | None = None) -> Cells:
    """Decode and concatenate the keys and values of all messages with the given kind and depth."""
    matching = [
        message
        for message in messages
        if (message["kind"], message["depth"]) == (kind, depth)
    ]
    keys = [
        np.cumsum(_decompress(message["keys"], np.int32), dtype=np.int64)
        for message in matching
    ]
    return _concat_cells(
        list(
            zip(
                keys,
                (
                    _decompress(message["numbers"], _EDGE_TYPES.get(kind, float))
                    for message in matching
                ),
            )
        )
    )


def _compress(values: np.ndarray) -> bytes:
    """Compress an array with zstd, prefixed by its raw size. Byte-shuffle it first, as most high bytes are similar."""
    byte_planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    return values.nbytes.to_bytes(8) + pa.compress(
        np.ascontiguousarray(byte_planes).ravel(), "zstd", asbytes=True
    )


def _decompress(data: bytes, dtype: type) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(data[8:], int.from_bytes(data[:8]), "zstd"), np.uint8
    )
    return (
        np.stack(np.split(byte_planes, np.dtype(dtype).itemsize), axis=1)
        .view(dtype)
        .ravel()
    )
