"""Connected components over integer ids, optimized for graphs with many star-shaped components, some very large.

The algorithm alternates small-star and large-star steps (Kiveris et al., SoCC 2014). Each task runs union-find
on its partition of the edges, so stars converge in one or two steps. Nodes link to their root through one leader
per partition, which limits a hub's edge count to the number of partitions (Park et al., ICDM 2016).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railweave.storage.workspace import materialize, release_tables


def find_connected_components(
    links: DataFrame, edges_per_share: int = 200_000
) -> DataFrame:
    """Return each non-root ``doc_id`` with the smallest id in its component as ``component_id``.

    ``links`` must be a materialized table of ``doc_id`` and ``other_id`` that is not heavily skewed on ``doc_id``.
    """
    n_partitions = links.count() // edges_per_share + 1

    def run_star_step(edges: DataFrame, owner_column: str) -> DataFrame:
        partition_exprs = [
            f"pmod(xxhash64({end}), {n_partitions}) AS {end}_home"
            for end in ("child", "parent")
        ]
        return (
            edges.selectExpr("child", "parent", *partition_exprs)
            .selectExpr(
                "*",
                f"explode(array_distinct(array(child_home, {owner_column}_home))) AS share",
            )
            .withColumn("owned", F.col("share") == F.col(f"{owner_column}_home"))
            .groupBy("share")
            .applyInArrow(
                _contract_edges, "child long, parent long, root long, settled boolean"
            )
        )

    edges = links.selectExpr("doc_id AS child", "other_id AS parent")
    while True:
        previous_edges = edges
        edges = materialize(
            run_star_step(run_star_step(edges.dropna(), "child").dropna(), "parent")
        )
        release_tables(previous_edges)
        if edges.agg(F.bool_and("settled")).first()[0] is not False:
            components = materialize(
                edges.dropna()
                .selectExpr("child AS doc_id", "root AS component_id")
                .distinct()
            )
            release_tables(edges)
            return components


def _contract_edges(edges: pa.Table) -> pa.Table:
    """Link the endpoints of owned edges to their local root, and append a null-edge row that reports convergence.

    The roots have converged once every cross-partition edge points to the local root in both partitions.
    """
    columns = {name: edges[name].to_numpy() for name in edges.column_names}
    nodes, endpoints = np.unique(
        [columns["child"], columns["parent"]], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    partition = np.empty(len(nodes), np.int64)
    partition[endpoints] = columns["child_home"], columns["parent_home"]
    root = _find_local_roots(len(nodes), *endpoints)
    cross_partition_parents = endpoints[
        1, columns["child_home"] != columns["parent_home"]
    ]
    converged = bool((root[cross_partition_parents] == cross_partition_parents).all())

    children = np.unique(endpoints[:, columns["owned"]])
    children = children[root[children] != children]
    _, first, group = np.unique(
        partition[children] * len(nodes) + root[children],
        return_index=True,
        return_inverse=True,
    )
    leader = children[first][group]
    rows = {
        "child": children,
        "parent": np.where(leader == children, root[children], leader),
        "root": root[children],
    }
    is_status = np.arange(len(children) + 1) == len(children)
    contracted = {
        name: pa.array(np.append(nodes[index], 0), mask=is_status)
        for name, index in rows.items()
    }
    return pa.table(contracted | {"settled": np.full(len(is_status), converged)})


def _find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component using union-find. Nodes are numbered from 0."""
    root = np.arange(n_nodes)
    while not np.array_equal(root[left], root[right]):
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
    return root
