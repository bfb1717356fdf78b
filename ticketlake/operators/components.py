"""Connected components by randomised contraction.

Each iteration reseeds a hash and merges every node into the lowest-hashing of itself and its neighbours. This removes
a constant fraction of the nodes for any graph topology, so even long chains need only O(log n) iterations
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). An iteration is one aggregation and two
joins, none of which builds an adjacency list. Once the edge count is small enough, a single task resolves the rest.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from ticketlake.operators.joins import join_summary
from ticketlake.settings import edges_per_task
from ticketlake.sources.scratch import materialize, releases_steps


@releases_steps
def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of the undirected edges (`a`, `b`) to its `component`, identified by one of its members.

    Isolated nodes are omitted; `with_component` treats them as singleton components.
    """
    max_edges = edges_per_task(edges.sparkSession)
    edges = _normalize_edges(edges)
    contractions = []
    for seed in itertools.count():
        if edges.count() <= max_edges:
            break
        contraction = materialize(_get_min_neighbours(edges, seed))
        contractions.append(contraction)
        edges = _normalize_edges(
            _relabel(_relabel(edges, "a", contraction), "b", contraction)
        )

    # Apply the contractions in reverse so that each join is only as large as the graph was at that iteration.
    components = _resolve_in_single_task(edges)
    for contraction in reversed(contractions):
        components = _relabel(contraction, "component", materialize(components))
    return components


def with_component(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add the `component` of the node in `node_col` to each row."""
    return _relabel(df.withColumn("component", col(node_col)), "component", components)


def _relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    labels = components.select(
        col("node").alias(column), col("component").alias("_label")
    )
    return (
        join_summary(df, labels, [column], "left")
        .withColumn(column, coalesce("_label", column))
        .drop("_label")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where(col("a") != col("b"))
    return materialize(
        non_loop_edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()
    )


def _get_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def hash_rank(endpoint: str):
        return struct(
            xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("id")
        )

    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        least(hash_rank("a"), hash_rank("b")).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("component"))


def _resolve_in_single_task(edges: DataFrame) -> DataFrame:
    """Compute the connected components of a graph that is known to fit in a single task."""

    # Nested so that it is pickled by value and executors do not need the package installed.
    def union_find(batches):
        import numpy as np
        import pandas as pd

        frames = list(batches)
        if not frames:
            return
        codes, nodes = pd.factorize(
            pd.concat([frame[endpoint] for endpoint in ("a", "b") for frame in frames])
        )
        a, b = np.split(codes, 2)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        yield pd.DataFrame({"node": nodes, "component": nodes[root]})

    node_type = edges.schema["a"].dataType.simpleString()
    return edges.coalesce(1).mapInPandas(
        union_find, f"node {node_type}, component {node_type}"
    )
