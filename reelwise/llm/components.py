"""Connected components by local contraction.

In each iteration, every task finds the components of its own partition of edges, and each node
takes the candidate label with the lowest rank. Ranks are re-randomized every iteration, so even a
long chain shrinks by a constant factor. No task needs all edges of a node, whatever its degree.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, min_by

from reelwise.llm.arrays import mix64
from reelwise.llm.batches import Batches, Columns, map_batches
from reelwise.operators.joins import skew_join
from reelwise.workspace import checkpointed

EDGE_SCHEMA = pa.schema({"left": pa.int64(), "right": pa.int64()})

_LOCAL_COMPONENT_SCHEMA = pa.schema(
    dict.fromkeys(["node", "component", "rank"], pa.int64())
)


def connected_components(edges: DataFrame, task_links: int = 1 << 20) -> DataFrame:
    """Map each ``node`` of the (``left``, ``right``) edges to its ``component``'s root node."""
    edges = checkpointed(edges.select(*EDGE_SCHEMA.names))
    labels = None
    for seed in count():
        num_partitions = edges.count() // task_links + 1
        candidates = map_batches(
            edges.repartition(num_partitions),
            partial(_find_local_components, seed),
            _LOCAL_COMPONENT_SCHEMA,
        )
        merged = checkpointed(
            candidates.groupBy("node").agg(
                min_by("component", "rank").alias("component")
            )
        )
        labels = (
            merged
            if labels is None
            else checkpointed(relabel(labels, "component", merged))
        )
        if num_partitions == 1:
            return labels
        edges = relabel(relabel(edges, "left", merged), "right", merged)
        edges = checkpointed(edges.filter("left != right").distinct())


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unmatched nodes unchanged."""
    labels = components.select(
        col("node").alias(column), col("component").alias("_label")
    )
    joined = skew_join(df, labels, [column], "left")
    return joined.withColumn(column, coalesce("_label", column)).select(*df.columns)


def _find_local_components(seed: int, batches: Batches) -> Iterator[Columns]:
    endpoints = [
        np.stack([batch[side].to_numpy() for side in EDGE_SCHEMA.names])
        for batch in batches
    ]
    if not endpoints:
        return
    endpoints = np.concatenate(endpoints, axis=1).ravel()
    hashes = mix64(mix64(endpoints.view(np.uint64)) + seed).view(np.int64)
    ranks, first_indices, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )

    roots, (left, right) = np.arange(len(ranks)), inverse.reshape(2, -1)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    nodes = endpoints[first_indices]
    yield nodes, nodes[roots], ranks[roots]
