"""Connected components for graphs with many dense local clusters, such as near-duplicate graphs."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from peermart.operators.components import connected_components
from peermart.scratch import materialize_with_count

EDGES_PER_TASK = 1_000_000


def find_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    Edges are given by the long columns ``low`` and ``high``. Each task first contracts its
    partition into star graphs, like a map-side combiner, so the distributed passes only have to
    merge components that span partitions.
    """
    materialized, n_edges = materialize_with_count(edges.select("low", "high"), "links")
    partitioned = materialized.repartitionByRange(
        max(math.ceil(n_edges / edges_per_task), 1), "low", "high"
    )
    return connected_components(
        partitioned.mapInArrow(_local_components, "root long, node long")
    )


def _local_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["low"].to_numpy(), batch["high"].to_numpy()])
        for batch in batches
    ]
    if not endpoints:
        return
    nodes, edges = np.unique(np.hstack(endpoints), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    yield pa.record_batch({"root": nodes[roots], "node": nodes})
