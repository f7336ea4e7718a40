"""Connected components of the document similarity graph."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pitwall.llm.frames import settle
from pitwall.operators.components import find_component_roots

LINKS_PER_TASK = 2**19


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in ``edges`` to its ``root``, the smallest node in its component. Root nodes are omitted.

    Each task first contracts a bounded partition of the edges locally, so the distributed passes only need to merge
    components that span partitions.
    """
    num_partitions = max(math.ceil(edges.count() / LINKS_PER_TASK), 1)
    local_roots = settle(
        edges.repartition(num_partitions).mapInArrow(
            _contract_edges, "node long, root long"
        )
    )
    return (
        local_roots
        if num_partitions == 1
        else find_component_roots(local_roots, "node", "root")
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes[roots] != nodes
    yield pa.record_batch(
        [nodes[is_non_root], nodes[roots[is_non_root]]], names=["node", "root"]
    )
