"""Distributed connected components for graphs of any size, using iterative local merging and pointer jumping."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotdraw.operators.joins import lookup_join
from slotdraw.sources.scratch import materialize
from slotdraw.sources.tables import RecordType

EDGE_SCHEMA = "node bigint, parent bigint"


def find_spanning_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set with the same connectivity, linking each node to the smallest in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    has_parent = roots != np.arange(len(nodes))
    return nodes[has_parent], nodes[roots[has_parent]]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into tables of about ``target_rows`` rows, keeping each key in one table."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= target_rows:
            table = pa.Table.from_batches(buffered)
            keys = table[key].to_numpy()
            if split_index := int(np.searchsorted(keys, keys[-1])):
                yield table[:split_index]
                buffered = table[split_index:].to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _merge_edges_locally(edges: DataFrame, links_at_once: int) -> DataFrame:
    """Repartition edges by node and merge them within each partition. Edges to the same parent stay distributed."""
    edge_type = RecordType(EDGE_SCHEMA)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "node", links_at_once):
            yield edge_type.batch(
                *find_spanning_edges(
                    table["node"].to_numpy(), table["parent"].to_numpy()
                )
            )

    return materialize(
        edges.repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(merge_partition, edge_type.schema)
    )


def _jump_pointers(edges: DataFrame) -> DataFrame:
    grandparents = (
        edges.groupBy("node")
        .agg(F.min("parent").alias("above"))
        .withColumnRenamed("node", "parent")
    )
    return lookup_join(edges, grandparents, ["parent"], "left").selectExpr(
        "node", "coalesce(above, parent) AS parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and no children."""
    endpoints = edges.selectExpr(
        "inline(array(struct(node, parent), struct(parent AS node, parent)))"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("min(parent) < max(parent) AS open"))
        .filter("open")
        .isEmpty()
    )


def connected_components(edges: DataFrame, links_at_once: int = 1_000_000) -> DataFrame:
    """Given ``(node, parent)`` edges, return each ``node`` with its ``root``, the smallest node in its component.

    Roots have no row of their own. High-degree nodes should be on the ``parent`` side, as in the output of
    ``find_spanning_edges``. A task holds at most about ``links_at_once`` edges, and every iteration is materialized.
    """
    edges = _merge_edges_locally(edges, links_at_once)
    while not _is_star_forest(edges):
        edges = _merge_edges_locally(_jump_pointers(edges), links_at_once)
    return edges.withColumnRenamed("parent", "root").distinct()
