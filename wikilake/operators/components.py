"""Connected components by iterative graph contraction.

In each iteration, every task merges the nodes connected by its bounded chunk of edges, leaving a
smaller graph of merged groups. Group representatives are chosen by a random priority that changes
every iteration, so even a long path shrinks by a constant factor each time (Bögeholz, Brand and
Todor, "In-database connected component analysis", 2020). The edges of a high-degree node are spread
across many chunks.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    min_by,
    struct,
)

from wikilake.operators.chunks import get_chunk_rows, map_chunks
from wikilake.operators.keyed import skew_join
from wikilake.session import materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node id it is connected to.

    ``edges`` has integer ``source`` and ``target`` columns and is treated as undirected.
    """
    labelled = nodes.join(components_from_edges(edges), "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def components_from_edges(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of every ``node`` that appears in ``edges``."""
    mappings = []
    for seed in count():
        edges = materialize(edges.select("source", "target"))
        # If the edges fit in one chunk, no shuffle or further iteration is needed.
        if 2 * edges.count() <= get_chunk_rows(edges.sparkSession):
            groups = _merge_within_chunks(edges.coalesce(1), seed, order=())
            labels = materialize(groups.select("node", col("group").alias("label")))
            break
        groups = materialize(
            _merge_within_chunks(edges, seed, order=("source", "target"))
        )
        # A node has one group per chunk it appears in. Prefer the one with its outgoing edges.
        primary_group = min_by("group", struct(~col("is_source"), "group"))
        mapping = groups.groupBy("node").agg(primary_group.alias("label"))
        mappings.append(mapping)
        cross_group_edges = groups.join(mapping, "node").where(
            col("group") != col("label")
        )
        edges = cross_group_edges.select(
            least("group", "label").alias("source"),
            greatest("group", "label").alias("target"),
        ).distinct()

    for mapping in reversed(mappings):
        relabelled = skew_join(mapping, labels.toDF("label", "final"), ["label"])
        labels = materialize(
            relabelled.select("node", coalesce("final", "label").alias("label"))
        )
    component_ids = labels.groupBy("label").agg(F.min("node").alias("component"))
    return skew_join(labels, component_ids, ["label"]).drop("label")


def _merge_within_chunks(
    edges: DataFrame, seed: int, order: Sequence[str]
) -> DataFrame:
    reverse_edge = struct(col("target").alias("source"), col("source").alias("target"))
    symmetric_edges = edges.select(
        inline(array(struct("source", "target"), reverse_edge))
    )
    return map_chunks(
        symmetric_edges,
        lambda chunk: _find_chunk_components(chunk, seed),
        "node BIGINT, group BIGINT, is_source BOOLEAN",
        order,
    )


def _find_chunk_components(edges: pa.Table, seed: int) -> pa.Table:
    """Find the connected components of one chunk, each labelled by its highest-priority node."""
    codes, nodes = pd.factorize(
        np.concatenate([column.to_numpy() for column in edges.columns])
    )
    priority_order = np.argsort(
        pd.util.hash_array(pd.util.hash_array(nodes) + np.uint64(seed))
    )
    nodes = nodes[priority_order]
    source, target = np.argsort(priority_order)[codes].reshape(2, -1)
    is_source = np.bincount(source, minlength=len(nodes)) > 0

    root = np.arange(len(nodes))
    while len(source):
        np.minimum.at(root, np.maximum(source, target), np.minimum(source, target))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        roots_differ = root[source] != root[target]
        source = root[source[roots_differ]]
        target = root[target[roots_differ]]
    return pa.table({"node": nodes, "group": nodes[root], "is_source": is_source})
