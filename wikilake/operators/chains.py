"""Traverse pointer chains of any length, such as parents, redirects and pagination cursors.

Both operators first compress paths within bounded chunks of neighbouring nodes. The remaining
cross-chunk pointers are resolved with joins by pointer doubling, so a chain that spans *c* chunks
takes about log2(*c*) iterations over a much smaller table.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, struct, when

from wikilake.operators.chunks import get_chunk_rows, map_chunks
from wikilake.operators.keyed import skew_join
from wikilake.session import materialize, materialize_measured


def find_chain_ends(links: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Find the terminal node of the chain starting at each node.

    ``links`` has one row per ``scope`` and ``node``, with its ``successor`` and an arbitrary
    ``label``. A node is terminal if its successor is null or does not exist in the same scope. The
    result has ``scope``, ``node``, the terminal node's ``label`` and the number of ``steps`` to it.
    The last two are null if the chain leads into a cycle.
    """
    key = [*scope, "node"]
    inputs = links.select(*key, "successor", "label")
    schema = inputs.withColumn("steps", lit(None).cast("long")).schema.toNullable()
    open_count = count("successor")
    nodes, metrics = materialize_measured(
        map_chunks(
            inputs, lambda chunk: _compress_paths(chunk, scope), schema, order=key
        ),
        open=open_count,
    )
    if metrics["open"]:
        entry_keys = nodes.select(*scope, col("successor").alias("node")).distinct()
        entry_nodes, metrics = materialize_measured(
            nodes.join(entry_keys, key, "left_semi"), open=open_count
        )
        # Each iteration resolves at least one acyclic chain, so only cycles remain once progress stops.
        prev_open_count = None
        while metrics["open"] not in (0, prev_open_count):
            prev_open_count = metrics["open"]
            entry_nodes, metrics = materialize_measured(
                _extend_chains(entry_nodes, entry_nodes, scope), open=open_count
            )
        nodes = _extend_chains(nodes, entry_nodes, scope)
    is_resolved = col("successor").isNull() & col("steps").isNotNull()
    result_cols = (
        when(is_resolved, col(name)).alias(name) for name in ("label", "steps")
    )
    return nodes.select(*key, *result_cols)


def _extend_chains(
    nodes: DataFrame, entry_nodes: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Extend each unresolved chain with the known path from its successor."""
    next_hops = entry_nodes.select(
        *scope,
        col("node").alias("successor"),
        struct("successor", "label", "steps").alias("onward"),
    )
    has_next = col("onward").isNotNull()
    extended = skew_join(
        nodes.filter("successor IS NOT NULL"), next_hops, [*scope, "successor"]
    ).select(
        *scope,
        "node",
        "onward.successor",
        when(has_next, col("onward.label")).otherwise(col("label")).alias("label"),
        (col("steps") + when(has_next, col("onward.steps") + 1).otherwise(0)).alias(
            "steps"
        ),
    )
    return nodes.filter("successor IS NULL").unionByName(extended)


def walk_chains(links: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Number the nodes from each scope's head until the chain ends or revisits a node.

    ``links`` has one row per ``scope`` and integer ``node``, with its ``successor`` and an
    ``is_head`` flag. Returns ``scope``, ``node`` and a zero-based ``step`` for each reachable node.
    """
    key = [*scope, "node"]
    block_size = get_chunk_rows(links.sparkSession)
    block, next_block = (
        expr(f"{name} DIV {block_size}") for name in ("node", "successor")
    )
    links, metrics = materialize_measured(
        links.select(*key, "successor", "is_head", block.alias("block")),
        crossings=count_if(block != next_block),
    )
    if metrics["crossings"]:
        links = links.join(_find_entry_steps(links, scope), key, "left")
    else:
        links = links.withColumn("step", when(col("is_head"), lit(0).cast("long")))
    return links.groupBy(*scope, "block").applyInArrow(
        lambda nodes: _walk_block(nodes, scope), links.select(*key, "step").schema
    )


def _find_entry_steps(links: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return the earliest step for each node at which the traversal enters a block."""
    key = [*scope, "node"]
    inputs = links.select(*key, "successor", col("is_head").alias("label"), "block")
    schema = inputs.drop("block").withColumn("steps", lit(None).cast("long")).schema
    exits = inputs.groupBy(*scope, "block").applyInArrow(
        lambda block: _compress_paths(block, scope), schema
    )
    exits = materialize(exits.filter("successor IS NOT NULL"))
    heads = links.filter("is_head").select(*key)
    entry_keys = (
        exits.select(*scope, col("successor").alias("node")).union(heads).distinct()
    )
    jumps = exits.join(entry_keys, key, "left_semi").select(
        *key, "successor", (col("steps") + 1).alias("length")
    )
    reached = heads.withColumn("step", lit(0).cast("long"))
    prev_count = 0
    while True:
        jumps = materialize(jumps)
        next_nodes = reached.join(jumps, key).select(
            *scope, "successor", col("step") + col("length")
        )
        min_steps = (
            reached.union(next_nodes).groupBy(*key).agg(F.min("step").alias("step"))
        )
        reached, metrics = materialize_measured(min_steps, count=count("*"))
        if metrics["count"] == prev_count:
            return reached
        prev_count = metrics["count"]
        next_jumps = jumps.toDF(*scope, "successor", "beyond", "extra")
        jumps = skew_join(jumps, next_jumps, [*scope, "successor"], "inner").select(
            *key,
            col("beyond").alias("successor"),
            (col("length") + col("extra")).alias("length"),
        )


def _find_successor_indices(chunk: pa.Table, scope: Sequence[str]) -> np.ndarray:
    """Return the row index of each row's successor, or -1 if it is not in the chunk."""
    row_indices = pa.array(np.arange(chunk.num_rows))
    successor_key = [*scope, "successor"]
    node_key = [*scope, "node"]
    sources = chunk.select(successor_key).append_column("source", row_indices)
    targets = chunk.select(node_key).append_column("target", row_indices)
    pairs = sources.join(targets, successor_key, node_key, "inner", use_threads=False)
    successor_indices = np.full(chunk.num_rows, -1)
    successor_indices[pairs["source"].to_numpy()] = pairs["target"].to_numpy()
    return successor_indices


def _compress_paths(chunk: pa.Table, scope: Sequence[str]) -> pa.Table:
    """Assign each node the label and successor of the last node it reaches within the chunk."""
    successor_indices = _find_successor_indices(chunk, scope)
    has_local_successor = successor_indices >= 0
    end_indices = np.where(
        has_local_successor, successor_indices, np.arange(chunk.num_rows)
    )
    steps = has_local_successor.astype(np.int64)
    for _ in range(chunk.num_rows.bit_length()):
        if not has_local_successor[end_indices].any():
            break
        steps = steps + steps[end_indices]
        end_indices = end_indices[end_indices]
    has_cycle = has_local_successor[end_indices]
    ends = chunk.select(["successor", "label"]).take(
        pa.array(end_indices, mask=has_cycle)
    )
    columns = [
        *chunk.select([*scope, "node"]).columns,
        *ends.columns,
        pa.array(steps, mask=has_cycle),
    ]
    return pa.table(columns, names=[*scope, "node", "successor", "label", "steps"])


def _walk_block(block: pa.Table, scope: Sequence[str]) -> pa.Table:
    """Assign step numbers within a block, starting from its entry nodes."""
    nodes, successors, steps = (
        block[name].to_pylist() for name in ("node", "successor", "step")
    )
    unvisited = {node: row for row, node in enumerate(nodes)}
    visited: dict[int, int] = {}
    for step, node in sorted(
        entry for entry in zip(steps, nodes) if entry[0] is not None
    ):
        while node in unvisited:
            row = unvisited.pop(node)
            visited[row] = step
            node, step = successors[row], step + 1
    reached = block.select([*scope, "node"]).take(pa.array(visited.keys(), pa.int64()))
    return reached.append_column("step", pa.array(visited.values(), pa.int64()))
