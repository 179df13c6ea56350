"""Reachability in hierarchies with cycles and multiple parents, such as categories and templates.

The hierarchy is decomposed into *chains*: a node with a single parent extends that parent's chain,
unless a sibling does. Anything attached to a chain is a descendant of every node from the entry
point to the top. Reachability is therefore stored only between chains, and totals along a chain are
running sums. A path or cycle of any length is a single chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    lit,
    max_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    to_json,
    when,
)

from wikilake.functions.columns import digest
from wikilake.operators.chains import find_chain_ends
from wikilake.operators.components import components_from_edges
from wikilake.operators.keyed import skew_join, union_by_name
from wikilake.operators.ordered import running_sum, scan
from wikilake.session import materialize

_NARROW_PATHS_PER_EDGE = 8


class Hierarchy:
    """A hierarchy defined by ``edges`` from a ``node`` to its nullable ``parent``.

    Every node must appear in one of the two columns. Depths are measured from ``root``.
    """

    def __init__(self, edges: DataFrame, root: object = None):
        self._root = root
        self._places, chain_edges = _decompose_into_chains(
            materialize(edges.select("node", "parent").distinct()), root
        )
        self._reach = _transitive_closure(chain_edges)

    def nodes(self) -> DataFrame:
        return self._places.select("node")

    def stored_pairs(self) -> int:
        """Return the number of rows in the reachability table."""
        return self._reach.count()

    def depths(self) -> DataFrame:
        """Return the shortest-path ``depth`` of the root and of each ``node`` below it."""
        root_position = self._places.filter(col("node") == self._root).select(
            "chain", "steps"
        )
        descendants = self._reach.join(
            root_position.select(col("chain").alias("above")), "above"
        )
        paths = descendants.select("chain", "distance").union(root_position)
        min_distances = paths.groupBy("chain").agg(F.min("distance").alias("distance"))
        depth = (col("steps") + col("distance")).cast("int").alias("depth")
        return skew_join(self._places, min_distances, ["chain"], "inner").select(
            "node", depth
        )

    def totals(self, members: DataFrame, *weights: str) -> DataFrame:
        """Sum the ``weights`` columns over the distinct members of each ``node`` and its descendants.

        ``members`` has one row per member, with an array of the ``nodes`` it belongs to directly.
        Members with the same set of nodes are pre-aggregated and rolled up as a single row, so a
        million pages that only use the same template cost the same as one.
        """
        sums = [F.sum(weight).alias(weight) for weight in weights]
        cohorts = members.groupBy(
            sort_array(array_distinct("nodes")).alias("nodes")
        ).agg(*sums)
        cohort_id = digest(to_json("nodes")).alias("cohort")
        memberships = (
            cohorts.select("*", cohort_id)
            .withColumn("node", explode("nodes"))
            .drop("nodes")
        )
        direct = skew_join(memberships, self._places, ["node"], "inner")
        entry_points = self._reach.groupBy("chain", "above").agg(
            F.max("entry").alias("entry")
        )
        indirect = skew_join(direct, entry_points, ["chain"], "inner")
        entry_totals = (
            direct.select("cohort", *weights, "chain", "steps")
            .union(indirect.select("cohort", *weights, "above", "entry"))
            .groupBy("cohort", *weights, "chain")
            .agg(F.max("steps").alias("steps"))
            .groupBy("chain", "steps")
            .agg(*sums)
        )
        positions = self._places.withColumn("height", -col("steps"))
        running_sums = {weight: running_sum(col(weight)) for weight in weights}
        node_weights = positions.join(entry_totals, ["chain", "steps"], "left")
        node_totals = scan(
            node_weights, ["chain"], ["height"], cuts_from=positions, **running_sums
        )
        return node_totals.select("node", *weights)


def _decompose_into_chains(
    edges: DataFrame, root: object
) -> tuple[DataFrame, DataFrame]:
    """Return each node's ``chain`` id and ``steps`` from its top, and the edges between chains."""
    parent_edges = edges.filter("parent IS NOT NULL AND parent != node")
    parents = parent_edges.select(
        col("parent").alias("node"), lit(True).alias("has_children")
    )
    nodes = (
        union_by_name([edges.select("node"), parent_edges, parents])
        .groupBy("node")
        .agg(
            when(count("parent") == 1, F.max("parent")).alias("successor"),
            F.max("has_children").alias("has_children"),
        )
    )
    # Among siblings, prefer a non-leaf node to extend the chain.
    links = (
        nodes.filter(col("successor").isNotNull() & ~col("node").eqNullSafe(root))
        .groupBy("successor")
        .agg(max_by("node", struct("has_children", "node")).alias("node"))
    )
    labelled = nodes.select("node").join(links, "node", "left")
    labelled = materialize(labelled.withColumn("label", monotonically_increasing_id()))
    positions = materialize(find_chain_ends(labelled))
    if not (cycle_nodes := positions.filter("steps IS NULL").select("node")).isEmpty():
        cycle_positions = find_chain_ends(
            _break_cycles(labelled.join(cycle_nodes, "node"))
        )
        positions = materialize(
            positions.filter("steps IS NOT NULL").union(cycle_positions)
        )
    positions = positions.toDF("node", "chain", "steps")

    top_edges = parent_edges.join(positions.filter("steps = 0"), "node")
    chain_edges = skew_join(
        top_edges, positions.toDF("parent", "above", "entry"), ["parent"], "inner"
    )
    return positions, chain_edges.select(
        "chain", "above", "entry", (col("entry") + 1).alias("distance")
    )


def _break_cycles(cycles: DataFrame) -> DataFrame:
    """Break each cycle by nulling the successor of the node with the smallest label."""
    successor_labels = cycles.select(
        col("node").alias("successor"), col("label").alias("target")
    )
    edges = cycles.join(successor_labels, "successor").withColumnRenamed(
        "label", "source"
    )
    min_labels = components_from_edges(edges).toDF("label", "lowest")
    successor = when(col("label") != col("lowest"), col("successor"))
    return cycles.join(min_labels, "label").withColumn("successor", successor)


def _transitive_closure(chain_edges: DataFrame) -> DataFrame:
    """Compute paths from the top of each ``chain`` to its ancestor chains (``above``).

    Each path has its ``entry`` point in the ancestor and the ``distance`` between the two tops. The
    result includes the deepest entry and the shortest distance for each pair.

    Each iteration extends only the paths that the previous one found or improved, and writes only
    its own results. While this frontier is small, it is joined with all known paths, so a deep
    hierarchy takes log2(depth) iterations. With high fan-out, paths grow one edge at a time to avoid
    reaching the same chains many times in one iteration.
    """

    def aggregate_paths(paths: DataFrame) -> DataFrame:
        aggs = F.max("entry").alias("entry"), F.min("distance").alias("distance")
        return paths.groupBy("chain", "above").agg(*aggs)

    deltas = [materialize(aggregate_paths(chain_edges))]
    num_edges = frontier_size = deltas[0].count()
    while frontier_size:
        known_paths = union_by_name(deltas)
        next_hops = (
            known_paths
            if frontier_size <= _NARROW_PATHS_PER_EDGE * num_edges
            else deltas[0]
        )
        next_hops = next_hops.toDF("above", "beyond", "entry", "extra")
        extended = skew_join(
            deltas[-1].drop("entry"), next_hops, ["above"], "inner"
        ).selectExpr(
            "chain", "beyond AS above", "entry", "distance + extra AS distance"
        )
        prev_best = aggregate_paths(known_paths).toDF(
            "chain", "above", "old_entry", "old_distance"
        )
        candidates = aggregate_paths(extended).join(
            prev_best, ["chain", "above"], "left"
        )
        improved = candidates.filter(
            "old_entry IS NULL OR entry > old_entry OR distance < old_distance"
        )
        deltas.append(materialize(improved.select(*known_paths.columns)))
        frontier_size = deltas[-1].count()
    return union_by_name(deltas)
