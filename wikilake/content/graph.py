"""Link graph analysis: connected components and PageRank."""

from __future__ import annotations

from collections import Counter
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    size,
    zeroifnull,
)

from wikilake.content.links import get_pages_with_links
from wikilake.operators.components import connected_components
from wikilake.operators.keyed import skew_join, union_by_name
from wikilake.session import collect_small, materialize, materialize_bucketed

_CHECKPOINT_INTERVAL = 5


def _build_nodes(pages: DataFrame) -> DataFrame:
    return get_pages_with_links(pages).select("page_id", "namespace", "title", "links")


def _build_edges(nodes: DataFrame) -> DataFrame:
    """Return distinct (source, target) page ID pairs within ``nodes``, excluding self-links."""
    links = nodes.select(
        col("page_id").alias("source"), explode("links").alias("title")
    )
    targets = nodes.select("title", col("page_id").alias("target"))
    return (
        skew_join(links, targets, ["title"], "inner")
        .filter("source != target")
        .drop("title")
    )


def find_link_components(pages: DataFrame, namespace: int = 0) -> DataFrame:
    """Return the connected component ID and size for each current page in a namespace."""
    nodes = materialize(_build_nodes(pages).filter(col("namespace") == namespace))
    members = connected_components(
        nodes.select(col("page_id").alias("node")), _build_edges(nodes)
    )
    members = materialize(members.toDF("page_id", "component_id"))
    sizes = members.groupBy("component_id").agg(count("*").alias("component_size"))
    return skew_join(members, sizes, ["component_id"]).select(
        *members.columns, "component_size"
    )


def compute_page_rank(
    pages: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for current pages, redistributing dangling nodes' scores uniformly.

    Each iteration propagates scores along links and adds the same base score to every page. The
    update is linear, so the final score is the sum of each iteration's base score times its *flow*:
    the result of propagating a unit score from every page for the remaining steps. Flows do not
    depend on base scores, so they are computed first, with one shuffle per step and no global
    aggregation between steps. The adjacency list is bucketed once, so only flows are shuffled.
    """
    nodes = materialize(_build_nodes(pages))
    # collect_list is safe here: each page's target list is bounded by the size of its text.
    by_source = _build_edges(nodes).groupBy(col("source").alias("page_id"))
    adjacency = by_source.agg(collect_list("target").alias("targets"))
    adjacency = materialize_bucketed(adjacency, "page_id")
    flows = _propagate_scores(nodes, adjacency, iterations, damping)
    flow_totals = Counter(
        dict(collect_small(flows.groupBy("step").sum("flow"), "iterations"))
    )

    # Choose each iteration's base score so that all scores sum to 1.
    base_scores: list[float] = []
    for _ in range(iterations + 1):
        propagated = sum(
            base * flow_totals[step] for step, base in enumerate(base_scores, start=1)
        )
        base_scores.insert(0, (1 - propagated) / max(flow_totals[0], 1))

    weighted_flow = col("flow") * get(lit(base_scores), "step")
    scores = flows.groupBy("page_id").agg(F.sum(weighted_flow).alias("score"))
    in_degrees = (
        adjacency.select(explode("targets").alias("page_id")).groupBy("page_id").count()
    )
    return (
        nodes.join(scores, "page_id")
        .join(in_degrees, "page_id", "left")
        .select("page_id", "title", zeroifnull("count").alias("links_in"), "score")
    )


def _propagate_scores(
    nodes: DataFrame, adjacency: DataFrame, steps: int, damping: float
) -> DataFrame:
    """Propagate a unit score from every page and return the ``flow`` per page and ``step``."""
    target = explode("targets").alias("page_id")
    share = (damping * col("flow") / size("targets")).alias("share")
    inflow = F.sum("share").alias("flow")
    flow = nodes.select("page_id", lit(1.0).alias("flow"))
    checkpoints = [flow.withColumn("step", lit(0))]
    for step_batch in batched(range(1, steps + 1), _CHECKPOINT_INTERVAL):
        pending_flows = []
        for step in step_batch:
            shares = (
                flow.join(adjacency, "page_id")
                .select("targets", share)
                .select(target, "share")
            )
            flow = shares.groupBy("page_id").agg(inflow)
            pending_flows.append(flow.withColumn("step", lit(step)))
        checkpoints.append(materialize(union_by_name(pending_flows)))
        flow = checkpoints[-1].filter(col("step") == step_batch[-1]).drop("step")
    return union_by_name(checkpoints)
