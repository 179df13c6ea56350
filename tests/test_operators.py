"""Test generic operators against brute-force results, with default and tiny slice/chunk sizes."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, count, count_if, spark_partition_id

from tests.support import rows
from wikilake.operators.chains import find_chain_ends, walk_chains
from wikilake.operators.chunks import map_chunks
from wikilake.operators.components import connected_components
from wikilake.operators.hierarchy import Hierarchy
from wikilake.operators.keyed import skew_join, get_latest_per_key
from wikilake.operators.ordered import (
    SLICE_ROWS_SETTING,
    next_non_null,
    previous_non_null,
    position,
    running_sum,
    scan,
)
from wikilake.session import create_local_df


@pytest.fixture(params=["spark", "strained"])
def session(request):
    return request.getfixturevalue(request.param)


def table(session, ddl, data):
    columns = [field.split()[0] for field in ddl.split(", ")]
    return create_local_df(session, (dict(zip(columns, row)) for row in data), ddl)


def compute_shortest_distances(start, neighbours):
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours[node]:
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def test_scan_matches_loop_over_sorted_groups(session):
    rng = Random(1)
    data = [
        (
            row_id,
            rng.choice(["hot", "hot", None, str(row_id % 50)]),
            rng.choice([None, 1, 2]),
        )
        + (rng.choice([None, None, None, row_id]),)
        for row_id in range(400)
    ]
    value = col("value")
    scanned_df = scan(
        table(session, "id INT, key STRING, time INT, value INT", data),
        ["key"],
        ["time", "id"],
        number=position(),
        including=running_sum(value),
        excluding=running_sum(value, inclusive=False),
        before=previous_non_null(value),
        after=next_non_null(value),
    )

    groups, expected = defaultdict(list), []
    for row in sorted(data, key=lambda row: (row[2] or 0, row[0])):
        groups[row[1]].append(row)
    for group in groups.values():
        for index, row in enumerate(group):
            preceding = [other[3] for other in group[:index] if other[3] is not None]
            following = [
                other[3] for other in group[index + 1 :] if other[3] is not None
            ]
            sums = sum(preceding) + (row[3] or 0), sum(preceding)
            expected.append(
                (*row, index + 1, *sums, [None, *preceding][-1], [*following, None][0])
            )
    assert rows(scanned_df) == sorted(expected)


@pytest.mark.parametrize("slice_rows", [1, 1000])
def test_scan_distributes_single_group_across_partitions_for_any_slice_size(
    spark, slice_rows
):
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, str(slice_rows))
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    single_group_df = session.range(100_000).withColumn("key", col("id") % 1)
    scanned_df = scan(single_group_df, ["key"], ["id"], number=position())
    by_task = scanned_df.withColumn("task", spark_partition_id()).groupBy("task")
    counts = by_task.agg(
        count_if(col("number") == col("id") + 1).alias("right")
    ).collect()
    assert sum(row.right for row in counts) == 100_000
    assert max(row.right for row in counts) < 30_000


def test_get_latest_per_key_returns_full_row_including_nulls(spark):
    data = [(1, 1, "old"), (1, 2, None), (1, 2, None), (2, 1, "only")]
    df = table(spark, "key INT, version INT, value STRING", data)
    assert rows(get_latest_per_key(df, ["key"], ["version"], copies=count("*"))) == [
        (1, 2, None, 3),
        (2, 1, "only", 1),
    ]


def test_skew_join_matches_int_and_bigint_keys_but_not_nulls(spark):
    left_df = table(spark, "key INT", [(1,), (2,), (None,)])
    right_df = table(spark, "key BIGINT, name STRING", [(1, "one"), (None, "none")])
    assert rows(skew_join(left_df, right_df, ["key"])) == [
        (None, None),
        (1, "one"),
        (2, None),
    ]


def test_map_chunks_respects_max_chunk_size(strained):
    df = strained.range(20, numPartitions=1)
    sizes_df = map_chunks(
        df, lambda chunk: pa.table({"size": [chunk.num_rows]}), "size BIGINT"
    )
    assert rows(sizes_df) == [(2,), (6,), (6,), (6,)]


def test_find_chain_ends_resolves_long_chains_and_detects_cycles(session):
    rng = Random(2)
    path = rng.sample(range(100, 200), 100)
    successors = {node: rng.choice([None, 999, *range(40)]) for node in range(40)}
    successors |= dict(zip(path, [*path[1:], None])) | {50: 50, 51: 90, 90: 51, 91: 90}

    def follow_chain(node):
        visited = [node]
        while successors[visited[-1]] in successors:
            if successors[visited[-1]] in visited:
                return None, None
            visited.append(successors[visited[-1]])
        return visited[-1], len(visited) - 1

    data = [(node, successor, node) for node, successor in successors.items()]
    ends_df = find_chain_ends(
        table(session, "node BIGINT, successor BIGINT, label BIGINT", data)
    )
    assert rows(ends_df) == [(node, *follow_chain(node)) for node in sorted(successors)]


def test_walk_chains_numbers_nodes_per_scope_from_head_until_end_or_cycle(session):
    rng = Random(3)
    data, expected = [], []
    for scope in range(12):
        path = rng.sample(range(40), rng.randint(1, 40))
        successors = {node: rng.randrange(40) for node in range(40)}
        successors |= dict(zip(path, [*path[1:], rng.choice([None, rng.choice(path)])]))
        data += [
            (scope, node, target, node == path[0])
            for node, target in successors.items()
        ]
        expected += [(scope, node, step) for step, node in enumerate(path)]
    headless = [(99, 1, 2, False), (99, 2, None, False)]
    ddl = "scope INT, node BIGINT, successor BIGINT, is_head BOOLEAN"
    assert rows(walk_chains(table(session, ddl, data + headless), ["scope"])) == sorted(
        expected
    )


def test_connected_components_handles_path_star_and_random_edges(session):
    rng = Random(4)
    path = rng.sample(range(-40, 40), 80)
    edges = [*zip(path, path[1:]), *((150, leaf) for leaf in range(100, 160))]
    edges += [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(35)]
    neighbours = defaultdict(list)
    for source, target in edges:
        neighbours[source].append(target)
        neighbours[target].append(source)

    nodes_df = session.range(-45, 265).toDF("node")
    result_df = connected_components(
        nodes_df, table(session, "source BIGINT, target BIGINT", edges)
    )
    expected = [
        (node, min(compute_shortest_distances(node, neighbours)))
        for node in range(-45, 265)
    ]
    assert rows(result_df) == expected


@pytest.mark.parametrize("shape", ["deep", "tangled", "rings"])
def test_hierarchy_depths_and_totals_match_breadth_first_search(spark, shape):
    rng = Random(5)
    parents = {
        "deep": {node: [node + 1] for node in range(70)} | {70: [70, 60]},
        "tangled": {
            node: rng.choices(range(150), k=1 + node % 2) for node in range(150)
        },
        "rings": {node: [node // 10 * 10 + (node + 1) % 10] for node in range(70)}
        | {5: [6, 67]},
    }[shape]
    edges = [(node, parent) for node in parents for parent in parents[node]]
    ancestors = {node: compute_shortest_distances(node, parents) for node in parents}

    tree = Hierarchy(table(spark, "node INT, parent INT", edges), root=parents[64][0])
    depths = ((node, ancestors[node].get(parents[64][0])) for node in ancestors)
    assert rows(tree.depths()) == [
        (node, depth) for node, depth in depths if depth is not None
    ]

    members = [rng.choices(range(70), k=rng.randrange(4)) for _ in range(100)]
    totals = Counter(
        node for nodes in members for node in set().union(*map(ancestors.get, nodes))
    )
    weighted_df = table(
        spark, "nodes ARRAY<INT>, pages INT", [(nodes, 1) for nodes in members]
    )
    assert rows(tree.totals(weighted_df, "pages")) == [
        (node, totals[node]) for node in parents
    ]


def test_hierarchy_is_exact_on_long_chain_and_cycle_without_storing_transitive_closure(
    spark,
):
    size = 50_000
    parent = f"CASE id WHEN {size - 1} THEN NULL WHEN {2 * size - 1} THEN {size} ELSE id + 1 END"
    edges_df = spark.range(2 * size).selectExpr("id AS node", f"{parent} AS parent")
    tree = Hierarchy(edges_df, root=size - 1)
    members_df = tree.nodes().selectExpr("array(node) AS nodes", "1 AS pages")
    assert tree.stored_pairs() == 1
    assert rows(tree.totals(members_df, "pages")) == [
        (n, min(n + 1, size)) for n in range(2 * size)
    ]
    assert rows(tree.depths()) == [(node, size - 1 - node) for node in range(size)]
