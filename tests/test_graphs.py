"""Check connected components and subtree totals against brute-force implementations."""

import random
from collections import Counter
from itertools import pairwise

import pytest

from orderloom.operators.graphs import connected_components, subtree_totals
from orderloom.sources.tables import create_small_dataframe
from tests.support import LARGE_SCALE_SETTINGS, collect_rows, settings


def test_connected_components_with_long_chain_hub_and_random_edges(spark):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(300, 500)),
        (600, 600),
        (None, 601),
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(110)
    ] * 2

    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        if a is not None:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        sorted(
            collect_rows(
                connected_components(
                    create_small_dataframe(spark, edges, "a int, b int")
                )
            )
        )
        == expected
    )


def test_hub_detection_samples_materialized_edges_without_recomputing_joins(
    spark, monkeypatch
):
    edges = spark.range(1, 4000, numPartitions=4).selectExpr(
        "id", "IF(id % 2 = 0, 0, 5000) AS hub"
    )
    sampled_plans = []
    original_sample = type(edges).sample

    def capture_plan_and_sample(df, *args, **kwargs):
        sampled_plans.append(df._jdf.queryExecution().analyzed().toString())
        return original_sample(df, *args, **kwargs)

    monkeypatch.setattr(type(edges), "sample", capture_plan_and_sample)
    with settings(spark, LARGE_SCALE_SETTINGS):
        actual = sorted(collect_rows(connected_components(edges)))
    assert actual == [*((node, node % 2) for node in range(2, 4000)), (5000, 1)]
    assert sampled_plans
    assert not any("Join" in plan for plan in sampled_plans)


def cycle(nodes):
    return dict(pairwise([*nodes, nodes[0]]))


RNG = random.Random(5)
HIERARCHIES = {
    "a deep chain and a wide team": {
        **dict(pairwise(range(70))),
        69: 9999,
        100: None,
        **dict.fromkeys(range(101, 150), 100),
    },
    "cycles of many lengths with tails": {
        0: 0,
        **cycle([1, 2]),
        **cycle(RNG.sample(range(10, 26), 16)),
        **cycle(RNG.sample(range(30, 67), 37)),
        **{node: RNG.choice([0, 1, 12, 40, node - 1]) for node in range(67, 130)},
    },
    "random managers": {node: RNG.randrange(125) for node in range(120)},
}


@pytest.mark.parametrize("shape", HIERARCHIES)
def test_subtree_totals_count_each_node_once(spark, shape):
    parents = HIERARCHIES[shape]
    sizes, sales = Counter(), Counter()
    for start_node in parents:
        visited, node = set(), start_node
        while node in parents and node not in visited:
            visited.add(node)
            node = parents[node]
        sizes.update(visited)
        sales.update(dict.fromkeys(visited, start_node * 7))

    rows = [(node, parent, 1, node * 7) for node, parent in parents.items()]
    nodes = create_small_dataframe(
        spark, rows, "id int, boss int, size bigint, sales bigint"
    )
    totals = subtree_totals(nodes, "id", "boss", ["size", "sales"])
    assert sorted(collect_rows(totals)) == sorted(
        (node, sizes[node], sales[node]) for node in parents
    )
