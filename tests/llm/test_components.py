"""Tests that connected components match an in-memory reference on chain, star and random graphs."""

import random

import pytest

from ridemeter.llm.components import _contract, connected_components
from tests.llm.made_up import components
from tests.made_up import table

EDGE_SCHEMA = "node long, other long, label long"


def test_assigns_minimum_component_label_to_each_node(spark):
    rng = random.Random(1)
    chain_edges = [(node, node + 1) for node in range(300)]
    star_edges = [(700, node) for node in range(400, 800)]
    random_edges = [
        (rng.randrange(800, 1400), rng.randrange(800, 1400)) for _ in range(330)
    ]
    edges = chain_edges + star_edges + random_edges + chain_edges[:9]
    result = connected_components(
        table(spark, EDGE_SCHEMA, [(-a, -b, min(a, b)) for a, b in edges]),
        links_per_part=60,
    )
    component_by_node = components(1400, edges)
    assert sorted(result.collect()) == sorted(
        {(-node, min(component_by_node[node])) for edge in edges for node in edge}
    )


@pytest.mark.parametrize(
    "ends", [("id", "7L"), ("7L", "id")], ids=["inward", "outward"]
)
def test_star_graph_does_not_cause_task_skew(spark, monkeypatch, ends):
    def contract_with_size_limit(edges):
        if len(edges) > 1000:
            raise MemoryError(f"One task got {len(edges)} links.")
        return _contract(edges)

    monkeypatch.setattr("ridemeter.llm.components._contract", contract_with_size_limit)
    star_edges = (
        spark.range(4000).selectExpr(*ends, "id + 5").toDF("node", "other", "label")
    )
    result = connected_components(star_edges, links_per_part=400)
    assert sorted(result.collect()) == [(node, 5) for node in range(4000)]


def test_empty_graph_returns_no_nodes(spark):
    assert connected_components(table(spark, EDGE_SCHEMA, [])).collect() == []
