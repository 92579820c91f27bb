import random
from unittest.mock import Mock

import pytest

from tallymart.operators import components
from tallymart.operators.components import connected_components
from tallymart.runtime import materialize
from tests.support.compare import collect_sorted
from tests.support.spark import make_df


def reference_components(edges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    component_by_node: dict[int, set[int]] = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(component))
        for node, component in component_by_node.items()
        if len(component) > 1
    )


@pytest.mark.usefixtures("either_join")
def test_connected_components_match_in_memory_reference(spark):
    rng = random.Random(5)
    sparse_edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(130)]
    hub_edges = [(999, node) for node in range(400, 500)]
    edges = [*sparse_edges, *hub_edges, *hub_edges, (1_000, 1_000)]
    assert collect_sorted(
        connected_components(make_df(spark, "a int, b int", edges))
    ) == reference_components(edges)


def test_long_chain_converges_in_few_iterations(spark, monkeypatch):
    materialize_spy = Mock(wraps=materialize)
    monkeypatch.setattr(components, "materialize", materialize_spy)
    nodes = random.Random(6).sample(range(256), 256)
    components_df = connected_components(
        make_df(spark, "a int, b int", zip(nodes, nodes[1:]))
    )
    assert collect_sorted(components_df) == [(node, 0) for node in range(256)]
    assert materialize_spy.call_count <= 12
