"""Connected components, finished in one task or found in rounds over all nodes."""

import random

import pytest

from seatwise.llm import graph


@pytest.mark.parametrize("most", [graph.EDGES, 0])
def test_components_of_chains_and_groups(spark, monkeypatch, most):
    monkeypatch.setattr(graph, "EDGES", most)
    rng = random.Random(3)
    names = rng.sample(range(-500, 500), 120)
    edges = [*zip(names[:40], names[1:41], strict=True), *[(names[50], x) for x in names[51:80]], (names[90], names[90]), (names[91], names[92]), (names[92], names[91])]
    edges += [(rng.choice(names[100:]), rng.choice(names[100:])) for _ in range(12)]
    group = {x: {x} for edge in edges for x in edge}
    for a, b in edges:
        joined = group[a] | group[b]
        for x in joined:
            group[x] = joined
    want = {x: min(own) for x, own in group.items() if len(own) > 1}
    found = graph.components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(found) == len(want) and {x.node: x.component for x in found} == want
    assert graph.components(spark.createDataFrame([], "a long, b long")).isEmpty()
