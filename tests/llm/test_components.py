"""Connected components against a plain search, with links in one task and in many."""

from __future__ import annotations

import random

import pytest

from tripmart.llm.components import connected_components


@pytest.mark.parametrize("edges_per_task", [100_000, 40])
def test_components_match_plain_search(spark, edges_per_task):
    draw = random.Random(5)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(170)]
    links += [(i, i + 1) for i in range(1000, 1040)] + [(2000, i) for i in range(1990, 2060)]
    links += [(7, 7), (5000, 5000), *links[:9]]
    component = {node: node for link in links for node in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(component[a], component[b])
            changed |= component[a] != least or component[b] != least
            component[a] = component[b] = least
    linked = {node for a, b in links if a != b for node in (a, b)}
    rows = spark.createDataFrame([*links, (None, 3), (4, None)], "a long, b long").repartition(5)
    found = {r.node: r.component for r in connected_components(rows, edges_per_task).collect()}
    assert {node: found.get(node, node) for node in linked} == {node: component[node] for node in linked}
    assert found.keys() <= linked


def test_no_links_give_no_components(spark):
    links = spark.createDataFrame([], "a string, b string")
    assert connected_components(links).count() == 0
