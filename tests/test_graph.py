import random
from itertools import pairwise

import pytest

from filmstrata.operators import graph
from filmstrata.scratch import OverwriteScratchTable
from tests.support import create_df, get_physical_plan, collect_tuples

MEMBERSHIPS_SCHEMA = "member bigint, group string"


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(1).sample(range(1000, 1300), 300)
    edges = [
        *pairwise(chain),
        *((500, spoke) for spoke in range(400, 450)),
        (9, 9),
        (8, None),
    ]
    components_df = graph.connected_components(
        create_df(spark, "a int, b int", edges * 2)
    )
    expected = [(node, 400) for node in [*range(401, 450), 500]]
    expected += [(node, 1000) for node in range(1001, 1300)]
    assert sorted(collect_tuples(components_df)) == expected


@pytest.mark.parametrize("iterations", [0, 3])
def test_pagerank_matches_reference_power_iteration(spark, iterations):
    edges = [(1, "a"), (2, "a"), (3, "a"), (3, "b"), (4, "b"), (5, "c")]
    nodes = {node for edge in edges for node in edge}
    neighbors = {
        n: [b if a == n else a for a, b in edges if n in (a, b)] for n in nodes
    }
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contribs = {
            n: sum(scores[src] / len(neighbors[src]) for src in neighbors[n])
            for n in nodes
        }
        scores = {n: 0.15 / len(nodes) + 0.85 * contribs[n] for n in nodes}

    pagerank_df = graph.membership_pagerank(
        create_df(spark, MEMBERSHIPS_SCHEMA, edges), iterations, 0.85
    )
    expected = [(n, len(neighbors[n]), pytest.approx(scores[n])) for n in range(1, 6)]
    assert sorted(collect_tuples(pagerank_df)) == expected


@pytest.mark.parametrize(
    ("steps", "tail_rows", "left"), [(200, 380, [394, 386, 370]), (9, 0, [12, 4])]
)
def test_membership_distances_has_no_depth_limit_and_prunes_edges(
    spark, monkeypatch, steps, tail_rows, left
):
    chain = [
        (member + step, f"g{member}") for member in range(steps) for step in (0, 1)
    ]
    memberships_df = create_df(
        spark, MEMBERSHIPS_SCHEMA, [*chain, (500, "g1"), (999, "apart")]
    )
    source_df = create_df(spark, "member bigint", [(0,)])
    edge_counts = []
    original_rewrite = OverwriteScratchTable.rewrite

    def spy_rewrite(scratch_table, edges, counter):
        stored_df, row_count = original_rewrite(scratch_table, edges, counter)
        edge_counts.append(row_count)
        return stored_df, row_count

    monkeypatch.setattr(OverwriteScratchTable, "rewrite", spy_rewrite)
    distances_df = graph.membership_distances(memberships_df, source_df, tail_rows)
    assert dict(collect_tuples(distances_df)) == {n: n for n in range(steps + 1)} | {
        500: 2,
        999: None,
    }
    assert edge_counts == left
    assert get_physical_plan(distances_df).count("FileScan") == 1
