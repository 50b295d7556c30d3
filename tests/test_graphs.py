"""Connected components and root resolution handle paths of any length."""

from collections import defaultdict
from random import Random

import pytest

from tests.compare import assert_rows, collect_rows, run_sql
from tests.rows import make_df
from tillhouse.operators.graphs import connected_components, resolve_roots
from tillhouse.plans.devices import device_user_groups
from tillhouse.plans.devices_sql import DEVICE_USER_LINKS


def brute_force_components(edges: list[tuple]) -> list[tuple]:
    adjacency = defaultdict(set)
    for mid, uid in edges:
        device, neighbour = ("mid", mid), ("uid", uid) if uid else ("mid", mid)
        adjacency[device].add(neighbour)
        adjacency[neighbour].add(device)
    rows, unvisited = [], set(adjacency)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in adjacency[node]
            } - component
        unvisited -= component
        devices = [node_id for node_type, node_id in component if node_type == "mid"]
        rows += [
            (mid, min(devices), len(devices), len(component) - len(devices))
            for mid in devices
        ]
    return rows


@pytest.mark.parametrize("shop", ["sample", "awkward"])
def test_device_groups_match_breadth_first_search(spark, test_data, awkward_dir, shop):
    data_dir = str(test_data / "sf0.01") if shop == "sample" else awkward_dir
    edges = collect_rows(run_sql(DEVICE_USER_LINKS, data_dir))
    assert_rows(device_user_groups(spark, data_dir), brute_force_components(edges))


def test_long_chain_and_star_form_two_components(spark):
    chain = Random(4).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
    ]
    expected = [(node, 0) for node in range(1, 300)] + [
        (n, 500) for n in (*range(501, 600), 999)
    ]
    assert_rows(connected_components(make_df(spark, "a long, b long", edges)), expected)


def test_resolve_roots_handles_long_chains_and_cycles(spark):
    chain = [(0, None), *((node, node - 1) for node in range(1, 130))]
    unknown_parent = [(200, 999), (201, 200)]
    cyclic = [(300, 300), (301, 302), (302, 303), (303, 301), (304, 303)]
    roots_df = resolve_roots(
        make_df(spark, "id long, parent long", chain + unknown_parent + cyclic)
    )
    expected = [(node, 0, node) for node, _ in chain] + [(200, 200, 0), (201, 200, 1)]
    assert_rows(
        roots_df.drop("parent"), expected + [(node, None, None) for node, _ in cyclic]
    )
