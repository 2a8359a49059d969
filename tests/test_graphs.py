"""Test link traversal and connected components against pure-Python reference implementations."""

import random
from collections import defaultdict

import pytest

from floodgauge.operators.graph import connected_components, follow_links
from floodgauge.plans.zones import name_address_groups
from floodgauge.sources.tables import read_table
from tests.builders import collect_sorted, table

EDGE_SCHEMA = "source bigint, target bigint"


def reference_components(edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    unvisited = set(neighbours)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - component
        unvisited -= component
        yield component


@pytest.mark.parametrize("max_hops", [None, 5, 8])
def test_follow_links_resolves_terminal_nodes(spark, max_hops):
    rng = random.Random(4)
    links = {node: node + 1 for node in range(70)}
    links |= {node: rng.randrange(100, 170) for node in range(100, 160)}
    links |= {200: 200, 201: 202, 202: 201, 203: 201}

    def find_terminal(node):
        for hops in range(1, (max_hops or len(links)) + 1):
            node = links[node]
            if node not in links:
                return node, hops
        return None, None

    result_df = follow_links(table(spark, EDGE_SCHEMA, links.items()), max_hops)
    assert collect_sorted(result_df) == sorted(
        (node, *find_terminal(node)) for node in links
    )


def test_components_of_paths_stars_and_loops(spark):
    rng = random.Random(5)
    path = rng.sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((150, n) for n in range(100, 200)), (300, 300)]
    edges += [(rng.randrange(400, 520), rng.randrange(400, 520)) for _ in range(70)]
    expected = [
        (node, min(component))
        for component in reference_components(edges)
        for node in component
    ]
    assert collect_sorted(
        connected_components(table(spark, EDGE_SCHEMA, edges))
    ) == sorted(expected)


def test_empty_graphs(spark):
    assert follow_links(table(spark, EDGE_SCHEMA, [])).isEmpty()
    assert connected_components(table(spark, EDGE_SCHEMA, [])).isEmpty()


@pytest.mark.parametrize("data", ["fleet", "rough_fleet"])
def test_name_groups_match_reference_components(spark, request, data):
    data_dir = request.getfixturevalue(data)

    def make_name_node(text):
        return "name", text.encode().lower().decode().removesuffix(".") + "."

    edges = []
    for record in read_table(spark, data_dir, "zone_records").collect():
        if record.rtype.upper() == "CNAME":
            edges.append(
                (make_name_node(record.owner_name), make_name_node(record.rdata))
            )
        elif record.rtype.upper() in ("A", "AAAA") and record.rdata:
            edges.append(
                (make_name_node(record.owner_name), ("address", record.rdata.lower()))
            )
    expected = []
    for component in reference_components(edges):
        names = [value for node_type, value in component if node_type == "name"]
        expected += [
            (name, min(names), len(names), len(component) - len(names))
            for name in names
        ]
    assert collect_sorted(name_address_groups(spark, data_dir)) == sorted(expected)
