"""Tests for connected components, using breadth-first search as the reference implementation."""

import random
from collections import defaultdict
from itertools import pairwise

from tests.support import make_account, balance, customer, rows, write_bank
from twinledger.operators.graph import connected_components
from twinledger.plans.risk.queries import linked_customer_groups
from twinledger.sources.scratch import Scratch


def brute_force_components(edges: list[tuple[int, int]]) -> set[frozenset]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    components, unvisited = set(), set(neighbours)
    while unvisited:
        component = frontier = {unvisited.pop()}
        while (
            frontier := {
                neighbour for node in frontier for neighbour in neighbours[node]
            }
            - component
        ):
            component = component | frontier
        components.add(frozenset(component))
        unvisited -= component
    return components


def test_components_match_bfs_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [
        *pairwise(range(10_000, 30_000)),
        *((1000, leaf) for leaf in range(1001, 1200)),
        (-(2**63), 2**63 - 1),
    ]
    edges += [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(160)]
    components = defaultdict(set)
    with Scratch(spark) as scratch:
        for node, label in connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint"), scratch
        ).collect():
            components[label].add(node)
    assert all(label in component for label, component in components.items())
    assert set(map(frozenset, components.values())) == brute_force_components(edges)


def test_links_only_known_customers_sharing_an_account(spark, tmp_path):
    bank = write_bank(
        tmp_path,
        customers=[customer(customer_id) for customer_id in range(1, 6)],
        deposit_accounts=[
            make_account("A", 2),
            make_account("A", 3, closed="2021-01-01"),
            make_account("B", 3),
            make_account("B", 404),
        ],
        loan_accounts=[
            make_account("L", 1),
            make_account("L", 2),
            make_account("L", 2),
            make_account("A", 4),
            make_account("A", 404),
        ],
        loan_balances=[
            balance("2025-06-30", "L", 10, debt_group=group) for group in (1, 4)
        ],
    )
    assert rows(linked_customer_groups(spark, bank)) == [
        (1, 1, 3, 20, 4),
        (2, 1, 3, 20, 4),
        (3, 1, 3, 20, 4),
        (4, 4, 1, 0, 0),
        (5, 5, 1, 0, 0),
    ]
