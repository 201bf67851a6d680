"""Test connected components, PageRank and community detection against reference solutions."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from claimloom.definitions import load_sql_definition
from claimloom.operators.communities import find_communities
from claimloom.operators.components import connected_components
from claimloom.operators.pagerank import pagerank
from claimloom.providers.networks import provider_communities, provider_influence
from tests.support import make_df, collect_sorted_rows, fetch_sql_rows


def test_connected_components_of_chain_star_and_isolated_node(spark):
    chain = list(range(600))
    random.Random(0).shuffle(chain)
    edges = [
        *zip(chain, chain[1:]),
        *((1999, leaf) for leaf in range(1000, 1300)),
        (5000, 5000),
    ]
    components_df = connected_components(make_df(spark, "src int, dst int", edges * 2))
    assert Counter(
        collect_sorted_rows(components_df, "component", "component_size")
    ) == {
        (0, 600): 600,
        (1000, 301): 301,
        (5000, 1): 1,
    }


def test_connected_components_without_broadcasts(spark, without_broadcasts):
    edges_df = make_df(
        spark, "src string, dst string", [("b", "c"), ("d", "c"), ("e", "d"), ("", "x")]
    )
    component_by_node = dict(
        collect_sorted_rows(connected_components(edges_df), "node", "component")
    )
    assert component_by_node == {
        "": "",
        "x": "",
        "b": "b",
        "c": "b",
        "d": "b",
        "e": "b",
    }


def assert_matches_exact_pagerank(actual, edges):
    node_index = {
        node: i
        for i, node in enumerate(
            sorted({endpoint for edge in edges for endpoint in edge[:2]})
        )
    }
    transitions = np.zeros((len(node_index), len(node_index)))
    for src, dst, share in edges:
        transitions[node_index[dst], node_index[src]] = share
    transitions[:, transitions.sum(axis=0) == 0] = 1 / len(node_index)
    expected = np.linalg.solve(
        np.eye(len(node_index)) - 0.85 * transitions,
        np.full(len(node_index), 0.15 / len(node_index)),
    )
    nodes, scores, in_degrees = zip(*actual)
    expected_in_degrees = Counter(dst for _, dst, _ in edges)
    assert list(nodes) == list(node_index) and list(in_degrees) == [
        expected_in_degrees[node] for node in node_index
    ]
    assert np.abs(scores - expected).sum() < 1e-6 and sum(scores) == pytest.approx(1)


@pytest.mark.parametrize(
    "edges",
    [
        pytest.param([(0, 1, 1.0)], id="one edge"),
        pytest.param(
            [(0, 1, 1.0), (1, 0, 1.0), (2, 0, 0.25), (2, 3, 0.75)],
            id="cycle and dead end",
        ),
        pytest.param([(n, n + 1, 1.0) for n in range(12)], id="chain"),
    ],
)
def test_pagerank_matches_exact_solution_on_corner_cases(spark, edges):
    assert_matches_exact_pagerank(
        collect_sorted_rows(
            pagerank(make_df(spark, "src int, dst int, share double", edges))
        ),
        edges,
    )


def test_provider_influence_matches_exact_pagerank_of_referral_network(
    spark, small_dir
):
    referrals = fetch_sql_rows(small_dir, load_sql_definition("referral_edges"))
    edges = [(src, dst, share) for src, dst, _, share in referrals]
    assert_matches_exact_pagerank(
        collect_sorted_rows(provider_influence(spark, small_dir)), edges
    )


def test_ring_of_cliques_yields_one_community_per_clique(spark):
    cliques = [range(start, start + 5) for start in range(0, 30, 5)]
    edges = [(a, b, 1) for clique in cliques for a, b in combinations(clique, 2)]
    edges += [(clique[-1], (clique[-1] + 1) % 30, 1) for clique in cliques] + [
        (30, 31, 9)
    ]
    communities_df = find_communities(
        make_df(spark, "src int, dst int, weight long", edges)
    )
    assignments = collect_sorted_rows(
        communities_df, "node", "community", "community_size", "inside_share"
    )
    assert [community for _, community, _, _ in assignments] == [
        node // 5 * 5 for node in range(32)
    ]
    assert assignments[:2] == [(0, 0, 5, 0.8), (1, 0, 5, 1.0)]


def test_community_detection_does_not_oscillate_on_bipartite_graphs(spark):
    edges = [
        (base + a, base + b, 1)
        for base in (0, 10)
        for a in range(3)
        for b in range(3, 6)
    ]
    communities_df = find_communities(
        make_df(spark, "src int, dst int, weight long", edges)
    )
    assert Counter(collect_sorted_rows(communities_df, "community")) == {
        (0,): 6,
        (10,): 6,
    }


def test_provider_communities_have_high_modularity(spark, medium_dir):
    edges = fetch_sql_rows(medium_dir, load_sql_definition("shared_patient_network"))
    community_by_npi = dict(
        collect_sorted_rows(
            provider_communities(spark, medium_dir), "npi", "community_id"
        )
    )
    assert set(community_by_npi) == {npi for edge in edges for npi in edge[:2]}
    volumes, internal_weight = Counter(), 0
    for src, dst, weight, _ in edges:
        volumes.update({community_by_npi[src]: weight})
        volumes.update({community_by_npi[dst]: weight})
        internal_weight += 2 * weight * (community_by_npi[src] == community_by_npi[dst])
    total_volume = volumes.total()
    assert (
        internal_weight / total_volume
        - sum((volume / total_volume) ** 2 for volume in volumes.values())
        > 0.65
    )
