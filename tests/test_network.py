"""Compare graph jobs with single-machine algorithms on the reply network and edge-case graphs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.support import (
    create_df,
    plans_run,
    get_shared_data_dir,
    run_reference_sql,
    collect_sorted_tuples,
)
from threadlake.operators.graphs.cores import core_numbers
from threadlake.plans.network import replies

EDGE_SCHEMA = {
    "source": "string",
    "target": "string",
    "replies": "bigint",
    "replies_back": "bigint",
}


def make_edge_case_graph():
    """Return the edge weights of a graph with five edge-case components.

    The components are a directed cycle with one incoming edge, a bidirectional path in ID order,
    a star, a clique and a reciprocal pair.
    """
    weights = {(f"ring{n}", f"ring{(n + 1) % 14}"): 1 for n in range(14)} | {
        ("feeder", "ring0"): 1
    }
    for n in range(20):
        weights[f"path{n:02}", f"path{n + 1:02}"] = weights[
            f"path{n + 1:02}", f"path{n:02}"
        ] = 2
    weights |= {(f"leaf{n}", "hub"): n + 1 for n in range(40)}
    weights |= dict.fromkeys(combinations([f"clique{n}" for n in range(6)], 2), 3)
    return weights | {("", "\U0001f642"): 1, ("\U0001f642", ""): 5}


@pytest.fixture(scope="module", params=["awkward", "sf0.01"])
def weights(request):
    if request.param == "awkward":
        return make_edge_case_graph()
    edges = collect_sorted_tuples(
        run_reference_sql("reply_network", get_shared_data_dir(request.param))
    )
    return {(source, target): weight for source, target, weight, *_ in edges}


def create_edges_df(spark, weights):
    rows = [
        (*edge, weight, weights.get(edge[::-1], 0)) for edge, weight in weights.items()
    ]
    return create_df(spark, EDGE_SCHEMA, rows)


def build_adjacency(edges):
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return adjacency


def find_reachable_nodes(start, adjacency):
    visited, frontier = set(), {start}
    while frontier:
        visited |= frontier
        frontier = set().union(*(adjacency[node] for node in frontier)) - visited
    return visited


def test_pagerank_matches_linear_system_solution(spark, weights):
    authors = sorted(build_adjacency(weights))
    weight_matrix = np.zeros((len(authors), len(authors)))
    for (source, target), weight in weights.items():
        weight_matrix[authors.index(target), authors.index(source)] = weight
    weight_matrix[:, weight_matrix.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(authors)) - 0.85 * weight_matrix / weight_matrix.sum(
        axis=0
    )
    expected = np.linalg.solve(coefficients, np.full(len(authors), 0.15 / len(authors)))
    scores = dict(
        collect_sorted_tuples(replies.attention(create_edges_df(spark, weights)))
    )
    assert scores == pytest.approx(dict(zip(authors, expected)), rel=1e-6)


def test_connected_components_match_bfs(spark, weights):
    mutual_adjacency = build_adjacency(
        edge for edge in weights if edge[::-1] in weights
    )
    components = {
        author: find_reachable_nodes(author, mutual_adjacency)
        for author in build_adjacency(weights)
    }
    expected = sorted(
        (author, min(component), len(component))
        for author, component in components.items()
    )
    assert (
        collect_sorted_tuples(replies.mutual_groups(create_edges_df(spark, weights)))
        == expected
    )


def test_core_numbers_match_peeling_algorithm(spark, weights):
    adjacency = build_adjacency(weights)
    remaining = build_adjacency(weights)
    core = 0
    expected = []
    while remaining:
        author = min(remaining, key=lambda node: len(remaining[node]))
        core = max(core, len(remaining[author]))
        expected.append((author, len(adjacency[author]), core))
        for neighbour in remaining.pop(author):
            remaining[neighbour].remove(author)
    assert collect_sorted_tuples(
        replies.cores(create_edges_df(spark, weights))
    ) == sorted(expected)
    assert collect_sorted_tuples(
        core_numbers(create_edges_df(spark, weights), many_links=0)
    ) == sorted(expected)


def test_detected_communities_are_modular_connected_and_deterministic(spark, weights):
    edges_df = create_edges_df(spark, weights)
    rows = collect_sorted_tuples(replies.circles(edges_df))
    assert collect_sorted_tuples(replies.circles(edges_df.repartition(5))) == rows

    adjacency = build_adjacency(weights)
    weighted_degrees = Counter()
    members = defaultdict(set)
    for edge, weight in weights.items():
        weighted_degrees.update(dict.fromkeys(edge, weight))
    assert [row[:2] for row in rows] == sorted(weighted_degrees.items())
    for author, _, community, _ in rows:
        members[community].add(author)
    for _, _, community, size in rows:
        assert (community, size) == (min(members[community]), len(members[community]))

    assert all(
        authors <= find_reachable_nodes(community, adjacency)
        for community, authors in members.items()
    )

    def compute_modularity(groups):
        total_weight = sum(weights.values())
        internal_weight = sum(
            n for group in groups for edge, n in weights.items() if set(edge) <= group
        )
        volumes = (sum(map(weighted_degrees.get, group)) for group in groups)
        return internal_weight / total_weight - sum(
            (volume / (2 * total_weight)) ** 2 for volume in volumes
        )

    if "hub" in adjacency:
        # The star holds most of the edge weight, so no graph partition has much higher
        # modularity than the connected components.
        components = {
            frozenset(find_reachable_nodes(author, adjacency)) for author in adjacency
        }
        assert (
            compute_modularity(members.values())
            >= compute_modularity(components) - 0.02
        )
    else:
        assert compute_modularity(members.values()) >= 0.3


@pytest.mark.parametrize("per_author", [10, 20, 50, 200])
def test_detects_planted_communities_across_densities(spark, per_author):
    rng, weights = random.Random(0), Counter()
    for author in [*range(2000)] * per_author:
        community_peer = author // 200 * 200 + rng.randrange(200)
        if (
            target := community_peer if rng.random() < 0.95 else rng.randrange(2000)
        ) != author:
            weights[str(author), str(target)] += 1
    rows = collect_sorted_tuples(replies.circles(create_edges_df(spark, weights)))
    community_by_author = {row[0]: row[2] for row in rows}
    volumes = Counter()
    total_weight = weights.total()
    for _, weighted_degree, community, _ in rows:
        volumes[community] += weighted_degree
    internal_weight = sum(
        weight
        for (a, b), weight in weights.items()
        if community_by_author[a] == community_by_author[b]
    )
    assert (
        internal_weight / total_weight
        - sum((volume / (2 * total_weight)) ** 2 for volume in volumes.values())
        >= 0.7
    )


def count_broadcast_plans(spark, job):
    edges_df = create_edges_df(
        spark, {("a", "b"): 2, ("b", "a"): 1, ("b", "c"): 1, ("d", "e"): 1}
    )
    with plans_run(spark) as plans:
        assert len(job(edges_df).collect()) == 5
    return sum("BroadcastExchange" in plan for plan in plans)


@pytest.mark.parametrize("job", [replies.circles, replies.mutual_groups, replies.cores])
def test_graph_grouping_jobs_do_not_broadcast(spark, job):
    assert count_broadcast_plans(spark, job) == 0


def test_pagerank_does_not_broadcast(spark):
    assert count_broadcast_plans(spark, replies.attention) == 0


def test_core_numbers_converge_quickly_on_long_path(spark):
    path_weights = dict.fromkeys(((str(n), str(n + 1)) for n in range(10_000)), 1)
    with plans_run(spark) as plans:
        cores = collect_sorted_tuples(
            replies.cores(create_edges_df(spark, path_weights | {("10000", "9000"): 1}))
        )
    assert all(core == (1 if int(node) < 9000 else 2) for node, _, core in cores)
    assert len(cores) == 10_001 and len(plans) < 100


@pytest.mark.parametrize(
    "job",
    [
        replies.attention,
        replies.mutual_groups,
        replies.cores,
        replies.circles,
        replies.clustering,
    ],
)
def test_empty_graph_returns_no_rows(spark, job):
    assert job(create_edges_df(spark, {})).isEmpty()
