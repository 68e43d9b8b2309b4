"""Tests for graph results that SQL alone cannot verify, and for edge-case topologies."""

import heapq
import itertools
from random import Random

import numpy as np
import pytest

from delaycast.graph import queries
from delaycast.graph.communities import power_iteration_communities
from delaycast.graph.components import connected_components
from delaycast.graph.neighbourhoods import triangle_counts
from delaycast.graph.paths import shortest_paths, transitive_closure
from delaycast.graph.ranking import pagerank
from delaycast.sources.tables import create_small_dataframe
from tests.support import column, group_rows, collect_rows, read_table_rows


def create_edges_df(spark, pairs):
    return create_small_dataframe(
        spark, [(*pair, 1.0) for pair in pairs], "src bigint, dst bigint, weight double"
    )


def follower_vertex_ids(data_dir):
    return {
        row[endpoint]
        for row in read_table_rows(data_dir, "followers")
        for endpoint in ("src", "dst")
    }


def test_named_subgraph_pagerank_is_within_one_percent_of_exact(
    spark, data_dir, reported
):
    named_user_ids = {
        row["user_id"]
        for row in read_table_rows(data_dir, "travelers")
        if row["full_name"]
    }
    vertex_index = {
        user_id: i
        for i, user_id in enumerate(
            sorted(named_user_ids & follower_vertex_ids(data_dir))
        )
    }
    transition_matrix = np.zeros((len(vertex_index), len(vertex_index)))
    for row in read_table_rows(data_dir, "followers"):
        if row["src"] in vertex_index and row["dst"] in vertex_index:
            transition_matrix[vertex_index[row["dst"]], vertex_index[row["src"]]] = 1
    transition_matrix /= np.maximum(transition_matrix.sum(axis=0), 1)
    exact_scores = np.linalg.solve(
        np.eye(len(vertex_index)) - 0.85 * transition_matrix,
        np.full(len(vertex_index), 0.15),
    )
    ranks = collect_rows(
        queries.named_subgraph_rank(spark, data_dir).orderBy("user_id")
    )
    assert column(ranks, "user_id").tolist() == list(vertex_index)
    assert np.allclose(column(ranks, "score"), exact_scores, rtol=0.001 / 0.15, atol=0)
    assert reported("rank_named_accounts")[0]["highest"][0]["user_id"] == 42


def test_connected_components_of_long_chains(spark):
    ids = Random(1).sample(range(-5000, 5000), 4000)
    chains = [ids[:2500], ids[2500:]]
    edges_df = create_edges_df(
        spark, [pair for chain in chains for pair in itertools.pairwise(chain)]
    )
    expected = {
        vertex: min_id
        for chain in chains
        for min_id in [min(chain)]
        for vertex in chain
    }
    assert dict(connected_components(edges_df).collect()) == expected


def test_shortest_paths_fall_back_to_min_id_when_source_is_missing(spark):
    distances_df = shortest_paths(
        create_edges_df(spark, [(2, 3), (3, 4), (5, 2)]), source=42
    )
    assert dict(distances_df.collect()) == {2: 0, 3: 1, 4: 2, 5: np.inf}


def dijkstra(edges, source):
    out_edges = group_rows(edges, 0)
    distances = {vertex: np.inf for edge in edges for vertex in edge[:2]}
    queue = [(0.0, source)]
    while queue:
        distance, vertex = heapq.heappop(queue)
        if distance < distances[vertex]:
            distances[vertex] = distance
            for _, dst, weight in out_edges.get(vertex, []):
                heapq.heappush(queue, (distance + weight, dst))
    return distances


def test_shortest_paths_converge_quickly_on_chains_and_cycles(spark, reported):
    random = Random(3)
    chain = list(itertools.pairwise(range(2001)))
    reverse_edges = [(dst, src) for src, dst in chain[1000:]]
    cycle = list(itertools.pairwise([500, *range(3000, 3300), 3000]))
    pairs = [*chain, *reverse_edges, *cycle, (700, 720), (9, 9), (-1, 0)]
    edges = [(*pair, random.choice([0.0, random.random()])) for pair in pairs]
    edges_df = create_small_dataframe(
        spark, edges, "src bigint, dst bigint, weight double"
    )
    assert dict(shortest_paths(edges_df, 0).collect()) == pytest.approx(
        dijkstra(edges, 0), rel=1e-12
    )
    assert reported("shortest_paths")[0]["frontier_passes"] < 40


def test_recovers_planted_communities(spark):
    random = Random(2)
    intra_community_edges = [
        (a, a // 40 * 40 + random.randrange(40)) for a in range(160) for _ in range(8)
    ]
    noise_edges = [(random.randrange(160), random.randrange(160)) for _ in range(30)]
    assignments = collect_rows(
        power_iteration_communities(
            create_edges_df(spark, intra_community_edges + noise_edges), k=4
        )
    )
    actual = sorted(
        sorted(column(rows, "id"))
        for rows in group_rows(assignments, "community").values()
    )
    assert actual == np.arange(160).reshape(4, 40).tolist()


def test_assigns_every_account_to_a_community(spark, data_dir, reported):
    assignments = collect_rows(queries.follower_communities(spark, data_dir))
    assert sorted(column(assignments, "user_id")) == sorted(
        follower_vertex_ids(data_dir)
    )
    assert reported("power_iteration_communities")[0]["modularity"] > 0.1


@pytest.mark.parametrize(
    "job",
    [
        pagerank,
        connected_components,
        triangle_counts,
        transitive_closure,
        power_iteration_communities,
        lambda edges_df: shortest_paths(edges_df, 42),
    ],
)
def test_empty_graph_returns_empty_result(spark, job):
    assert job(create_edges_df(spark, [])).isEmpty()


def test_transitive_closure_of_long_chain_is_exact(spark):
    chain_df = spark.range(150).selectExpr("id AS src", "id + 1 AS dst")
    pairs = sorted(map(tuple, transitive_closure(chain_df).collect()))
    assert pairs == list(itertools.combinations(range(151), 2))
