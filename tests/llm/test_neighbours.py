"""Test embedding deduplication against a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest

from queuelens.llm.neighbours.descent import (
    NNDescentConfig,
    find_embedding_near_duplicates,
)
from tests.llm.corpora import index_by, reference_connected_components, make_df

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((300, 24))
    cluster_sizes = [90, 20, *[2] * 40, *[1] * 258]
    noisy_points = np.repeat(
        centroids, cluster_sizes, axis=0
    ) + 0.12 * rng.standard_normal((sum(cluster_sizes), 24))
    angles = np.arange(12)[:, None] * 0.2
    arc_points = np.hstack([np.cos(angles), np.sin(angles), np.zeros((12, 22))])
    return rng.permutation(
        np.vstack([noisy_points, arc_points, *[noisy_points[:1]] * 150])
    )


def test_recovers_clusters_larger_than_neighbour_lists_and_blocks(session, vectors):
    df = make_df(session, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    result = find_embedding_near_duplicates(df, NNDescentConfig(block_size=40))
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= 0.95) & ~np.eye(
        len(normalized), dtype=bool
    )
    roots = reference_connected_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    assert index_by("vec_id", result.vectors) == {
        vec_id: (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in roots.items()
    }
    assert result.recall == 1
    assert all(
        adjacency[source, target] for source, target, _ in result.links.collect()
    )


def find_similar_pairs(vectors):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return set(
        map(tuple, np.argwhere(np.triu(normalized @ normalized.T >= 0.95, 1)).tolist())
    )


def test_single_seeding_pass_finds_all_pairs_in_dense_region(session):
    rng = np.random.default_rng(1)
    dense_region = 1 + 0.4 * rng.standard_normal((400, 64))
    embeddings = np.vstack(
        [dense_region, dense_region[:100] + 0.05 * rng.standard_normal((100, 64))]
    )
    df = make_df(session, enumerate(embeddings.tolist()), EMBEDDINGS_SCHEMA)
    result = find_embedding_near_duplicates(
        df, NNDescentConfig(block_size=32, max_steps=0)
    )
    assert {link[:2] for link in result.links.collect()} == find_similar_pairs(
        embeddings
    )


def test_repeats_seeding_until_min_recall_is_met(session):
    rng = np.random.default_rng(2)
    near_duplicates = np.tile(
        rng.standard_normal((40, 64)), (2, 1)
    ) + 0.15 * rng.standard_normal((80, 64))
    df = make_df(session, enumerate(near_duplicates.tolist()), EMBEDDINGS_SCHEMA)
    weak_seeding_config = NNDescentConfig(
        neighbours=1, block_size=32, tables=1, min_recall=1
    )
    result = find_embedding_near_duplicates(df, weak_seeding_config)
    assert {link[:2] for link in result.links.collect()} == find_similar_pairs(
        near_duplicates
    )


def test_recall_audit_warns_on_incomplete_graph(session, vectors):
    df = make_df(session, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    with pytest.warns(UserWarning, match="recall"):
        result = find_embedding_near_duplicates(
            df, NNDescentConfig(block_size=8, tables=1, max_steps=0)
        )
    assert 0 < result.recall < 0.9


def test_recall_audit_expands_sample_when_links_are_rare(session):
    rng = np.random.default_rng(3)
    embeddings = rng.standard_normal((200, 64))
    embeddings[:8] = embeddings[8:16] + 0.25 * rng.standard_normal((8, 64))
    df = make_df(session, enumerate(embeddings.tolist()), EMBEDDINGS_SCHEMA)
    with pytest.warns(UserWarning, match="recall"):
        result = find_embedding_near_duplicates(
            df, NNDescentConfig(block_size=4, tables=1, audit_size=7, max_steps=0)
        )
    assert (
        0
        < result.recall
        == pytest.approx(result.links.count() / len(find_similar_pairs(embeddings)))
    )


def test_recall_is_none_without_links(session):
    df = make_df(session, enumerate(np.eye(5).tolist()), EMBEDDINGS_SCHEMA)
    assert find_embedding_near_duplicates(df).recall is None


@pytest.mark.parametrize("threshold", [0.8, 0.95])
@pytest.mark.parametrize("size", [10**6, 5 * 10**6, 10**8])
def test_seeding_miss_probability_is_bounded_at_every_size(size, threshold):
    num_tables, num_bits = NNDescentConfig(threshold).seeding(size)
    miss_probability = 1 - (1 - math.acos(threshold) / math.pi) ** num_bits
    assert miss_probability**num_tables <= 0.001 < miss_probability ** (num_tables - 1)


def test_edge_cases(session):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_vectors = [
        [1.0, 1.0],
        [1e300, 1e300],
        [1e-300, 1e-300],
        [1.0, 1.0],
        [1.0, 1.0, 0.0],
        [-1.0, -1.0],
    ]
    rows = [
        *enumerate(valid_vectors + invalid_vectors),
        (0, [1.0, 1.0]),
        (0, None),
        (None, [1.0, 1.0]),
    ]
    actual = index_by(
        "vec_id",
        find_embedding_near_duplicates(
            make_df(session, rows, EMBEDDINGS_SCHEMA)
        ).vectors,
    )
    assert actual == {
        vec_id: (vec_id, 3, 0, vec_id == 0) if vec_id < 4 else (vec_id, 0, vec_id, True)
        for vec_id in range(18)
    }


def test_empty_input(session):
    result = find_embedding_near_duplicates(make_df(session, [], EMBEDDINGS_SCHEMA))
    assert (result.vectors.count(), result.recall) == (0, None)
