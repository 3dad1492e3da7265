"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from queuelens.llm import tables
from queuelens.llm.jaccard import join
from queuelens.llm.jaccard.answers import compare_tiles, compute_intersection_sizes
from queuelens.llm.jaccard.index import generate_candidate_pairs
from queuelens.llm.jaccard.join import cluster_by_jaccard
from tests.llm.corpora import (
    index_by,
    documents,
    random_words,
    reference_connected_components,
    tokenize,
)


def brute_force(texts, threshold_pct=80):
    shingles = {}
    for doc_id, text in texts.items():
        words = tokenize(text)
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)) if words
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= threshold_pct * len(shingles[a] | shingles[b])
    ]
    roots = reference_connected_components(shingles, edges)
    degrees = Counter(doc_id for edge in edges for doc_id in edge)
    return {
        doc_id: (doc_id, len(shingles[doc_id]), roots[doc_id], degrees[doc_id])
        for doc_id in shingles
    }


@pytest.fixture(scope="module")
def texts():
    rng, word_lists = random.Random(5), []
    for group, length in enumerate((12, 30, 60, 110, 400)):
        variants = [random_words(group, length)]
        for _ in range(45):
            variant = list(rng.choice(variants[: rng.choice((1, 50))]))
            pos = rng.randrange(len(variant))
            variant[pos : pos + rng.randrange(3)] = random_words(
                rng.random(), rng.randrange(3)
            )
            variants.append(variant)
        word_lists += variants
    shared_prefix = random_words(10, 60)
    sliding_words = random_words(11, 400)
    threshold_words = random_words(12, 105)
    word_lists += [
        shared_prefix + random_words(20 + i, rng.randrange(3, 40)) for i in range(40)
    ]
    word_lists += [sliding_words[start : start + 100] for start in range(0, 300, 8)]
    # An overlap of 80 of 100 shingles meets the threshold exactly; 63 of 80 falls just below it.
    word_lists += [threshold_words[:104], threshold_words[:84], threshold_words[:67]]
    corpus = [" ".join(words) for words in word_lists]
    corpus += [
        None,
        "",
        " \t",
        "Two words",
        "two\nWORDS",
        "two",
        "É",
        "é",
        "a a a a a a a",
        "a a a a a",
    ]
    return dict(zip(rng.sample(range(-500, 500), len(corpus)), corpus))


def test_clusters_match_brute_force(session, texts):
    rows = [*texts.items(), *list(texts.items())[::7], (None, "two words")]
    actual = index_by(
        "doc_id", cluster_by_jaccard(documents(session, rows), block_sets=8)
    )
    assert actual == {doc_id: row[:3] for doc_id, row in brute_force(texts).items()}


def test_link_counts_match_brute_force_without_broadcasts(session, texts, monkeypatch):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", -1)
    monkeypatch.setattr("queuelens.llm.jaccard.index.ENTRIES_PER_BLOCK", 2)
    docs = documents(session, [*texts.items(), *list(texts.items())[::7]])
    result = cluster_by_jaccard(docs, threshold=0.6, count_links=True, block_sets=8)
    assert index_by("doc_id", result) == brute_force(texts, 60)


def test_long_texts_are_not_truncated_and_near_duplicates_scale_linearly(
    session, monkeypatch
):
    tile_row_counts = []

    def spy_compare_tiles(*args):
        tile_row_counts.append(args[-1].count())
        return compare_tiles(*args)

    monkeypatch.setattr(join, "compare_tiles", spy_compare_tiles)
    base_text = " ".join(random_words(1, 150))
    long_words = random_words(2, 100_000)
    texts = {doc_id: f"{base_text} own{doc_id}" for doc_id in range(1000)}
    texts |= {
        2000: " ".join(long_words),
        2001: " ".join(random_words(3, 5000) + long_words[5000:]),
    }
    texts[2002] = " ".join(long_words[:70_000] + random_words(4, 30_000))
    actual = index_by(
        "doc_id", cluster_by_jaccard(documents(session, texts), block_sets=20)
    )
    assert Counter(row.component_id for row in actual.values()) == {
        0: 1000,
        2000: 2,
        2002: 1,
    }
    assert sum(tile_row_counts) < 1100


def test_empty_input(session):
    assert cluster_by_jaccard(documents(session, [])).count() == 0


def test_intersection_sizes_match_numpy():
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.integers(0, 40, 30)).astype(np.uint64) for _ in range(12)]
    expected = np.array([[len(np.intersect1d(a, b)) for b in sets] for a in sets])
    assert (compute_intersection_sizes(sets) == expected).all()
    assert (compute_intersection_sizes(sets[:5], sets[5:]) == expected[:5, 5:]).all()


def test_candidate_pairs_are_exactly_those_within_both_size_bounds():
    rng = np.random.default_rng(0)
    sizes = rng.integers(10, 20, 90)
    max_sizes = rng.integers(8, 25, 90)
    pairs = [
        pair
        for chunk in generate_candidate_pairs(np.array([0, 40, 90]), sizes, max_sizes)
        for pair in zip(*chunk)
    ]
    assert sorted(pairs) == [
        (a, b)
        for a in range(90)
        for b in range(90)
        if (a < 40) == (b < 40)
        and sizes[b] <= min(sizes[a], max_sizes[a])
        and sizes[a] <= max_sizes[b]
    ]
