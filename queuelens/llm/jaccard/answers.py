"""Exact Jaccard verification per tile, computed incrementally from a similar pivot set."""

from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from queuelens.llm.batches import distinct, find, column_to_numpy, rebatch_by_group
from queuelens.llm.jaccard.shingles import hash_shingles
from queuelens.llm.tables import broadcast_if_small
from queuelens.llm.words import rebatch_by_text_size

TILE_KEY = ("group", "low", "high")
SHINGLES_PER_CHUNK = 2048


def compare_tiles(
    texts: DataFrame, threshold: Fraction, shingle_words: int, seats: DataFrame
) -> DataFrame:
    """Compare the two blocks of each tile, or a single-block tile with itself.

    `seats` is a materialized table that assigns each (`doc_id`, `variant`), representing `copies`
    documents, to a tile and a side (`is_high`). Instead of pairs, returns one row per linked member
    of each tile: `root`, the smallest id reachable within the tile, and its number of `links` there.
    """
    assigned_texts = texts.join(broadcast_if_small(seats), ["doc_id", "variant"])
    deduplicated = assigned_texts.repartition(*TILE_KEY).dropDuplicates(
        [*TILE_KEY, "doc_id"]
    )
    return deduplicated.sortWithinPartitions(*TILE_KEY, "doc_id").mapInArrow(
        partial(_compare_tiles, threshold, shingle_words),
        "doc_id long, root long, links long",
    )


def compute_intersection_sizes(
    probes: Sequence[np.ndarray], targets: Sequence[np.ndarray] | None = None
) -> np.ndarray:
    """Return the intersection size of each probe with each of `targets` (default: the probes).

    Only the first probe, the pivot, is intersected directly. Sizes for the other probes are derived
    from the pivot's by correcting for the few shingles in which they differ from it.
    """
    pivot = probes[0]
    probe_diffs = [np.setxor1d(probe, pivot, assume_unique=True) for probe in probes]
    diff_shingles = np.sort(np.concatenate(probe_diffs))
    if targets is None:
        target_diffs = probe_diffs
        common = distinct(diff_shingles[1:][diff_shingles[1:] == diff_shingles[:-1]])
    else:
        target_diffs = [
            np.setxor1d(target, pivot, assume_unique=True) for target in targets
        ]
        common = distinct(np.concatenate(target_diffs))
        common = common[find(diff_shingles, common) >= 0]

    def compute_pivot_overlaps(
        sets: Sequence[np.ndarray], diffs: Sequence[np.ndarray]
    ) -> np.ndarray:
        return (_set_sizes(sets) + len(pivot) - _set_sizes(diffs)) // 2

    # A pivot shingle missing from a probe reduces the overlap unless the target lacks it too.
    # A probe shingle outside the pivot increases the overlap if the target also contains it.
    missing_counts = len(pivot) - compute_pivot_overlaps(probes, probe_diffs)
    overlaps = (
        compute_pivot_overlaps(targets or probes, target_diffs)
        - missing_counts[:, None]
    )
    for start in range(0, len(common), SHINGLES_PER_CHUNK):
        chunk = common[start : start + SHINGLES_PER_CHUNK]
        overlaps += (
            _incidence_matrix(probe_diffs, chunk)
            @ _incidence_matrix(target_diffs, chunk).T
        ).astype(np.int64)
    if targets is None:
        np.fill_diagonal(overlaps, _set_sizes(probes))
    return overlaps


def _set_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    return np.array([len(shingles) for shingles in sets])


def _incidence_matrix(sets: Sequence[np.ndarray], shingles: np.ndarray) -> np.ndarray:
    """Return a 0/1 membership matrix of `sets` by `shingles`, which must be sorted."""
    rows = np.repeat(np.arange(len(sets)), _set_sizes(sets))
    columns = find(shingles, np.concatenate(sets))
    matrix = np.zeros((len(sets), len(shingles)), np.float32)
    matrix[rows[columns >= 0], columns[columns >= 0]] = 1
    return matrix


def _compare_tiles(
    threshold: Fraction, shingle_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in rebatch_by_group(rebatch_by_text_size(batches), TILE_KEY):
        doc_ids, copies, is_high = (
            column_to_numpy(batch, name) for name in ("doc_id", "copies", "is_high")
        )
        shingles = hash_shingles(batch.column("text"), shingle_words)
        is_diagonal = column_to_numpy(batch, "low") == column_to_numpy(batch, "high")
        roots = doc_ids.copy()
        link_counts = np.zeros(len(doc_ids), np.int64)
        for start, end in pairwise(offsets):
            rows = np.arange(start, end)
            if not (is_diagonal[start] or 0 < is_high[rows].sum() < len(rows)):
                continue
            adjacency = _build_adjacency_matrix(
                [distinct(shingles[row]) for row in rows], is_high[rows], threshold
            )
            link_counts[rows] = adjacency @ copies[rows]
            roots[rows] = doc_ids[rows[_label_components(adjacency)]]
        yield pa.record_batch(
            {"doc_id": doc_ids, "root": roots, "links": link_counts}
        ).filter(link_counts > 0)


def _build_adjacency_matrix(
    sets: list[np.ndarray], is_high: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the symmetric adjacency matrix of links across a tile's blocks, or within its only one."""
    low_rows, high_rows = np.flatnonzero(~is_high), np.flatnonzero(is_high)
    overlaps = compute_intersection_sizes(
        [sets[i] for i in low_rows], [sets[i] for i in high_rows] or None
    )
    high_rows, sizes = high_rows if len(high_rows) else low_rows, _set_sizes(sets)
    union_sizes = sizes[low_rows, None] + sizes[high_rows] - overlaps
    adjacency = np.zeros((len(sets), len(sets)), bool)
    adjacency[np.ix_(low_rows, high_rows)] = (
        overlaps * threshold.denominator >= union_sizes * threshold.numerator
    )
    np.fill_diagonal(adjacency, False)
    return adjacency | adjacency.T


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row with the lowest index in its connected component, using breadth-first search."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    for root in np.flatnonzero(unvisited):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
