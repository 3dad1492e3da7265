"""Vector operations for NN-descent, computed on bounded blocks in double precision."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from queuelens.llm.batches import distinct, column_to_numpy, rebatch_by_group

TILE_KEY = ("group", "low", "high")
EDGE_SCHEMA = "source long, target long, cosine double"
ROWS_PER_BLOCK = 2048
EDGES_PER_BATCH = 500_000
# Cosines this close to the threshold may round either way, so the recall audit excludes them.
COSINE_TOLERANCE = 1e-12


def normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize finite, non-zero vectors of equal dimension into the rows of a matrix."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Scale first to avoid overflow and underflow when squaring the components.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]


def hyperplane_codes(
    tables: int, bits: int, seed: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute an LSH `code` for each vector and hash table from `bits` random hyperplanes."""
    for ids, unit_vectors in _iter_vector_blocks(batches):
        dim = unit_vectors.shape[1]
        planes = np.random.default_rng([seed, dim]).standard_normal(
            (dim, tables * bits)
        )
        codes = (unit_vectors @ planes > 0).reshape(len(ids), tables, bits) @ (
            1 << np.arange(bits)
        )
        yield pa.record_batch(
            {
                "vec_id": np.repeat(ids, tables),
                "length": np.full(codes.size, dim),
                "code": (codes * tables + np.arange(tables)).ravel(),
            }
        )


def propose_edges(
    neighbours: int, threshold: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare the vectors within each tile and yield candidate edges.

    Each vector emits all edges that meet `threshold`, plus its top `neighbours` above its `floor`.
    """
    for batch, offsets in rebatch_by_group(batches, TILE_KEY):
        ids, floors, is_high = (
            column_to_numpy(batch, name) for name in ("vec_id", "floor", "is_high")
        )
        is_diagonal = column_to_numpy(batch, "low") == column_to_numpy(batch, "high")
        edge_buffer, edge_count = [], 0
        for start, end in pairwise(offsets):
            unit_vectors = normalize_vectors(batch.column("vector")[start:end])
            cosines = unit_vectors @ unit_vectors.T
            sides = (
                np.arange(len(unit_vectors))
                if is_diagonal[start]
                else is_high[start:end]
            )
            cosines[sides[:, None] == sides] = -np.inf
            cutoff = floors[start:end, None]
            if len(unit_vectors) > neighbours:
                top_k_cutoff = np.partition(cosines, -neighbours - 1, axis=1)[
                    :, -neighbours - 1, None
                ]
                cutoff = np.maximum(cutoff, top_k_cutoff)
            sources, targets = np.nonzero((cosines > cutoff) | (cosines >= threshold))
            edge_buffer.append(
                (ids[start + sources], ids[start + targets], cosines[sources, targets])
            )
            edge_count += len(sources)
            if edge_count >= EDGES_PER_BATCH or end == offsets[-1]:
                columns = [
                    np.concatenate(column) for column in zip(*edge_buffer, strict=True)
                ]
                yield pa.record_batch(columns, ["source", "target", "cosine"])
                edge_buffer, edge_count = [], 0


def count_true_links(
    queries: pa.Table, threshold: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each query vector's links in each block by brute force, excluding self-matches."""
    query_blocks = list(_iter_vector_blocks(queries.to_batches()))
    for ids, unit_vectors in _iter_vector_blocks(batches):
        for query_ids, query_vectors in query_blocks:
            if query_vectors.shape[1] == unit_vectors.shape[1]:
                is_match = (
                    query_vectors @ unit_vectors.T >= threshold + COSINE_TOLERANCE
                )
                matched_rows = np.flatnonzero(is_match.any(axis=1))
                link_counts = (
                    is_match[matched_rows] & (query_ids[matched_rows, None] != ids)
                ).sum(axis=1)
                yield pa.record_batch(
                    {"source": query_ids[matched_rows], "true": link_counts}
                ).filter(link_counts > 0)


def _iter_vector_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield IDs and unit vectors in bounded blocks, each with a single vector dimension."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_BLOCK):
            rows = batch.slice(start, ROWS_PER_BLOCK)
            dims = pc.list_value_length(rows.column("vector")).to_numpy()
            for dim in distinct(dims):
                same_dim_rows = rows.filter(dims == dim)
                yield column_to_numpy(same_dim_rows, "vec_id"), normalize_vectors(
                    same_dim_rows.column("vector")
                )
