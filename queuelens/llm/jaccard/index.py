"""Inverted prefix index with posting lists blocked by set size and pruned by position.

Shingles are sorted by ascending frequency. If the first shingle two sets share is at position p in
a set of size n, their overlap is at most n - p. This gives each entry a maximum partner size,
`reach`, which decreases as p grows. In a block of equal-sized sets sorted by position, a probe
therefore scans only the leading entries whose `reach` is at least its own size.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuelens.llm.batches import (
    slice_by_budget,
    distinct,
    expand_ranges,
    column_to_numpy,
    find_run_starts,
    rebatch_by_group,
)
from queuelens.llm.jaccard.shingles import hash_shingles
from queuelens.llm.tables import (
    Materializer,
    broadcast_if_small,
    repartition_and_sort,
    replicate_to_tiles,
)
from queuelens.llm.words import rebatch_by_text_size

# Count shingles in 2 ** 20 buckets by their top bits, so the rank table takes 4 MB at any scale.
SKETCH_BUCKET_BITS = 20
SKETCH_BUCKET_SHIFT = np.uint64(64 - SKETCH_BUCKET_BITS)
SKETCH_SLICES = 16
ENTRIES_PER_BLOCK = 2048
POSTING_LIST_KEY = ("shingle", "low", "high")


def find_candidate_cluster_pairs(
    texts: DataFrame,
    members: DataFrame,
    threshold: Fraction,
    shingle_words: int,
    store: Materializer,
) -> DataFrame:
    """Return candidate cluster pairs (`family` < `partner`), a superset of all linked pairs."""
    order = texts.sparkSession.sparkContext.broadcast(
        _rank_buckets_by_frequency(texts, shingle_words)
    )
    prefixes = texts.mapInArrow(
        partial(_extract_prefixes, order, threshold, shingle_words),
        "doc_id long, variant long, prefix array<long>",
    )
    entries = _build_index_entries(
        store(prefixes.join(broadcast_if_small(members), ["doc_id", "variant"])),
        threshold,
    )
    block_counts = (
        entries.groupBy("shingle")
        .agg(F.count("*").alias("length"))
        .filter(F.col("length") > 1)
        .select("shingle", F.ceil(F.col("length") / ENTRIES_PER_BLOCK).alias("blocks"))
    )
    tiles = replicate_to_tiles(
        entries.join(block_counts, "shingle"), "family", F.col("blocks")
    )
    pairs = repartition_and_sort(tiles, *POSTING_LIST_KEY).mapInArrow(
        _probe_posting_lists, "family long, partner long"
    )
    return pairs.distinct()


def generate_candidate_pairs(
    offsets: np.ndarray, sizes: np.ndarray, max_partner_sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each entry with the compatible entries of equal or smaller size in its posting list.

    Two entries are compatible if neither exceeds the other's maximum partner size. Posting list i
    spans `offsets[i]` to `offsets[i + 1]`. Pruned entries are never scanned.
    """
    list_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    sorted_entries = np.lexsort((-max_partner_sizes, sizes, list_ids))
    sorted_entries = sorted_entries[
        max_partner_sizes[sorted_entries] >= sizes[sorted_entries]
    ]
    entry_block_keys = list_ids[sorted_entries] << 32 | sizes[sorted_entries]
    block_starts = find_run_starts(entry_block_keys)
    block_keys = entry_block_keys[block_starts]
    position_keys = (
        np.searchsorted(block_keys, entry_block_keys) << 32
    ) - max_partner_sizes[sorted_entries]

    start_blocks = np.searchsorted(block_keys, list_ids << 32)
    end_blocks = np.searchsorted(
        block_keys, list_ids << 32 | np.minimum(sizes, max_partner_sizes), side="right"
    )
    for chunk in slice_by_budget(np.diff(offsets)[list_ids], 1_000_000):
        probes, scanned_blocks = expand_ranges(start_blocks[chunk], end_blocks[chunk])
        probes += chunk.start
        scan_ends = np.searchsorted(
            position_keys, (scanned_blocks << 32) - sizes[probes], side="right"
        )
        scan_ids, matches = expand_ranges(block_starts[scanned_blocks], scan_ends)
        yield probes[scan_ids], sorted_entries[matches]


def _build_index_entries(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Build one entry per cluster and prefix shingle, using the loosest bounds of its members.

    Even a million near-duplicates in a cluster therefore add only one entry to a posting list.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    max_partner_size = F.floor(
        (
            F.col("size") * denominator
            - F.col("position").cast("long") * (numerator + denominator)
        )
        / numerator
    )

    def explode_prefixes(sets: DataFrame) -> DataFrame:
        shingles = F.posexplode_outer("prefix").alias("position", "shingle")
        exploded = sets.select("family", "size", shingles)
        return exploded.select(
            "shingle", "family", "size", max_partner_size.alias("reach")
        )

    is_singleton = (F.col("kin") == 1) & ~F.col("repeated")
    merged_entries = (
        explode_prefixes(prefixes.filter(~is_singleton))
        .groupBy("shingle", "family")
        .agg(F.min("size").alias("size"), F.max("reach").alias("reach"))
    )
    return explode_prefixes(prefixes.filter(is_singleton)).union(merged_entries)


def _probe_posting_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, offsets in rebatch_by_group(batches, POSTING_LIST_KEY):
        cluster_ids = column_to_numpy(batch, "family")
        is_high = column_to_numpy(batch, "is_high")
        is_diagonal = column_to_numpy(batch, "low") == column_to_numpy(batch, "high")
        for probes, matches in generate_candidate_pairs(
            offsets, column_to_numpy(batch, "size"), column_to_numpy(batch, "reach")
        ):
            is_candidate = is_diagonal[probes] | (is_high[probes] != is_high[matches])
            is_candidate &= cluster_ids[probes] != cluster_ids[matches]
            endpoints = (
                cluster_ids[probes[is_candidate]],
                cluster_ids[matches[is_candidate]],
            )
            yield pa.record_batch(
                {"family": np.minimum(*endpoints), "partner": np.maximum(*endpoints)}
            )


def _extract_prefixes(
    order: Broadcast,
    threshold: Fraction,
    shingle_words: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Replacing each bucket id with its rank remaps hashes one-to-one so rare shingles sort first.
    rank_masks = (
        order.value ^ np.arange(1 << SKETCH_BUCKET_BITS, dtype=np.uint64)
    ) << SKETCH_BUCKET_SHIFT
    prefix_numerator = threshold.denominator - threshold.numerator
    denominator = threshold.denominator
    for batch in rebatch_by_text_size(batches):
        prefixes = []
        for hashes in hash_shingles(batch.column("text"), shingle_words):
            ranked = distinct(
                hashes ^ rank_masks[(hashes >> SKETCH_BUCKET_SHIFT).view(np.int64)]
            )
            prefixes.append(
                ranked[: len(ranked) * prefix_numerator // denominator + 1].view(
                    np.int64
                )
            )
        yield batch.select(["doc_id", "variant"]).append_column(
            "prefix", pa.array(prefixes)
        )


def _rank_buckets_by_frequency(texts: DataFrame, shingle_words: int) -> np.ndarray:
    """Rank the sketch buckets by ascending shingle count across all texts."""
    schema = "part long, counts array<long>"
    partial_counts = texts.select("text").mapInArrow(
        partial(_count_bucket_frequencies, shingle_words), schema
    )
    totals = (
        partial_counts.repartition("part")
        .mapInArrow(_merge_bucket_counts, schema)
        .toArrow()
    )
    counts = np.zeros(1 << SKETCH_BUCKET_BITS, np.int64).reshape(SKETCH_SLICES, -1)
    for slice_id, bucket_counts in zip(
        totals["part"].to_pylist(), totals["counts"], strict=True
    ):
        counts[slice_id] = bucket_counts.values
    return np.argsort(np.argsort(counts.ravel(), kind="stable")).astype(np.uint32)


def _count_bucket_frequencies(
    shingle_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << SKETCH_BUCKET_BITS, np.int64)
    for batch in rebatch_by_text_size(batches):
        shingles = np.concatenate(hash_shingles(batch.column("text"), shingle_words))
        np.add.at(counts, (shingles >> SKETCH_BUCKET_SHIFT).view(np.int64), 1)
    if counts.any():
        yield from _counts_to_batches(
            dict(enumerate(counts.reshape(SKETCH_SLICES, -1)))
        )


def _merge_bucket_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        for slice_id, bucket_counts in zip(
            batch["part"].to_pylist(), batch["counts"], strict=True
        ):
            totals[slice_id] = totals.get(slice_id, 0) + bucket_counts.values.to_numpy()
    yield from _counts_to_batches(totals)


def _counts_to_batches(
    counts_by_slice: dict[int, np.ndarray],
) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch({"part": [slice_id], "counts": [counts]})
        for slice_id, counts in counts_by_slice.items()
    )
