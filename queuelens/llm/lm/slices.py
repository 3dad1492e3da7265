"""Aggregate the bigram statistics of sliced words, so that slicing doesn't change the model.

A bigram's continuation count is the number of distinct words preceding it. Each such word belongs
to one slice, so the per-slice counts are additive. The sum is stored in the bigram's own shard and
sent back to the slices holding one of its trigrams, so no task needs all successors of a word.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from queuelens.llm.batches import find_run_starts
from queuelens.llm.lm import routing
from queuelens.llm.lm.trie import merge_packets, merge_trigram_counts
from queuelens.llm.lm.vocabulary import Vocabulary
from queuelens.llm.tables import Materializer, repartition_and_sort


def aggregate_sliced_bigrams(
    texts: DataFrame,
    vocabulary: Vocabulary,
    layout: routing.ShardLayout,
    store: Materializer,
) -> tuple[DataFrame, np.ndarray]:
    """Return packets of sliced-word bigrams with global continuation counts, and per-word totals.

    The totals have one column per word in `layout.sliced`: its code, the sum of its continuation
    counts, and its number of successors.
    """
    trigrams = texts.mapInArrow(
        partial(routing.route_counts, vocabulary, layout, True), routing.PACKET_SCHEMA
    )
    partial_counts = repartition_and_sort(trigrams, "shard").mapInArrow(
        partial(_count, layout), routing.PACKET_SCHEMA
    )
    bigrams = store(
        repartition_and_sort(partial_counts, "shard").mapInArrow(
            _merge_bigram_counts, routing.PACKET_SCHEMA
        )
    )
    partial_totals = bigrams.mapInArrow(
        partial(_compute_word_totals, layout), "word long, total long, successors long"
    )
    totals = (
        partial_totals.groupBy("word")
        .sum("total", "successors")
        .toArrow()
        .sort_by("word")
    )
    return bigrams, np.stack([column.to_numpy() for column in totals.columns])


def _count(
    layout: routing.ShardLayout, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route per-slice continuation counts to each bigram's shard. Row 0 holds the source shard."""
    for shard, packets in routing.group_packets_by_shard(batches):
        trigrams = merge_trigram_counts([merge_packets(packets)])
        trigrams[0], trigrams[3] = shard, 1
        bigrams = merge_trigram_counts([trigrams])
        yield _to_shard_packets(layout.shard_of(bigrams[1], bigrams[2]), bigrams)


def _merge_bigram_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard, packets in routing.group_packets_by_shard(batches):
        rows = np.hstack(list(packets))
        rows = rows.take(np.lexsort((rows[2], rows[1])), axis=1)
        starts = find_run_starts(rows[1], rows[2])
        rows[3] = np.repeat(
            np.add.reduceat(rows[3], starts), np.diff(starts, append=len(rows[3]))
        )
        local_bigrams = rows.take(starts, axis=1)
        local_bigrams[0] = shard
        rows = np.hstack([local_bigrams, rows.compress(rows[0] != shard, axis=1)])
        target_shards = rows[0].copy()
        rows[0] = routing.WILDCARD_WORD
        yield _to_shard_packets(target_shards, rows)


def _compute_word_totals(
    layout: routing.ShardLayout, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((2, len(layout.sliced)), np.int64)
    for shard, rows in routing.iter_decoded_packets(batches):
        is_primary = layout.shard_of(rows[1], rows[2]) == shard
        word_indices = np.searchsorted(layout.sliced, rows[1, is_primary])
        np.add.at(totals[0], word_indices, rows[3, is_primary])
        np.add.at(totals[1], word_indices, 1)
    yield pa.record_batch([layout.sliced, *totals], ["word", "total", "successors"])


def _to_shard_packets(shards: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(shards, kind="stable")
    return routing.build_shard_packets(
        shards[order], rows[:3].take(order, axis=1), rows[3, order]
    )
