"""One model shard: the trigrams for a subset of middle words, as a trie of four Elias-Fano levels.

    words --> successors               bigram probabilities
      +-----> contexts --> trigrams    backoff weights, trigram probabilities

A trigram's last word is stored as its rank among the middle word's successors, which is much
smaller than a word ID. Probabilities are interpolated using a discount and a prior weight, as in a
Pitman-Yor model, and quantized to one byte each.
"""

from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa

from queuelens.llm.files import create_file, open_memory_mapped
from queuelens.llm.batches import distinct, find_run_starts
from queuelens.llm.lm.elias_fano import EliasFano, encode
from queuelens.llm.lm.routing import WILDCARD_WORD, to_local_ids
from queuelens.llm.lm.vocabulary import Vocabulary

DISCOUNT = 0.9
PRIOR_WEIGHT = 2.0
QUANTISATION_LEVELS = 256
MERGE_AT = 2_000_000
LOW_32_BITS_MASK = (1 << 32) - 1


class TrieLevel:
    """One trie level, ordered by parent. The children of parent i start at `pointers[i]`.

    Each parent's sorted child IDs are offset by the preceding value, so the whole level forms a
    single increasing sequence.
    """

    def __init__(self, arrays: Mapping[str, np.ndarray], name: str):
        self.pointers = EliasFano(arrays[f"{name}.pointers"])
        self._values = EliasFano(arrays[f"{name}.values"])

    @staticmethod
    def encode(name: str, keys: np.ndarray, parents: int) -> dict[str, np.ndarray]:
        """Encode a level from sorted `keys`, each packed as `parent << 32 | child_id`."""
        pointers = np.searchsorted(keys, np.arange(parents + 1) << 32)
        ids = keys & LOW_32_BITS_MASK
        gaps = np.diff(ids, prepend=0)
        starts = find_run_starts(keys >> 32)
        gaps[starts] = ids[starts] + 1
        values = np.cumsum(np.insert(gaps, 0, 0))
        return {f"{name}.pointers": encode(pointers), f"{name}.values": encode(values)}

    def find(self, parents: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return the node for each (parent, child ID) pair, or -1 if absent or the parent is -1."""
        # Queries arrive sorted, so deduplicate consecutive repeats before the lookup.
        starts = find_run_starts(parents, ids)
        nodes = np.full(len(starts), -1)
        valid = np.flatnonzero(parents[starts] >= 0)
        parent = parents[starts[valid]]
        targets = self._values[self.pointers[parent]] + ids[starts[valid]] + 1
        positions = np.minimum(
            self._values.successor(targets), self.pointers[parent + 1]
        )
        nodes[valid] = np.where(self._values[positions] == targets, positions - 1, -1)
        return np.repeat(nodes, np.diff(starts, append=len(ids)))


class TrieShard:
    """Reader for a memory-mapped shard file."""

    def __init__(self, path: str, vocabulary: Vocabulary):
        batch = pa.ipc.open_file(open_memory_mapped(path)).get_batch(0)
        self._arrays = {
            name: batch[name].values.to_numpy() for name in batch.schema.names
        }
        self._vocabulary = vocabulary
        self._words, self._successors, self._contexts, self._trigrams = (
            TrieLevel(self._arrays, name)
            for name in ("words", "successors", "contexts", "trigrams")
        )
        self._frequent = np.append(
            np.log10(vocabulary.probability(vocabulary.counts)), 0.0
        )

    def score(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each trigram's middle-word count and its term in the text's log10 probability.

        The term is the log probability of the last word, with one exception: a rare word's count
        is stored only in its own shard, so its unigram backoff is deferred to the next trigram.

        For a sliced middle word, the bigram is scored separately and the trigram contributes only
        the difference.
        """
        prev_ids, middle_ids, next_ids = to_local_ids(
            codes, self._arrays["rare"], self._vocabulary
        )
        word = self._words.find(np.zeros_like(middle_ids), middle_ids)
        successor = self._successors.find(word, next_ids)
        context = self._contexts.find(word, prev_ids)
        candidates = np.flatnonzero((successor >= 0) & (context >= 0))
        rank = successor[candidates] - self._successors.pointers[word[candidates]]
        trigram = np.full(len(word), -1)
        trigram[candidates] = self._trigrams.find(context[candidates], rank)

        log_probs = self._value("words", word) + self._frequent.take(
            next_ids, mode="clip"
        )
        log_probs = np.where(
            successor >= 0, self._value("successors", successor), log_probs
        )
        is_sliced_trigram = np.isin(middle_ids, self._arrays["sliced"]) & (
            codes[0] != WILDCARD_WORD
        )
        sliced_bigram_log_probs = np.where(is_sliced_trigram, log_probs, 0.0)
        log_probs += self._value("contexts", context)
        log_probs = (
            np.where(trigram >= 0, self._value("trigrams", trigram), log_probs)
            - sliced_bigram_log_probs
        )

        is_rare = codes[1] < 0
        counts = np.where(
            is_rare, 0, self._vocabulary.counts.take(middle_ids, mode="clip")
        )
        is_known_rare = is_rare & (word >= 0)
        counts[is_known_rare] = self._arrays["counts"][word[is_known_rare]]
        needs_unigram = is_rare & (context < 0)
        log_probs[needs_unigram] += np.log10(
            self._vocabulary.probability(counts[needs_unigram])
        )
        return counts, log_probs

    def _value(self, level: str, nodes: np.ndarray) -> np.ndarray:
        """Return each node's log10 probability or backoff weight, or 0 for a missing node (-1)."""
        values = np.zeros(len(nodes))
        valid = np.flatnonzero(nodes >= 0)
        values[valid] = self._arrays[f"{level}.means"][
            self._arrays[f"{level}.bins"][nodes[valid]]
        ]
        return values


def write_shard(
    path: str, packets: Iterable[np.ndarray], vocabulary: Vocabulary, sliced: np.ndarray
) -> int:
    """Write a shard from packets of three codes and a count, and return its number of trigrams.

    The packets include this shard's bigrams from `aggregate_sliced_bigrams`, and `sliced` holds
    the corresponding per-word totals.
    """
    arrays = _build_trie_arrays(merge_packets(packets), vocabulary, sliced)
    columns = {
        name: pa.LargeListArray.from_arrays([0, len(a)], a)
        for name, a in arrays.items()
    }
    batch = pa.record_batch(columns)
    with create_file(path) as stream, pa.ipc.new_file(stream, batch.schema) as writer:
        writer.write_batch(batch)
    return len(arrays["trigrams.bins"])


def merge_packets(packets: Iterable[np.ndarray]) -> np.ndarray:
    """Concatenate packets, merging duplicate trigrams whenever the buffer exceeds its limit."""
    buffer = [np.empty((4, 0), np.int64)]
    size = 0
    limit = MERGE_AT
    for rows in packets:
        buffer.append(rows)
        size += rows.shape[1]
        if size > limit:
            buffer = [merge_trigram_counts(buffer)]
            size = buffer[0].shape[1]
            limit = max(limit, 2 * buffer[0].shape[1])
    return np.hstack(buffer)


def merge_trigram_counts(matrices: list[np.ndarray]) -> np.ndarray:
    """Sum counts by trigram, so that memory scales with the number of distinct trigrams."""
    rows = np.hstack(matrices)
    matrices.clear()
    rows = rows.take(np.lexsort(rows[:3]), axis=1)
    starts = find_run_starts(*rows[:3])
    return np.vstack([rows[:3, starts], np.add.reduceat(rows[3], starts)])


def _build_trie_arrays(
    rows: np.ndarray, vocabulary: Vocabulary, sliced: np.ndarray
) -> dict[str, np.ndarray]:
    rare = distinct(rows[:3][rows[:3] < 0])
    is_bigram = rows[0] == WILDCARD_WORD
    bigrams, rows = rows.compress(is_bigram, axis=1), rows.compress(~is_bigram, axis=1)

    def pack_keys(parents: np.ndarray | int, codes: np.ndarray) -> np.ndarray:
        return parents << 32 | to_local_ids(codes, rare, vocabulary)

    def build_level(
        parents: np.ndarray | int, row: int, *extra_keys: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        keys = np.concatenate([pack_keys(parents, rows[row]), *extra_keys])
        nodes, node_indices = np.unique(keys, return_inverse=True)
        return nodes, node_indices[: rows.shape[1]]

    words, word_indices = build_level(0, 1, sliced[0])
    sliced_bigram_keys = pack_keys(np.searchsorted(words, bigrams[1]), bigrams[2])
    successors, successor_indices = build_level(word_indices, 2, sliced_bigram_keys)
    contexts, context_indices = build_level(word_indices, 0)
    first_successor = np.searchsorted(successors, np.arange(len(words)) << 32)
    trigrams, trigram_indices = np.unique(
        context_indices << 32 | successor_indices - first_successor[word_indices],
        return_inverse=True,
    )
    word_counts = np.bincount(word_indices, rows[3], len(words)).astype(np.uint64)
    trigram_counts = np.bincount(trigram_indices, rows[3])
    del word_indices, successor_indices, context_indices, trigram_indices

    suffixes = first_successor[contexts[trigrams >> 32] >> 32] + (
        trigrams & LOW_32_BITS_MASK
    )
    # Assume the minimum count of 1 for rare successors, so probability mass is never overestimated.
    unigram_counts = np.append(vocabulary.counts, 1).take(
        successors & LOW_32_BITS_MASK, mode="clip"
    )
    continuation_counts = np.bincount(suffixes, minlength=len(successors))
    continuation_counts[np.searchsorted(successors, sliced_bigram_keys)] = bigrams[3]
    totals = _aggregate_by_parent(continuation_counts, successors >> 32, len(words))
    totals[:, np.searchsorted(words, sliced[0])] = sliced[1:]
    bigram_probs, word_backoff = _interpolate(
        continuation_counts,
        successors >> 32,
        totals,
        vocabulary.probability(unigram_counts),
    )
    totals = _aggregate_by_parent(trigram_counts, trigrams >> 32, len(contexts))
    trigram_probs, context_backoff = _interpolate(
        trigram_counts, trigrams >> 32, totals, bigram_probs[suffixes]
    )

    count_dtype = np.min_scalar_type(word_counts.max(initial=0))
    arrays = {
        "rare": rare,
        "counts": word_counts.astype(count_dtype),
        "sliced": sliced[0].copy(),
    }
    for name, keys, parents, values in (
        ("words", words, 1, word_backoff),
        ("successors", successors, len(words), bigram_probs),
        ("contexts", contexts, len(words), context_backoff),
        ("trigrams", trigrams, len(contexts), trigram_probs),
    ):
        arrays |= TrieLevel.encode(name, keys, parents) | _quantise(
            name, np.log10(values)
        )
    return arrays


def _aggregate_by_parent(
    counts: np.ndarray, parents: np.ndarray, size: int
) -> np.ndarray:
    """Return the sum of child counts and the number of children for each of `size` parents."""
    return np.stack(
        [np.bincount(parents, counts, size), np.bincount(parents, minlength=size)]
    )


def _interpolate(
    counts: np.ndarray,
    parents: np.ndarray,
    totals: np.ndarray,
    lower_order_probs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each child's interpolated probability and each parent's backoff weight."""
    normalizer = totals[0] + PRIOR_WEIGHT
    backoff = (DISCOUNT * totals[1] + PRIOR_WEIGHT) / normalizer
    return (counts - DISCOUNT) / normalizer[parents] + backoff[
        parents
    ] * lower_order_probs, backoff


def _quantise(name: str, log_values: np.ndarray) -> dict[str, np.ndarray]:
    """Quantize values into equal-width bins, each represented by the mean of its values."""
    bins = (
        log_values / log_values.min(initial=-1.0) * (QUANTISATION_LEVELS - 1)
    ).astype(np.uint8)
    means = np.bincount(bins, log_values) / np.maximum(np.bincount(bins), 1)
    return {f"{name}.bins": bins, f"{name}.means": means}
