"""Wu-Manber multi-pattern search over words instead of characters."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from queuelens.llm.batches import slice_by_budget, distinct, expand_ranges
from queuelens.llm.words import TokenizedTexts, hash_sequences

BLOCK_WORDS = 2
LANE_WORDS = 256
COMPARISONS_PER_BATCH = 100_000


class PatternSet:
    """Wu-Manber tables for distinct patterns. Shifts depend on pattern length, so it must be equal.

    `patterns` has one row of vocabulary indices per pattern. `vocabulary` holds the bytes of those
    words, and `hashes` holds their hashes as computed by `TokenizedTexts.hashes`.
    """

    def __init__(self, patterns: np.ndarray, vocabulary: pa.Array, hashes: np.ndarray):
        self.length = patterns.shape[1]
        self._patterns = patterns
        self._vocabulary = vocabulary
        self._block = min(BLOCK_WORDS, self.length)
        self._slots = 1 << max(16, (16 * len(patterns)).bit_length())

        flat_hashes = hashes[patterns.ravel()]
        ends = np.arange(self.length - 1, len(flat_hashes), self.length)
        # A block's shift is its minimum distance from the end of any pattern.
        max_shift = self.length - self._block + 1
        self._shifts = np.full(self._slots, max_shift, np.min_scalar_type(max_shift))
        for distance in reversed(range(max_shift)):
            self._shifts[self._slot(flat_hashes, ends - distance)] = distance
        keys = self._bucket_key(flat_hashes, ends)
        self._bucketed = np.argsort(keys)
        self._keys = keys[self._bucketed]

    def search(
        self, words: TokenizedTexts, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match within a single text."""
        ends = self.stops(hashes)
        text_starts = words.offsets[
            np.searchsorted(words.offsets, ends, side="right") - 1
        ]
        ends = ends[ends - self.length + 1 >= text_starts]
        keys = self._bucket_key(hashes, ends)
        lower, upper = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        matches = [np.empty((2, 0), np.int64)]
        for batch_slice in slice_by_budget(upper - lower, COMPARISONS_PER_BATCH):
            end_indices, key_indices = expand_ranges(
                lower[batch_slice], upper[batch_slice]
            )
            candidates = np.stack(
                [
                    ends[batch_slice][end_indices] - self.length + 1,
                    self._bucketed[key_indices],
                ]
            )
            matches.append(candidates[:, self._equal(words, *candidates)])
        return tuple(np.hstack(matches))

    def stops(self, hashes: np.ndarray) -> np.ndarray:
        """Return the candidate pattern end positions that the shift table can't rule out.

        The words are split into lanes, whose cursors all advance in one vectorized operation.
        """
        cursors = np.arange(self.length - 1, len(hashes), LANE_WORDS)
        lane_ends = np.minimum(cursors + LANE_WORDS, len(hashes))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slot(hashes, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidate_ends)

    def _slot(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        block_hash = hash_sequences(
            hashes[ends - offset] for offset in range(self._block)
        )
        return block_hash.view(np.int64) & (self._slots - 1)

    def _bucket_key(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Build a sort key from the last block's bucket and a hash of all but the last word.

        Sorting by the prefix hash keeps bucket lookups fast even if all patterns share a suffix.
        """
        prefix_offsets = range(min(1, self.length - 1), self.length)
        prefix_hash = hash_sequences(
            hashes[ends - offset] for offset in prefix_offsets
        ) >> np.uint64(32)
        return self._slot(hashes, ends) << 32 | prefix_hash.view(np.int64)

    def _equal(
        self, words: TokenizedTexts, starts: np.ndarray, pattern_ids: np.ndarray
    ) -> np.ndarray:
        """Verify candidates by comparing bytes, so hash collisions can't cause false matches."""
        positions = starts[:, None] + np.arange(self.length)
        unique_positions = distinct(positions.ravel())
        text_words = words.spellings(unique_positions).take(
            np.searchsorted(unique_positions, positions.ravel())
        )
        is_equal = pc.equal(
            text_words, self._vocabulary.take(self._patterns[pattern_ids].ravel())
        )
        return (
            is_equal.to_numpy(zero_copy_only=False).reshape(positions.shape).all(axis=1)
        )
