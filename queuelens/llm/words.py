"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from queuelens.llm.batches import slice_by_budget, expand_ranges, lengths_to_offsets

SPACE_BYTE = 0x20
TEXT_BYTES_PER_BATCH = 1 << 20
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
LONG_WORD_BYTES = 32


def _build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps each separator to a space."""
    table = bytearray(bytes(range(256)).lower())
    for separator in separators:
        table[separator] = SPACE_BYTE
    return bytes(table)


WHITESPACE_SPLIT_TABLE = _build_translation_table(range(0x09, 0x0E))
ASCII_SYMBOL_SPLIT_TABLE = _build_translation_table(
    code for code in range(0x80) if not chr(code).isalnum()
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = TEXT_BYTES_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    """Split batches to about `target_bytes` of `text` each. Individual texts are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch.column("text")).to_numpy() + 1
        yield from (
            batch[row_slice] for row_slice in slice_by_budget(sizes, target_bytes)
        )


class TokenizedTexts:
    """Flattened words of non-null texts. Text i spans words `offsets[i]` to `offsets[i + 1]`."""

    def __init__(
        self, texts: pa.Array, translation_table: bytes = WHITESPACE_SPLIT_TABLE
    ):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        # Pad the buffer so that any word can be read eight bytes at a time.
        self._data = b" ".join([b"", *encoded, b" " * 8]).translate(translation_table)
        is_word_byte = np.frombuffer(self._data, np.uint8) != SPACE_BYTE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self._starts = boundaries[::2].copy()
        self._ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(
            self._starts, lengths_to_offsets([len(t) + 1 for t in encoded])
        )
        self.counts = np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each full word."""
        lengths = self._ends - self._starts
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))

        def read_chunk(indices: np.ndarray | slice, offset: int) -> np.ndarray:
            mask = LOW_BYTE_MASKS[np.minimum(lengths[indices] - offset, 8)]
            return uint64_view[self._starts[indices] + offset] & mask

        hashes = mix64(
            read_chunk(slice(None), 0) ^ lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        remaining = np.flatnonzero(lengths > 8)
        for offset in range(8, LONG_WORD_BYTES, 8):
            hashes[remaining] = mix64(hashes[remaining] ^ read_chunk(remaining, offset))
            remaining = remaining[lengths[remaining] > offset + 8]
        for i in remaining:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self._data[self._starts[i] : self._ends[i]]
            )
        return hashes

    def padded(
        self, values: np.ndarray, before: int, after: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-word `values` zero-padded around each text, and each text's start index."""
        shifts = np.arange(len(self.counts)) * (before + after) + before
        padded_values = np.zeros(
            len(values) + len(self.counts) * (before + after), values.dtype
        )
        padded_values[np.arange(len(values)) + np.repeat(shifts, self.counts)] = values
        return padded_values, self.offsets[:-1] + shifts

    def spellings(self, positions: np.ndarray) -> pa.Array:
        """Return the bytes of the words at `positions`."""
        starts = self._starts[positions]
        ends = self._ends[positions]
        data = np.frombuffer(self._data, np.uint8)[expand_ranges(starts, ends)[1]]
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(ends - starts)),
            pa.py_buffer(data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)


def hash_sequences(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine one or more columns of word hashes into a single hash per row."""
    combined = None
    for column in columns:
        combined = column if combined is None else combined * GOLDEN_GAMMA + column
    return mix64(combined)
