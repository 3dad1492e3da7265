"""Partition trigrams into shards by their middle word, serialized as compressed packets.

That shard holds everything needed to predict the last word, so one shuffle is enough. To limit
skew, hot words are sliced (salted) across several shards: their trigrams by the previous word, and
their bigrams, which are queried separately, by the next word.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard

from queuelens.llm.batches import (
    distinct,
    expand_ranges,
    find,
    column_to_numpy,
    find_run_starts,
)
from queuelens.llm.lm.vocabulary import Vocabulary
from queuelens.llm.words import TokenizedTexts, mix64, rebatch_by_text_size

PACKET_SCHEMA = "shard long, packet binary"
TRIGRAMS_AT_ONCE = 1 << 19
# Three word IDs form one sort key, so frequent words and a chunk's rare words must fit in 21 bits.
ID_BITS = 21
MAX_FREQUENT_WORDS = (1 << ID_BITS) - 2 * TRIGRAMS_AT_ONCE - 1
# A word is sliced across several shards if it would exceed this fraction of one shard.
HOT_SHARE = 0.125
# Sentinel for a trigram's first code, marking the row as a bigram of the other two words.
WILDCARD_WORD = -1


class ShardLayout:
    """Assigns n-grams to `shards` partitions. `sliced` holds the codes of the hot words."""

    def __init__(self, vocabulary: Vocabulary, shards: int):
        shard_fractions = vocabulary.counts * shards / max(1, vocabulary.tokens)
        self._slices = np.append(
            np.clip(np.ceil(shard_fractions / HOT_SHARE), 1, shards), 1
        ).astype("u8")
        self.shards, self.sliced = shards, np.flatnonzero(self._slices > 1)

    def is_sliced(self, codes: np.ndarray) -> np.ndarray:
        """Return a mask of the words that span multiple shards."""
        return self._slices[np.maximum(codes, -1)] > 1

    def shard_of(self, middle: np.ndarray, neighbor: np.ndarray) -> np.ndarray:
        """Return the shard of each middle word, using `neighbor` as the salt for sliced words."""
        offset = mix64(neighbor.view(np.uint64)) % self._slices[np.maximum(middle, -1)]
        return (self._first(middle) + offset.view(np.int64)) % self.shards

    def sliced_in(self, shard: int) -> np.ndarray:
        """Return the indices into `sliced` of the words that have a slice in this shard."""
        offsets = (shard - self._first(self.sliced)) % self.shards
        return np.flatnonzero(offsets < self._slices[self.sliced])

    def _first(self, codes: np.ndarray) -> np.ndarray:
        return (mix64(codes.view(np.uint64)) % self.shards).view(np.int64)


def to_local_ids(
    codes: np.ndarray, rare: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Map codes to dense IDs: frequent words, then sorted `rare` words, then one unknown ID."""
    ids, is_rare = codes.copy(), codes < 0
    ids[is_rare] = len(vocabulary.counts) + find(rare, codes[is_rare]) % (len(rare) + 1)
    return ids


def route_counts(
    vocabulary: Vocabulary,
    layout: ShardLayout,
    only_sliced: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Convert texts to packets of trigram counts, optionally only for sliced middle words."""
    matrices = _trigrams(vocabulary, batches)
    if only_sliced:
        matrices = (
            rows.compress(layout.is_sliced(rows[1]), axis=1) for rows in matrices
        )
    return _route_trigrams(vocabulary, layout, True, matrices)


def route_requests(
    vocabulary: Vocabulary, layout: ShardLayout, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Convert texts to packets of trigrams and sliced-word bigrams, tagged with their `doc_id`."""

    def iter_ngrams() -> Iterator[np.ndarray]:
        for trigrams in _trigrams(vocabulary, batches):
            bigrams = trigrams.compress(layout.is_sliced(trigrams[1]), axis=1)
            bigrams[0] = WILDCARD_WORD
            yield from (trigrams, bigrams)

    return _route_trigrams(vocabulary, layout, False, iter_ngrams())


def _route_trigrams(
    vocabulary: Vocabulary,
    layout: ShardLayout,
    aggregate_counts: bool,
    matrices: Iterable[np.ndarray],
) -> Iterator[pa.RecordBatch]:
    for chunk in rechunk_matrices(matrices, TRIGRAMS_AT_ONCE):
        codes = chunk[:3]
        prev_ids, middle_ids, next_ids = to_local_ids(
            codes, distinct(codes[codes < 0]), vocabulary
        )
        sort_keys = (middle_ids << ID_BITS | prev_ids) << ID_BITS | next_ids
        shard = layout.shard_of(
            codes[1], np.where(codes[0] == WILDCARD_WORD, codes[2], codes[0])
        )
        shard = shard.astype(np.min_scalar_type(layout.shards))
        order = np.argsort(sort_keys)
        order = order[np.argsort(shard[order], kind="stable")]
        if aggregate_counts:
            starts = find_run_starts(sort_keys[order])
            order, tags = order[starts], np.diff(starts, append=len(order))
        else:
            tags = chunk[3, order]
        yield build_shard_packets(shard[order], codes.take(order, axis=1), tags)


def build_shard_packets(
    shards: np.ndarray, codes: np.ndarray, tags: np.ndarray
) -> pa.RecordBatch:
    """Build one packet per shard. The input columns must be sorted by `shards`."""
    starts = find_run_starts(shards)
    packets = [
        encode_packet(codes[:, a:b], tags[a:b])
        for a, b in pairwise([*starts, len(shards)])
    ]
    return pa.record_batch(
        {"shard": shards[starts].astype(np.int64), "packet": packets}
    )


def rechunk_matrices(
    matrices: Iterable[np.ndarray], length: int
) -> Iterator[np.ndarray]:
    """Rechunk matrices to `length` columns each. The last chunk may be shorter."""
    buffer, count = [], 0
    for matrix in matrices:
        buffer.append(matrix)
        count += matrix.shape[1]
        if count >= length:
            combined = np.hstack(buffer)
            yield from (
                combined[:, i : i + length]
                for i in range(0, count - length + 1, length)
            )
            buffer, count = [combined[:, count - count % length :]], count % length
    if count:
        yield np.hstack(buffer)


def encode_packet(codes: np.ndarray, tags: np.ndarray) -> bytes:
    """Compress three rows of codes or sums and one row of counts or IDs, split by byte plane."""
    unique_tags, tag_indices = np.unique(tags, return_inverse=True)
    arrays = [*(np.maximum(codes, -1) + 1), codes[codes < 0], unique_tags, tag_indices]
    arrays = [np.ascontiguousarray(array).view("<u8") for array in arrays]
    shapes = [
        ((int(array.max(initial=0)).bit_length() + 7) // 8, len(array))
        for array in arrays
    ]
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    parts = [compressor.compress(np.array(shapes, "<u4").tobytes())]
    for array, (width, _) in zip(arrays, shapes, strict=True):
        for plane in range(width):
            parts.append(compressor.compress(array.view(np.uint8)[plane::8].tobytes()))
            parts.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, compressor.flush()])


def decode_packet(packet: bytes) -> np.ndarray:
    """Decode a packet from `encode_packet` into a four-row matrix."""
    data = np.frombuffer(
        zstandard.ZstdDecompressor().decompressobj().decompress(packet), np.uint8
    )
    offset = 6 * 2 * 4
    arrays = []
    for width, length in data[:offset].view("<u4").reshape(-1, 2).tolist():
        array = np.zeros(length, "<i8")
        for plane in range(width):
            array.view(np.uint8)[plane::8] = data[offset : offset + length]
            offset += length
        arrays.append(array)
    *shifted_codes, rare, unique_tags, tag_indices = arrays
    rows = np.stack([*shifted_codes, unique_tags[tag_indices]])
    codes = rows[:3]
    codes -= 1
    codes[codes < 0] = rare
    return rows


def iter_decoded_packets(batches: Iterable[pa.RecordBatch]) -> Iterator[Sequence]:
    """Yield the shard and decoded rows of each packet."""
    for batch in batches:
        for shard, packet in zip(
            batch["shard"].to_pylist(), batch["packet"], strict=True
        ):
            yield shard, decode_packet(packet.as_buffer())


def group_packets_by_shard(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[np.ndarray]]]:
    """Yield each shard with its decoded packets, which must be contiguous in the input."""
    for shard, packets in groupby(iter_decoded_packets(batches), itemgetter(0)):
        yield shard, map(itemgetter(1), packets)


def _trigrams(
    vocabulary: Vocabulary, batches: Iterable[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Yield matrices with one column per word or end token: its trigram's codes and `doc_id`."""
    for batch in rebatch_by_text_size(batches):
        words = TokenizedTexts(batch.column("text"))
        codes, starts = words.padded(vocabulary.codes(words.hashes()), 2, 1)
        text_indices, positions = expand_ranges(starts, starts + words.counts + 1)
        doc_ids = column_to_numpy(batch, "doc_id")[text_indices]
        yield np.stack(
            [codes[positions - 2], codes[positions - 1], codes[positions], doc_ids]
        )
