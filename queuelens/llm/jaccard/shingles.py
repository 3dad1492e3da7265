"""Shingle hashing and coarse clustering of highly similar shingle sets with MinHash LSH."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuelens.llm.batches import distinct
from queuelens.llm.words import TokenizedTexts, hash_sequences, rebatch_by_text_size
from queuelens.operators.joins import join_skewed

# MinHash samples: a set's first hash at or after each of 64 points. Two sets agree on a sample
# with probability equal to their Jaccard similarity.
SAMPLE_POINTS = np.arange(64, dtype=np.uint64) << np.uint64(58)
NUM_BANDS = 8
BAND_OFFSETS = (0, 21, 42)
# Signatures keep one bit per sample. Sets with similarity 0.5 differ in 16 bits on average.
CLUSTER_SIGNATURE_BITS = 16
PROFILE_SCHEMA = "doc_id long, variant long, size long, digest binary, signature long, bands array<long>"


def hash_shingles(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return 64-bit hashes of each text's `size`-word shingles; a shorter text is one shingle."""
    words = TokenizedTexts(texts)
    padded, starts = words.padded(words.hashes(), 0, size)
    hashes = hash_sequences(
        padded[offset : len(padded) - size + offset] for offset in range(size)
    )
    counts = np.maximum(words.counts - size + 1, np.minimum(words.counts, 1))
    return [
        hashes[start : start + count]
        for start, count in zip(starts, counts, strict=True)
    ]


def profile_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return the set `size`, `digest`, `signature` and `bands` of each `doc_id`'s lowest `variant`."""
    profiles = texts.mapInArrow(
        partial(_profile_batches, shingle_words), PROFILE_SCHEMA
    )
    deduplicated = profiles.groupBy("doc_id").agg(
        F.min(F.struct(*profiles.columns[1:])).alias("own"),
        (F.count("*") > 1).alias("repeated"),
    )
    return deduplicated.select("doc_id", "own.*", "repeated")


def assign_coarse_clusters(sets: DataFrame) -> DataFrame:
    """Assign each set a cluster id (`family`): the lowest band leader with a similar signature.

    A band's leader is the smallest `doc_id` in that LSH bucket. If the leader itself follows another
    set, that set's id is used instead. Clusters only determine which sets share index entries and
    reuse intersection results; the join is exact regardless of the assignment.
    """
    banded = sets.select("doc_id", "signature", F.explode("bands").alias("band"))
    leaders = banded.groupBy("band").agg(
        F.min("doc_id").alias("family"),
        F.min_by("signature", "doc_id").alias("leading"),
    )
    hamming_distance = F.bit_count(F.col("signature").bitwiseXOR(F.col("leading")))
    followers = (
        join_skewed(banded, leaders, ["band"])
        .filter(
            (F.col("family") < F.col("doc_id"))
            & (hamming_distance <= CLUSTER_SIGNATURE_BITS)
        )
        .groupBy("doc_id")
        .agg(F.min("family").alias("family"))
    )
    merged = join_skewed(
        followers, followers.toDF("family", "elder"), ["family"], "left"
    )
    assigned = sets.drop("signature", "bands").join(merged, "doc_id", "left")
    return assigned.withColumn("family", F.coalesce("elder", "family", "doc_id")).drop(
        "elder"
    )


def _profile_batches(
    shingle_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        sets = [
            distinct(hashes)
            for hashes in hash_shingles(batch.column("text"), shingle_words)
        ]
        samples = np.zeros((len(sets), len(SAMPLE_POINTS)), np.uint64)
        for row, shingles in enumerate(sets):
            if len(shingles):
                samples[row] = shingles.take(
                    shingles.searchsorted(SAMPLE_POINTS), mode="wrap"
                )
        bands = hash_sequences(
            samples[:, offset : offset + NUM_BANDS] for offset in BAND_OFFSETS
        )
        yield pa.record_batch(
            {
                "doc_id": batch.column("doc_id"),
                "variant": batch.column("variant"),
                "size": np.array([len(shingles) for shingles in sets]),
                "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "signature": np.packbits(samples % 2 == 1, axis=1)
                .view(np.int64)
                .ravel(),
                "bands": list(bands.view(np.int64)),
            }
        )
