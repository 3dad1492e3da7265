"""Detect passages from evaluation benchmarks in training documents."""

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuelens.llm.batches import (
    distinct,
    expand_ranges,
    build_list_array,
    lengths_to_offsets,
)
from queuelens.llm.expressions import bind_once
from queuelens.llm.tables import select_texts_with_id, scratch_tables
from queuelens.llm.words import (
    ASCII_SYMBOL_SPLIT_TABLE,
    TokenizedTexts,
    rebatch_by_text_size,
)
from queuelens.llm.wu_manber import PatternSet
from queuelens.session import materialize

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    windows_per_pass: int = 500_000,
) -> DataFrame:
    """Search full documents for every `window_words`-word window (n-gram) of each benchmark item.

    Text is tokenized on non-alphanumeric ASCII characters, and A-Z are lowercased. An item shorter
    than `window_words` forms a single window. Returns `doc_id`, `n_words`, `hit_words` (the sorted
    positions of words inside any match) and `item_ids` (the sorted matching item ids, as strings).

    Document texts are never shuffled. Instead, the search index is sent to the tasks, about
    `windows_per_pass` windows at a time, so a larger benchmark needs more passes, not more memory.

    Null and empty texts have no words. Items with a null `item_id` contribute to `hit_words` but
    not to `item_ids`. Duplicate rows in either table count once, each distinct text for a `doc_id`
    gets its own row, and rows with a null `doc_id` are dropped. Other columns are ignored, and
    either table may be empty.
    """
    texts = select_texts_with_id(documents).withColumn("variant", F.xxhash64("text"))
    schema = "doc_id long, variant long, n_words long, hit_words array<int>, item_ids array<string>"
    with scratch_tables(documents.sparkSession) as store:
        windows = store(_build_benchmark_windows(benchmark, window_words))
        num_passes = max(1, math.ceil(windows.count() / windows_per_pass))
        bucket = F.pmod(F.xxhash64("item_id", "window"), num_passes)
        results = []
        for pass_number in range(num_passes):
            index = BenchmarkIndex(windows.filter(bucket == pass_number).toArrow())
            results.append(materialize(texts.mapInArrow(index.scan, schema).distinct()))
    aggregations = [
        F.sort_array(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)
        for name in ("hit_words", "item_ids")
    ]
    matches = reduce(DataFrame.union, results)
    return (
        matches.groupBy("doc_id", "variant", "n_words")
        .agg(*aggregations)
        .drop("variant")
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    windows = bind_once(
        F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
        lambda words: F.transform(
            F.sequence(
                F.lit(1), F.greatest(F.size(words) - window_words + 1, F.lit(1))
            ),
            lambda start: F.array_join(F.slice(words, start, window_words), " "),
        ),
    )
    exploded = benchmark.select(
        F.col("item_id").cast("string"), F.explode(windows).alias("window")
    )
    return exploded.filter(F.col("window") != "").distinct()


class BenchmarkIndex:
    """One pattern set per window length, with an inverted index from pattern to benchmark items."""

    def __init__(self, windows: pa.Table):
        words = TokenizedTexts(
            windows["window"].combine_chunks(), ASCII_SYMBOL_SPLIT_TABLE
        )
        encoded_words = words.spellings(
            np.arange(words.offsets[-1])
        ).dictionary_encode()
        word_codes = encoded_words.indices.to_numpy()
        hashes = np.empty(len(encoded_words.dictionary), np.uint64)
        hashes[word_codes] = words.hashes()
        encoded_items = windows["item_id"].combine_chunks().dictionary_encode()
        item_codes = encoded_items.indices.fill_null(-1).to_numpy()

        self._item_ids = encoded_items.dictionary
        self._sets = []
        for length in distinct(words.counts):
            rows = np.flatnonzero(words.counts == length)
            window_codes = word_codes[words.offsets[rows, None] + np.arange(length)]
            patterns, pattern_ids = np.unique(window_codes, axis=0, return_inverse=True)
            has_item_id = item_codes[rows] >= 0
            postings = item_codes[rows[has_item_id]][
                np.argsort(pattern_ids[has_item_id])
            ]
            offsets = lengths_to_offsets(
                np.bincount(pattern_ids[has_item_id], minlength=len(patterns))
            )
            self._sets.append(
                (
                    PatternSet(patterns, encoded_words.dictionary, hashes),
                    offsets,
                    postings,
                )
            )

    def scan(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace each row's `text` with its word count, matched word positions and item ids."""
        item_count = max(1, len(self._item_ids))
        for batch in rebatch_by_text_size(batches):
            words = TokenizedTexts(batch.column("text"), ASCII_SYMBOL_SPLIT_TABLE)
            hashes = words.hashes()
            word_to_row = words.owners()
            is_hit = np.zeros(len(hashes), bool)
            row_item_keys = [np.empty(0, np.int64)]
            for patterns, offsets, postings in self._sets:
                starts, pattern_ids = patterns.search(words, hashes)
                for i in range(patterns.length):
                    is_hit[starts + i] = True
                row_pattern_keys = distinct(
                    word_to_row[starts] * len(offsets) + pattern_ids
                )
                rows, pattern_ids = np.divmod(row_pattern_keys, len(offsets))
                match_indices, posting_indices = expand_ranges(
                    offsets[pattern_ids], offsets[pattern_ids + 1]
                )
                row_item_keys.append(
                    rows[match_indices] * item_count + postings[posting_indices]
                )
            hits = np.flatnonzero(is_hit)
            positions = (hits - words.offsets[word_to_row[hits]]).astype(np.int32)
            rows, item_codes = np.divmod(
                distinct(np.concatenate(row_item_keys)), item_count
            )
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "variant": batch.column("variant"),
                    "n_words": words.counts,
                    "hit_words": build_list_array(
                        word_to_row[hits], positions, len(batch)
                    ),
                    "item_ids": build_list_array(
                        rows, self._item_ids.take(item_codes), len(batch)
                    ),
                }
            )
