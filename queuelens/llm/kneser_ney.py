"""Per-language interpolated modified Kneser-Ney models (Chen and Goodman, 1998).

A text's log probability is linear in its n-gram counts. Each token starts at the unknown-word log
probability. Each model n-gram ending in that token adds the log ratio of its probability to the
backoff probability, and each matching context adds its backoff weight. The model is therefore a
single weight table, and scoring is a join followed by a sum.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelens.llm.batches import (
    HashIndex,
    expand_ranges,
    build_list_array,
    column_to_numpy,
    find_run_starts,
)
from queuelens.llm.tables import Materializer, broadcast_if_small, scratch_tables
from queuelens.llm.words import (
    GOLDEN_GAMMA,
    TokenizedTexts,
    mix64,
    rebatch_by_text_size,
)
from queuelens.operators.joins import join_skewed
from queuelens.session import materialize

# Unigrams are interpolated with a uniform distribution over a vocabulary of this size.
OPEN_VOCABULARY_SIZE = 10_000_000
# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Weights are fixed-point log10 values in units of this scale, so sums are order-independent.
LOG_WEIGHT_SCALE = 2.0**-20
KEY_ROTATION_BITS = 13
BLOOM_WORD_BITS = 19
BLOOM_PROBE_SHIFTS = (0, 6, 12)


@dataclass(frozen=True)
class KneserNeyModel:
    """Trained model: `weights` by n-gram `key`, and `languages` with their `unknown` word weight."""

    order: int
    weights: DataFrame
    languages: DataFrame


def train_kneser_ney(texts: DataFrame, order: int = 3) -> KneserNeyModel:
    """Train one model per `lang` value, including null, from non-null `text`.

    Text is split on ASCII whitespace, A-Z are lowercased, and an end token is appended. The n-th
    consecutive repeat of a word is a distinct token; otherwise, spam that repeats a frequent word
    would get a higher probability than any normal prose.
    """
    word_cols = [f"word{i}" for i in range(order)]
    schema = ", ".join(f"{name} long" for name in ["language", *word_cols])
    ngrams = texts.select(_language_hash(), "text").mapInArrow(
        partial(_extract_ngrams, word_cols), schema
    )
    with scratch_tables(texts.sparkSession) as store:
        counts = [store(ngrams.groupBy("language", *word_cols).count())]
        for start in range(1, order):
            # Lower orders use continuation counts, except at a text's start, which has no predecessor.
            increment = F.when(
                F.col(word_cols[start]) == F.col("language"), F.col("count")
            ).otherwise(1)
            by_suffix = counts[-1].groupBy("language", *word_cols[start:])
            counts.append(store(by_suffix.agg(F.sum(increment).alias("count"))))

        weight_terms, probabilities = [], None
        for start in reversed(range(order)):
            ngram_cols = word_cols[start:]
            contexts, probabilities = _interpolate(
                counts[start], ngram_cols, probabilities, store
            )
            weight_terms.append(
                _build_ngram_weights(
                    probabilities,
                    ngram_cols,
                    F.col("probability") / F.col("backed_off"),
                )
            )
            if len(ngram_cols) > 1:
                weight_terms.append(
                    _build_ngram_weights(contexts, ngram_cols[:-1], F.col("backoff"))
                )
            else:
                unknown_weight = _to_fixed_point_log(
                    F.col("backoff") / OPEN_VOCABULARY_SIZE
                ).alias("unknown")
                languages = materialize(contexts.select("language", unknown_weight))
        weights = (
            reduce(DataFrame.union, weight_terms)
            .groupBy("key", "length")
            .agg(F.sum("weight").alias("weight"), F.max("count").alias("count"))
        )
        return KneserNeyModel(order, materialize(weights), languages)


def compute_perplexities(
    texts: DataFrame, model: KneserNeyModel, hot_ngrams: int = 1_000_000
) -> DataFrame:
    """Return `n_tokens`, `n_words` and `perplexity` per `doc_id` and `lang`.

    Perplexity is null for languages without a model. The `hot_ngrams` most frequent n-grams are
    broadcast to avoid partition skew. The rest are looked up with a join on `key`, after a
    fixed-size Bloom filter has dropped most of those missing from the model.
    """
    hot_weights = model.weights.orderBy(F.desc("count"), "length", "key").limit(
        hot_ngrams
    )
    hot_table = hot_weights.select("key", "weight").toArrow()
    hot_keys = hot_table["key"].to_numpy().view(np.uint64)
    lookup = texts.sparkSession.sparkContext.broadcast(
        (
            np.sort(hot_keys),
            hot_table["weight"].to_numpy()[np.argsort(hot_keys)],
            _build_bloom_filter(model.weights),
        )
    )
    partial_scores = texts.select(
        "doc_id", "lang", _language_hash(), "text"
    ).mapInArrow(
        partial(_score_hot_ngrams, lookup, model.order),
        "doc_id long, lang string, n_words long, partial long, keys array<long>",
    )
    # Carry each text's word count and partial score in an extra row, keyed by `doc_id` to avoid skew.
    is_summary_row = F.col("place") == 0
    lookup_rows = partial_scores.select(
        "*", F.posexplode(F.concat(F.array("doc_id"), "keys")).alias("place", "key")
    ).select(
        "doc_id",
        "lang",
        "key",
        F.when(is_summary_row, F.struct("n_words", "partial")).alias("own"),
    )
    totals = (
        lookup_rows.join(model.weights.select("key", "weight"), "key", "left")
        .groupBy("doc_id", "lang")
        .agg(
            F.sum("own.n_words").alias("n_words"),
            F.sum(F.col("own.n_words") + 1).alias("n_tokens"),
            F.sum(F.coalesce("own.partial", "weight")).alias("total"),
        )
    )
    mean_log_prob = (
        F.col("total") / F.col("n_tokens") + F.col("unknown")
    ) * LOG_WEIGHT_SCALE
    return (
        totals.select("*", _language_hash())
        .join(broadcast_if_small(model.languages), "language", "left")
        .select(
            "doc_id",
            "lang",
            "n_tokens",
            "n_words",
            F.pow(10, -mean_log_prob).alias("perplexity"),
        )
    )


def _language_hash() -> Column:
    return F.xxhash64("lang").alias("language")


def _to_fixed_point_log(factor: Column) -> Column:
    return F.round(F.log10(factor) / LOG_WEIGHT_SCALE).cast("long")


def _build_ngram_weights(
    df: DataFrame, ngram_cols: Sequence[str], factor: Column
) -> DataFrame:
    def extend_key(key: Column, word: Column) -> Column:
        shifted = F.shiftleft(key, KEY_ROTATION_BITS)
        return shifted.bitwiseOR(
            F.shiftrightunsigned(key, 64 - KEY_ROTATION_BITS)
        ).bitwiseXOR(word)

    return df.select(
        reduce(extend_key, map(F.col, ngram_cols)).alias("key"),
        F.lit(len(ngram_cols)).alias("length"),
        _to_fixed_point_log(factor).alias("weight"),
        "count",
    )


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """Estimate each language's three discounts from the number of n-grams with counts 1 to 4."""
    n = {count: F.count_if(F.col("count") == count) for count in range(1, 5)}
    ratio = F.try_divide(n[1], n[1] + 2 * n[2])
    discounts = []
    for count, fallback in enumerate(FALLBACK_DISCOUNTS, start=1):
        estimate = count - (count + 1) * ratio * F.try_divide(n[count + 1], n[count])
        discounts.append(
            F.when((estimate > 0) & (estimate < count), estimate).otherwise(fallback)
        )
    return counts.groupBy("language").agg(F.array(*discounts).alias("discounts"))


def _interpolate(
    counts: DataFrame,
    ngram_cols: Sequence[str],
    lower_order: DataFrame | None,
    store: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Return one order's contexts with their `backoff` and n-grams with their `probability`."""
    context_cols = ["language", *ngram_cols[:-1]]
    discount = F.col("discounts")[F.least("count", F.lit(3)) - 1]
    discounted = counts.join(
        broadcast_if_small(store(_estimate_discounts(counts))), "language"
    ).select(*counts.columns, discount.alias("discount"))
    contexts = store(
        discounted.groupBy(*context_cols).agg(
            F.sum("count").alias("count"),
            (F.sum("discount") / F.sum("count")).alias("backoff"),
        )
    )
    ngrams = discounted.join(contexts.withColumnRenamed("count", "total"), context_cols)
    if lower_order is None:
        ngrams = ngrams.withColumn("lower", F.lit(1 / OPEN_VOCABULARY_SIZE))
    else:
        suffix_probs = lower_order.select(
            *ngram_cols[1:], F.col("probability").alias("lower")
        )
        ngrams = join_skewed(ngrams, suffix_probs, ngram_cols[1:])
    backoff_prob = F.col("backoff") * F.col("lower")
    probability = (F.col("count") - F.col("discount")) / F.col("total") + backoff_prob
    return contexts, store(
        ngrams.select(
            *ngram_cols,
            "count",
            backoff_prob.alias("backed_off"),
            probability.alias("probability"),
        )
    )


def _build_bloom_filter(weights: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter of all keys, with each key's bits in a single 64-bit word."""
    mask = F.expr(
        " | ".join(
            f"(1L << int((key >> {shift}) & 63))" for shift in BLOOM_PROBE_SHIFTS
        )
    )
    word_index = F.shiftrightunsigned("key", 64 - BLOOM_WORD_BITS).alias("word")
    word_masks = weights.groupBy(word_index).agg(F.bit_or(mask).alias("mask")).toArrow()
    bits = np.zeros(1 << BLOOM_WORD_BITS, np.int64)
    bits[word_masks["word"].to_numpy()] = word_masks["mask"].to_numpy()
    return bits.view(np.uint64)


def _might_contain(bloom_filter: np.ndarray, keys: np.ndarray) -> np.ndarray:
    words = bloom_filter[(keys >> 64 - BLOOM_WORD_BITS).view(np.int64)]
    return (
        reduce(
            np.bitwise_and,
            (words >> (keys >> shift & 63) for shift in BLOOM_PROBE_SHIFTS),
        )
        & 1
        == 1
    )


def _tokenize_batch(
    batch: pa.RecordBatch, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a flat token array and the positions of each text's first word and end token.

    Each text is left-padded with `order` start tokens. Tokens are hashes salted with the language
    hash, which also serves as the start token.
    """
    words = TokenizedTexts(batch.column("text"))
    hashes = words.hashes()
    run_offsets = np.append(find_run_starts(hashes, words.owners()), len(hashes))
    repeat_counts = np.arange(len(hashes)) - np.repeat(
        run_offsets[:-1], np.diff(run_offsets)
    )
    repeat_positions = np.flatnonzero(repeat_counts)
    hashes[repeat_positions] = mix64(
        hashes[repeat_positions] + repeat_counts[repeat_positions].view(np.uint64)
    )
    tokens, starts = words.padded(hashes, order, 1)
    ends = starts + words.counts
    tokens[ends] = GOLDEN_GAMMA
    tokens ^= np.repeat(
        column_to_numpy(batch, "language").view(np.uint64), words.counts + order + 1
    )
    return tokens, starts, ends


def _extract_ngrams(
    names: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        tokens, starts, ends = _tokenize_batch(batch, len(names))
        row_indices, positions = expand_ranges(starts, ends + 1)
        columns = [
            tokens[positions - lag].view(np.int64)
            for lag in reversed(range(len(names)))
        ]
        yield pa.record_batch(
            [column_to_numpy(batch, "language")[row_indices], *columns],
            ["language", *names],
        )


def _score_hot_ngrams(
    lookup: Broadcast, order: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's `partial` sum of hot n-gram weights and the remaining `keys` to join."""
    hot_keys, hot_weights, bloom_filter = lookup.value
    index = HashIndex(hot_keys)
    weights = np.append(hot_weights, 0)
    for batch in rebatch_by_text_size(batches):
        tokens, starts, ends = _tokenize_batch(batch, order)
        # Include the last start token: it is not predicted, but the first word's contexts end there.
        row_indices, positions = expand_ranges(starts - 1, ends + 1)
        keys = np.empty((len(positions), order), np.uint64)
        rolling_hashes = np.zeros_like(tokens)
        for column in range(order):
            rolling_hashes = (
                np.roll(
                    rolling_hashes << KEY_ROTATION_BITS
                    | rolling_hashes >> 64 - KEY_ROTATION_BITS,
                    1,
                )
                ^ tokens
            )
            keys[:, column] = rolling_hashes[positions]
        keys = keys.ravel()
        hot_indices = index.find(keys)
        misses = np.flatnonzero(hot_indices < 0)
        misses = misses[_might_contain(bloom_filter, keys[misses])]
        yield pa.record_batch(
            {
                "doc_id": batch.column("doc_id"),
                "lang": batch.column("lang"),
                "n_words": ends - starts,
                "partial": np.add.reduceat(
                    weights[hot_indices], find_run_starts(row_indices) * order
                ),
                "keys": build_list_array(
                    row_indices[misses // order],
                    keys[misses].view(np.int64),
                    len(batch),
                ),
            }
        )
