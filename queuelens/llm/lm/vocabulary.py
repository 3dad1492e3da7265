"""Corpus-wide word statistics and the frequent-word vocabulary sent to every task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuelens.llm.batches import HashIndex
from queuelens.llm.tables import scratch_tables
from queuelens.llm.words import TokenizedTexts, rebatch_by_text_size

# A token's code is 0 for a text's start or end, its rank for a frequent word, and otherwise its
# hash with the sign bit set.
BOUNDARY_CODE = 0
RARE_BIT = np.uint64(1 << 63)


@dataclass(frozen=True)
class Vocabulary:
    """Frequent-word `hashes` ordered by rank, `counts` indexed by code, and corpus-wide totals."""

    hashes: np.ndarray
    counts: np.ndarray
    tokens: int
    types: int

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """Map word hashes to token codes."""
        index, ranks = self._lookup
        positions = index.find(hashes)
        return np.where(
            positions >= 0, ranks[positions], (hashes | RARE_BIT).view(np.int64)
        )

    def probability(self, counts: np.ndarray | int) -> np.ndarray:
        """Return the unigram probability for each count, with additive smoothing of 0.5."""
        return (counts + 0.5) / (self.tokens + 0.5 * (self.types + 1))

    @cached_property
    def _lookup(self) -> tuple[HashIndex, np.ndarray]:
        order = np.argsort(self.hashes)
        return HashIndex(self.hashes[order]), np.append(order + 1, 0)


def build_vocabulary(texts: DataFrame, frequent_words: int) -> Vocabulary:
    """Compute exact word counts and collect the top `frequent_words` words to the driver."""
    with scratch_tables(texts.sparkSession) as store:
        partial_counts = texts.select("text").mapInArrow(
            _count_words, "word long, count long"
        )
        word_counts = store(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        num_tokens, num_types = word_counts.agg(
            F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
        ).first()
        top_words = (
            word_counts.orderBy(F.desc("count"), "word").limit(frequent_words).toArrow()
        )
    num_end_tokens = texts.count()
    return Vocabulary(
        top_words["word"].to_numpy().view(np.uint64),
        np.insert(top_words["count"].to_numpy(), BOUNDARY_CODE, num_end_tokens),
        num_tokens + num_end_tokens,
        num_types + (num_end_tokens > 0),
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, 4 << 20):
        hashes, counts = np.unique(
            TokenizedTexts(batch.column("text")).hashes(), return_counts=True
        )
        yield pa.record_batch({"word": hashes.view(np.int64), "count": counts})
