"""Train the sharded trigram model on a corpus and score documents with it."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuelens.llm.files import create_file, create_output_folder, open_memory_mapped
from queuelens.llm.lm import routing
from queuelens.llm.lm.slices import aggregate_sliced_bigrams
from queuelens.llm.lm.trie import TrieShard, write_shard
from queuelens.llm.lm.vocabulary import Vocabulary, build_vocabulary
from queuelens.llm.tables import select_texts_with_id, scratch_tables
from queuelens.llm.words import mix64

QUERIES_PER_BATCH = 1 << 15
PARTIAL_SUMS_PER_BATCH = 1 << 20
# Partial sums are shuffled as integers: two bit-packed counts, and fixed-point log10 scores.
COUNT_BITS = 16
BASE_SCORE_SCALE = -(2.0**-40)
SCORE_SCALE = -(2.0**-16)


@dataclass(frozen=True)
class TrieModel:
    """A trained model whose shard files and vocabulary are stored in `folder`."""

    folder: str
    shards: int
    trigrams: int
    vocabulary: Vocabulary

    @classmethod
    def load(cls, folder: str) -> "TrieModel":
        """Load a model from the `folder` attribute of a `train_trie_model` result."""
        with open_memory_mapped(f"{folder}/model.npz") as stream, np.load(
            stream
        ) as metadata:
            totals = int(metadata["tokens"]), int(metadata["types"])
            vocabulary = Vocabulary(metadata["hashes"], metadata["counts"], *totals)
            return cls(
                folder, int(metadata["shards"]), int(metadata["trigrams"]), vocabulary
            )


def train_trie_model(
    documents: DataFrame,
    folder: str | None = None,
    shard_tokens: int = 1_000_000,
    frequent_words: int = 500_000,
) -> TrieModel:
    """Train a trigram model on full documents and write it to `folder` or a new shared folder.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Nothing
    is pruned: there is one shard per `shard_tokens` tokens, each built by one task. Only the top
    `frequent_words` words are sent to every task. The shard count does not affect probabilities,
    apart from their 8-bit quantization.

    Null texts are treated as empty, and duplicate rows are counted again. Rows with a null
    `doc_id` and other columns are ignored. Empty input produces a model that treats every token
    as unknown, with probability 1.
    """
    if frequent_words > routing.MAX_FREQUENT_WORDS:
        raise ValueError(
            f"At most {routing.MAX_FREQUENT_WORDS} words can count as frequent."
        )
    spark = documents.sparkSession
    texts = select_texts_with_id(documents)
    folder = create_output_folder(spark, folder)
    vocabulary = build_vocabulary(texts, frequent_words)
    num_shards = max(1, math.ceil(vocabulary.tokens / shard_tokens))
    layout = routing.ShardLayout(vocabulary, num_shards)
    packets = texts.mapInArrow(
        partial(routing.route_counts, vocabulary, layout, False), routing.PACKET_SCHEMA
    )
    empty_packet = routing.encode_packet(
        np.empty((3, 0), np.int64), np.empty(0, np.int64)
    )
    with scratch_tables(spark) as store:
        totals = np.empty((3, 0), np.int64)
        if len(layout.sliced):
            bigrams, totals = aggregate_sliced_bigrams(texts, vocabulary, layout, store)
            packets = packets.union(bigrams)
        shard_stats = (
            packets.union(spark.range(num_shards).select("id", F.lit(empty_packet)))
            .repartitionById(num_shards, F.col("shard").cast("int"))
            .mapInArrow(
                partial(_build_shards, folder, vocabulary, layout, totals),
                "trigrams long",
            )
        )
        num_trigrams = store(shard_stats).agg(F.sum("trigrams")).first()[0]
    with create_file(f"{folder}/model.npz") as stream:
        np.savez(stream, shards=num_shards, trigrams=num_trigrams, **asdict(vocabulary))
    return TrieModel(folder, num_shards, num_trigrams, vocabulary)


def score_documents(documents: DataFrame, model: TrieModel) -> DataFrame:
    """Return the log10 probability (`score`) of each `doc_id`'s full text, with token statistics.

    `n_known` is how many of the `n_tokens` tokens occur in the training corpus, and `base_score`
    is the unigram log10 probability. Trigrams are shuffled by shard, so each task memory-maps only
    the files it needs, and requests to a skewed shard are split across tasks.

    A null or empty text is scored as a single end token. Results for rows sharing a `doc_id` are
    summed. Rows with a null `doc_id` and other columns are ignored. Empty input returns no rows.
    """
    layout = routing.ShardLayout(model.vocabulary, model.shards)
    requests = select_texts_with_id(documents).mapInArrow(
        partial(routing.route_requests, model.vocabulary, layout), routing.PACKET_SCHEMA
    )
    score_packets = (
        requests.hint("rebalance", "shard")
        .sortWithinPartitions("shard")
        .mapInArrow(partial(_score_shards, model), routing.PACKET_SCHEMA)
    )
    partial_scores = score_packets.hint("rebalance", "shard").mapInArrow(
        _merge_partial_scores,
        "doc_id long, n_tokens long, n_known long, base_score double, score double",
    )
    return partial_scores.groupBy("doc_id").agg(
        *(F.sum(name).alias(name) for name in partial_scores.columns[1:])
    )


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:06d}.arrow"


def _build_shards(
    folder: str,
    vocabulary: Vocabulary,
    layout: routing.ShardLayout,
    totals: np.ndarray,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for shard, packets in routing.group_packets_by_shard(batches):
        sliced_totals = totals[:, layout.sliced_in(shard)]
        num_trigrams = write_shard(
            _shard_path(folder, shard), packets, vocabulary, sliced_totals
        )
        yield pa.record_batch({"trigrams": [num_trigrams]})


def _compute_partial_scores(
    model: TrieModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Yield each shard's partial sums per document: packed counts, base score, score, `doc_id`."""
    for shard, packets in routing.group_packets_by_shard(batches):
        trie = TrieShard(_shard_path(model.folder, shard), model.vocabulary)
        for rows in routing.rechunk_matrices(packets, QUERIES_PER_BATCH):
            # Each token is the middle of one trigram; the start token counts as the end token.
            counts, log_probs = trie.score(rows[:3])
            doc_ids, doc_indices = np.unique(rows[3], return_inverse=True)
            is_token = rows[0] != routing.WILDCARD_WORD
            n_tokens = np.bincount(doc_indices[is_token], minlength=len(doc_ids))
            n_unknown = np.bincount(
                doc_indices[is_token & (counts == 0)], minlength=len(doc_ids)
            )
            base_scores = np.bincount(
                doc_indices, is_token * np.log10(model.vocabulary.probability(counts))
            )
            scaled_scores = np.rint(
                [
                    base_scores / BASE_SCORE_SCALE,
                    np.bincount(doc_indices, log_probs) / SCORE_SCALE,
                ]
            )
            yield np.vstack(
                [n_unknown << COUNT_BITS | n_tokens, scaled_scores.astype(int), doc_ids]
            )


def _score_shards(
    model: TrieModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit partial scores as packets, since with many shards there is nearly one per token."""
    for sums in routing.rechunk_matrices(
        _compute_partial_scores(model, batches), PARTIAL_SUMS_PER_BATCH
    ):
        partition_ids = mix64(sums[3].view(np.uint64)) % model.shards
        order = np.lexsort((sums[3], partition_ids))
        yield routing.build_shard_packets(
            partition_ids[order], sums[:3, order], sums[3, order]
        )


def _merge_partial_scores(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for sums in routing.rechunk_matrices(
        map(itemgetter(1), routing.iter_decoded_packets(batches)),
        PARTIAL_SUMS_PER_BATCH,
    ):
        doc_ids, doc_indices = np.unique(sums[3], return_inverse=True)
        n_unknown, n_tokens = np.divmod(sums[0], 1 << COUNT_BITS)
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "n_tokens": np.bincount(doc_indices, n_tokens).astype(np.int64),
                "n_known": np.bincount(doc_indices, n_tokens - n_unknown).astype(
                    np.int64
                ),
                "base_score": np.bincount(doc_indices, sums[1]) * BASE_SCORE_SCALE,
                "score": np.bincount(doc_indices, sums[2]) * SCORE_SCALE,
            }
        )
