"""Mix sources to target weights in fixed-length blocks, using only DataFrame operations.

Each source's documents are concatenated in pseudorandom order and split into blocks. Every output
shard samples a block count per source, and a permutation per source and epoch selects the blocks.
Planning uses only document sizes; the texts are joined in the final step.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuelens.llm.expressions import WORD_PATTERN
from queuelens.llm.tables import broadcast_if_small, select_texts_with_id
from queuelens.session import materialize

# Each source's prefix sum is computed over 2 ** 12 hash ranges, regardless of its row count.
RANGE_BITS = 12
TICKETS_PER_BUCKET = 4096
SHUFFLE_ROUNDS = 24


@dataclass(frozen=True)
class MixPlan:
    """The plan for a data mix.

    - `sources`: `source`, `source_no`, `source_size` and `target`, with sizes in words.
    - `documents`: `doc_id`, `text_hash`, `source_no` and `size`.
    - `pieces`: one row per document segment in the mix. The `n_words` words starting at
      `first_word` are placed at `position` in the block identified by `shard` and `slot`.
    """

    sources: DataFrame
    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's size, source size and target, and sampled word count (`taken`)."""
        join_keys = ["doc_id", "text_hash", "source_no"]
        words_taken = self.pieces.groupBy(*join_keys).agg(
            F.sum("n_words").alias("taken")
        )
        return (
            self.documents.join(words_taken, join_keys, "left")
            .join(broadcast_if_small(self.sources), "source_no")
            .select("doc_id", "size", "source_size", "target", "taken", "source")
            .fillna(0, ["taken"])
        )

    def passages(self, documents: DataFrame) -> DataFrame:
        """Return the pieces with their space-joined `text`, tokenizing each document only once."""
        piece_cols = ["shard", "slot", "position", "epoch", "first_word", "n_words"]
        pieces_by_doc = (
            self.pieces.join(broadcast_if_small(self.sources), "source_no")
            .groupBy("doc_id", "text_hash")
            .agg(F.collect_list(F.struct("source", *piece_cols)).alias("pieces"))
        )
        texts = select_texts_with_id(documents).withColumn(
            "text_hash", F.xxhash64("text")
        )
        deduped = texts.repartition("doc_id", "text_hash").dropDuplicates(
            ["doc_id", "text_hash"]
        )
        tokenized = deduped.join(pieces_by_doc, ["doc_id", "text_hash"]).select(
            "doc_id",
            "pieces",
            F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0).alias("words"),
        )
        words = F.slice("words", F.col("first_word") + 1, F.col("n_words"))
        return tokenized.select("doc_id", "words", F.inline("pieces")).select(
            "doc_id", "source", *piece_cols, F.array_join(words, " ").alias("text")
        )

    def blocks(self, documents: DataFrame) -> DataFrame:
        """Return training blocks: `shard`, `slot`, `source`, `n_words`, `doc_ids` and `text`."""
        sorted_passages = F.sort_array(
            F.collect_list(F.struct("position", "doc_id", "text"))
        )
        return (
            self.passages(documents)
            .groupBy("shard", "slot", "source")
            .agg(
                F.sum("n_words").alias("n_words"),
                sorted_passages["doc_id"].alias("doc_ids"),
                F.array_join(sorted_passages["text"], " ").alias("text"),
            )
        )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget_ratio: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `budget_ratio` times the corpus word count, using each source's `weight`.

    Each source is capped at `max_epochs` times its size, and the excess is redistributed to the
    others by weight. Each source contributes exactly its rounded target. Only the block at the end
    of a source and the last block sampled from it can be partial. The plan is deterministic for the
    same input rows and `seed`.

    A null `source` is treated as a regular source. Sources without a positive weight contribute
    nothing, and multiple weights for a source are summed. Null and empty texts have size 0, and
    long texts span blocks. Rows are deduplicated, and rows with a null `doc_id` are dropped. Other
    columns are ignored. Empty input produces an empty mix.
    """
    doc_sizes = materialize(
        select_texts_with_id(documents, "source")
        .select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            "source",
            F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long").alias("size"),
        )
        .distinct()
    )
    sources = materialize(
        _compute_block_quotas(
            _compute_source_targets(doc_sizes, weights, budget_ratio, max_epochs),
            block_words,
        )
    )
    source_lookup = broadcast_if_small(sources)
    source_ids = source_lookup.select(F.col("source").alias("name"), "source_no")
    indexed_docs = doc_sizes.join(
        source_ids, F.col("source").eqNullSafe(F.col("name"))
    ).drop("source", "name")
    shard_counts = _sample_shard_counts(sources, shard_blocks, seed)
    slots = _assign_slots(
        shard_counts.join(source_lookup, "source_no"), block_words, seed
    )
    pieces = _join_blocks(
        _assign_document_offsets(indexed_docs, seed), slots, block_words
    )
    return MixPlan(
        sources.select("source", "source_no", "source_size", "target"),
        indexed_docs,
        pieces,
    )


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in `cycle` round-robin to sources in code point order, nulls last."""
    cycle_index = (
        F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    ) % len(cycle)
    weight = F.lit([float(weight) for weight in cycle])[cycle_index]
    return documents.select("source").distinct().withColumn("weight", weight)


def permute_index(index: Column, size: Column, *key: Column) -> Column:
    """Permute indices in [0, `size`) with the swap-or-not shuffle (Hoang et al., 2012)."""

    def apply_round(position: Column, round_no: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(*key, round_no), size) - position, size)
        should_swap = F.xxhash64(*key, round_no, F.greatest(position, partner)) < 0
        return F.when(should_swap, partner).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(SHUFFLE_ROUNDS)), index.cast("long"), apply_round
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget_ratio: float, max_epochs: int
) -> DataFrame:
    """Allocate the word budget across the capped sources by weighted water-filling."""
    sources = (
        doc_sizes.select("source", "size")
        .unionByName(weights.select("source", "weight"), allowMissingColumns=True)
        .groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.sum("weight").alias("weight"))
        .filter(F.col("source_size").isNotNull())
    )
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.when(weight > 0, F.col("source_size") * max_epochs).otherwise(0)
    global_window = Window.partitionBy()
    fill_window = Window.orderBy(F.try_divide(cap, weight), "source")
    # Reverse the sort order, since Spark recomputes an unbounded-following frame for every row.
    reverse_window = Window.orderBy(F.try_divide(cap, weight).desc(), F.desc("source"))
    # `level` is the words per unit of weight needed if only the preceding sources were capped.
    # Each candidate is a lower bound on the true level, and one of them equals it.
    remaining_budget = F.sum("source_size").over(global_window) * budget_ratio - (
        F.sum(cap).over(fill_window) - cap
    )
    candidate_levels = sources.withColumn(
        "level", F.try_divide(remaining_budget, F.sum(weight).over(reverse_window))
    )
    return candidate_levels.select(
        "source",
        F.row_number()
        .over(Window.orderBy(F.asc_nulls_last("source")))
        .alias("source_no"),
        "source_size",
        F.least(cap.cast("double"), weight * F.max("level").over(global_window)).alias(
            "target"
        ),
    )


def _compute_block_quotas(targets: DataFrame, block_words: int) -> DataFrame:
    """Give each source a contiguous range of sample IDs (`tickets`), one per block it needs."""
    source_size = F.greatest("source_size", F.lit(1))
    word_quota = F.round("target").cast("long")
    blocks_per_epoch = F.ceil(source_size / block_words)
    block_quota = F.floor(word_quota / source_size) * blocks_per_epoch + F.ceil(
        word_quota % source_size / block_words
    )
    range_start = F.sum(block_quota).over(Window.orderBy("source_no")) - block_quota
    return targets.withColumns(
        {
            "quota": word_quota,
            "blocks": blocks_per_epoch,
            "tickets": block_quota,
            "first_ticket": range_start,
        }
    )


def _sample_shard_counts(sources: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Sample a source for every shard slot, and count the draws per source and shard.

    Sampling is without replacement, so the counts are multinomial conditioned on every source
    meeting its quota across all shards. Targets and the epoch limit therefore always hold.
    """
    total_blocks = sources.agg(F.sum("tickets")).first()[0] or 0
    samples = sources.sparkSession.range(total_blocks).select(
        F.floor(F.col("id") / shard_blocks).alias("shard"),
        permute_index(F.col("id"), F.lit(max(total_blocks, 1)), F.lit(seed)).alias(
            "ticket"
        ),
    )
    first_id = F.col("first_ticket")
    last_id = F.col("first_ticket") + F.col("tickets") - 1
    buckets = F.sequence(
        F.floor(first_id / TICKETS_PER_BUCKET), F.floor(last_id / TICKETS_PER_BUCKET)
    )
    source_buckets = sources.filter(F.col("tickets") > 0).withColumn(
        "bucket", F.explode(buckets)
    )
    shard_counts = (
        samples.withColumn("bucket", F.floor(F.col("ticket") / TICKETS_PER_BUCKET))
        .join(source_buckets, "bucket")
        .filter(F.col("ticket").between(first_id, last_id))
        .groupBy("source_no", "shard")
        .agg(F.count("*").alias("draws"))
    )
    cumulative_draws = F.sum("draws").over(
        Window.partitionBy("source_no").orderBy("shard")
    )
    return shard_counts.withColumn(
        "first_draw", cumulative_draws - F.col("draws")
    ).repartition("shard")


def _assign_slots(shard_counts: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Assign a source, `block` and block `length` to each slot of each shard."""
    draws = F.sequence("first_draw", F.col("first_draw") + F.col("draws") - 1)
    epoch = F.floor(F.col("draw") / F.col("blocks"))
    index_in_epoch = F.col("draw") % F.col("blocks")
    # The partial block at the end of a source always comes last in its epoch.
    full_blocks = F.floor(F.col("source_size") / block_words)
    permuted_index = permute_index(
        index_in_epoch, full_blocks, F.lit(seed), F.col("source_no"), epoch
    )
    remaining_words = (
        F.col("quota") - epoch * F.col("source_size") - index_in_epoch * block_words
    )
    sort_keys = [F.xxhash64(F.lit(seed), "source_no", "draw"), "source_no", "draw"]
    return shard_counts.withColumn("draw", F.explode(draws)).select(
        "shard",
        (
            F.row_number().over(Window.partitionBy("shard").orderBy(*sort_keys)) - 1
        ).alias("slot"),
        "source_no",
        epoch.alias("epoch"),
        F.when(index_in_epoch < full_blocks, permuted_index)
        .otherwise(index_in_epoch)
        .alias("block"),
        F.least(remaining_words, F.lit(block_words)).alias("length"),
    )


def _assign_document_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Compute the `offset` of each document's first word within its source."""
    ranked = doc_sizes.filter(F.col("size") > 0).withColumn(
        "rank", F.xxhash64(F.lit(seed), "doc_id", "text_hash")
    )
    ranked = ranked.withColumn("range", F.shiftright("rank", 64 - RANGE_BITS))
    range_totals = ranked.groupBy("source_no", "range").agg(
        F.sum("size").alias("words")
    )
    range_offset = F.sum("words").over(
        Window.partitionBy("source_no").orderBy("range")
    ) - F.col("words")
    range_window = Window.partitionBy("source_no", "range").orderBy(
        "rank", "doc_id", "text_hash"
    )
    with_range_offsets = ranked.join(
        range_totals.withColumn("before", range_offset), ["source_no", "range"]
    )
    offset = F.col("before") + F.sum("size").over(range_window) - F.col("size")
    return with_range_offsets.select(*doc_sizes.columns, offset.alias("offset"))


def _join_blocks(
    doc_offsets: DataFrame, slots: DataFrame, block_words: int
) -> DataFrame:
    offset = F.col("offset")
    block_start = F.col("block") * block_words
    doc_end = offset + F.col("size")
    blocks = F.sequence(
        F.floor(offset / block_words), F.floor((doc_end - 1) / block_words)
    )
    piece_start = F.greatest(offset, block_start)
    n_words = F.least(doc_end, block_start + F.col("length")) - piece_start
    return (
        doc_offsets.withColumn("block", F.explode(blocks))
        .join(slots, ["source_no", "block"])
        .filter(n_words > 0)
        .select(
            *["shard", "slot", "epoch", "source_no", "doc_id", "text_hash"],
            (piece_start - block_start).cast("int").alias("position"),
            (piece_start - offset).cast("int").alias("first_word"),
            n_words.cast("int").alias("n_words"),
        )
    )
