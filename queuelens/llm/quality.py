"""Quality filter that rejects documents with high perplexity under a model of trusted text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuelens.llm.kneser_ney import compute_perplexities, train_kneser_ney
from queuelens.llm.tables import (
    broadcast_if_small,
    select_texts_with_id,
    scratch_tables,
)
from queuelens.operators.ranking import top_k_per_group
from queuelens.session import materialize

# Hold out one in N trusted documents from training, so even a small set yields a threshold.
HOLDOUT_INTERVAL = 4
# Quantiles cover all documents, using a histogram of log10 perplexity with this many decimals.
QUANTILE_DIGITS = 3


def classify_quality(
    documents: DataFrame,
    trusted: DataFrame,
    quantile: float = 0.99,
    tolerance: float = 3.0,
    max_training_documents: int = 500,
    order: int = 3,
) -> DataFrame:
    """Classify whole documents by their perplexity under a Kneser-Ney model for their `lang`.

    `trusted` lists the `doc_id` of high-quality documents. The model is trained on a sample of at
    most `max_training_documents` per language, and the remaining trusted documents form the holdout
    set. `max_perplexity` is the `quantile` of holdout perplexity, multiplied by `tolerance` so that
    borderline documents are kept.
    Returns `doc_id`, `lang`, `n_tokens`, `perplexity`, `max_perplexity` and a `kept` flag.

    The threshold is inclusive. Null texts and texts with no words are rejected. A null `lang` is
    treated as its own language. A language with too little trusted text has no threshold, and its
    documents are kept. Rows with the same `doc_id` and `lang` are scored together, so duplicating a
    row doesn't change its perplexity. Rows with a null `doc_id` and extra columns are ignored, and
    either input may be empty.
    """
    texts = select_texts_with_id(documents, "lang")
    with scratch_tables(documents.sparkSession) as checkpoint:
        trusted_ids = texts.select("doc_id", "lang").join(
            trusted.select("doc_id"), "doc_id", "left_semi"
        )
        trusted_ids = checkpoint(trusted_ids.distinct())
        id_hash = F.xxhash64("doc_id")
        eligible_ids = trusted_ids.filter(F.pmod(id_hash, HOLDOUT_INTERVAL) != 0)
        training_ids = top_k_per_group(
            eligible_ids, ["lang"], [id_hash, "doc_id"], max_training_documents
        )
        training_ids = checkpoint(training_ids.select("doc_id"))
        training_df = texts.join(
            broadcast_if_small(training_ids), "doc_id", "left_semi"
        )
        model = train_kneser_ney(training_df.select("lang", "text").distinct(), order)

        scored_df = checkpoint(compute_perplexities(texts, model))
        holdout_ids = trusted_ids.select("doc_id").join(
            training_ids, "doc_id", "left_anti"
        )
        thresholds = checkpoint(
            _compute_perplexity_thresholds(
                scored_df.join(holdout_ids, "doc_id", "left_semi"), quantile, tolerance
            )
        )
        joined_df = scored_df.join(
            broadcast_if_small(thresholds),
            F.col("lang").eqNullSafe(F.col("limited_lang")),
            "left",
        )
        exceeds_threshold = F.coalesce(
            F.col("perplexity") > F.col("max_perplexity"), F.lit(False)
        )
        is_kept = ((F.col("n_words") > 0) & ~exceeds_threshold).alias("kept")
        return materialize(
            joined_df.select(
                "doc_id", "lang", "n_tokens", "perplexity", "max_perplexity", is_kept
            )
        )


def _compute_perplexity_thresholds(
    holdout_df: DataFrame, quantile: float, tolerance: float
) -> DataFrame:
    scale = 10**QUANTILE_DIGITS
    bucket = F.ceil(F.log10("perplexity") * scale).alias("level")
    histogram = holdout_df.filter(F.col("n_words") > 0).groupBy("lang", bucket).count()
    threshold = (
        F.pow(10, F.percentile("level", quantile, F.col("count")) / scale) * tolerance
    )
    return histogram.groupBy(F.col("lang").alias("limited_lang")).agg(
        threshold.alias("max_perplexity")
    )
