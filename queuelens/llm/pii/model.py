"""Gradient-boosted tree classifier for candidate PII spans, compiled to a SQL expression."""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuelens.llm.pii.candidates import (
    PII_KINDS,
    MODEL_GENERATORS,
    features,
    generate_candidates,
)
from queuelens.llm.tables import scratch_tables

CALIBRATION_FOLDS = 4
SCORE_DIGITS = 3


@dataclass(frozen=True)
class SpanModel:
    """A SQL expression for PII probability over a `features` array, and a threshold per kind.

    Both fields are plain values, so a model can be serialized to JSON via `dataclasses.asdict`.
    """

    probability_sql: str
    thresholds: Mapping[str, float]


def train_span_model(
    annotated: DataFrame,
    max_candidates: int = 50_000,
    num_trees: int = 16,
    max_depth: int = 5,
    miss_cost: float = 2.0,
) -> SpanModel:
    """Train the classifier on texts annotated with PII `spans` (`kind`, `start`, `end`).

    A candidate is positive if it exactly matches an annotated span. At most `max_candidates` are
    sampled by hash. Candidates from a quarter of the texts are held out to choose the minimum-cost
    threshold for each kind, where a false negative costs `miss_cost` times a false positive.

    Null texts produce no candidates, null `spans` are treated as empty, and rows are deduplicated.
    Raises `ValueError` unless the training set contains both positive and negative candidates.
    """
    with scratch_tables(annotated.sparkSession) as store:
        labelled = _label_candidates(
            store(annotated.select("text", "spans").distinct())
        )
        sample = store(
            labelled.orderBy("draw", "features", "label").limit(max_candidates)
        )
        training = sample.filter(~F.col("held_out"))
        if training.select("label").distinct().count() < 2:
            raise ValueError(
                "Training needs candidates that are personal data and others."
            )
        classifier = GBTClassifier(
            maxIter=num_trees, maxDepth=max_depth, stepSize=0.4, seed=0
        )
        gbt_model = classifier.fit(
            training.select(array_to_vector("features").alias("features"), "label")
        )
        margin_sql = " + ".join(
            f"{weight!r}D * {_tree_to_sql(iter(tree.toDebugString.splitlines()[1:]))}"
            for tree, weight in zip(gbt_model.trees, gbt_model.treeWeights, strict=True)
        )
        probability_sql = f"1 / (1 + exp(-2 * ({margin_sql})))"
        thresholds = _calibrate_thresholds(
            sample.filter("held_out"), probability_sql, miss_cost
        )
    return SpanModel(probability_sql, thresholds)


def find_min_cost_threshold(
    score_counts: Sequence[tuple[float, int, int]], miss_cost: float
) -> float:
    """Return the minimum-cost threshold for (score, positives, negatives) rows, or 0.5 if empty."""
    sorted_counts = sorted(score_counts)
    boundaries = [0.0, *(score for score, _, _ in sorted_counts), 1.0]
    costs = list(
        accumulate(
            (
                miss_cost * positives - negatives
                for _, positives, negatives in sorted_counts
            ),
            initial=0,
        )
    )
    best_index = costs.index(min(costs))
    return (boundaries[best_index] + boundaries[best_index + 1]) / 2


def _label_candidates(annotated: DataFrame) -> DataFrame:
    candidates = annotated.withColumn(
        "candidate", F.explode(generate_candidates(F.col("text"), MODEL_GENERATORS))
    )
    candidate = F.col("candidate")
    is_positive = F.exists(
        "spans",
        lambda span: (span.kind == candidate.kind)
        & (span.start == candidate.start)
        & (span.end == candidate.end),
    )
    return candidates.select(
        candidate.kind.alias("kind"),
        features(candidate).alias("features"),
        F.coalesce(is_positive, F.lit(False)).cast("int").alias("label"),
        (F.pmod(F.xxhash64("text"), CALIBRATION_FOLDS) == 0).alias("held_out"),
        F.xxhash64("text", candidate.kind, candidate.start).alias("draw"),
    )


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the lines of a Spark ML tree's debug string into nested SQL `if` expressions."""
    line = next(lines).strip()
    if line.startswith("Predict: "):
        return f"{float(line.removeprefix('Predict: '))!r}D"
    feature_index, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left_sql = _tree_to_sql(lines)
    next(lines)
    return f"if(features[{feature_index}] <= {float(threshold)!r}D, {left_sql}, {_tree_to_sql(lines)})"


def _calibrate_thresholds(
    held_out: DataFrame, probability_sql: str, miss_cost: float
) -> dict[str, float]:
    score = F.expr(f"transform(array(features), features -> {probability_sql})[0]")
    score_counts = (
        held_out.groupBy("kind", F.round(score, SCORE_DIGITS))
        .agg(F.sum("label"), F.sum(1 - F.col("label")))
        .collect()
    )
    return {
        kind: find_min_cost_threshold(
            [row[1:] for row in score_counts if row.kind == kind], miss_cost
        )
        for kind in PII_KINDS
    }
