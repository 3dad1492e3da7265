"""Detect and redact PII spans in text. None of these operations shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelens.llm.expressions import bind_once, extract_span_texts, prefix_scan, span
from queuelens.llm.pii.candidates import (
    MODEL_GENERATORS,
    RULE_GENERATORS,
    features,
    generate_candidates,
)
from queuelens.llm.pii.model import SpanModel


def find_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Add a `spans` column with the PII in each full `text`, replacing any column of that name.

    Each span has `start` and `end` offsets in code points, a `kind` and a `probability`. Rule
    matches are marked `certain` and are always kept, even if they overlap. Model candidates are
    added if they meet the threshold for their kind and are not contained in another span. Among
    candidates with identical offsets, the one with the highest probability is kept.

    Rows are processed independently: duplicates are preserved, other columns pass through
    unchanged, and empty input gives empty output. Null and empty texts have no spans.
    """
    spans_df = _with_spans(documents, model)
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in documents.columns
        if name.lower() != "spans"
    ]
    return spans_df.select(*passthrough_cols, "spans")


def redact(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Replace the spans `find_personal_data` detects in `text` with placeholders like `[EMAIL]`.

    Overlapping spans are merged into one placeholder. Everything else, including null texts, is
    unchanged.
    """
    redacted_text = bind_once(
        F.col("spans"), lambda spans: _redact_text(F.col("text"), spans)
    )
    return _with_spans(documents, model).select(
        *(
            (redacted_text if name == "text" else F.col("row")[name]).alias(name)
            for name in documents.columns
        )
    )


def _with_spans(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Return `text`, `spans` and the input `row`, nested to avoid column name collisions."""
    text = F.col("text")
    candidates_df = documents.select(
        F.struct("*").alias("row"),
        "text",
        generate_candidates(text, MODEL_GENERATORS).alias("candidates"),
    )
    features_df = candidates_df.withColumn(
        "described", F.transform("candidates", features)
    )
    scores = F.expr(f"transform(described, features -> {model.probability_sql})")
    thresholds = F.create_map(
        *(F.lit(value) for item in model.thresholds.items() for value in item)
    )
    scored_spans = F.zip_with(
        "candidates",
        scores,
        lambda candidate, score: _build_span(candidate, score, False),
    )
    model_spans = F.filter(
        scored_spans, lambda s: s["probability"] >= thresholds[s["kind"]]
    )
    rule_spans = F.transform(
        generate_candidates(text, RULE_GENERATORS),
        lambda candidate: _build_span(candidate, F.lit(1.0), True),
    )
    spans = bind_once(
        _sort_spans(F.concat(rule_spans, model_spans)), _drop_covered_spans
    )
    return features_df.select("row", "text", spans.alias("spans"))


def _build_span(candidate: Column, probability: Column, certain: bool) -> Column:
    return F.struct(
        *(candidate[name].alias(name) for name in ("start", "end", "kind")),
        probability.alias("probability"),
        F.lit(certain).alias("certain"),
    )


def _sort_spans(spans: Column) -> Column:
    """Sort spans by start offset, placing each span before any spans it contains."""
    keyed_spans = F.transform(
        spans,
        lambda s: F.struct(s.start, -s.end, ~s.certain, -s.probability, s.alias("own")),
    )
    return F.sort_array(keyed_spans)["own"]


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset before each span, followed by the overall maximum."""
    return F.concat(F.array(F.lit(0)), prefix_scan(spans["end"], F.greatest))


def _drop_covered_spans(spans: Column) -> Column:
    return bind_once(
        _running_max_end(spans),
        lambda max_ends: F.filter(
            spans, lambda s, i: s["certain"] | (s["end"] > max_ends[i])
        ),
    )


def _redact_text(text: Column, spans: Column) -> Column:
    def replace_spans(max_ends: Column) -> Column:
        starts = F.concat(spans["start"], F.array(F.length(text)))
        gaps = F.zip_with(
            max_ends,
            starts,
            lambda prev_end, start: span(prev_end, F.greatest(prev_end, start)),
        )
        placeholders = F.transform(
            spans,
            lambda s, i: F.when(
                s["start"] >= max_ends[i],
                F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")),
            ),
        )
        segments = F.zip_with(
            extract_span_texts(text, gaps),
            placeholders,
            lambda a, b: F.concat_ws("", a, b),
        )
        return F.array_join(segments, "")

    return F.when(
        F.size(spans) > 0, bind_once(_running_max_end(spans), replace_spans)
    ).otherwise(text)
