"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import random
import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from queuelens.llm.pii.candidates import (
    MODEL_GENERATORS,
    RULE_GENERATORS,
    generate_candidates,
)
from queuelens.llm.pii.examples import generate_synthetic_examples
from queuelens.llm.pii.model import find_min_cost_threshold, train_span_model
from queuelens.llm.pii.redaction import find_personal_data, redact
from tests.llm.corpora import index_by, documents


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    checksum = sum(
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(value)[::-1])
    )
    return 16 <= len(extract_digits(value)) <= 19 and checksum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


@pytest.fixture(scope="module")
def model(session):
    return train_span_model(generate_synthetic_examples(session))


def test_rule_spans_match_reference_regexes(session, model, generated_texts):
    rng = random.Random(0)
    fragments = [
        *"..@@+- _a😀(1",
        "25",
        "007",
        "256",
        "1.2.3",
        "4111 1111 1111 1111",
        "b@c.d",
        "+1 555 01",
    ]
    fuzz_texts = {
        -doc_id: "".join(rng.choices(fragments, k=25)) for doc_id in range(1, 1200)
    }
    texts = generated_texts | fuzz_texts
    detections = index_by(
        "doc_id", find_personal_data(documents(session, texts), model)
    )
    for doc_id, text in texts.items():
        expected = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
        rule_spans = [
            (span.kind, span.start, span.end)
            for span in detections[doc_id].spans
            if span.certain
        ]
        assert sorted(rule_spans) == sorted(expected), text
    pii_free_ids = [
        doc_id
        for doc_id, text in generated_texts.items()
        if not re.search(r"\d\d|@|=", text)
    ]
    assert len(pii_free_ids) > 100 and not any(
        detections[doc_id].spans for doc_id in pii_free_ids
    )


def test_span_model_is_accurate_on_holdout_set(session, model):
    holdout_df = generate_synthetic_examples(session, 10_000).subtract(
        generate_synthetic_examples(session)
    )
    predictions = find_personal_data(
        holdout_df.withColumn("truth", F.col("spans")), model
    ).collect()
    is_correct = [
        [(s.kind, s.start, s.end) for s in row.spans] == row.truth
        for row in predictions
    ]
    assert len(is_correct) > 1500 and sum(is_correct) / len(is_correct) > 0.95


def test_redaction_depends_on_format_and_context(session, model):
    hex_string = "9c1185a5c5e9fc54612808977ee8f548b2258d31"
    expected = {
        f'😀 token = "{hex_string}" ok': '😀 token = "[SECRET]" ok',
        f"see commit {hex_string}": f"see commit {hex_string}",
        "and password=29e5b7d2b3fc74d679 too": "and password=[SECRET] too",
        "call 2025550143 today": "call [PHONE] today",
        "order 2025550143 on 2024-03-15": "order 2025550143 on 2024-03-15",
        "ann [at] example [dot] org": "[EMAIL]",
        "to a@example.org, +1 (202) 555-0143.": "to [EMAIL], [PHONE].",
        "at +192.168.10.254 é": "at [PHONE] é",
    }
    redacted = index_by(
        "doc_id", redact(documents(session, enumerate(expected)), model)
    )
    assert [redacted[doc_id].text for doc_id in range(len(expected))] == list(
        expected.values()
    )


def test_prefilters_do_not_change_candidates(session):
    at_variants = ("@", " @ ", " at ", "[at]", " (at) ", "[at)")
    dot_variants = (".", " dot ", "[dot]", " (dot) ")
    emails = [f"ann{at}example{dot}org" for at in at_variants for dot in dot_variants]
    texts_df = documents(
        session, enumerate([*emails, "10.0.0.1", "+1 202 555 0143", "a::b"])
    )
    texts_df = texts_df.select("text").union(
        generate_synthetic_examples(session, 1000).select("text")
    )
    prefiltered = RULE_GENERATORS + MODEL_GENERATORS
    unfiltered = tuple(replace(generator, needs=("",)) for generator in prefiltered)
    rows = texts_df.select(
        *(
            generate_candidates(F.col("text"), generators)
            for generators in (prefiltered, unfiltered)
        )
    ).collect()
    assert [row[0] for row in rows] == [row[1] for row in rows]


def test_spelled_out_at_is_redacted_only_in_email_context(session, model):
    expected = {
        "write to ann at example.org": "write to [EMAIL]",
        "email: ann.lee at mail.example.com today": "email: [EMAIL] today",
        "the slides are available at example.org": "the slides are available at example.org",
        "contact us at example.org": "contact us at example.org",
        "it was sold at example.com": "it was sold at example.com",
    }
    redacted = index_by(
        "doc_id", redact(documents(session, enumerate(expected)), model)
    )
    assert [redacted[doc_id].text for doc_id in range(len(expected))] == list(
        expected.values()
    )


def test_redaction_handles_edge_case_rows(session, model):
    many_emails = "é a@example.org " * 5000
    long_runs = f"{'7' * 200_000} {'a' * 200_000} @ {'1 ' * 3000}"
    rows = [
        (1, None),
        (2, ""),
        (None, "a@b.c"),
        (3, many_emails),
        (3, many_emails),
        (4, "a@b" + ".c" * 50_000),
    ]
    docs_df = documents(session, rows)
    redacted_df = redact(docs_df, model)
    assert redacted_df.columns == docs_df.columns
    assert [row[:3] for row in redacted_df.collect()] == [
        (1, None, "x"),
        (2, "", "x"),
        (None, "[EMAIL]", "x"),
        *[(3, "é [EMAIL] " * 5000, "x")] * 2,
        (4, "[EMAIL]", "x"),
    ]
    spans = find_personal_data(documents(session, {5: long_runs}), model).first().spans
    assert not any(span.certain for span in spans)
    assert redact(documents(session, []), model).count() == 0


def test_training_raises_on_empty_input(session):
    with pytest.raises(ValueError):
        train_span_model(generate_synthetic_examples(session, 0))


def test_higher_false_negative_cost_lowers_threshold():
    score_counts = [(0.1, 0, 9), (0.4, 2, 3), (0.9, 9, 0)]
    assert find_min_cost_threshold(score_counts, 1) == pytest.approx(0.65)
    assert find_min_cost_threshold(score_counts, 2) == pytest.approx(0.25)
    assert find_min_cost_threshold([], 2) == 0.5
