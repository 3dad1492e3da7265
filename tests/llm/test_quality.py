"""Tests for the quality classifier against a reference Kneser-Ney model and held-out labels."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from queuelens.llm.kneser_ney import (
    OPEN_VOCABULARY_SIZE,
    compute_perplexities,
    train_kneser_ney,
)
from queuelens.llm.quality import classify_quality
from queuelens.llm.queries import trusted_documents
from queuelens.llm.tables import read_table
from tests.llm.corpora import index_by, make_df, tokenize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"


def trigrams(text):
    tokens = ["start", "start"]
    for word in tokenize(text):
        tokens.append((word, tokens[-1][1] + 1 if tokens[-1][0] == word else 0))
    tokens.append("end")
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceLanguageModel:
    def __init__(self, texts):
        counts = Counter(ngram for text in texts for ngram in trigrams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for order in (3, 2, 1):
            n = Counter(counts.values())
            y = n[1] / (n[1] + 2 * n[2])
            estimates = {
                k: k - (k + 1) * y * n[k + 1] / n[k] if n[k] else 0 for k in (1, 2, 3)
            }
            self.discounts[order] = [
                0,
                *(d if 0 < d < k else k / 2 for k, d in estimates.items()),
            ]
            lower_order_counts = Counter()
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
                lower_order_counts[ngram[1:]] += (
                    count if ngram[1:2] == ("start",) else 1
                )
            counts = lower_order_counts

    def probability(self, ngram):
        if not ngram:
            return 1 / OPEN_VOCABULARY_SIZE
        backoff_prob = self.probability(ngram[1:])
        follower_counts = self.followers.get(ngram[:-1])
        if not follower_counts:
            return backoff_prob
        discounts = self.discounts[len(ngram)]
        count = follower_counts.get(ngram[-1], 0)
        discounted_mass = sum(discounts[min(c, 3)] for c in follower_counts.values())
        return (
            count - discounts[min(count, 3)] + discounted_mass * backoff_prob
        ) / sum(follower_counts.values())

    def perplexity(self, text):
        log_probs = [math.log(self.probability(ngram)) for ngram in trigrams(text)]
        return math.exp(-sum(log_probs) / len(log_probs))


def zipf_text(seed, length):
    rng = random.Random(seed)
    return " ".join(f"w{int(rng.paretovariate(0.5))}" for _ in range(length))


def test_perplexities_match_reference_model(session):
    rows = [
        (doc_id, zipf_text(doc_id, doc_id % 70), ("xx", None)[doc_id % 2])
        for doc_id in range(200)
    ]
    model = train_kneser_ney(make_df(session, rows[:150], DOCUMENTS_SCHEMA))
    reference_models = {
        lang: ReferenceLanguageModel(
            [t for _, t, doc_lang in rows[:150] if doc_lang == lang]
        )
        for lang in ("xx", None)
    }
    expected = {
        doc_id: reference_models[lang].perplexity(text) for doc_id, text, lang in rows
    }
    for hot_ngrams in (0, 300):
        actual = compute_perplexities(
            make_df(session, rows, DOCUMENTS_SCHEMA), model, hot_ngrams
        ).collect()
        assert {row.doc_id: row.perplexity for row in actual} == pytest.approx(
            expected, rel=1e-4
        )


def test_predicts_holdout_labels(session, medium_tables):
    trusted_df = trusted_documents(session, medium_tables).filter(
        F.col("doc_id") % 3 > 0
    )
    predictions_df = classify_quality(
        read_table(session, medium_tables, "documents"), trusted_df
    )
    holdout_df = read_table(session, medium_tables, "labels").join(
        trusted_df, "doc_id", "left_anti"
    )
    keep_rate = F.avg(F.col("kept").cast("int"))
    keep_rate_by_label = dict(
        predictions_df.join(holdout_df, "doc_id")
        .groupBy("quality")
        .agg(keep_rate)
        .collect()
    )
    assert keep_rate_by_label[1] > 0.97 and keep_rate_by_label[0] < 0.05


def test_classifier_handles_edge_case_rows(session):
    rows = [(doc_id, zipf_text(doc_id, 80), None) for doc_id in range(40)]
    junk = " ".join(f"junk{i}" for i in range(100_000))
    rows += [
        (50, None, None),
        (51, " ", None),
        (52, junk, "untrusted"),
        (None, "w1", None),
    ]
    rows += [(53, f"{zipf_text(53, 5000)} {junk}", None), (54, "w1 " * 80, None)]
    rows += [(doc_id, zipf_text(99, 80), None) for doc_id in (55, 56, 56)]
    trusted_df = make_df(
        session, [(doc_id,) for doc_id in [*range(40), 0, None]], "doc_id long"
    )
    predictions = index_by(
        "doc_id", classify_quality(make_df(session, rows, DOCUMENTS_SCHEMA), trusted_df)
    )
    assert {doc_id for doc_id, row in predictions.items() if not row.kept} == {
        50,
        51,
        53,
        54,
    }
    assert predictions[52].perplexity is None and None not in predictions
    assert predictions[55].perplexity == predictions[56].perplexity


def test_keeps_all_documents_when_trusted_set_is_empty(session):
    docs_df = make_df(session, [(1, "some text", "en")], DOCUMENTS_SCHEMA)
    predictions_df = classify_quality(docs_df, make_df(session, [], "doc_id long"))
    assert predictions_df.collect() == [(1, "en", 3, None, None, True)]
