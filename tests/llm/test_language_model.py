"""Test the Elias-Fano trie language model against a dictionary-based reference model."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from queuelens.llm.lm import routing, trie
from queuelens.llm.lm.elias_fano import EliasFano, encode
from queuelens.llm.lm.scoring import TrieModel, score_documents, train_trie_model
from queuelens.llm.queries import language_model_scores
from tests.llm.corpora import index_by, documents, tokenize

BOUNDARY = ""


def trigrams(text):
    tokens = [BOUNDARY, BOUNDARY, *tokenize(text), BOUNDARY]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class Plain:
    def __init__(self, texts):
        counts = Counter(ngram for text in texts for ngram in trigrams(text))
        self.words = Counter()
        self.followers = defaultdict(Counter)
        for ngram, count in counts.items():
            self.words[ngram[2]] += count
            self.followers[ngram[:2]][ngram[2]] = count
            self.followers[ngram[1:2]][ngram[2]] += 1
        self.trigrams, self.mass = (
            len(counts),
            self.words.total() + (len(self.words) + 1) / 2,
        )

    def probability(self, ngram):
        if len(ngram) == 1:
            return (self.words[ngram[0]] + 0.5) / self.mass
        next_counts = self.followers[ngram[:-1]]
        backoff_mass = trie.DISCOUNT * len(next_counts) + trie.PRIOR_WEIGHT
        discounted_count = max(0, next_counts[ngram[-1]] - trie.DISCOUNT)
        return (discounted_count + backoff_mass * self.probability(ngram[1:])) / (
            next_counts.total() + trie.PRIOR_WEIGHT
        )

    def score(self, text, order=3):
        return sum(
            math.log10(self.probability(ngram[-order:])) for ngram in trigrams(text)
        )


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 2**50) | st.integers(0, 40)),
    st.lists(st.integers(0, 2**55)),
)
def test_elias_fano_access_and_successors(values, extra_queries):
    values = np.array(sorted(values), np.int64)
    queries = np.array([*values, *(values + 1), *extra_queries], np.int64)
    encoded = EliasFano(encode(values))
    assert encoded[np.arange(len(encoded))].tolist() == values.tolist()
    assert (
        encoded.successor(queries).tolist() == np.searchsorted(values, queries).tolist()
    )


def test_elias_fano_is_compact():
    assert len(encode(np.arange(10_000) * 256)) * 8 / 10_000 < 10.1


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.tuples(*[st.integers(-(2**63), 2**20)] * 3, st.integers(-(2**63), 2**63 - 1))
    )
)
def test_packets_round_trip(rows):
    rows = np.array(rows, np.int64).reshape(-1, 4).T
    assert (
        routing.decode_packet(routing.encode_packet(rows[:3], rows[3])) == rows
    ).all()


@pytest.mark.parametrize("hot_share", [100, 0.002], ids=["whole words", "sliced words"])
def test_sharded_tries_match_reference_model(
    session, generated_texts, tmp_path, monkeypatch, hot_share
):
    monkeypatch.setattr(routing, "HOT_SHARE", hot_share)
    monkeypatch.setattr(routing, "TRIGRAMS_AT_ONCE", 9000)
    monkeypatch.setattr(trie, "MERGE_AT", 1000)
    train_texts = {
        doc_id: text for doc_id, text in generated_texts.items() if doc_id % 4
    }
    model = train_trie_model(
        documents(session, train_texts),
        str(tmp_path / "a model"),
        15_000,
        frequent_words=3000,
    )
    reference = Plain(train_texts.values())
    assert model.shards > 2 and model.trigrams == reference.trigrams
    scores = score_documents(
        documents(session, generated_texts), TrieModel.load(model.folder)
    )
    actual = index_by("doc_id", scores)
    for doc_id, text in generated_texts.items():
        tokens = [ngram[2] for ngram in trigrams(text)]
        assert actual[doc_id][1:3] == (
            len(tokens),
            sum(token in reference.words for token in tokens),
        )
        assert actual[doc_id].base_score == pytest.approx(
            reference.score(text, 1), rel=1e-12
        )
        assert actual[doc_id].score == pytest.approx(
            reference.score(text), abs=0.1 + 0.004 * len(tokens)
        )


def test_outperforms_unigram_baseline_on_held_out_text(session, small_tables):
    held_out = language_model_scores(session, small_tables).filter("held_out").collect()
    assert (
        sum(row.score > row.base_score for row in held_out) > 0.8 * len(held_out) > 20
    )


def test_edge_cases_and_skewed_word_frequency(session):
    skewed_text = " ".join(f"the w{i % 5000}" for i in range(100_000))
    docs = documents(
        session,
        [(1, None), (2, ""), (3, skewed_text), (4, "A b"), (4, "A b"), (None, "c")],
    )
    model = train_trie_model(docs, shard_tokens=50_000)
    assert (model.vocabulary.tokens, model.vocabulary.types) == (200_009, 5004)
    actual = index_by("doc_id", score_documents(docs, model))
    assert {doc_id: row.n_known for doc_id, row in actual.items()} == {
        1: 1,
        2: 1,
        3: 200_001,
        4: 6,
    }
    assert actual[1][1:] == actual[2][1:]
    assert all(row.base_score < row.score < 0 for row in actual.values())


def test_empty_input(session):
    model = train_trie_model(documents(session, []))
    assert score_documents(documents(session, []), model).count() == 0
    assert score_documents(documents(session, {1: "a"}), model).collect() == [
        (1, 2, 0, 0, 0)
    ]
