"""Test benchmark decontamination against a brute-force n-gram search."""

import numpy as np
import pyarrow as pa
import pytest

from queuelens.llm.decontamination import find_benchmark_passages
from queuelens.llm.tables import read_table
from queuelens.llm.words import TokenizedTexts
from queuelens.llm.wu_manber import PatternSet
from tests.llm.corpora import index_by, documents, random_words, make_df, tokenize

ITEMS_SCHEMA = "item_id long, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force(texts, items):
    items_by_ngram = {}
    for item_id, text in items:
        words = tokenize(text, WORD_PATTERN)
        for start in range(max(1, len(words) - 9) if words else 0):
            items_by_ngram.setdefault(tuple(words[start : start + 10]), set()).add(
                item_id
            )
    results = {}
    for doc_id, text in texts.items():
        words = tokenize(text, WORD_PATTERN)
        hit_positions = set()
        matched_items = set()
        for length in {len(ngram) for ngram in items_by_ngram}:
            for start in range(len(words) - length + 1):
                if item_ids := items_by_ngram.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_items |= item_ids - {None}
        results[doc_id] = (
            doc_id,
            len(words),
            sorted(hit_positions),
            sorted(map(str, matched_items)),
        )
    return results


def test_matches_brute_force_on_generated_corpus(
    session, small_tables, generated_texts
):
    benchmark = read_table(session, small_tables, "benchmark")
    actual = index_by(
        "doc_id",
        find_benchmark_passages(documents(session, generated_texts), benchmark),
    )
    assert actual == brute_force(generated_texts, benchmark.collect())
    assert any(row.hit_words for row in actual.values())


@pytest.mark.parametrize("windows_per_pass", [500_000, 20])
def test_dense_overlaps_and_edge_cases(session, windows_per_pass):
    items = [
        (item_id, " ".join(random_words(item_id, item_id + 3, 2)))
        for item_id in range(2, 14)
    ]
    items += [
        (20, "École_X"),
        (21, None),
        (22, "?!"),
        (None, "lone"),
        items[-1],
        (100, items[-1][1]),
    ]
    texts = {
        doc_id: ", ".join(random_words(doc_id + 50, 3 * doc_id, 2)).upper()
        for doc_id in range(150)
    }
    texts |= {200: None, 201: "École x école x lone", 202: "École", 203: "x"}
    texts[204] = "filler " * 200_000 + items[-1][1]
    rows = [*texts.items(), (201, texts[201]), (None, "lone")]
    result = find_benchmark_passages(
        documents(session, rows),
        make_df(session, items, ITEMS_SCHEMA),
        windows_per_pass=windows_per_pass,
    )
    assert index_by("doc_id", result) == brute_force(texts, items)


def test_empty_tables(session):
    items = make_df(session, [(1, "a b")], ITEMS_SCHEMA)
    assert find_benchmark_passages(documents(session, []), items).count() == 0
    result = find_benchmark_passages(documents(session, {1: "a b"}), items.limit(0))
    assert result.collect() == [(1, 2, [], [])]


def test_wu_manber_skips_positions_and_rejects_hash_collisions():
    pattern_text = TokenizedTexts(pa.array([" ".join(random_words(1, 10))]))
    patterns = PatternSet(
        np.arange(10)[None],
        pattern_text.spellings(np.arange(10)),
        pattern_text.hashes(),
    )
    assert (
        len(
            patterns.stops(
                TokenizedTexts(pa.array([" ".join(random_words(2, 9000))])).hashes()
            )
        )
        < 5
    )
    assert patterns.search(pattern_text, pattern_text.hashes())[0].tolist() == [0]
    other_text = TokenizedTexts(pa.array([" ".join(random_words(3, 10))]))
    assert patterns.search(other_text, pattern_text.hashes())[0].tolist() == []
