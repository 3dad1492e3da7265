"""Test license detection against a brute-force comparison of every window with every template."""

import random
import re

import pytest

from queuelens.llm.license_templates import TEMPLATES, standard_templates
from queuelens.llm.licenses import required_band_count, scan_licenses
from tests.llm.corpora import index_by, documents, random_words, make_df

CATALOG_SCHEMA = "license string, text string"


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(words, words[1:], words[2:]))


def best_containment(text, template):
    template_shingles = shingles(template)
    text_shingles = shingles(text)
    scale = 1 << (len(template_shingles) - 1).bit_length()
    windows = (
        text_shingles[start : start + 2 * scale]
        for start in range(0, len(text_shingles), max(1, scale // 2))
    )
    return max(
        (
            len(set(template_shingles) & set(w)) / len(set(template_shingles))
            for w in windows
        ),
        default=0,
    )


def test_edited_template_detection_matches_brute_force(session):
    rng = random.Random(3)
    catalog = {
        f"L{size}": random_words(size, size) for size in (3, 4, 7, 12, 35, 90, 200)
    }
    texts = {}
    for doc_id in range(140):
        edited = list(rng.choice(list(catalog.values())))
        for _ in range(rng.randrange(2 + len(edited) // 8)):
            pos = rng.randrange(len(edited))
            edited[pos : pos + rng.randrange(2)] = random_words(
                rng.random(), rng.randrange(1, 3)
            )
        texts[doc_id] = " ".join(
            random_words(-doc_id - 0.5, rng.randrange(300))
            + edited
            + random_words(doc_id + 0.5, doc_id % 9)
        )
    templates = {name: " ".join(words) for name, words in catalog.items()}
    actual = index_by(
        "doc_id",
        scan_licenses(
            documents(session, texts),
            make_df(session, templates.items(), CATALOG_SCHEMA),
        ),
    )
    for doc_id, text in texts.items():
        scores = {
            name: best_containment(text, template)
            for name, template in templates.items()
        }
        expected = {name: score for name, score in scores.items() if score >= 0.8}
        assert {
            m.license: m.containment for m in actual[doc_id].matches
        } == pytest.approx(expected)
    assert 40 < sum(bool(row.licenses) for row in actual.values()) < 130


def test_each_standard_template_matches_only_its_own_license(session):
    texts = {
        doc_id: f"Some words.\n{text.upper()}\nMore words."
        for doc_id, (_, text) in enumerate(TEMPLATES)
    }
    actual = index_by(
        "doc_id", scan_licenses(documents(session, texts), standard_templates(session))
    )
    assert [actual[doc_id].licenses for doc_id in texts] == [
        [name] for name, _ in TEMPLATES
    ]


def test_template_suppressed_in_one_span_still_matches_in_another(session):
    bsd2, bsd3 = (dict(TEMPLATES)[f"BSD-{clauses}-Clause"] for clauses in (2, 3))
    edited_bsd2 = bsd2.replace("other materials", "further materials")
    orderings = [(bsd3, bsd2), (bsd2, bsd3), (bsd3, edited_bsd2), (edited_bsd2, bsd3)]
    cases = [
        (first, gap, second) for first, second in orderings for gap in (0, 5, 40, 600)
    ]
    texts = [
        " ".join([first, *random_words(gap, gap), second])
        for first, gap, second in cases
    ]
    docs = documents(session, enumerate([*texts, f"{bsd3} {bsd3}"]))
    actual = index_by("doc_id", scan_licenses(docs, standard_templates(session)))
    for doc_id, (first, gap, second) in enumerate(cases):
        first_len, second_len = (len(shingles(text)) + 2 for text in (first, second))
        assert actual[doc_id].licenses == ["BSD-2-Clause", "BSD-3-Clause"], doc_id
        spans = [(match.start, match.end) for match in actual[doc_id].matches]
        assert spans == [
            (0, first_len),
            (first_len + gap, first_len + gap + second_len),
        ], doc_id
    assert actual[len(cases)].licenses == ["BSD-3-Clause"]


def test_edge_cases(session):
    notice = "All rights reserved"
    catalog = [
        ("A", notice),
        ("A", notice),
        ("B", notice),
        (None, "x y z"),
        ("C", None),
        ("D", "x y"),
    ]
    long_text = " ".join(random_words(1, 150_000)) + f" {notice} x y z {notice}"
    texts = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, notice),
        (4, notice),
        (None, notice),
    ]
    actual = index_by(
        "doc_id",
        scan_licenses(
            documents(session, texts), make_df(session, catalog, CATALOG_SCHEMA)
        ),
    )
    assert {doc_id: row.licenses for doc_id, row in actual.items()} == {
        1: [],
        2: [],
        3: ["A", "B"],
        4: ["A", "B"],
    }
    assert [(m.start, m.end) for m in actual[3].matches] == [(150_000, 150_003)] * 2


def test_empty_tables(session):
    assert (
        scan_licenses(documents(session, []), standard_templates(session)).count() == 0
    )
    result = scan_licenses(
        documents(session, {1: "a b c"}), make_df(session, [], CATALOG_SCHEMA)
    )
    assert result.collect() == [(1, [], [])]


@pytest.mark.parametrize("similarity", [0.1, 0.2, 0.5])
def test_band_count_guarantees_collision_probability(similarity):
    num_bands = required_band_count(similarity, 0.9999)
    assert (
        (1 - similarity**2) ** num_bands
        <= 0.0001
        < (1 - similarity**2) ** (num_bands - 1)
    )
