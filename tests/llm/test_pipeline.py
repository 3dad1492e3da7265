"""Tests that each corpus pipeline stage applies its own changes and leaves other data intact."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from queuelens.llm.tables import read_table
from queuelens.session import materialize
from tests.llm.corpora import index_by, random_words, make_df

DOCUMENTS_SCHEMA = "text string, doc_id long, lang string, source string, n_chars long"


def text(seed, length=120):
    return " ".join(random_words(seed, length, 150))


def write_tables(session, source_dir, documents):
    labels = [(doc_id, 1, 0) for doc_id in range(40)] + [
        (None, 1, None),
        (100, None, None),
    ]
    for name, rows, schema in (
        ("documents", documents, DOCUMENTS_SCHEMA),
        ("labels", labels, "doc_id long, quality int, toxic int"),
        ("benchmark", [(1, text("benchmark", 30))], "item_id long, text string"),
    ):
        df = make_df(session, rows, schema).withColumn("odd.name", F.lit(1))
        df.write.parquet(str(source_dir / f"{name}.parquet"))
    return str(source_dir)


@pytest.fixture(scope="module")
def stages(session, tmp_path_factory):
    texts = {doc_id: text(doc_id) for doc_id in range(60)}
    texts |= {
        100: "BUY!! NOW!! " * 50,
        101: None,
        102: "",
        110: text(50),
        111: text(50) + " w1",
    }
    texts[120] = f"{text(120, 30_000)} {text('benchmark', 30)}"
    # The email address is synthetic.
    texts[130] = f"{text(130)} ann@example.org"
    rows = [
        (doc_text, doc_id, "en", (None, "a", "b")[doc_id % 3], None)
        for doc_id, doc_text in texts.items()
    ]
    rows += [rows[5], (text(200), None, "en", "a", 1)]
    source_dir = write_tables(session, tmp_path_factory.mktemp("corpus"), rows)
    results = {"input": read_table(session, source_dir, "documents")}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = materialize(
            stage(session, list(results.values())[-1], source_dir)
        )
    return results


def test_each_filter_drops_only_expected_documents(stages):
    id_counts = [
        Counter(row.doc_id for row in df.select("doc_id").collect())
        for df in stages.values()
    ]
    dropped_ids = [
        set(before - after) for before, after in zip(id_counts, id_counts[1:5])
    ]
    assert dropped_ids == [{100, 101, 102, None}, {5, 110, 111}, {120}, set()]
    assert id_counts[4][5] == 1
    assert all(df.dtypes == stages["input"].dtypes for df in list(stages.values())[:5])


def test_redaction_changes_only_pii(stages):
    before = index_by("doc_id", stages["decontamination"])
    after = index_by("doc_id", stages["personal_data"])
    assert {
        doc_id: row.text
        for doc_id, row in after.items()
        if row.text != before[doc_id].text
    } == {130: f"{text(130)} [EMAIL]"}
    assert all(row.n_chars == len(row.text) for row in after.values())


def test_mixing_samples_from_cleaned_texts(stages):
    cleaned_docs = index_by("doc_id", stages["personal_data"])
    words_by_source = Counter()
    for chunk in stages["mixing"].collect():
        words = cleaned_docs[chunk.doc_id].text.split()[chunk.first_word :][
            : chunk.n_words
        ]
        assert chunk.text == " ".join(words)
        words_by_source[chunk.source] += chunk.n_words
    total_words = 61 * 120 + 1
    assert words_by_source == {
        "a": round(total_words * 5 / 8),
        "b": round(total_words * 2 / 8),
        None: round(total_words / 8),
    }


def test_pipeline_handles_empty_corpus(session, tmp_path):
    assert (
        corpus_pipeline.run(session, write_tables(session, tmp_path, [])).count() == 0
    )
