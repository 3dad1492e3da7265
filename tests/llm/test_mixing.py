"""Test source mixing against hand-computed targets, and output blocks against the input texts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from queuelens.llm.mixing import assign_cyclic_weights, mix_sources, permute_index
from tests.llm.corpora import index_by, make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
DOC_SIZES_BY_SOURCE = {
    "A": [30, 70],
    "b": [5000, *[50] * 40],
    "é": [29] * 100,
    None: [0, 0],
}


def make_corpus():
    doc_specs = [
        (source, size)
        for source, sizes in DOC_SIZES_BY_SOURCE.items()
        for size in sizes
    ]
    return [
        (doc_id, " \n".join(f"{doc_id}.{i}" for i in range(size)), source)
        for doc_id, (source, size) in enumerate(doc_specs)
    ]


@pytest.fixture(scope="module")
def planned(session):
    edge_case_rows = [make_corpus()[0], (None, "no id", "A"), (900, None, "b")]
    docs = make_df(session, make_corpus() + edge_case_rows, DOCUMENTS_SCHEMA)
    return docs, mix_sources(
        docs, assign_cyclic_weights(docs, (5, 2, 1)), block_words=64, shard_blocks=40
    )


def test_redistributes_excess_from_capped_sources(planned):
    usage = index_by("doc_id", planned[1].usage())
    assert usage.keys() == {doc_id for doc_id, _, _ in make_corpus()} | {900}
    # Of 10,000 words, A is capped at 300 and the null source at 0. The remainder is split 2:1.
    targets = {"A": 300, "b": 9700 * 2 / 3, "é": 9700 / 3, None: 0}
    for source, target in targets.items():
        rows = [row for row in usage.values() if row.source == source]
        assert {row.source_size for row in rows} == {sum(DOC_SIZES_BY_SOURCE[source])}
        assert all(row.target == pytest.approx(target) for row in rows)
        assert sum(row.taken for row in rows) == round(target)
    assert all(row.taken <= 3 * row.size for row in usage.values())
    assert (usage[0].taken, usage[900].size) == (90, 0)


def test_block_contents_match_planned_usage(planned):
    docs, mix = planned
    blocks = mix.blocks(docs).collect()
    assert sorted((b.shard, b.slot) for b in blocks) == [
        divmod(n, 40) for n in range(len(blocks))
    ]
    assert all(len(block.text.split(" ")) == block.n_words for block in blocks)
    assert Counter(b.source for b in blocks if b.n_words != 64) == {
        "A": 3,
        "b": 1,
        "é": 2,
    }
    word_counts = Counter(word for block in blocks for word in block.text.split(" "))
    words_per_doc = Counter(
        int(word.partition(".")[0]) for word in word_counts.elements()
    )
    assert words_per_doc == {
        row.doc_id: row.taken for row in mix.usage().collect() if row.taken
    }
    assert max(word_counts.values()) == 3
    for shard in range(3):
        assert 18 <= sum(b.shard == shard and b.source == "b" for b in blocks) <= 33


def test_mix_is_independent_of_input_partitioning(planned):
    docs, mix = planned
    repartitioned = docs.repartition(5)
    rerun_mix = mix_sources(
        repartitioned,
        assign_cyclic_weights(docs, (5, 2, 1)),
        block_words=64,
        shard_blocks=40,
    )
    assert sorted(rerun_mix.pieces.collect()) == sorted(mix.pieces.collect())


def test_excludes_sources_with_zero_or_missing_weight(session):
    docs = make_df(
        session, [(1, "a b", None), (2, "c d", "x"), (3, "e", "y")], DOCUMENTS_SCHEMA
    )
    weights = [(None, 1.0), ("x", 0.0), ("absent", 9.0)]
    mix = mix_sources(docs, make_df(session, weights, "source string, weight double"))
    assert {row.doc_id: row.taken for row in mix.usage().collect()} == {
        1: 5,
        2: 0,
        3: 0,
    }


def test_targets_for_many_sources_match_iterative_redistribution(session):
    sizes = {f"{i:04}": i % 7 * (i % 11) for i in range(3000)}
    weights = {source: (5, 2, 1)[int(source) % 3] for source in sizes}
    capped = {}
    while True:
        uncapped = sizes.keys() - capped
        words_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            map(weights.get, uncapped)
        )
        over_cap = {
            source: 3 * sizes[source]
            for source in uncapped
            if words_per_weight * weights[source] > 3 * sizes[source]
        }
        if not over_cap:
            break
        capped |= over_cap

    rows = [(int(source), "w " * size, source) for source, size in sizes.items()]
    docs = make_df(session, rows, DOCUMENTS_SCHEMA)
    sources = mix_sources(docs, assign_cyclic_weights(docs, (5, 2, 1))).sources
    expected = capped | {
        source: words_per_weight * weights[source] for source in uncapped
    }
    assert dict(sources.select("source", "target").collect()) == pytest.approx(expected)


def test_permute_index_is_bijective(session):
    indices = session.range(1, 60).select(
        "id", F.explode(F.sequence(F.lit(0), F.col("id") - 1))
    )
    rows = indices.select(
        "id", "col", permute_index(F.col("col"), F.col("id"), F.lit(1))
    ).collect()
    assert {(size, permuted) for size, _, permuted in rows} == {
        (size, index) for size, index, _ in rows
    }
    assert sum(index == permuted for _, index, permuted in rows) < 0.1 * len(rows)


def test_empty_input(session):
    docs = make_df(session, [], DOCUMENTS_SCHEMA)
    assert mix_sources(docs, assign_cyclic_weights(docs, (1,))).usage().count() == 0
