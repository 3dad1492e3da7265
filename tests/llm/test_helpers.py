"""Test tokenization, array helpers, column expressions, connected components and scratch tables."""

import random
from itertools import accumulate
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from queuelens.llm import tables
from queuelens.llm.batches import HashIndex, rebatch_by_group
from queuelens.llm.components import connected_components
from queuelens.llm.expressions import extract_span_texts, cumulative_sum
from queuelens.llm.words import TokenizedTexts
from tests.llm.corpora import reference_connected_components, tokenize


@settings(database=None, deadline=None)
@given(st.lists(st.text("aAbÉé \t\n\x0b\x00\xa0😀", max_size=60), min_size=1))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    texts += ["x" * 40 + "a", "x" * 40 + "b"]
    tokenized = TokenizedTexts(pa.array(texts))
    expected = [word for text in texts for word in tokenize(text)]
    assert tokenized.counts.tolist() == [len(tokenize(text)) for text in texts]
    assert tokenized.spellings(np.arange(len(expected))).to_pylist() == [
        w.encode() for w in expected
    ]
    hashes = tokenized.hashes().tolist()
    assert len(set(zip(hashes, expected))) == len(set(hashes)) == len(set(expected))


@settings(database=None, deadline=None)
@given(st.sets(st.integers(0, 2**64 - 1)), st.lists(st.integers(0, 2**64 - 1)))
def test_hash_index_finds_only_indexed_keys(keys, extra_queries):
    sorted_keys = sorted(keys)
    queries = [*keys, *extra_queries, 2**64 - 1]
    positions = HashIndex(np.array(sorted_keys, np.uint64)).find(
        np.array(queries, np.uint64)
    )
    assert positions.tolist() == [
        sorted_keys.index(value) if value in keys else -1 for value in queries
    ]


def test_rebatch_does_not_split_groups():
    batches = [
        pa.record_batch({"k": pa.array(k, pa.int64())})
        for k in ([1, 1], [], [1, 2], [2, 3])
    ]
    groups = [
        batch["k"][start:end].to_pylist()
        for batch, offsets in rebatch_by_group(batches, ["k"])
        for start, end in zip(offsets, offsets[1:])
    ]
    assert groups == [[1, 1, 1], [2, 2], [3]]


def test_cumulative_sum_handles_any_array_length(session):
    df = session.createDataFrame(
        [(list(range(n)),) for n in range(35)], "values array<int>"
    )
    for values, totals in df.select(
        "values", cumulative_sum(F.col("values"))
    ).collect():
        assert totals == list(accumulate(values))


def test_extract_span_texts_uses_code_point_offsets(session):
    text = "﻿a😀é﻿z"
    spans = [(0, 2), (2, 3), (3, 3), (4, 6), (6, 6)]
    df = session.createDataFrame(
        [(text, spans)], "t string, s array<struct<start: int, end: int>>"
    )
    assert df.select(extract_span_texts(F.col("t"), F.col("s"))).first()[0] == [
        text[a:b] for a, b in spans
    ]


def test_connected_components_on_chain_star_and_random_edges(session):
    rng = random.Random(1)
    chain = rng.sample(range(-50, 50), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(400, 460)),
        (7000, 7000),
    ]
    edges += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(90)]
    with tables.scratch_tables(session) as materialize:
        edges_df = session.createDataFrame(edges * 2, "a long, b long")
        actual = dict(connected_components(edges_df, materialize).collect())
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual == {node: root for node, root in roots.items() if node != root}


def test_scratch_tables_use_checkpoint_dir_and_clean_up(session):
    original_conf = session.conf.get(tables.SHUFFLE_CLEANUP_CONF)
    with tables.scratch_tables(session) as materialize:
        path = Path(urlparse(materialize(session.range(3)).inputFiles()[0]).path)
        assert path.exists() and path.is_relative_to(
            session.conf.get("spark.checkpoint.dir")
        )
    assert not path.exists()
    assert session.conf.get(tables.SHUFFLE_CLEANUP_CONF) == original_conf


def test_broadcasts_only_tables_within_row_limit(
    unbroadcast_spark, monkeypatch, capsys
):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 5)
    for num_rows, expect_broadcast in ((5, True), (6, False)):
        lookup = tables.broadcast_if_small(unbroadcast_spark.range(num_rows))
        unbroadcast_spark.range(9).join(lookup, "id").explain()
        assert ("Broadcast" in capsys.readouterr().out) == expect_broadcast
