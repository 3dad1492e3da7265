"""Helpers for building small test corpora."""

import random
import re
import string

from pyspark.sql import functions as F

# Column names the operators use internally, added to every input to expose name collisions.
COLLIDING_COLUMNS = (
    *(
        "size",
        "variant",
        "family",
        "count",
        "weight",
        "key",
        "row",
        "spans",
        "part",
        "shard",
    ),
    *(
        "n_words",
        "words",
        "kept",
        "component_id",
        "vector",
        "payload",
        "found",
        "target",
        "_hash",
    ),
)
LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_df(session, rows, schema):
    """Create a DataFrame coalesced to two partitions, with `COLLIDING_COLUMNS` added."""
    df = session.createDataFrame(list(rows), schema).coalesce(2)
    return df.withColumns(
        {name: F.lit("x") for name in COLLIDING_COLUMNS if name not in df.columns}
    )


def documents(session, texts):
    """Create a documents DataFrame from (doc_id, text) pairs or a dict."""
    return make_df(
        session,
        texts.items() if isinstance(texts, dict) else texts,
        "doc_id long, text string",
    )


def random_words(seed, length, vocab_size=100_000):
    """Return a reproducible list of random words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def tokenize(text, pattern=r"[^\x20\x09-\x0D]+"):
    """Split text into words, lowercasing only A-Z and treating None as empty."""
    return re.findall(pattern, (text or "").translate(LOWER_ASCII))


def index_by(key_col, df):
    """Collect rows into a dict keyed by `key_col`, asserting that the keys are unique."""
    rows = df.collect()
    rows_by_key = {row[key_col]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def reference_connected_components(nodes, edges):
    """Map each node to its component by propagating the minimum label until convergence."""
    labels = {node: node for node in nodes}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
