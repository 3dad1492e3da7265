"""Tests that frequency tables at several grains are materialized after aggregation, unsorted."""

import pytest

from queuelens.operators import distributions
from queuelens.operators.distributions import build_frequency_tables
from queuelens.session import materialize


def test_grains_share_storage_without_mixing_counts(spark):
    rows = [("a", 5, 1), ("a", None, 2), (None, 5, 4), (None, None, 8), ("a", 5, 16)]
    weighted_df = spark.createDataFrame(rows, "park_name string, wait_time int, n int")
    parks_df, waits_df = build_frequency_tables(
        weighted_df, ["park_name"], ["wait_time"]
    )
    assert sorted(map(tuple, parks_df.collect()), key=str) == [("a", 19), (None, 12)]
    assert sorted(map(tuple, waits_df.collect()), key=str) == [(5, 21), (None, 10)]
    assert (
        len(
            {
                path.rpartition("/")[0]
                for path in parks_df.inputFiles() + waits_df.inputFiles()
            }
        )
        == 1
    )


@pytest.fixture
def stored_tallies(monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(distributions, "materialize", materialize_spy)
    return materialized_dfs
