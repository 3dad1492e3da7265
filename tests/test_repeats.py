"""Tests for deduplication in analyses, which should hold each measurement in memory only once."""

import pytest
from queuelens.operators import partitions


class DeduplicationPlanned(Exception):
    """Raised to stop an analysis as soon as its deduplication step is planned."""


def test_sorted_distinct_removes_duplicates(spark):
    rows = [(1, "a"), (1, "b"), (1, ""), (1, None), (2, "a"), (None, "a"), (None, None)]
    duplicated_df = spark.createDataFrame(rows * 2, "ts int, evento string")
    for input_df in (duplicated_df, duplicated_df.repartition(3, "ts")):
        distinct_rows = map(tuple, partitions.sorted_distinct(input_df, "ts").collect())
        assert sorted(distinct_rows, key=str) == sorted(rows, key=str)
