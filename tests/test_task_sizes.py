"""Tests that stages holding measurements in memory scale in task count rather than task size."""

import math

import pytest
from pyspark.sql import functions as F
from queuelens.operators import partitions
from queuelens.operators.joins import join_lookup
from tests.odd_tables import build_edge_case_tables
from tests.support import SourceFixture


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    return build_edge_case_tables(SourceFixture(spark, tmp_path_factory.mktemp("odd")))


@pytest.fixture
def two_cores(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)


@pytest.mark.parametrize(
    ("size", "shuffle_partitions", "tasks"),
    [
        (10**3, 8, 1),
        (10**7, 8, 20),
        (10**8, 8, 200),
        (10**9, 8, 200),
        (10**9, 5000, 2000),
    ],
)
def test_partition_count_scales_with_row_count(
    spark, two_cores, size, shuffle_partitions, tasks
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", shuffle_partitions)
    repartitioned_df = partitions.repartition_for_aggregation(
        session.range(10, numPartitions=1), size, "id"
    )
    assert repartitioned_df.rdd.getNumPartitions() == tasks


def test_shuffled_lookup_join_avoids_sort(unbroadcast_spark, capsys):
    waits_df = unbroadcast_spark.range(1000).select((F.col("id") % 10).alias("ride_id"))
    joined_df = join_lookup(
        waits_df, unbroadcast_spark.range(5).toDF("ride_id"), "ride_id"
    )
    assert len(joined_df.collect()) == 500
    joined_df.explain()
    assert "Sort" not in capsys.readouterr().out
