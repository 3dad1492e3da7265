"""Tests that skew-aware operators, which split hot keys, match their single-pass equivalents."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from queuelens.operators.joins import fits_broadcast, join_lookup
from queuelens.operators.ranking import (
    with_row_number,
    top_k_per_group,
    with_surrogate_key,
)
from queuelens.plans.dimensions import ride_directory
from queuelens.sources.tables import Tables
from tests.support import at, collect_records


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where keys 0 and 1 each hold a third of the rows, with many `time` ties."""
    key = F.when(F.col("id") % 3 < 2, F.col("id") % 3).otherwise(2 + F.col("id") % 50)
    return spark.range(30_000, numPartitions=5).select(
        "id", key.alias("key"), F.pmod(F.hash("id"), F.lit(40)).alias("time")
    )


def reference_row_number(df, *partition_cols):
    window = Window.partitionBy(*partition_cols).orderBy("time", "id")
    return df.withColumn("place", F.row_number().over(window))


def final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.mark.parametrize("within", [[], ["key"]])
def test_with_row_number_matches_window_function(skewed, within):
    actual_df = with_row_number(skewed, ["time", "id"], within=within)
    assert collect_records(actual_df) == collect_records(
        reference_row_number(skewed, *within)
    )


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_per_group_matches_window_function(skewed, k):
    expected_df = reference_row_number(skewed, "key").filter(F.col("place") <= k)
    assert collect_records(
        top_k_per_group(skewed, ["key"], ["time", "id"], k)
    ) == collect_records(expected_df)


def test_surrogate_keys_are_unique_despite_hash_collisions(spark):
    names_df = spark.range(600_000).select(
        F.md5((F.col("id") % 300_000).cast("string")).alias("name")
    )
    keyed_df = with_surrogate_key(names_df, ["name"], "key")
    hash_count, key_count = keyed_df.agg(
        F.count_distinct(F.hash("name")), F.count_distinct("key")
    ).first()
    assert hash_count < key_count == keyed_df.distinct().count() == 300_000


def reference_throttle_polls(polls, min_interval_seconds):
    accepted = defaultdict(list)
    for park, poll_id, ts in sorted(polls, key=lambda poll: (poll[2], poll[1])):
        if (
            not accepted[park]
            or (ts - accepted[park][-1][1]).total_seconds() >= min_interval_seconds
        ):
            accepted[park].append((poll_id, ts))
    return sorted(
        (poll[0], seq_no)
        for park_polls in accepted.values()
        for seq_no, poll in enumerate(park_polls, 1)
    )


def test_lookup_is_broadcast_only_below_size_threshold(spark, medium_tables, capsys):
    session = spark.newSession()
    tables = Tables(session, medium_tables)

    def get_join_plan():
        joined_df = join_lookup(
            tables.read("wait_times"), ride_directory(tables), "ride_id"
        )
        return final_plan(joined_df.groupBy("continent").count(), capsys)

    unknown_size_df = session.createDataFrame([(1,)], "park_id bigint")
    assert not fits_broadcast(unknown_size_df.join(tables.read("parks"), "park_id"))
    assert fits_broadcast(ride_directory(tables))
    assert "hashpartitioning(ride_id" not in get_join_plan()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    assert "BroadcastHashJoin" not in get_join_plan()


def test_shuffled_lookup_join_splits_skewed_partition(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "50k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    ride_id = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000).alias("ride_id")
    )
    waits_df = session.range(300_000, numPartitions=8).select("id", ride_id)
    # With a plain join, either aggregation on the join key would prevent AQE's skew optimization.
    rides_df = waits_df.groupBy("ride_id").count()
    totals_df = (
        join_lookup(waits_df, rides_df, "ride_id")
        .groupBy("ride_id", "count")
        .agg(F.sum("id"))
    )
    assert "skew=true" in final_plan(totals_df, capsys)
