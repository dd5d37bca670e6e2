"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import functions as F

from custodymart.operators import ordered
from custodymart.operators.joins import lookup_join
from custodymart.plans.hold_rooms import durations
from custodymart.plans.mart import derived, lookups
from custodymart.plans.quality.sampling import review_sample
from custodymart.plans.stints import read_stints
from custodymart.session import settings
from custodymart.sources.tables import read_tables
from tests.support.spark import get_query_plan


@pytest.fixture
def stints(spark, sample_dir):
    return read_stints(spark, sample_dir)


def test_fact_table_uses_column_pruning_and_predicate_pushdown_without_shuffle(stints):
    plan = get_query_plan(derived.stint_facts(stints), "formatted")
    assert "Exchange" not in plan
    assert "likely_duplicate" in re.search("PushedFilters: (.*)", plan)[1]
    assert "birth_year" not in re.search("ReadSchema: (.*)", plan)[1]


def test_hold_room_profile_has_one_scan_and_three_expand_projections(
    spark, sample_dir, stints
):
    research, xwalk, offices = read_tables(
        spark, sample_dir, "holdroom_research", "holdroom_office_xwalk", "offices"
    )
    research = lookups.with_research_id(research)
    offices = lookups.with_office_id(offices)
    plan = get_query_plan(
        derived.build_hold_room_profiles(stints, research, xwalk, offices)
    )
    assert "Python" not in plan
    assert len(re.findall(r"FileScan parquet \[stint_id", plan)) == 1
    [projections] = re.findall(r"Expand \[(\[.*\])\], \[", plan)
    assert projections.count("[") == 3


@pytest.mark.parametrize("report", [durations.longest_stints, review_sample])
def test_top_n_limit_is_applied_before_shuffle(stints, report):
    assert re.search("WindowGroupLimit .* Partial", get_query_plan(report(stints)))


def test_lookup_join_uses_skew_join_when_lookup_is_too_large_to_broadcast(spark):
    df = spark.range(300_000).select(
        F.when(F.col("id") < 100_000, 0).otherwise(F.col("id")).alias("key"), "id"
    )
    lookup_df = spark.range(300_000).groupBy(F.col("id").alias("key")).count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with settings(spark, skew_join_conf):
        totals_df = lookup_join(df, lookup_df, ["key"]).agg(F.sum("count"), F.max("id"))
        assert totals_df.collect()[0][0] == 300_000
        assert "skew=true" in get_query_plan(totals_df)


def test_scan_splits_hot_key_across_partitions_even_with_tied_timestamps(spark):
    df = spark.range(900_000).select(
        F.greatest("id", F.lit(300_000)).alias("key"), F.lit(0).alias("time"), "id"
    )
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, conf):
        specs = {"previous": ordered.earlier(ordered.NEAREST_NON_NULL, "id")}
        result = ordered.scan_groups(df, ["key"], ["time", "id"], specs)
        hot_key_df = result.withColumn("task", F.spark_partition_id()).filter(
            "key = 300000"
        )
        is_correct = F.col("previous") == F.col("id") - 1
        task_stats = hot_key_df.groupBy("task").agg(
            F.count("*").alias("rows"), F.count_if(is_correct).alias("right")
        )
        max_task_rows, correct_count = task_stats.agg(
            F.max("rows"), F.sum("right")
        ).first()
    assert correct_count == 300_000
    assert max_task_rows < 60_000
