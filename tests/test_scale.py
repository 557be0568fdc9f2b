"""Scalability tests that inspect physical plans and task sizes."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from farehouse.analytics.estimates import stratified_sample
from farehouse.analytics.fleet import compute_next_pickup_waits
from farehouse.dataset import Dataset
from farehouse.functions.clock import MICROSECOND, timestamp_ntz_lit
from farehouse.models import marts
from farehouse.models.staging import stage_single_month
from farehouse.models.star import look_up_trips
from farehouse.operators import sequence
from farehouse.operators.merge import find_stored_matches
from farehouse.plans.fact_loads import get_high_water_mark
from farehouse.quality.checks import evaluate_checks
from farehouse.quality.gate import build_gate_report
from farehouse.quality.rules import WAREHOUSE_TESTS, staging_checks
from farehouse.storage.table import BY_PICKUP_DATE, Table
from tests.builders import fact, trip
from tests.comparing import assert_same_rows, values


@pytest.fixture
def plan(capsys):
    def capture_plan(df: DataFrame, mode: str = "simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture(scope="module")
def data(spark, small_dir) -> Dataset:
    return Dataset(spark, small_dir)


@pytest.fixture(scope="module")
def stored_fact(spark, tmp_path_factory) -> Table:
    table = Table(spark, str(tmp_path_factory.mktemp("fact")), BY_PICKUP_DATE)
    return table.overwrite(
        fact(spark, [trip("2024-01-10 10:00:00"), trip("2024-01-11 10:00:00")])
    )


def count_shuffles(plan_text: str) -> int:
    return len(re.findall(r"\bExchange ", plan_text))


def test_cleaning_filters_and_partially_deduplicates_before_its_only_shuffle(
    data, plan
):
    post_shuffle, pre_shuffle = re.split(r"\bExchange ", plan(data.fact))
    assert "partial_max" in pre_shuffle and "BroadcastHashJoin" in pre_shuffle
    assert "Join" not in post_shuffle and "Filter" not in post_shuffle
    assert "IsNotNull(fare_amount)" in plan(data.fact, "formatted")


def test_trip_lookup_is_pushed_below_the_cleaning_shuffle(data, stored_fact, plan):
    post_shuffle, pre_shuffle = re.split(
        r"\bExchange ", plan(look_up_trips(data.fact, stored_fact.read()))
    )
    assert "Join" not in post_shuffle and "_right_pickup_ts" in pre_shuffle


def test_large_zone_lookup_falls_back_to_shuffle_join_with_same_result(
    data, session, plan
):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 1)
    silver = Dataset(session, data.folder).silver
    assert "Broadcast" not in plan(silver)
    assert_same_rows(silver, data.silver)


def test_all_staging_checks_share_one_scan(data, plan):
    report = build_gate_report(
        stage_single_month(data.delivered_month("2024-01")), staging_checks()
    )
    assert plan(report).count("FileScan") == 1


def test_model_checks_share_one_scan_except_uniqueness(data, stored_fact, plan):
    report = evaluate_checks(
        stored_fact.read(), WAREHOUSE_TESTS["fact_trip"], {"dim_zone": data.dim_zone}
    )
    assert (
        len(re.findall(r"FileScan parquet \[[^]]*(?:trip_sk|zone_id)", plan(report)))
        == 2
    )


def test_mart_prunes_columns_and_shuffles_only_partial_aggregates(stored_fact, plan):
    metrics = marts.daily_metrics(stored_fact.read())
    assert count_shuffles(plan(metrics)) == 1 and "partial_sum" in plan(metrics)
    read_schema = "struct<trip_distance:double,fare_amount:double,total_amount:double>"
    assert read_schema in plan(metrics, "formatted")


def test_high_water_mark_prunes_date_partitions(stored_fact, plan):
    recent_df = stored_fact.read().where(
        col("pickup_date") >= get_high_water_mark(stored_fact)
    )
    assert re.search(r"PartitionFilters: .*>= 2024-01-11", plan(recent_df, "formatted"))


def test_small_key_lookup_does_not_shuffle_the_table(session, stored_fact, plan):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 1)
    table = Table(session, stored_fact.path, BY_PICKUP_DATE)
    matches = find_stored_matches(
        table, fact(session, [trip("2024-01-11 10:00:00")]), ["trip_sk"]
    )
    assert count_shuffles(plan(matches)) == 0
    assert ["pickup_date=2024-01-11" in file for file in matches.inputFiles()] == [True]


def test_stratified_sample_applies_partial_limit_before_shuffle(stored_fact, plan):
    assert re.search(
        r"WindowGroupLimit .*Partial", plan(stratified_sample(stored_fact.read()))
    )


def test_skewed_date_partition_is_split_across_write_tasks(session):
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    day = when(col("id") % 3 == 0, 0).otherwise(col("id") % 100 + 1).cast("int")
    skewed_df = session.range(0, 300_000, numPartitions=16).select(
        date_from_unix_date(day).alias("pickup_date"), xxhash64("id").alias("payload")
    )
    rebalanced = (
        BY_PICKUP_DATE.arrange(skewed_df)
        .withColumn("task", spark_partition_id())
        .toArrow()
    )
    task_sizes = values(
        rebalanced.group_by("task").aggregate([([], "count_all")]), "count_all"
    )
    assert sum(task_sizes) == 300_000 and max(task_sizes) < 30_000


def test_hot_vendor_zone_key_within_one_second_is_split_across_slices(
    session, monkeypatch
):
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    original_sliced, sliced_dfs = sequence._sliced, []
    monkeypatch.setattr(
        sequence,
        "_sliced",
        lambda *args: sliced_dfs.append(original_sliced(*args)) or sliced_dfs[0],
    )
    pickup = timestamp_ntz_lit("2024-01-10 10:00:00") + lit(10 * MICROSECOND) * col(
        "id"
    )
    trips = session.range(40_000).withColumns(
        {
            **dict.fromkeys(["vendor_id", "pu_zone_id", "do_zone_id"], lit(1)),
            "pickup_ts": pickup,
            "dropoff_ts": pickup + lit(3 * MICROSECOND),
        }
    )
    assert values(compute_next_pickup_waits(trips)) == [
        (1, 10, 40_000, 39_999, pytest.approx(7e-6))
    ]
    assert max(values(sliced_dfs[0].groupBy("_slice").count(), "count")) < 80_000 / 4
