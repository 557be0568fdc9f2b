"""Test that loads and lookups shuffle changed rows, not whole tables. All trips are synthetic."""

import random
from collections import Counter
from collections.abc import Callable
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, length, spark_partition_id

from farehouse.analytics import near_duplicates
from farehouse.dataset import ALL_MONTHS, Dataset
from farehouse.models.corrections import validate_corrections
from farehouse.models.silver import DEDUPE_ORDER, clean_trips, clean_trips_by_date
from farehouse.operators import dedupe, frames, merge, sieve
from farehouse.plans.corrections import apply_validated_corrections
from farehouse.plans.fact_store import FactStore
from farehouse.plans.retention import rows_on_disk
from farehouse.quality.checks import Unique, evaluate_checks
from farehouse.queries import QUERIES
from farehouse.schemas import BUSINESS_KEY
from farehouse.storage import scratch
from farehouse.storage.files import Location
from farehouse.storage.table import Partitioning, Table
from tests.builders import (
    Record,
    parse_timestamp,
    make_correction,
    fact,
    create_df,
    staged,
    trip,
    write_tables,
)
from tests.comparing import (
    assert_same_rows,
    run_sql_definition,
    collect_records,
    values,
)
from tests.test_analytics import group_trips_by_brute_force

# Number of trips in each monthly file.
TRIPS_PER_MONTH = 4000


def make_monthly_trips(month: str) -> list[Record]:
    return [
        trip(parse_timestamp(f"{month}-10 00:00:00") + timedelta(seconds=80 * n))
        for n in range(TRIPS_PER_MONTH)
    ]


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory) -> str:
    """Write monthly files and corrections that update a few trips on each date of earlier months."""
    monthly_trips = [make_monthly_trips(month) for month in ALL_MONTHS]
    updates = [
        [record | {"tip_amount": 3.0} for record in trips[::400]]
        for trips in monthly_trips
    ]
    trips_by_month = {
        month: monthly_trips[n] + (updates[n - 1] if n else [])
        for n, month in enumerate(ALL_MONTHS)
    }
    corrections = [
        make_correction(
            n,
            f"2024-04-{10 + n % 2 * 10} 00:00:00",
            "upsert" if n % 3 else "void",
            record,
        )
        for n, record in enumerate(record for trips in updates for record in trips)
    ]
    return write_tables(
        tmp_path_factory.mktemp("busy"), trips_by_month, corrections=corrections
    )


@pytest.fixture
def run(spark, busy_dir, monkeypatch) -> Callable:
    """Disable key broadcasts and provide a query runner returning (result, shuffled row count)."""
    monkeypatch.setattr(merge, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(merge, "MAX_RESHUFFLED_ROWS", 0)
    jvm_context = spark.sparkContext._jsc.sc()

    def run_with_shuffle_count(query_name: str) -> tuple:
        first_stage_id = jvm_context.dagScheduler().nextStageId()
        result = QUERIES[query_name](spark, busy_dir).toArrow()
        jvm_context.listenerBus().waitUntilEmpty()
        stage_ids = range(first_stage_id, jvm_context.dagScheduler().nextStageId())
        tracked_stage_ids = filter(
            spark.sparkContext.statusTracker().getStageInfo, stage_ids
        )
        attempts = map(jvm_context.statusStore().lastStageAttempt, tracked_stage_ids)
        return result, sum(attempt.shuffleWriteRecords() for attempt in attempts)

    return run_with_shuffle_count


@pytest.mark.parametrize("words", [1, 2**20], ids=["full sieve", "sparse sieve"])
def test_large_key_set_finds_and_removes_only_matching_rows(spark, monkeypatch, words):
    monkeypatch.setattr(merge, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(sieve, "SIEVE_WORDS", words)
    amounts = [None, float("nan"), -0.0, *map(float, range(3, 400))]
    df = create_df(spark, list(enumerate(amounts)), "id int, amount double")
    key_rows = [(amount,) for amount in (None, float("nan"), 0.0, *amounts[3:200])]
    keys = merge.Keys.counted(create_df(spark, key_rows, "amount double"))
    assert values(keys.found_in(df), "id") == list(range(200))
    assert values(keys.marked_in(df).where("_hit"), "id") == list(range(200))
    assert values(keys.removed_from(df, Partitioning("id")), "id") == list(
        range(200, 400)
    )


@pytest.mark.parametrize("copies", [2, 3000], ids=["few copies", "a hot trip"])
def test_clean_trips_by_date_returns_same_rows_in_small_range_partitions(
    spark, zones, monkeypatch, copies
):
    monkeypatch.setattr(dedupe, "ROWS_PER_TASK", 400)
    duplicates = [trip(tip_amount=float(n), vendor_id=None) for n in range(copies)]
    trips_df = staged(spark, make_monthly_trips("2024-01") + duplicates)
    cleaned_df = clean_trips_by_date(trips_df, zones)
    assert_same_rows(cleaned_df, clean_trips(trips_df, zones))
    partition_pickups = values(cleaned_df.select(spark_partition_id(), "pickup_ts"))
    assert [ts for _, ts in partition_pickups] == sorted(
        ts for _, ts in partition_pickups
    )
    assert len({partition_id for partition_id, _ in partition_pickups}) >= 8


def test_digests_are_compared_as_bytes_without_colliding_with_other_strings(spark):
    keys = [
        "6a" * 16,
        "6A" * 16,
        "j" * 16,
        "j" * 15,
        "j" * 15 + ".",
        "j" * 16 + ".",
        "",
        None,
    ]
    df = create_df(spark, [(key,) for key in keys], "key string")
    check = Unique("key")
    assert df.limit(1).select(length(check.compared(df))).first()[0] == 16
    assert values(evaluate_checks(df, [check]), "failures") == [0]
    assert values(evaluate_checks(df.union(df), [check]), "failures") == [7]


def test_release_shuffles_only_new_month_and_validated_keys(run):
    result, shuffled_rows = run("warehouse_gated_release")
    assert set(values(result, "failures", "visible_trips")) == {
        (0, 4 * TRIPS_PER_MONTH)
    }
    assert shuffled_rows < (3 + 1 + 2 * 4 + 1) * TRIPS_PER_MONTH


def test_month_loaded_after_corrections_is_shuffled_once(run, busy_dir):
    result, shuffled_rows = run("fact_trip_month_after_corrections")
    assert_same_rows(
        result, run_sql_definition(busy_dir, "fact_trip_month_after_corrections")
    )
    assert shuffled_rows < 4.5 * TRIPS_PER_MONTH


def test_rebuild_and_update_each_shuffle_their_input_once(run):
    result, shuffled_rows = run("warehouse_retention")
    assert ("fact_trip", 4 * TRIPS_PER_MONTH, 4 * TRIPS_PER_MONTH) in values(
        result, "model", "row_count", "rows_on_disk"
    )
    assert shuffled_rows < (3 + 3 + 1 + 3) * TRIPS_PER_MONTH


def test_mart_refresh_does_not_shuffle_existing_months(run, busy_dir):
    result, shuffled_rows = run("marts_incremental_refresh")
    assert_same_rows(result, run_sql_definition(busy_dir, "marts_incremental_refresh"))
    assert shuffled_rows < 5 * TRIPS_PER_MONTH


def test_new_month_merge_does_not_shuffle_existing_months(run, busy_dir):
    result, shuffled_rows = run("fact_trip_merge_new_month")
    assert_same_rows(result, run_sql_definition(busy_dir, "fact_trip_merge_new_month"))
    assert shuffled_rows < 4.5 * TRIPS_PER_MONTH


@pytest.fixture
def only_zones_fit_a_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", 1000)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.usefixtures("only_zones_fit_a_broadcast")
def test_large_late_trip_lookup_runs_before_cleaning(run, busy_dir):
    result, shuffled_rows = run("incremental_skipped_trips")
    assert_same_rows(result, run_sql_definition(busy_dir, "incremental_skipped_trips"))
    assert shuffled_rows < 1.5 * TRIPS_PER_MONTH


def test_date_restatement_does_not_shuffle_existing_months(run, busy_dir):
    result, shuffled_rows = run("daily_metrics_restatement")
    assert_same_rows(result, run_sql_definition(busy_dir, "daily_metrics_restatement"))
    assert shuffled_rows < 3.5 * TRIPS_PER_MONTH


def test_month_withdrawal_shuffles_keys_once_per_table(run, busy_dir):
    result, shuffled_rows = run("warehouse_month_withdrawal")
    assert_same_rows(result, run_sql_definition(busy_dir, "warehouse_month_withdrawal"))
    assert shuffled_rows < 7 * TRIPS_PER_MONTH


@pytest.mark.usefixtures("only_zones_fit_a_broadcast")
def test_large_corrected_trip_lookup_runs_before_cleaning(run, busy_dir):
    result, shuffled_rows = run("trip_version_history")
    assert_same_rows(result, run_sql_definition(busy_dir, "trip_version_history"))
    assert shuffled_rows < 0.5 * TRIPS_PER_MONTH


def test_high_volume_route_clusters_only_trips_around_midnight(
    spark, busy_dir, monkeypatch
):
    original_with_cluster = near_duplicates.with_cluster
    input_counts = []

    def with_cluster_spy(points, tolerance):
        input_counts.append(points.count())
        return original_with_cluster(points, tolerance)

    monkeypatch.setattr(near_duplicates, "with_cluster", with_cluster_spy)
    assert near_duplicates.find_near_duplicate_groups(
        Dataset(spark, busy_dir).fact
    ).isEmpty()
    assert input_counts[0] < TRIPS_PER_MONTH / 100


@pytest.mark.parametrize("rows_per_task", [100, 500_000], ids=["crowded", "sparse"])
def test_interleaved_near_duplicates_are_grouped_across_midnight(
    spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr(near_duplicates, "ROWS_PER_TASK", rows_per_task)
    rng = random.Random(5)
    midnight = parse_timestamp("2024-02-01 00:00:00")
    trips = [
        trip(
            midnight + timedelta(seconds=offset),
            rng.choice([9, 9, 10, 12]),
            vendor_id=vendor,
        )
        for vendor in (None, *range(8))
        for offset in rng.sample(range(-600, 1200, 10), 30)
    ]
    fact_df = fact(spark, trips)
    actual_groups = values(near_duplicates.find_near_duplicate_groups(fact_df))
    assert actual_groups == group_trips_by_brute_force(collect_records(fact_df))


def test_streamed_corrections_do_not_shuffle_existing_months(run, busy_dir):
    result, shuffled_rows = run("stream_corrections_upsert")
    assert_same_rows(result, run_sql_definition(busy_dir, "stream_corrections_upsert"))
    assert shuffled_rows < 3.5 * TRIPS_PER_MONTH


def test_merged_corrections_do_not_shuffle_existing_months(run, busy_dir):
    result, shuffled_rows = run("fact_trip_merge_corrections")
    assert_same_rows(
        result, run_sql_definition(busy_dir, "fact_trip_merge_corrections")
    )
    assert shuffled_rows < 3.5 * TRIPS_PER_MONTH


@pytest.mark.parametrize(
    "name",
    [
        "warehouse_data_dictionary",
        "warehouse_full_build",
        "warehouse_incremental_run",
        "warehouse_resume_after_stop",
        "warehouse_test_suite",
    ],
)
def test_build_writes_fact_table_in_small_tasks(session, busy_dir, monkeypatch, name):
    # Run each scan as one task to simulate a cluster that is small relative to the table.
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    monkeypatch.setattr(
        frames,
        "ROWS_PER_TASK",
        TRIPS_PER_MONTH // session.sparkContext.defaultParallelism,
    )
    monkeypatch.setattr("farehouse.storage.table.ROWS_PER_TASK", TRIPS_PER_MONTH)
    original_write, partition_sizes = Table._write, []

    def write_spy(table: Table, df, arranged: bool) -> str:
        if table.path.endswith("fact_trip") and not table.exists:
            partition_sizes.extend(
                values(df.groupBy(spark_partition_id()).count(), "count")
            )
        return original_write(table, df, arranged)

    monkeypatch.setattr(Table, "_write", write_spy)
    assert not QUERIES[name](session, busy_dir).isEmpty()
    assert (
        sum(partition_sizes) >= 3 * TRIPS_PER_MONTH
        and max(partition_sizes) < 1.2 * TRIPS_PER_MONTH
    )


def collect_shuffle_write_metrics(spark, action: Callable[[], object]) -> list:
    """Run ``action`` and return the shuffle write metrics for each of its tasks."""
    jvm_context = spark.sparkContext._jsc.sc()
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    action()
    jvm_context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, jvm_context.dagScheduler().nextStageId())
    task_lists = [
        jvm_context.statusStore().taskList(stage_id, 0, 1000) for stage_id in stage_ids
    ]
    task_metrics = [
        tasks.apply(n).taskMetrics()
        for tasks in task_lists
        for n in range(tasks.size())
    ]
    return [
        metrics.get().shuffleWriteMetrics()
        for metrics in task_metrics
        if metrics.isDefined()
    ]


def test_cleaning_shuffles_fewer_bytes_than_deduplicating_staged_rows(
    spark, zones, tmp_path
):
    rng = random.Random(3)

    def randomize_amounts(record: Record) -> Record:
        fare = 3.1 + 0.7 * rng.randrange(10)
        tip = 1.3 * rng.randrange(3)
        return record | {
            "fare_amount": fare,
            "tip_amount": tip,
            "total_amount": fare + tip,
        }

    staged(
        spark, list(map(randomize_amounts, make_monthly_trips("2024-01")))
    ).write.parquet(f"{tmp_path}/trips")
    trips_df = spark.read.parquet(f"{tmp_path}/trips")
    baseline_df = dedupe.deduplicate_range_partitioned(
        trips_df, BUSINESS_KEY, DEDUPE_ORDER, ["pickup_ts"]
    )
    baseline_bytes, packed_bytes = (
        sum(
            metrics.bytesWritten()
            for metrics in collect_shuffle_write_metrics(spark, df.toArrow)
        )
        for df in (baseline_df, clean_trips_by_date(trips_df, zones))
    )
    assert 0 < packed_bytes < 0.95 * baseline_bytes


@pytest.fixture
def set_aside(spark, monkeypatch) -> Callable[[], Counter]:
    """Return a callable reporting total ``rows`` and ``bytes`` written to scratch storage so far."""
    original_write, write_stats = scratch._written, []

    def write_spy(df, folder: str):
        materialized_df = original_write(df, folder)
        size_bytes = sum(file.size for file in Location(spark, folder).data_files())
        write_stats.append(Counter(rows=materialized_df.count(), bytes=size_bytes))
        return materialized_df

    monkeypatch.setattr(scratch, "_written", write_spy)
    return lambda: sum(write_stats, Counter())


def test_update_materializes_new_month_once_for_both_tables(run, busy_dir, set_aside):
    result, _ = run("marts_incremental_refresh")
    assert_same_rows(result, run_sql_definition(busy_dir, "marts_incremental_refresh"))
    assert TRIPS_PER_MONTH <= set_aside()["rows"] < 1.1 * TRIPS_PER_MONTH


def test_merge_materializes_fewer_bytes_than_hashed_keys_require(
    run, busy_dir, set_aside
):
    result, _ = run("fact_trip_merge_new_month")
    assert_same_rows(result, run_sql_definition(busy_dir, "fact_trip_merge_new_month"))
    assert 0 < set_aside()["bytes"] < 16 * TRIPS_PER_MONTH


@pytest.fixture
def cramped(session, monkeypatch):
    """Return a session with one task per scan and a target task size of a quarter of a month."""
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    session.conf.set("spark.sql.files.openCostInBytes", 0)
    parallelism = session.sparkContext.defaultParallelism
    monkeypatch.setattr(dedupe, "ROWS_PER_TASK", TRIPS_PER_MONTH // 4)
    monkeypatch.setattr(frames, "ROWS_PER_TASK", TRIPS_PER_MONTH // 4 // parallelism)
    monkeypatch.setattr("farehouse.storage.table.ROWS_PER_TASK", TRIPS_PER_MONTH // 4)
    return session


@pytest.fixture
def fact_writes(monkeypatch) -> list[list[int]]:
    """Record the per-task row counts for each write to the fact table."""
    original_write, sizes_per_write = Table._write, []

    def write_spy(table: Table, df, arranged: bool) -> str:
        if table.path.endswith("fact_trip"):
            partitioned_df = df if arranged else table.partitioning.arrange(df)
            sizes_per_write.append(
                values(partitioned_df.groupBy(spark_partition_id()).count(), "count")
            )
        return original_write(table, df, arranged)

    monkeypatch.setattr(Table, "_write", write_spy)
    return sizes_per_write


def test_build_splits_skewed_date_into_small_tasks(cramped, tmp_path, fact_writes):
    skewed_trips = [
        trip(parse_timestamp("2024-01-10 00:00:00") + timedelta(seconds=n))
        for n in range(TRIPS_PER_MONTH)
    ]
    result_df = QUERIES["warehouse_full_build"](
        cramped, write_tables(tmp_path, {"2024-01": skewed_trips})
    )
    assert ("fact_trip", TRIPS_PER_MONTH) in values(result_df, "model", "row_count")
    assert max(fact_writes[0]) < 0.75 * TRIPS_PER_MONTH


def test_small_task_read_handles_paths_that_need_escaping(cramped, tmp_path):
    df = cramped.range(TRIPS_PER_MONTH).withColumn("part", col("id") % 2)
    table = Table(cramped, str(tmp_path / "a b+100%"), Partitioning("part")).overwrite(
        df
    )
    assert_same_rows(table.read(small_tasks=True), df)


def test_incremental_build_writes_fact_table_in_small_tasks(
    cramped, busy_dir, fact_writes
):
    result_df = QUERIES["warehouse_incremental_run"](cramped, busy_dir)
    assert_same_rows(
        result_df, run_sql_definition(busy_dir, "warehouse_incremental_run")
    )
    _, incremental_sizes = fact_writes
    assert (
        sum(incremental_sizes) >= TRIPS_PER_MONTH
        and max(incremental_sizes) < 0.75 * TRIPS_PER_MONTH
    )


def get_max_shuffle_rows_per_task(spark, query_name: str, data_dir: str) -> int:
    def run_and_compare() -> None:
        assert_same_rows(
            QUERIES[query_name](spark, data_dir).toArrow(),
            run_sql_definition(data_dir, query_name),
        )

    return max(
        metrics.recordsWritten()
        for metrics in collect_shuffle_write_metrics(spark, run_and_compare)
    )


def test_resumed_build_counts_keys_in_small_tasks(cramped, busy_dir):
    max_task_rows = get_max_shuffle_rows_per_task(
        cramped, "warehouse_resume_after_stop", busy_dir
    )
    assert max_task_rows < 1.2 * TRIPS_PER_MONTH


def test_fact_table_keys_are_validated_in_small_tasks(cramped, busy_dir):
    assert (
        get_max_shuffle_rows_per_task(cramped, "warehouse_test_suite", busy_dir)
        < 1.2 * TRIPS_PER_MONTH
    )


def count_scanned_rows(spark, action: Callable[[], object]) -> int:
    """Run ``action`` and count the rows returned by its scans."""
    jvm_context = spark.sparkContext._jsc.sc()
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    action()
    jvm_context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, jvm_context.dagScheduler().nextStageId())
    tracked_stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo, stage_ids
    )
    return sum(
        jvm_context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in tracked_stage_ids
    )


@pytest.fixture
def numbers(spark, tmp_path) -> Table:
    df = spark.range(TRIPS_PER_MONTH).selectExpr(
        "id", "id DIV 1000 AS part", "0 AS version"
    )
    return Table(spark, str(tmp_path / "numbers"), Partitioning("part")).overwrite(df)


def test_upsert_newer_scans_target_once_for_lookup_and_once_for_rewrite(spark, numbers):
    updates_df = spark.range(1, TRIPS_PER_MONTH, 500).selectExpr(
        "id", "id DIV 1000 AS part", "1 AS version"
    )
    scanned_rows = count_scanned_rows(
        spark, lambda: merge.upsert_newer(numbers, updates_df, ["id"], ["version"])
    )
    assert Counter(values(numbers.read(), "version")) == {0: TRIPS_PER_MONTH - 8, 1: 8}
    assert scanned_rows < 2.1 * TRIPS_PER_MONTH


def test_current_and_on_disk_row_counts_use_single_scan(spark, numbers):
    assert count_scanned_rows(spark, rows_on_disk(numbers).collect) == TRIPS_PER_MONTH
    assert values(rows_on_disk(numbers), "row_count", "rows_on_disk") == [
        (TRIPS_PER_MONTH, TRIPS_PER_MONTH)
    ]


def test_monthly_stream_does_not_rescan_new_date_partitions(spark, busy_dir):
    query_name = "stream_monthly_files_to_fact"
    results = []
    scanned_rows = count_scanned_rows(
        spark, lambda: results.append(QUERIES[query_name](spark, busy_dir))
    )
    assert_same_rows(results[0], run_sql_definition(busy_dir, query_name))
    # Three months are scanned for landing and again for cleaning. The first month is then
    # scanned twice more, for the key lookup and the rewrite.
    assert scanned_rows < (3 + 3 + 2 + 0.5) * TRIPS_PER_MONTH


def test_corrections_are_materialized_for_lookup_only_if_earlier_ones_exist(
    spark, warehouse, tmp_path, set_aside
):
    updated_trip = trip(vendor_id=None)
    voided_trip = trip(minutes=20)
    corrections = 2 * [
        make_correction(
            1, "2024-01-20 00:00:00", "upsert", updated_trip | {"tip_amount": None}
        ),
        make_correction(2, "2024-01-20 00:00:00", "void", voided_trip),
        make_correction(3, "2024-01-20 00:00:00", "void", trip(pickup_ts=None)),
        make_correction(4, "2024-01-20 00:00:00", None, updated_trip),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        {"2024-01": [updated_trip, voided_trip]},
        corrections=corrections,
    )
    dataset = Dataset(spark, data_dir)
    store = FactStore.of(warehouse)
    quarantine = warehouse.table("rejected_corrections")
    validated_df = validate_corrections(dataset.corrections, dataset.zones)
    store.load(dataset.silver)
    apply_validated_corrections(store, quarantine, validated_df.limit(0))
    # The replay looks up three accepted corrections and one rejected one, and finds nothing new.
    for expected_scratch_rows in (3, 3 + 4):
        apply_validated_corrections(store, quarantine, validated_df)
        assert_same_rows(
            store.table.read(), fact(spark, [updated_trip | {"tip_amount": None}])
        )
        assert values(store.ledger.read(), "correction_id") == [1, 2, 3]
        assert values(quarantine.read(), "correction_id", "reason") == [
            (4, "bad_change_type")
        ]
        assert set_aside()["rows"] == expected_scratch_rows
