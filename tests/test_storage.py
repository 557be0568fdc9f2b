import csv
from datetime import date
from pathlib import Path

import pytest

from farehouse.schemas import SchemaError
from farehouse.storage import scratch
from farehouse.storage.journal import ConcurrentChangeError
from farehouse.storage.outputs import (
    replace_partitions,
    write_parquet,
    write_sorted_csv,
)
from farehouse.storage.table import Partitioning, Table, by_month_of
from tests.builders import create_df
from tests.comparing import values

JAN_1 = date(2024, 1, 1)
JAN_2 = date(2024, 1, 2)
FEB_1 = date(2024, 2, 1)


def create_daily_df(spark, *rows):
    return create_df(spark, rows, "day date, n int")


@pytest.fixture
def table(spark, tmp_path) -> Table:
    empty_table = Table(spark, str(tmp_path / "a table"), Partitioning("day"))
    return empty_table.overwrite(
        create_daily_df(spark, (JAN_1, 1), (JAN_2, 2)), {"mark": "first"}
    )


def reopen_table(table: Table, **options) -> Table:
    return Table(table.spark, table.path, table.partitioning, **options)


def test_partition_replace_does_not_affect_other_partitions_or_existing_readers(
    spark, table
):
    snapshot_df = table.read()
    unchanged_dirs = table.folders(["2024-01-01"])
    table.replace(["2024-01-02"], create_daily_df(spark, (FEB_1, 3)), {"other": "x"})
    reopened = reopen_table(table)
    assert values(reopened.read()) == [(JAN_1, 1), (FEB_1, 3)]
    assert reopened.folders(["2024-01-01"]) == unchanged_dirs
    assert reopened.properties == {"mark": "first", "other": "x"}
    assert reopened.changed_since(1) == ["2024-01-02", "2024-02-01"]
    assert values(snapshot_df) == [(JAN_1, 1), (JAN_2, 2)]


def test_empty_overwrite_clears_table_and_preserves_schema(spark, table):
    table.overwrite(create_daily_df(spark))
    assert (table.partitions, table.properties) == ([], {})
    assert (table.read().dtypes, table.read().count()) == (
        create_daily_df(spark).dtypes,
        0,
    )


def test_uncommitted_write_is_not_visible(spark, table):
    def interrupt():
        raise InterruptedError

    with pytest.raises(InterruptedError):
        reopen_table(table, before_commit=interrupt).append(
            create_daily_df(spark, (FEB_1, 3)), {"mark": "second"}
        )
    reopened = reopen_table(table)
    assert (values(reopened.read(), "n"), reopened.properties) == (
        [1, 2],
        {"mark": "first"},
    )
    (orphaned_dir,) = reopened.superseded()
    assert "day=2024-02-01" in orphaned_dir.names()


def test_concurrent_writer_fails_until_refreshed(spark, table):
    concurrent_writer = reopen_table(table)
    table.append(create_daily_df(spark, (JAN_1, 3)))
    with pytest.raises(ConcurrentChangeError):
        concurrent_writer.append(create_daily_df(spark, (JAN_1, 4)))
    concurrent_writer.refresh().append(create_daily_df(spark, (JAN_1, 4)))
    assert values(concurrent_writer.read(), "n") == [1, 2, 3, 4]


def test_append_rejects_schema_mismatch(spark, table):
    with pytest.raises(SchemaError, match="n should be int"):
        table.append(create_df(spark, [(JAN_1, "x")], "day date, n string"))


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path / "absent")).read()


def test_derived_partition_column_is_hidden_and_nullable(spark, tmp_path):
    df = create_daily_df(spark, (JAN_1, 1), (JAN_2, 2), (FEB_1, 3), (None, 4))
    table = Table(spark, str(tmp_path), by_month_of("day")).overwrite(df)
    assert table.partitions == table.partitions_of(df)
    assert values(table.read(["2024-01"])) == [(JAN_1, 1), (JAN_2, 2)]
    assert values(
        table.read(table.partitions_of(create_daily_df(spark, (None, 0))))
    ) == [(None, 4)]


def test_write_parquet_overwrites_all_existing_partitions(spark, tmp_path):
    write_parquet(create_daily_df(spark, (JAN_1, 1)), str(tmp_path), ["day"])
    assert values(
        write_parquet(create_daily_df(spark, (JAN_2, 2)), str(tmp_path), ["day"])
    ) == [(JAN_2, 2)]
    assert [path.name for path in tmp_path.glob("day=*")] == ["day=2024-01-02"]


def read_csv_files(directory: Path) -> list[list[list[str]]]:
    contents = []
    for path in sorted(directory.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            contents.append(list(csv.reader(csv_file)))
    return contents


def test_csv_output_is_one_sorted_file_readable_by_standard_parser(spark, tmp_path):
    texts = [
        " padded ",
        '"quoted", twice',
        "Zoo",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "back\\",
        "é",
        None,
    ]
    df = create_df(spark, [(text, 1) for text in reversed(texts)], "text string, n int")
    write_sorted_csv(df.repartition(3), str(tmp_path), ["text"])
    assert read_csv_files(tmp_path) == [
        [["text", "n"], *([text or "", "1"] for text in texts)]
    ]


def test_replace_partitions_clears_partitions_in_range_without_new_rows(
    spark, tmp_path
):
    write_parquet(
        create_daily_df(spark, (JAN_1, 1), (JAN_2, 2), (FEB_1, 3)),
        str(tmp_path),
        ["day"],
    )
    unchanged_files = list(tmp_path.glob("day=2024-02-01/*"))
    stored_df = replace_partitions(
        create_daily_df(spark, (JAN_2, 4)), str(tmp_path), "day", "2024-01"
    )
    assert values(stored_df) == [(JAN_2, 4), (FEB_1, 3)]
    assert list(tmp_path.glob("day=2024-02-01/*")) == unchanged_files


def test_materialize_writes_to_session_checkpoint_dir(session, tmp_path):
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set(scratch.CHECKPOINT_SETTING, str(tmp_path))
    materialized_df = scratch.materialize(session.range(5), "numbers")
    assert values(materialized_df, "id") == [0, 1, 2, 3, 4]
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())


def test_scratch_files_are_cleaned_up_on_failure(session, tmp_path):
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set(scratch.CHECKPOINT_SETTING, str(tmp_path))
    (tmp_path / "of another job").mkdir()
    with pytest.raises(InterruptedError), scratch.held(session.range(2)) as df:
        assert values(df, "id") == [0, 1]
        raise InterruptedError
    assert [path.name for path in tmp_path.iterdir()] == ["of another job"]


def test_cluster_requires_checkpoint_dir(session, monkeypatch):
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set(scratch.CHECKPOINT_SETTING, "")
    monkeypatch.setattr(session.sparkContext, "master", "yarn")
    monkeypatch.setattr(session.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(session, "anything")
