from datetime import date
from pathlib import Path

import pytest

from farehouse.operators import merge
from farehouse.storage.table import Partitioning, Table, by_month_of
from tests.builders import create_df
from tests.comparing import assert_same_rows, values

JANUARY, FEBRUARY, MARCH, APRIL, MAY = (date(2024, month, 1) for month in range(1, 6))
MERGE_KEY = ("day", "id")
ROW_SCHEMA = "day date, id int, n bigint"
EXISTING_ROWS = [(JANUARY, 1, 10), (JANUARY, 2, 20), (JANUARY, None, 30)]
EXISTING_ROWS += [(FEBRUARY, 1, 40), (MARCH, 1, 50), (APRIL, 1, 60)]


@pytest.fixture(
    params=[Partitioning("day"), by_month_of("day")], ids=["by day", "by month"]
)
def table(spark, tmp_path, request) -> Table:
    return Table(spark, str(tmp_path), request.param).overwrite(
        create_df(spark, EXISTING_ROWS, ROW_SCHEMA)
    )


@pytest.mark.parametrize(
    "limit",
    [None, "MAX_RESHUFFLED_ROWS", "MAX_BROADCAST_KEYS"],
    ids=["small table", "large table", "many changes"],
)
def test_replace_rows_rewrites_only_partitions_with_matched_keys(
    spark, table, monkeypatch, limit
):
    if limit:
        monkeypatch.setattr(merge, limit, 0)
    changes = [
        (JANUARY, None, None, False),
        (JANUARY, 2, 0, True),
        (FEBRUARY, 1, 0, True),
        (MARCH, 2, 51, False),
        (APRIL, 9, 0, True),
        (MAY, 1, 70, False),
    ]
    changes_df = create_df(spark, changes, f"{ROW_SCHEMA}, gone boolean")
    merge.replace_rows(
        table, changes_df, changes_df.where("NOT gone").drop("gone"), MERGE_KEY
    )
    assert values(table.read()) == [
        (JANUARY, 1, 10),
        (JANUARY, None, None),
        (MARCH, 1, 50),
        (MARCH, 2, 51),
        (APRIL, 1, 60),
        (MAY, 1, 70),
    ]
    replaced_partitions = [
        Path(folder.path).name.split("=")[1] for folder in table.superseded()
    ]
    assert [partition[:7] for partition in replaced_partitions] == [
        "2024-01",
        "2024-02",
    ]


def test_single_row_upsert_preserves_other_files_in_partition(spark, tmp_path):
    one_row_per_file_df = create_df(
        spark, [(JANUARY, i, 0) for i in range(3)], ROW_SCHEMA
    ).repartitionById(3, "id")
    table = Table(spark, str(tmp_path / "a table"), Partitioning("day"))
    table.overwrite(one_row_per_file_df, arranged=True)
    for updated_id in (1, 2):
        files_before = set(table.read().inputFiles())
        merge.upsert(
            table, create_df(spark, [(JANUARY, updated_id, 7)], ROW_SCHEMA), MERGE_KEY
        )
        assert (
            len(files_before) == 3
            and len(files_before & set(table.read().inputFiles())) == 2
        )
    assert values(table.read(), "id", "n") == [(0, 0), (1, 7), (2, 7)]
    assert [Path(file.path).suffix for file in table.superseded()] == [".parquet"] * 2


def test_upsert_updates_and_inserts_across_existing_and_new_partitions(spark, table):
    merge.upsert(
        table,
        create_df(spark, [(JANUARY, None, 3), (MARCH, 2, 2), (MAY, 1, 1)], ROW_SCHEMA),
        MERGE_KEY,
    )
    assert values(table.read(), "n") == [1, 2, 3, 10, 20, 40, 50, 60]


def test_empty_upsert_only_sets_table_properties(spark, table):
    folders = table.folders()
    merge.upsert(table, create_df(spark, [], ROW_SCHEMA), MERGE_KEY, {"mark": "2"})
    assert (table.folders(), table.properties) == (folders, {"mark": "2"})


def test_upsert_newer_replaces_only_older_rows(spark, table):
    rows = [(JANUARY, 1, 9), (JANUARY, 2, 20), (JANUARY, None, 31), (MAY, 1, 1)]
    merge.upsert_newer(table, create_df(spark, rows, ROW_SCHEMA), MERGE_KEY, ["n"])
    assert values(table.read(), "n") == [1, 10, 20, 31, 40, 50, 60]


@pytest.mark.parametrize("most_keys", [500_000, 0], ids=["few keys", "many keys"])
@pytest.mark.parametrize("rows_per_tally", [2, 256])
def test_upsert_newer_rewrites_only_files_with_stale_rows(
    spark, tmp_path, monkeypatch, most_keys, rows_per_tally
):
    monkeypatch.setattr(merge, "MAX_BROADCAST_KEYS", most_keys)
    monkeypatch.setattr(merge, "ROWS_PER_TALLY", rows_per_tally)
    unmatched_batch = [(JANUARY, 1, 5), (JANUARY, 2, 5)]
    current_batch = [(JANUARY, 3, 5), (JANUARY, 4, 5)]
    stale_batch = [
        (JANUARY, 5, 5),
        (JANUARY, 6, 4),
        (JANUARY, 6, 5),
        (None, 1, 5),
        (None, None, None),
    ]
    table = Table(spark, str(tmp_path), Partitioning("day"))
    for rows in (unmatched_batch, current_batch):
        table.append(create_df(spark, rows, ROW_SCHEMA))
    unaffected_files = set(table.read().inputFiles())
    files_before = set(
        table.append(create_df(spark, stale_batch, ROW_SCHEMA)).read().inputFiles()
    )

    newer_rows = [(JANUARY, 6, 6), (JANUARY, 7, None), (None, None, 0)]
    merge.upsert_newer(
        table,
        create_df(spark, [(JANUARY, 4, None), *newer_rows], ROW_SCHEMA),
        MERGE_KEY,
        ["n"],
    )
    expected = [
        *unmatched_batch,
        *current_batch,
        (JANUARY, 5, 5),
        (None, 1, 5),
        *newer_rows,
    ]
    assert_same_rows(table.read(), create_df(spark, expected, ROW_SCHEMA))
    assert files_before & set(table.read().inputFiles()) == unaffected_files


@pytest.mark.parametrize(
    "rows", [[], [(MAY, 1, 70)]], ids=["no rows", "a new partition"]
)
def test_upsert_newer_only_appends_when_no_partitions_overlap(spark, table, rows):
    merge.upsert_newer(
        table, create_df(spark, rows, ROW_SCHEMA), MERGE_KEY, ["n"], {"mark": "2"}
    )
    assert_same_rows(table.read(), create_df(spark, EXISTING_ROWS + rows, ROW_SCHEMA))
    assert (table.superseded(), table.properties) == ([], {"mark": "2"})


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(JANUARY, 1, None), (JANUARY, None, 31)],
        [(MAY, 1, 70), (None, None, None)],
        [
            (JANUARY, 2, 20),
            (JANUARY, None, 31),
            (MARCH, 2, 1),
            (MAY, 1, 70),
            (None, None, None),
        ],
    ],
    ids=["no rows", "stored partitions", "new partitions", "both"],
)
def test_draft_upsert_matches_direct_upsert_in_single_commit(spark, tmp_path, rows):
    existing_df = create_df(spark, EXISTING_ROWS, ROW_SCHEMA)
    incoming_df = create_df(spark, rows, ROW_SCHEMA)
    reference_table, table = (
        Table(spark, f"{tmp_path}/{i}", Partitioning("day")) for i in range(2)
    )
    merge.upsert_newer(
        reference_table.overwrite(existing_df), incoming_df, MERGE_KEY, ["n"]
    )
    table.overwrite(existing_df)
    for version in (2, 3):
        with table.draft(incoming_df) as draft:
            merge.upsert_newer(draft, draft.overlap, MERGE_KEY, ["n"])
        assert_same_rows(table.read(), reference_table.read())
        assert (table.version, len(table.superseded())) == (
            version,
            len(reference_table.superseded()),
        )


def test_interrupted_draft_changes_no_rows_and_leaves_files_for_cleanup(spark, table):
    incoming_df = create_df(spark, [(JANUARY, 1, 11), (MAY, 1, 70)], ROW_SCHEMA)
    with pytest.raises(InterruptedError), table.draft(incoming_df) as draft:
        assert values(draft.overlap) == [(JANUARY, 1, 11)]
        raise InterruptedError
    assert_same_rows(
        table.refresh().read(), create_df(spark, EXISTING_ROWS, ROW_SCHEMA)
    )
    (orphaned_dir,) = table.superseded()
    assert [
        folder.name.split("=")[1][:7] for folder in Path(orphaned_dir.path).glob("*=*")
    ] == ["2024-05"]


def test_increment_totals_sums_by_key(spark, table):
    merge.increment_totals(
        table,
        create_df(spark, [(JANUARY, None, 5), (MAY, 1, 7)], ROW_SCHEMA),
        MERGE_KEY,
    )
    assert values(table.read(), "n") == [7, 10, 20, 35, 40, 50, 60]
