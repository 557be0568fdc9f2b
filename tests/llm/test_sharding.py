from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from farehouse.llm.queries import NUM_SHARDS, document_shards
from farehouse.llm.sharding import (
    assign_shards,
    find_moved_rows,
    shard_for_key,
    write_shards,
)
from tests.comparing import values
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    read_sample_texts,
)

NUM_KEYS = 60_000


@pytest.fixture(scope="module")
def keys(spark):
    return spark.range(NUM_KEYS).toDF("doc_id")


def test_shard_sizes_follow_weights_regardless_of_key_type(keys):
    shard = shard_for_key("doc_id", [1, 2, 0, 5]).alias("shard")
    counts = dict(keys.groupBy(shard).count().collect())
    assert counts == pytest.approx(
        {0: NUM_KEYS / 8, 1: NUM_KEYS / 4, 3: NUM_KEYS * 5 / 8}, rel=0.04
    )
    assert (
        dict(keys.select(col("doc_id").cast("int")).groupBy(shard).count().collect())
        == counts
    )


def test_adding_shard_moves_proportional_share_to_new_shard_only(keys):
    moves = Counter(values(find_moved_rows(keys, 16, 17), "new_shard"))
    assert moves == pytest.approx({16: NUM_KEYS / 17}, 0.06)


def test_removing_shard_moves_only_its_rows(keys):
    moves = Counter(values(find_moved_rows(keys, 3, [1, 0, 1]), "shard", "new_shard"))
    assert moves == pytest.approx({(1, 0): NUM_KEYS / 6, (1, 2): NUM_KEYS / 6}, 0.04)


def test_slots_are_contiguous_deterministic_and_match_file_order(spark, tmp_path):
    rows = [
        (key, text) for key in (None, 1, 1, 2, 3, 4) for text in EDGE_CASE_TEXTS
    ] + [(5, "x" * 10**6)]
    conflicting_cols = {
        name: lit(name) for name in ("slot", "order", "position", "row")
    }
    forward_df, reversed_df = (
        documents(spark, input_rows).withColumns(conflicting_cols)
        for input_rows in (rows, rows[::-1])
    )
    sharded_df = assign_shards(forward_df, 3)
    assert sharded_df.columns == [
        "doc_id",
        "text",
        "order",
        "position",
        "row",
        "shard",
        "slot",
    ]
    assignments = values(sharded_df, "shard", "slot", "doc_id", "text")
    assert assignments == values(
        assign_shards(reversed_df, 3), "shard", "slot", "doc_id", "text"
    )
    sizes = Counter(row[0] for row in assignments)
    assert [row[:2] for row in assignments] == [
        (n, slot) for n in sizes for slot in range(sizes[n])
    ]
    assert Counter(row[2:] for row in assignments) == Counter(rows)

    write_shards(reversed_df.drop("slot"), str(tmp_path / "shards"), 3)
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    written = [
        text
        for path in files
        for text in pq.ParquetFile(path).read()["text"].to_pylist()
    ]
    assert written == [row[3] for row in assignments]


def test_handles_empty_input_and_rejects_invalid_weights(spark):
    assert assign_shards(documents(spark, []), 4).collect() == []
    for shards in (0, [0, 0], [1, -1], [float("nan")]):
        with pytest.raises(ValueError, match="weights"):
            shard_for_key("doc_id", shards)


def test_report_includes_sizes_and_reassigns_only_to_new_shard(spark, small_dir):
    rows = collect_sorted_by_id(document_shards(spark, small_dir))
    assert [row["size"] for row in rows] == [
        len(text.encode()) + 1 for text in read_sample_texts(small_dir)
    ]
    assert all(row["grown_shard"] in (row["shard"], NUM_SHARDS) for row in rows)
