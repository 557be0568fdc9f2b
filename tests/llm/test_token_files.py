import itertools
import struct
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from farehouse.llm.queries import END_ID, TRAINING_TOKENIZER, token_file_contents
from farehouse.llm.token_files import ParquetLayout, TokenFiles, write_token_files
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    encode_with_reference,
    load_reference_tokenizer,
    create_documents_df,
    get_physical_plan,
    generate_text,
    read_sample_texts,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(seed, 300) for seed in range(150)),
    generate_text(0, 40_000),
]


def encode_with_eos(texts: list[str | None]) -> list[list[int]]:
    return [
        [*ids, END_ID]
        for ids in encode_with_reference(
            load_reference_tokenizer(TRAINING_TOKENIZER), texts
        )
    ]


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def corpus(request, spark, tmp_path_factory):
    path = tmp_path_factory.mktemp(request.param)
    layout = ParquetLayout(request.param, row_group_bytes=32 << 10, page_bytes=4 << 10)
    docs_df = create_documents_df(spark, TEXTS).withColumns(
        {"ids": lit("x"), "part": lit(-1)}
    )
    write_token_files(docs_df, str(path), TRAINING_TOKENIZER, END_ID, layout, files=3)
    return path


def test_documents_round_trip_with_token_offsets(spark, corpus):
    rows = collect_sorted_by_id(TokenFiles(spark, str(corpus)).documents())
    expected = encode_with_eos(TEXTS)
    assert [row["ids"] for row in rows] == expected
    ends = list(itertools.accumulate(map(len, expected)))
    offsets = [(row["start"], row["start"] + row["n_tokens"]) for row in rows]
    assert offsets == list(zip([0, *ends], ends))


def test_files_are_sorted_with_expected_encoding_row_groups_and_page_indexes(corpus):
    files = [pq.ParquetFile(path) for path in sorted(corpus.glob("tokens/*.parquet"))]
    doc_ids = [n for file in files for n in file.read(["doc_id"])["doc_id"].to_pylist()]
    assert doc_ids == list(range(len(TEXTS)))
    row_groups = [
        file.metadata.row_group(n) for file in files for n in range(file.num_row_groups)
    ]
    assert len(row_groups) > len(files) == 3
    expected_encoding = (
        "RLE_DICTIONARY"
        if corpus.name.startswith("dictionary")
        else "DELTA_BINARY_PACKED"
    )
    assert all(expected_encoding in group.column(4).encodings for group in row_groups)
    assert all(
        group.column(0).has_column_index and group.column(4).has_offset_index
        for group in row_groups
    )


def test_span_matches_slice_of_token_stream(spark, corpus):
    files = TokenFiles(spark, str(corpus))
    stream = list(itertools.chain(*encode_with_eos(TEXTS)))
    for start, end in [
        (-5, 3),
        (1000, 1001),
        (20_000, 140_000),
        (len(stream) - 2, 10**9),
        (7, 7),
    ]:
        rows = collect_sorted_by_id(files.span(start, end))
        assert [token for row in rows for token in row["ids"]] == stream[
            max(start, 0) : end
        ]


def test_reads_use_predicate_pushdown_and_column_pruning(spark, corpus):
    plan = get_physical_plan(
        TokenFiles(spark, str(corpus)).documents().where("doc_id = 7").drop("ids")
    )
    assert "EqualTo(doc_id,7)" in plan and "ids" not in plan


def test_duplicate_and_null_doc_ids_are_written_in_deterministic_order(spark, tmp_path):
    rows = [(None, "last"), (5, "b c"), (5, "a"), (5, "a"), (-1, None)]
    results = [
        write_token_files(
            documents(spark, input_rows),
            str(tmp_path / name),
            TRAINING_TOKENIZER,
            END_ID,
        )
        .documents()
        .orderBy("start")
        .collect()
        for name, input_rows in (("forth", rows), ("back", rows[::-1]))
    ]
    assert results[0] == results[1]
    assert [row.doc_id for row in results[0]] == [-1, 5, 5, 5, None]


def test_empty_input_writes_empty_corpus_and_overwrite_raises(spark, tmp_path):
    files = write_token_files(
        create_documents_df(spark, []), str(tmp_path), TRAINING_TOKENIZER, END_ID
    )
    assert files.documents().collect() == files.span(0, 9).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            create_documents_df(spark, ["a"]), str(tmp_path), TRAINING_TOKENIZER, END_ID
        )


def test_contents_report_includes_checksum_per_document(spark, small_dir):
    expected = [
        zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        for ids in encode_with_eos(read_sample_texts(small_dir))
    ]
    assert [
        row["ids_crc32"]
        for row in collect_sorted_by_id(token_file_contents(spark, small_dir))
    ] == expected
