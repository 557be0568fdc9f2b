import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from farehouse.llm.packing import (
    best_fit_decreasing,
    pack_documents,
    pack_token_ids,
    estimate_training_costs,
)
from farehouse.llm.queries import END_ID, TRAINING_TOKENIZER, packed_documents
from farehouse.llm.tokenizing import with_token_ids
from tests.comparing import collect_records, values
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    encode_with_reference,
    load_reference_tokenizer,
    create_documents_df,
    generate_text,
    read_sample_texts,
)

LENGTHS_SCHEMA = "doc_id long, n_tokens long"


def assert_valid_packing(chunks: list[dict], capacities: list[int]) -> float:
    """Assert chunks are contiguous in the shortest sequence that fits; return the fill ratio."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        sequences[chunk["sequence_id"]].append(chunk)
    for sequence in sequences.values():
        ends = list(itertools.accumulate(chunk["n_tokens"] for chunk in sequence))
        assert [chunk["offset"] for chunk in sequence] == [0, *ends[:-1]]
        assert {chunk["capacity"] for chunk in sequence} == {
            min(n for n in capacities if n >= ends[-1])
        }
    total_capacity = sum(sequence[0]["capacity"] for sequence in sequences.values())
    return sum(chunk["n_tokens"] for chunk in chunks) / total_capacity


@pytest.mark.parametrize(
    "sizes, costs, sequences, capacities",
    [
        pytest.param(
            [7, 4, 4, 2], {10: 10}, [0, 1, 1, 1], [10, 10], id="the tightest room"
        ),
        pytest.param(
            [4, 4, 3], {4: 5, 8: 8}, [0, 0, 1], [8, 4], id="downsized at the end"
        ),
        pytest.param(
            [6, 4, 4], {4: 4, 8: 12}, [0, 1, 2], [8, 4, 4], id="short ones cost less"
        ),
        pytest.param(
            [3, 3, 3], {4: 4, 9: 10}, [0, 0, 0], [9], id="a long one fills better"
        ),
    ],
)
def test_best_fit_assigns_sequences_and_capacities(sizes, costs, sequences, capacities):
    actual_sequences, _, actual_capacities = best_fit_decreasing(sizes, costs)
    assert (actual_sequences.tolist(), actual_capacities.tolist()) == (
        sequences,
        capacities,
    )


def test_packs_each_token_once_regardless_of_row_order(spark):
    rng = random.Random(1)
    costs = estimate_training_costs([64, 128, 256])
    docs = [(n, int(rng.lognormvariate(3.5, 1)) + 1) for n in range(3000)]
    docs += [(7, 20)] * 1500 + [(None, 256), (None, 257), (-1, 100_000)]
    skipped_docs = [(-2, 0), (-3, None), (-4, -5)]
    forward_df, reversed_df = (
        pack_documents(
            spark.createDataFrame(rows, LENGTHS_SCHEMA).withColumn("group", lit(0)),
            costs,
            pieces_per_group=500,
        )
        for rows in (docs + skipped_docs, skipped_docs + docs[::-1])
    )
    expected = [
        (n, i, min(256, total - i)) for n, total in docs for i in range(0, total, 256)
    ]
    assert Counter(values(forward_df, "doc_id", "token_start", "n_tokens")) == Counter(
        expected
    )
    assert assert_valid_packing(collect_records(forward_df), list(costs)) > 0.99
    assert values(forward_df) == values(reversed_df)


def test_sequences_contain_token_ids_and_padding(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(1, 500)]
    docs_df = with_token_ids(
        create_documents_df(spark, texts), TRAINING_TOKENIZER, END_ID
    )
    chunks = Counter()
    for row in pack_token_ids(
        docs_df.union(docs_df), -1, estimate_training_costs([32, 128])
    ).collect():
        ends = list(itertools.accumulate(row.lengths))
        assert row.ids[ends[-1] :] == [-1] * (row.capacity - ends[-1])
        chunks.update(
            (n, *row.ids[a:b]) for n, a, b in zip(row.doc_ids, [0, *ends], ends)
        )
    encoded = [
        [*ids, END_ID]
        for ids in encode_with_reference(
            load_reference_tokenizer(TRAINING_TOKENIZER), texts
        )
    ]
    expected_chunks = [
        (n, *ids[i : i + 128])
        for n, ids in enumerate(encoded)
        for i in range(0, len(ids), 128)
    ]
    assert chunks == Counter(expected_chunks * 2)


def test_empty_input_produces_no_sequences(spark):
    assert pack_documents(spark.createDataFrame([], LENGTHS_SCHEMA)).collect() == []


def test_sample_documents_are_fully_packed_with_minimal_padding(spark, sample_dir):
    chunks = collect_records(packed_documents(spark, sample_dir))
    encoded = encode_with_reference(
        load_reference_tokenizer(TRAINING_TOKENIZER), read_sample_texts(sample_dir)
    )
    assert sum(chunk["n_tokens"] for chunk in chunks) == sum(
        len(ids) + 1 for ids in encoded
    )
    assert assert_valid_packing(chunks, list(estimate_training_costs())) > 0.99
