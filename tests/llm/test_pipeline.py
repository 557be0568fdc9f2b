"""End-to-end corpus pipeline tests. The documents and email address are synthetic."""

import pytest

import corpus_pipeline
from farehouse.llm.corpus import read_documents
from farehouse.llm.queries import TRAINING_TOKENIZER
from farehouse.storage.scratch import materialize
from tests.comparing import values
from tests.llm.texts import (
    encode_with_reference,
    load_reference_tokenizer,
    generate_text,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_tokens string"


@pytest.fixture
def stored(spark, tmp_path):
    def write_documents(rows: list[tuple[int | None, str | None]]) -> str:
        records = [
            (doc_id, text, None, "web", None, "clashes") for doc_id, text in rows
        ]
        spark.createDataFrame(records, DOCUMENTS_SCHEMA).write.parquet(
            str(tmp_path / "documents.parquet")
        )
        return str(tmp_path)

    return write_documents


def test_stage_outputs_propagate_downstream(spark, stored):
    plain_text = generate_text(1, 200)
    pii_doc_text = generate_text(2, 50)
    null_id_text = generate_text(3, 50)
    input_dir = stored(
        [
            (1, f"Home | News | Contact\n{plain_text}"),
            (2, f"{plain_text} And three more."),
            (3, "BUY!! NOW!! " * 20),
            (4, None),
            *[(5, f"Ask jo@example.com. {pii_doc_text}")] * 2,
            (None, null_id_text),
        ]
    )
    results = [read_documents(spark, input_dir)]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], input_dir), name))
    raw_df, cleaned_df, deduped_df, redacted_df, packed_df = results

    assert cleaned_df.dtypes == deduped_df.dtypes == redacted_df.dtypes == raw_df.dtypes
    assert values(cleaned_df, "doc_id") == [1, 2, 5, 5, None]
    assert values(deduped_df, "doc_id") == [1, 5, None]
    expected_texts = {
        1: plain_text,
        5: f"Ask [EMAIL]. {pii_doc_text}",
        None: null_id_text,
    }
    expected = [(doc_id, text, len(text)) for doc_id, text in expected_texts.items()]
    assert values(redacted_df, "doc_id", "text", "n_chars") == expected
    encoded = encode_with_reference(
        load_reference_tokenizer(TRAINING_TOKENIZER), expected_texts.values()
    )
    token_counts = [
        (doc_id, len(ids) + 1) for doc_id, ids in zip(expected_texts, encoded)
    ]
    assert values(packed_df, "doc_id", "n_tokens") == token_counts


def test_empty_input_produces_no_sequences(spark, stored):
    assert corpus_pipeline.run_pipeline(spark, stored([])).collect() == []
