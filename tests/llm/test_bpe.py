import hashlib
import itertools
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Regex, pre_tokenizers

from farehouse.llm import bpe, tokenizing
from farehouse.llm.arrays import lengths_to_offsets
from farehouse.llm.queries import TRAINING_TOKENIZER, WORD_TOKENIZER, bpe_round_trip
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    encode_with_reference,
    load_reference_tokenizer,
    create_documents_df,
    generate_text,
    read_sample_texts,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    generate_text(1, 30_000),
    "lo" * 20_000 + "l",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(
        [*"".join(filter(None, EDGE_CASE_TEXTS)), "<|endoftext|>", "'s", "  "]
    ),
    max_size=30,
).map("".join)


def apply_merges_naively(
    symbols: list[int], merges: list[tuple[int, int, int]]
) -> list[int]:
    tokens = list(symbols)
    while candidates := [
        (rank, i)
        for rank, (left, right, _) in enumerate(merges)
        for i in range(len(tokens) - 1)
        if tokens[i : i + 2] == [left, right]
    ]:
        rank, i = min(candidates)
        tokens[i : i + 2] = [merges[rank][2]]
    return tokens


def generate_random_merges(seed: int) -> tuple[list[str], list[tuple[int, int, int]]]:
    """Generate merges over two symbols to force overlaps, ties and multiple paths to a token."""
    rng = random.Random(seed)
    vocab = ["a", "b"]
    merges = {}
    while len(merges) < 12:
        left, right = rng.choices(vocab[:7], k=2)
        vocab = list(dict.fromkeys([*vocab, left + right]))
        merges[left, right] = tuple(map(vocab.index, (left, right, left + right)))
    return vocab, list(merges.values())


@pytest.mark.parametrize("seed", range(12))
def test_speculative_merge_matches_naive_merge_on_all_short_words(seed):
    _, merges = generate_random_merges(seed)
    words = [
        list(word) for n in range(1, 9) for word in itertools.product([0, 1], repeat=n)
    ]
    merger = bpe.SpeculativeMerger([0, 1], merges)
    tokens, offsets = merger.merge(
        np.concatenate(words), lengths_to_offsets(list(map(len, words)))
    )
    actual = [tokens[start:end].tolist() for start, end in itertools.pairwise(offsets)]
    assert actual == [apply_merges_naively(word, merges) for word in words]


def test_falls_back_to_exact_merge_only_for_mispredicted_words(monkeypatch):
    a, b, c, bc, ab = range(5)
    merger = bpe.SpeculativeMerger([a, b, c], [(b, c, bc), (a, b, ab)])
    original_merge, calls = merger.merge_exactly, []
    monkeypatch.setattr(
        merger, "merge_exactly", lambda word: calls.append(word) or original_merge(word)
    )
    tokens, _ = merger.merge(
        np.array([a, b, a, b, c, b, c, a, b]), np.array([0, 2, 5, 9])
    )
    assert tokens.tolist() == [ab, a, bc, bc, ab]
    assert calls == [[a, b, c]]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, TRAINING_TOKENIZER])
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    tokenizer = load_reference_tokenizer(name)
    docs = create_documents_df(spark, TEXTS).withColumns(
        {"ids": lit("x"), "decoded": lit(1)}
    )
    rows = collect_sorted_by_id(bpe.decode(bpe.encode(docs, name), name))
    expected = encode_with_reference(tokenizer, TEXTS)
    assert [row["ids"] for row in rows] == expected
    assert [row["decoded"] for row in rows] == tokenizer.decode_batch(expected, False)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, TRAINING_TOKENIZER])
def test_chunking_preserves_token_ids(name):
    tokenizer = load_reference_tokenizer(name)
    encoders = tokenizing.library_encoder(tokenizer.to_str()), bpe._Codec(
        tokenizer.to_str()
    )

    @settings(max_examples=150, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(max_size=20), min_size=1, max_size=8)
    )
    def assert_matches_reference(texts):
        for encoder in encoders:
            assert encoder.encode(pa.array(texts)).to_pylist() == encode_with_reference(
                tokenizer, texts
            )

    assert_matches_reference()


def test_full_cache_and_multiline_words_preserve_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 500)
    default_tokenizer = load_reference_tokenizer(TRAINING_TOKENIZER)
    multiline_tokenizer = load_reference_tokenizer(TRAINING_TOKENIZER)
    multiline_tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(r"\S+\s*"), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    for tokenizer in (default_tokenizer, multiline_tokenizer):
        encoder = tokenizing.library_encoder(tokenizer.to_str())
        for texts in ([generate_text(seed % 2, 200), "a.\nb"] for seed in range(4)):
            assert encoder.encode(pa.array(texts)).to_pylist() == encode_with_reference(
                tokenizer, texts
            )


def test_decode_skips_invalid_token_ids(spark):
    (first_id, second_id), (partial_char_id, _) = encode_with_reference(
        load_reference_tokenizer(TRAINING_TOKENIZER), ["a b", "😀"]
    )
    id_lists = [None, [], [first_id, None, -1, 10**6, second_id], [partial_char_id]]
    df = spark.createDataFrame(enumerate(id_lists), "doc_id long, ids array<int>")
    decoded = [
        row["decoded"]
        for row in collect_sorted_by_id(bpe.decode(df, TRAINING_TOKENIZER))
    ]
    assert decoded == ["", "", "a b", "\N{REPLACEMENT CHARACTER}"]


def test_handles_empty_input_and_rejects_non_byte_level_tokenizers(spark, tmp_path):
    encoded = bpe.encode(create_documents_df(spark, []), WORD_TOKENIZER)
    assert bpe.decode(encoded, WORD_TOKENIZER).collect() == []
    tokenizer = load_reference_tokenizer(WORD_TOKENIZER)
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "other.json"))
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(create_documents_df(spark, []), str(tmp_path / "other.json"))


def test_round_trip_hashes_match_reference_tokenizer(spark, small_dir):
    tokenizer = load_reference_tokenizer(WORD_TOKENIZER)
    expected = [
        (
            len(ids),
            hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            hashlib.sha256(tokenizer.decode(ids, False).encode()).hexdigest(),
        )
        for ids in encode_with_reference(tokenizer, read_sample_texts(small_dir))
    ]
    assert [
        tuple(row.values())[1:]
        for row in collect_sorted_by_id(bpe_round_trip(spark, small_dir))
    ] == expected
