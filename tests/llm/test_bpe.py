"""Tests for BPE encoding and decoding, using the ``tokenizers`` library as the reference."""

from __future__ import annotations

import json
import os
import random
import string
import unicodedata

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_by_id,
    corpus,
    generate_text,
    with_conflicting_columns,
)
from threadlake.llm.bpe import BytePairCodec
from threadlake.llm.merges import MergeTable

EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "<|startoftext|>",
    *"'s 'LL ſ ß İ ΟΣ é aaaaa 2024 ½ !!! </w> 한 語 😀".split(),
    *" \n\x85\x1c\xa0\u180e\u200b\ufeff\x00\u0301\u0338",
]


def get_tokenizer_path(name: str) -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}.json"


@pytest.fixture(scope="module", params=["word_bpe_49k", "byte_bpe_50k"])
def both(request) -> tuple[BytePairCodec, Tokenizer]:
    path = get_tokenizer_path(request.param)
    return BytePairCodec.from_file(path), Tokenizer.from_file(path)


def assert_tokenizers_match(tokenizer_pair, texts: list[str]) -> None:
    codec, reference = tokenizer_pair
    expected_ids = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    actual_ids = codec.encode_texts(texts)
    assert not [
        text
        for text, actual, expected in zip(texts, actual_ids.to_pylist(), expected_ids)
        if actual != expected
    ]
    assert codec.decode_lists(actual_ids) == reference.decode_batch(
        expected_ids, skip_special_tokens=False
    )


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=6)).map(
            "".join
        ),
        max_size=5,
    )
)
def test_matches_reference_on_arbitrary_text(both, texts):
    assert_tokenizers_match(both, texts)


def test_matches_reference_on_unicode_scripts_and_combining_marks(both):
    code_points = [
        *range(0x3400),
        *range(0xA000, 0xAD00),
        *range(0xF900, 0x20000),
        0x323B0,
        0xE0100,
    ]
    format_sample = "a{0}{0}b!{0}! a\u0301{0}\u0323 {1}".format
    assert_tokenizers_match(
        both,
        [
            format_sample(char, unicodedata.normalize("NFD", char))
            for char in map(chr, code_points)
        ],
    )


def test_matches_reference_on_very_long_words(both):
    letters = "".join(random.Random(0).choices(string.ascii_lowercase, k=200_000))
    assert_tokenizers_match(
        both, ["a" * 100_001, "ha" * 50_000, letters, "x" + "!" * 999 + letters[:500]]
    )


def test_spark_round_trip_is_lossless(spark):
    codec = BytePairCodec.from_file(get_tokenizer_path("byte_bpe_50k"))
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        "a<|endoftext|> b",
        generate_text(random.Random(0), 100_000, "de"),
    ]
    encoded_df = codec.encode(
        with_conflicting_columns(corpus(spark, texts), "token_ids", "decoded")
    )
    decoded_df = codec.decode(encoded_df)
    assert_conflicting_columns_preserved(decoded_df)
    assert collect_by_id(decoded_df, "decoded") == {
        doc_id: text or "" for doc_id, text in enumerate(texts)
    }


def test_decode_handles_nulls_unknown_ids_and_invalid_utf8(spark, both):
    codec, reference = both
    rows = [(0, None), (1, []), (2, [64, None, -1, 10**6, 127])]
    df = spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    assert collect_by_id(codec.decode(df), "decoded") == {
        0: "",
        1: "",
        2: reference.decode([64, 127]),
    }


def test_rejects_unsupported_tokenizer_configs(both):
    config = json.loads(both[1].to_str())
    with pytest.raises(ValueError, match="normalizer"):
        BytePairCodec(config | {"normalizer": {"type": "Strip"}})
    with pytest.raises(ValueError, match="dropout"):
        BytePairCodec(config | {"model": config["model"] | {"dropout": 0.1}})
    with pytest.raises(ValueError, match="must rank after"):
        MergeTable(np.array([[2, 0, 3], [0, 1, 2]]))
