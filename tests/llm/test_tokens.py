"""Test that batched segment encoding matches tokenizing each text in full."""

from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from sojourn.llm import tokens
from sojourn.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER, token_counts
from sojourn.llm.tokens import SegmentEncoder, count_tokens
from tests.comparing import assert_same_rows
from tests.inspecting import get_physical_plan
from tests.llm.made_up import (
    SENTENCEPIECE_MODEL,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    token_ids,
    tokenizer,
)

FRAGMENTS = [
    *"aZéßÿ×÷İΣ語。/7²'.,!-$(<|> \n\r\t\x0b\x1c\x00\x85\xa0́  　﻿🙂",
    *("the", "'s", "'ll", "  ", ".\n", "<|endoftext|>", "<|startoftext|>", "</s>", "▁"),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text()


@cache
def encoder(file: str, batch_bytes: int) -> SegmentEncoder:
    if file == SENTENCEPIECE_MODEL:
        return SegmentEncoder(tokenizer(file).serialized_model_proto(), batch_bytes)
    return SegmentEncoder(tokenizer(file).to_str(), batch_bytes)


@pytest.mark.parametrize("batch_bytes", [7, 1000])
@pytest.mark.parametrize("file", [BYTE_TOKENIZER, WORD_TOKENIZER, SENTENCEPIECE_MODEL])
@settings(deadline=None, database=None, max_examples=150)
@given(texts=st.lists(TEXTS, max_size=6))
def test_segment_encoding_matches_full_text_tokenization(file, batch_bytes, texts):
    expected = [token_ids(file, text) for text in texts]
    column = pa.array(["skipped", *texts], pa.string())[1:]
    ids, lengths = encoder(file, batch_bytes).ids(column)
    assert ids.tolist() == sum(expected, [])
    assert lengths.tolist() == list(map(len, expected))
    assert encoder(file, batch_bytes).lengths(column).tolist() == lengths.tolist()


def test_segment_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "MEMORY_BYTES", 2000)
    text = generate_text(1, 5000, "bb")
    ids, _ = encoder(BYTE_TOKENIZER, 1000).ids(pa.array([text]))
    assert ids.tolist() == token_ids(BYTE_TOKENIZER, text)


def test_rejects_tokenizer_that_merges_across_word_boundaries():
    cross_word_tokenizer = Tokenizer(
        models.BPE({"s": 0, " ": 1, "s ": 2}, [("s", " ")])
    )
    with pytest.raises(ValueError, match="does not split"):
        SegmentEncoder(cross_word_tokenizer.to_str())


@pytest.mark.parametrize("file", [BYTE_TOKENIZER, SENTENCEPIECE_MODEL])
@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_count_tokens_handles_edge_cases(spark, rows, file):
    expected = [
        (doc_id, len((text or "").encode()), len(token_ids(file, text)))
        for doc_id, text in rows
    ]
    counts_df = count_tokens(make_documents_df(spark, rows), file, batch_bytes=50_000)
    assert_same_rows(counts_df, expected)


def test_counts_sample_corpus_tokens_without_shuffle(spark, sample_dir):
    expected = [
        (doc_id, len(text.encode()), count, count > 512)
        for doc_id, text in read_sample_rows(sample_dir)
        for count in [len(token_ids(BYTE_TOKENIZER, text))]
    ]
    counts_df = token_counts(spark, sample_dir)
    assert_same_rows(counts_df, expected)
    assert "Exchange" not in get_physical_plan(counts_df)
