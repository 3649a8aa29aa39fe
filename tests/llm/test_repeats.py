"""Test exact substring deduplication against a brute-force sliding-window reference."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sojourn.llm import repeats
from sojourn.llm.jobs import repeated_passages
from sojourn.llm.repeats import remove_repeats, split_into_segments
from sojourn.llm.suffix_index import SuffixIndex
from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)


def brute_force_repeats(rows: list[tuple], length: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is not None, row[0])):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        spans = [
            dict(start=run.start(), end=run.end())
            for run in re.finditer(b"\1+", duplicate_mask)
        ]
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = (doc_id, len(data), spans, deduplicated)
    return [results[doc_id] for doc_id, _ in rows]


def byte_strings(min_size: int) -> st.SearchStrategy[bytes]:
    return st.lists(st.sampled_from(b"\0a\xff"), min_size=min_size, max_size=60).map(
        bytes
    )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(byte_strings(4), min_size=1, max_size=4), max_size=12))
def test_suffix_index_flags_exactly_the_previously_seen_windows(batches):
    index, seen = SuffixIndex(4), []
    for batch_count, strings in enumerate(batches, 1):
        windows = [
            text[start : start + 4]
            for text in strings
            for start in range(len(text) - 3)
        ]
        assert index.find(strings).tolist() == [window in seen for window in windows]
        expected = []
        for window in windows:
            expected.append(window in seen)
            seen.append(window)
        assert index.add(strings).tolist() == expected
        assert [level.batches for level in index.levels] == [
            b for b in (8, 4, 2, 1) if batch_count & b
        ]
    stored = [
        [level.text[start : start + 4] for start in level.suffixes]
        for level in index.levels
    ]
    assert all(windows == sorted(windows) for windows in stored)
    assert sorted(sum(stored, [])) == sorted(set(seen))


@settings(deadline=None, database=None)
@given(byte_strings(0), byte_strings(40), st.sampled_from([8, 9, 17, 32, 40]))
def test_window_anchor_is_independent_of_offset(prefix, text, length):
    starts, anchors = split_into_segments(prefix + text, length)
    assert (
        anchors[starts <= len(prefix)][-1]
        == split_into_segments(text[:length], length)[1].item()
    )


def test_keeps_first_occurrence_and_repeats_below_min_length(spark):
    passage = generate_text(1, 40)[:100]
    rows = [(3, f"<{passage}>"), (1, passage), (2, f"[{passage[:99]}]"), (4, "a" * 101)]
    result_df = remove_repeats(make_documents_df(spark, rows)).selectExpr(
        "doc_id", "string(kept)"
    )
    assert_same_rows(result_df, [(1, passage), rows[2], (3, "<>"), (4, "a")])


@pytest.mark.parametrize("length, hot", [(8, 10**6), (21, 12), (100, 10**6), (100, 5)])
def test_deduplicates_overlapping_and_frequent_passages_across_shards_and_levels(
    spark, monkeypatch, length, hot
):
    monkeypatch.setattr(repeats, "BLOCK_WINDOWS", 257)
    monkeypatch.setattr(repeats, "COMBINE_BYTES", 3000)
    rng = random.Random(length)
    parts = [generate_text(n, rng.randint(1, 40), "bb") for n in range(40)] + [
        "ab" * 150,
        "\0" * 130,
    ]
    rows = [
        (n, "".join(rng.choices(parts, k=4))[rng.randrange(9) :]) for n in range(80)
    ]
    rows += [(n, parts[0] * 3) for n in range(80, 120)]
    rng.shuffle(rows)
    docs_df = make_documents_df(spark, rows, 5)
    options = dict(shard_stretches=300, hot_stretches=hot, batch_bytes=900)
    assert_same_rows(
        remove_repeats(docs_df, min_length=length, **options),
        brute_force_repeats(rows, length),
    )


def test_short_boilerplate_does_not_skew_shards(spark, monkeypatch):
    max_shard_sizes = []
    original_repeated_windows = repeats._repeated_windows

    def record_max_shard_size(segments_df, *args):
        max_shard_sizes.append(
            max(row[1] for row in segments_df.groupBy("shard").count().collect())
        )
        return original_repeated_windows(segments_df, *args)

    monkeypatch.setattr(repeats, "_repeated_windows", record_max_shard_size)
    rows = [
        (
            n,
            f"{generate_text(n, 20)} {generate_text(0, 20)[:90]} {generate_text(n + 999, 20)}",
        )
        for n in range(1, 600)
    ]
    result_df = remove_repeats(
        make_documents_df(spark, rows), shard_stretches=50, hot_stretches=50
    )
    assert_same_rows(result_df, brute_force_repeats(rows, 100))
    assert max_shard_sizes[0] < 200


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_remove_repeats_handles_edge_cases(large_data_spark, rows):
    assert_same_rows(
        remove_repeats(make_documents_df(large_data_spark, rows)),
        brute_force_repeats(rows, 100),
    )


def test_deduplicates_passage_shared_by_different_texts_with_same_doc_id(spark):
    passage = generate_text(1, 40)
    result_df = remove_repeats(
        make_documents_df(spark, [(1, f"<{passage}>"), (1, f"[{passage}]")])
    )
    assert sorted(len(row.kept) for row in result_df.collect()) == [2, len(passage) + 2]


def test_repeated_passages_match_brute_force_on_sample_corpus(spark, sample_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_repeats(
            read_sample_rows(sample_dir), 100
        )
    ]
    assert_same_rows(repeated_passages(spark, sample_dir), expected)
