"""Test harmonic and best-fit packing rules and document reconstruction from packed sequences."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from sojourn.llm import jobs
from sojourn.llm.harmonic import (
    Piece,
    split_into_slots,
    build_harmonic_sequences,
    pack_harmonic,
)
from sojourn.llm.jobs import BYTE_END_ID, BYTE_TOKENIZER, WORD_TOKENIZER
from sojourn.llm.token_matrices import (
    to_training_batch,
    best_fit_decreasing,
    pack_best_fit,
)
from tests.comparing import rows_of
from tests.inspecting import get_physical_plan
from tests.llm.made_up import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    token_ids,
    tokenizer,
)


def count_expected_tokens(
    rows: list[tuple], tokenizer_file: str, end_id: int
) -> Counter:
    encoded_docs = (
        (doc_id, [*token_ids(tokenizer_file, text), end_id]) for doc_id, text in rows
    )
    return Counter(
        (doc_id, *indexed_token)
        for doc_id, ids in encoded_docs
        for indexed_token in enumerate(ids)
    )


def test_each_size_class_packs_fixed_piece_count_per_sequence():
    lengths = [7, 5, 4, 6, 4, 2, 4, 12, 3, 3, 3, 3, 5]
    pieces = [
        Piece(doc_id, 0, length, np.zeros(length))
        for doc_id, length in enumerate(lengths)
    ]
    packed = [
        [len(p.ids) for p in row]
        for row in build_harmonic_sequences(pieces, 12, classes=4)
    ]
    assert packed == [[7], [5, 6], [4, 4, 4], [12], [2, 3, 3, 3], [5, 3]]


def test_splits_documents_only_to_fit_capacity_or_reduce_padding():
    assert list(split_into_slots(4096, 4096, 32, 48)) == [(0, 4096)]
    assert list(split_into_slots(4097, 4096, 32, 48)) == [(0, 4096), (4096, 4097)]
    assert list(split_into_slots(2000, 4096, 32, 48)) == [(0, 2000)]
    assert list(split_into_slots(3048, 4096, 32, 48)) == [(0, 2048), (2048, 3048)]
    assert list(split_into_slots(3048, 4096, 32, 4096)) == [(0, 3048)]


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_harmonic_packing_includes_each_token_exactly_once(spark, rows):
    packed_df = pack_harmonic(
        make_documents_df(spark, rows), WORD_TOKENIZER, end_id=2, capacity=500
    )
    pieces = packed_df.coalesce(1).collect()
    actual = Counter(
        (piece.doc_id, *indexed_token)
        for piece in pieces
        for indexed_token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    assert actual == count_expected_tokens(rows, WORD_TOKENIZER, 2)
    assert len({(piece.sequence_id, piece.offset) for piece in pieces}) == len(pieces)
    assert all(piece.offset + piece.length <= 500 for piece in pieces)


def test_packing_is_independent_of_row_order_within_partition(spark):
    rows = [(n % 50, generate_text(n, n)) for n in range(100)]
    original, reordered = (
        rows_of(
            pack_harmonic(
                make_documents_df(spark, input_rows, 1),
                WORD_TOKENIZER,
                end_id=2,
                capacity=256,
            )
        )
        for input_rows in (rows, random.Random(0).sample(rows, len(rows)))
    )
    assert original == reordered


def test_packs_sample_corpus_contiguously_with_low_padding(spark, sample_dir):
    ids_by_doc = {
        doc_id: [*token_ids(WORD_TOKENIZER, text), 2]
        for doc_id, text in read_sample_rows(sample_dir)
    }
    result_df = jobs.packed_sequences(spark, sample_dir)
    sequences = defaultdict(list)
    packed_counts = Counter()
    for doc_id, start, length, checksum, total, sequence_id, offset in sorted(
        rows_of(result_df)
    ):
        assert (start, total) == (packed_counts[doc_id], len(ids_by_doc[doc_id]))
        assert checksum == zlib.crc32(
            np.array(ids_by_doc[doc_id][start : start + length], "<u4")
        )
        packed_counts[doc_id] += length
        sequences[sequence_id].append((offset, length))
    for offsets, lengths in (zip(*sorted(pieces)) for pieces in sequences.values()):
        assert [*offsets, min(sum(lengths), 4096)] == list(
            accumulate(lengths, initial=0)
        )
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert packed_counts.total() > 0.98 * 4096 * len(sequences)
    assert "Exchange" not in get_physical_plan(result_df)


@settings(deadline=None, database=None)
@given(st.sampled_from([1, 15, 16, 17]), st.lists(st.integers(0, 99), max_size=60))
def test_best_fit_tree_search_matches_linear_scan(width, numbers):
    lengths = [number % width + 1 for number in numbers]
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        capacity = min(
            (capacity for capacity in remaining_capacities if capacity >= length),
            default=width,
        )
        if capacity < width:
            remaining_capacities.remove(capacity)
        remaining_capacities.append(capacity - length)
    rows = best_fit_decreasing(lengths, width)
    assert sorted(sum(rows, [])) == list(range(len(lengths)))
    assert sorted(width - sum(lengths[i] for i in row) for row in rows) == sorted(
        remaining_capacities
    )


@pytest.mark.parametrize("end_id", [BYTE_END_ID, 70_000])
def test_matrices_include_each_token_once_and_reset_position_ids(spark, end_id):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    packed_df = pack_best_fit(
        docs_df, BYTE_TOKENIZER, end_id=end_id, width=300, pool_tokens=50_000
    )
    table, actual = packed_df.toArrow(), Counter()
    batch = to_training_batch(table)
    for row, ids in zip(table.to_pylist(), batch.input_ids.tolist(), strict=True):
        assert len(ids) == 300 and set(ids[row["n_tokens"] :]) <= {end_id}
        for doc_id, doc_start, (start, end) in zip(
            row["doc_ids"], row["doc_starts"], pairwise(row["cu_seqlens"])
        ):
            assert doc_start % 300 == 0
            actual.update(
                (doc_id, *indexed_token)
                for indexed_token in enumerate(ids[start:end], doc_start)
            )
    assert actual == count_expected_tokens(
        make_edge_case_rows(), BYTE_TOKENIZER, end_id
    )
    expected_positions = [
        i for length in np.diff(batch.cu_seqlens) for i in range(length)
    ]
    assert batch.position_ids.ravel().tolist() == expected_positions


def test_empty_corpus_produces_no_matrices(spark):
    assert pack_best_fit(
        make_documents_df(spark, []), BYTE_TOKENIZER, end_id=0
    ).isEmpty()


def test_written_matrices_decode_to_the_sample_corpus(spark, sample_dir, tmp_path):
    output_dir = str(tmp_path / "matrices")
    manifest = jobs.token_matrices(spark, sample_dir, output_dir).collect()
    table = pq.read_table(output_dir)
    pieces_by_doc = defaultdict(list)
    for row, ids in zip(table.to_pylist(), to_training_batch(table).input_ids.tolist()):
        for doc_id, doc_start, (start, end) in zip(
            row["doc_ids"], row["doc_starts"], pairwise(row["cu_seqlens"])
        ):
            pieces_by_doc[doc_id].append((doc_start, ids[start:end]))
    ids_by_doc = {
        doc_id: [i for _, ids in sorted(pieces) for i in ids][:-1]
        for doc_id, pieces in pieces_by_doc.items()
    }
    decode = tokenizer(BYTE_TOKENIZER).decode
    assert {doc_id: decode(ids) for doc_id, ids in ids_by_doc.items()} == dict(
        read_sample_rows(sample_dir)
    )
    checksums = map(zlib.crc32, table["input_ids"].to_pylist())
    assert sorted(row.input_ids_crc32 for row in manifest) == sorted(checksums)
    assert sum(row.n_tokens for row in manifest) > 0.99 * 4096 * len(manifest)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        jobs.token_matrices(spark, sample_dir, output_dir)
