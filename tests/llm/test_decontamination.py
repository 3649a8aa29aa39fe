"""Test contamination detection against brute-force containment of all document-item pairs."""

import random
import re

import pytest

from sojourn.llm.decontamination import find_contamination, drop_contaminated
from sojourn.llm.jobs import benchmark_contamination
from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.made_up import make_df

ITEM_SCHEMA = "item_id bigint, text string"


def shingle_set(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def brute_force_contamination(
    rows: list[tuple], items: list[tuple], threshold: float = 0.8
) -> set[tuple]:
    shingled_items = [
        (item_id, item_shingles)
        for item_id, text in items
        if (item_shingles := shingle_set(text))
    ]
    return {
        (doc_id, item_id, containment)
        for doc_id, doc_shingles in (
            (doc_id, shingle_set(text)) for doc_id, text in rows
        )
        for item_id, item_shingles in shingled_items
        if (containment := len(item_shingles & doc_shingles) / len(item_shingles))
        >= threshold
    }


@pytest.mark.parametrize("threshold, broadcast_rows", [(0.8, 10**6), (0.5, 0)])
def test_detects_complete_truncated_and_reformatted_items_of_varying_length(
    spark, monkeypatch, threshold, broadcast_rows
):
    monkeypatch.setattr("sojourn.operators.joins.BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(0)
    boilerplate = "which of the following is true "
    items = [
        (n, boilerplate * (n % 2) + generate_text(n, 5 + n * n // 8)) for n in range(50)
    ]
    rows = []
    for doc_id in range(150):
        words = rng.choice(items)[1].split()
        excerpt = (
            rng.choice([" ", " | ", "!!\n"])
            .join(words[: len(words) * doc_id // 110])
            .upper()
        )
        rows.append(
            (
                doc_id,
                f"{boilerplate}{generate_text(100 + doc_id, 300)} {excerpt} {generate_text(900 + doc_id, doc_id)}",
            )
        )
    matches = find_contamination(
        make_documents_df(spark, rows),
        make_df(spark, ITEM_SCHEMA, items),
        threshold=threshold,
    )
    assert_same_rows(matches, brute_force_contamination(rows, items, threshold))


def test_threshold_is_inclusive(spark):
    items = make_df(spark, ITEM_SCHEMA, [(1, "a b c d e f g h i")])
    docs = make_documents_df(
        spark, [(1, "x a b c d e f g h"), (2, "a b c d e f g, " * 9), (3, None)]
    )
    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.dtypes == docs.dtypes
    assert_same_rows(clean_docs.select("doc_id"), [(2,), (3,)])


@pytest.mark.parametrize(
    "min_phrase_words, more", [(3, []), (2, [(1, 2), (2, 2), (4, 2)])]
)
def test_items_shorter_than_a_shingle_match_as_phrases(spark, min_phrase_words, more):
    items = make_df(spark, ITEM_SCHEMA, [(2, "a b"), (3, "A, b, c?"), (4, "w x y z")])
    rows = [
        (1, f"{generate_text(1, 500)} a b c {generate_text(2, 500)} w x y z"),
        (2, f"a b {generate_text(3, 500)} c w x y"),
        (3, "a b"),
        (4, "a b c"),
    ]
    matches = find_contamination(
        make_documents_df(spark, rows), items, min_phrase_words=min_phrase_words
    )
    assert_same_rows(
        matches, [(*pair, 1.0) for pair in [(1, 3), (1, 4), (3, 2), (4, 3), *more]]
    )


def test_items_in_scripts_without_spaces_match_as_substrings(spark):
    # Synthetic questions written for this test.
    questions = [
        "哪一条河流经过这座城市",
        "ホテルで朝に飲むコーヒー",
        "แม่น้ำสายใดไหลผ่านเมืองนี้",
        "用sql求和",
    ]
    items = make_df(
        spark, ITEM_SCHEMA, [*enumerate(questions), (8, "城市"), (9, "việtżółć")]
    )
    rows = [(doc_id, f"请问{text}2回です") for doc_id, text in enumerate(questions)]
    rows += [
        (4, "哪一条河，流经过\n这座城市？"),
        (5, "这座城市没有河流"),
        (6, "a việtżółć b"),
    ]
    expected = [(0, 0), (1, 1), (2, 2), (3, 3), (4, 0)]
    matches = find_contamination(make_documents_df(spark, rows), items)
    assert_same_rows(matches, [(*pair, 1.0) for pair in expected])


def test_handles_edge_case_documents_and_items(large_data_spark):
    suffix = generate_text(6, 60_000)[-200:].partition(" ")[2]
    items = [(1, None), (2, "?"), (3, "One!"), (4, suffix), (4, suffix), (5, suffix)]
    items += [(None, generate_text(7, 30)), (6, generate_text(9, 20))]
    docs_df = make_documents_df(large_data_spark, make_edge_case_rows())
    items_df = make_df(large_data_spark, ITEM_SCHEMA, items)
    expected = [(4, 3), (6, 4), (6, 5), (7, None), (8, None), (None, 6)]
    assert_same_rows(
        find_contamination(docs_df, items_df), [(*pair, 1.0) for pair in expected]
    )


@pytest.mark.parametrize("rows, items", [([], [(1, "a")]), ([(1, "a")], [])])
def test_returns_no_matches_when_either_input_is_empty(spark, rows, items):
    assert find_contamination(
        make_documents_df(spark, rows), make_df(spark, ITEM_SCHEMA, items)
    ).isEmpty()


def test_matches_brute_force_on_sample_corpus(spark, sample_dir):
    rows = read_sample_rows(sample_dir)
    matches = brute_force_contamination(rows, read_sample_rows(sample_dir, "benchmark"))
    scores_by_doc = {
        doc_id: [score for matched_id, _, score in matches if matched_id == doc_id]
        for doc_id, _ in rows
    }
    expected = [
        (doc_id, bool(scores), len(scores), max(scores, default=0.0))
        for doc_id, scores in scores_by_doc.items()
    ]
    assert matches
    assert_same_rows(benchmark_contamination(spark, sample_dir), expected)
