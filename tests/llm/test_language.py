"""Test language profiles against a NumPy reference, and accuracy on held-out documents."""

import zlib
from collections import Counter

import numpy as np
import pytest

from sojourn.llm import language
from sojourn.llm.jobs import document_languages
from sojourn.llm.language import (
    TextProfiler,
    identify_languages,
    train_language_model,
    letter_vector,
)
from tests.comparing import assert_same_rows, rows_of
from tests.llm.made_up import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)

LABELLED_ROWS = [
    (n, generate_text(n, 200, lang), lang)
    for n, lang in enumerate(["aa"] * 20 + ["bb"] * 3)
]


@pytest.mark.parametrize("block", [2, 7, 1000])
def test_profile_is_sum_of_products_of_rotated_letter_vectors(monkeypatch, block):
    def encode_letter(letter: str, shift: int) -> np.ndarray:
        bits = np.unpackbits(letter_vector(ord(letter), 256).view(np.uint8))
        return np.roll(2.0 * bits - 1, 64 * shift)

    monkeypatch.setattr(language, "BLOCK_CHARACTERS", block)
    text = f"Ab 12  語! {generate_text(1, 300, 'bb')}"
    normalized = f" {' '.join(''.join(c if c.isalpha() else ' ' for c in text.lower()).split())} "
    trigram_counts = Counter(zip(normalized, normalized[1:], normalized[2:]))
    weighted_sum = sum(
        round(count**0.5)
        * encode_letter(a, 2)
        * encode_letter(b, 1)
        * encode_letter(c, 0)
        for (a, b, c), count in trigram_counts.items()
    )
    assert np.allclose(
        TextProfiler(256).profile(text), weighted_sum / np.linalg.norm(weighted_sum)
    )


def test_handles_edge_case_rows_and_unknown_script(spark):
    invalid_rows = [
        (50, None, "cc"),
        (51, "123", "cc"),
        (52, generate_text(1, 50, "cc"), None),
    ]
    model = train_language_model(make_documents_df(spark, LABELLED_ROWS + invalid_rows))
    assert model.languages == ["aa", "bb"]
    rows = [
        *make_edge_case_rows(),
        (20, "1 + 2"),
        (21, generate_text(21, 8, "bb")),
        (22, generate_text(22, 99, "cc")),
    ]
    results = rows_of(identify_languages(make_documents_df(spark, rows), model))
    assert Counter(row[0] for row in results) == Counter(row[0] for row in rows)
    predictions = {doc_id: tuple(rest) for doc_id, *rest in results}
    assert {predictions[doc_id] for doc_id in (1, 2, 3, 20)} == {("und", 0.0, True)}
    assert {predictions[doc_id][::2] for doc_id in (6, 7, 8, None)} == {("aa", False)}
    assert predictions[21][::2] == ("bb", False) and predictions[22][2]


def test_rejects_mixed_language_text_unless_one_language_dominates(spark):
    model = train_language_model(make_documents_df(spark, LABELLED_ROWS))
    rows = [
        (num_words, f"{generate_text(1, 1000)} {generate_text(1, num_words, 'bb')}")
        for num_words in (0, 100, 680, 5000)
    ]
    predictions = identify_languages(make_documents_df(spark, rows), model)
    assert_same_rows(predictions.filter("rejected").select("doc_id"), [(680,)])


def test_min_score_applies_only_to_sufficiently_long_texts(spark):
    model = train_language_model(make_documents_df(spark, LABELLED_ROWS))
    letters = "".join(filter(str.isalpha, generate_text(1, 50, "cc")))
    rows = [(count, " ".join(letters[:count])) for count in (1, 31, 32)]
    predictions = identify_languages(
        make_documents_df(spark, rows), model, min_score=0.2
    )
    assert_same_rows(
        predictions.select("doc_id", "rejected"), [(1, False), (31, False), (32, True)]
    )


def test_long_text_is_not_truncated(spark):
    model = train_language_model(make_documents_df(spark, LABELLED_ROWS))
    mostly_bb_docs = make_documents_df(
        spark, [(1, f"{generate_text(1, 2000)} {generate_text(1, 60_000, 'bb')}")]
    )
    assert identify_languages(mostly_bb_docs, model).first().lang_pred == "bb"


def test_ties_break_alphabetically_regardless_of_partitioning(spark):
    tied_rows = [
        (doc_id, text, lang)
        for doc_id, text, _ in LABELLED_ROWS
        for lang in ("zz", "yy")
    ]
    single_partition_model, multi_partition_model = (
        train_language_model(make_documents_df(spark, tied_rows, n)) for n in (1, 5)
    )
    assert np.array_equal(
        single_partition_model.prototypes, multi_partition_model.prototypes
    )
    assert (
        identify_languages(
            make_documents_df(spark, LABELLED_ROWS), multi_partition_model
        )
        .first()
        .lang_pred
        == "yy"
    )


def test_empty_model_predicts_undetermined_and_rejects_only_texts_without_letters(
    spark,
):
    model = train_language_model(make_documents_df(spark, []))
    predictions = identify_languages(
        make_documents_df(spark, [(1, "word"), (2, "1")]), model
    )
    assert_same_rows(predictions, [(1, "und", 0.0, False), (2, "und", 0.0, True)])
    assert identify_languages(make_documents_df(spark, []), model).isEmpty()


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    rows = read_sample_rows(sample_dir, columns=3)
    held_out_labels = {
        doc_id: lang
        for doc_id, _, lang in rows
        if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    masked_rows = [
        (doc_id, text, "leak" if doc_id in held_out_labels else lang)
        for doc_id, text, lang in rows
    ]
    make_documents_df(spark, masked_rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    results = document_languages(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in results if row.held_out} == set(held_out_labels)
    assert all(0 <= row.score <= 1 and row.lang_pred != "leak" for row in results)
    assert sum(
        held_out_labels.get(row.doc_id) == row.lang_pred for row in results
    ) >= 0.95 * len(held_out_labels)
