"""Test incremental deduplication with persisted suffix arrays against a brute-force reference."""

import random
import re
from pathlib import Path

import pytest

from sojourn.llm import stored_levels
from sojourn.llm.__main__ import main
from sojourn.llm.stored_levels import RepeatIndex, level_numbers
from sojourn.sources.folders import Folder
from tests.comparing import assert_same_rows
from tests.inspecting import get_physical_plan
from tests.llm.made_up import make_documents_df, make_edge_case_rows, generate_text
from tests.llm.test_repeats import brute_force_repeats


def add_batches_and_verify(
    spark, index_dir: Path, batches: list[list[tuple]], length=100, **options
) -> None:
    """Add batches with increasing IDs and verify each, reopening the index as a new job would."""
    previous_rows = []
    for batch_id, rows in enumerate(batches, 1):
        index = RepeatIndex(spark, str(index_dir), min_length=length, **options)
        expected = brute_force_repeats(previous_rows + rows, length)[
            len(previous_rows) :
        ]
        assert_same_rows(index.add(batch_id, make_documents_df(spark, rows)), expected)
        previous_rows += rows


def suffix_counts(spark, index_dir: Path, level: int) -> list[int]:
    arrays_df = spark.read.schema(stored_levels.ARRAYS).parquet(
        f"{index_dir}/{level}/*/arrays"
    )
    return [len(row.suffixes) // 4 for row in arrays_df.collect()]


def test_level_numbers_follow_set_bits_of_batch_id():
    assert [level_numbers(batch_id) for batch_id in (0, 1, 6, 7, 8)] == [
        [],
        [1],
        [6, 4],
        [7, 6, 4],
        [8],
    ]


def test_incremental_deduplication_matches_full_run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_levels, "BUCKET_SHARDS", 8)
    rng = random.Random(1)
    parts = [generate_text(n, rng.randint(1, 30), "bb") for n in range(60)] + [
        "ab" * 50,
        "\0" * 70,
    ]
    rows = [
        (n, "".join(rng.choices(parts, k=3))[rng.randrange(9) :]) for n in range(75)
    ]
    batches = [rows[start : start + 15] for start in range(0, 75, 15)]
    add_batches_and_verify(spark, tmp_path, batches, 21, shard_stretches=40)

    merged_texts = [text.encode() for _, text in rows[:60]]
    windows = {
        text[start : start + 21]
        for text in merged_texts
        for start in range(len(text) - 20)
    }
    assert sum(suffix_counts(spark, tmp_path, 4)) == len(windows)
    active_dirs = RepeatIndex(spark, str(tmp_path)).folders_in_use(5)
    assert active_dirs == [f"file:{tmp_path}/5", f"file:{tmp_path}/4"]
    assert not spark.catalog.listTables(pattern="suffix_level_*")


def test_boilerplate_does_not_skew_levels_or_scans(spark, tmp_path):
    def make_page(prefix_seed: int, suffix_seed: int) -> str:
        return f"{generate_text(prefix_seed, 5)} {generate_text(0, 20)[:90]} {generate_text(suffix_seed + 999, 5)}"

    skewed_rows = [(n, make_page(n % 400, n % 250)) for n in range(2, 900)]
    add_batches_and_verify(
        spark,
        tmp_path,
        [[(1, make_page(7, 7))], skewed_rows[:400], skewed_rows[400:]],
        shard_stretches=20,
    )
    assert max(suffix_counts(spark, tmp_path, 2)) <= stored_levels.SKEW_FACTOR * 20 * 69


def test_index_handles_edge_cases_and_empty_batches(large_data_spark, tmp_path):
    index = RepeatIndex(large_data_spark, str(tmp_path))
    assert index.add(1, make_documents_df(large_data_spark, [])).isEmpty()
    docs_df = make_documents_df(large_data_spark, make_edge_case_rows())
    assert_same_rows(
        index.add(2, docs_df), brute_force_repeats(make_edge_case_rows(), 100)
    )

    expected = [
        (doc_id, text if text and len(text.encode()) < 100 else "")
        for doc_id, text in make_edge_case_rows()
    ]
    assert_same_rows(
        index.add(3, docs_df).selectExpr("doc_id", "string(kept)"), expected
    )
    assert not suffix_counts(large_data_spark, tmp_path, 3)


def test_failed_batch_retries_idempotently_without_shuffling_stored_levels(
    spark, tmp_path, monkeypatch
):
    passage = generate_text(1, 40)
    index = RepeatIndex(spark, str(tmp_path), shard_stretches=2)
    monkeypatch.setattr(stored_levels, "BUCKET_SHARDS", 2)
    index.add(1, make_documents_df(spark, [(9, passage)]))
    docs_df = make_documents_df(spark, [(1, f"<{passage}>"), (2, generate_text(2, 40))])
    plans, original_paired = [], RepeatIndex._paired

    def record_plan(*args):
        plans.append(get_physical_plan(pairs_df := original_paired(*args)))
        return pairs_df

    def simulate_failure(*_):
        raise OSError("Stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(RepeatIndex, "_paired", record_plan)
        patch.setattr(Folder, "touch", simulate_failure)
        index.add(2, docs_df)
    level_subplan = re.search("SortMergeJoin.*?Bucketed: true", plans[0], re.S)
    assert level_subplan and "Exchange" not in level_subplan[0]

    with pytest.raises(ValueError, match="Batch 2 is not in the index"):
        index.add(3, docs_df)
    for _ in range(2):
        deduplicated_df = index.add(2, docs_df).selectExpr("doc_id", "string(kept)")
        assert_same_rows(deduplicated_df, [(1, "<>"), (2, generate_text(2, 40))])
    assert len(list(tmp_path.glob("2/complete.*"))) == 1
    with pytest.raises(ValueError, match="min_length of 100"):
        RepeatIndex(spark, str(tmp_path), min_length=50).add(3, docs_df)


def test_cli_deduplicates_crawl_against_previous_batch(spark, tmp_path):
    passage = generate_text(1, 40)
    index_dir = f"{tmp_path}/index"
    RepeatIndex(spark, index_dir).add(1, make_documents_df(spark, [(2, passage)]))
    make_documents_df(spark, [(1, f"<{passage}>")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    path_args = [
        "--input",
        str(tmp_path),
        "--output",
        f"{tmp_path}/out",
        "--index",
        index_dir,
    ]
    main(["cleaned_crawl", *path_args, "--batch", "2"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out").selectExpr("string(kept)"), [("<>",)]
    )
