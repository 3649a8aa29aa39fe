"""Test SimHash and MinHash clustering against brute-force pairwise comparison."""

import random
import re

import pytest
from pyspark.sql.functions import col, lit
from xxhash import xxh64_intdigest

from sojourn.llm import minhash, shingles
from sojourn.llm import simhash as simhash_module
from sojourn.llm.components import assign_document_groups
from sojourn.llm.jobs import simhash_components
from sojourn.llm.minhash import (
    MinHasher,
    compute_fingerprints,
    estimate_jaccard,
    cluster_near_duplicates,
)
from sojourn.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_edges,
    simhash,
    cluster_by_simhash,
)
from tests.comparing import assert_same_rows, rows_of
from tests.llm.made_up import (
    components,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    smallest_id,
)
from tests.made_up import make_df


def get_shingles(text: str | None, size: int) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowered)
    starts = range(max(len(words) - size + 1, 1) if words else 0)
    return [" ".join(words[start : start + size]) for start in starts]


def plain_simhash(text: str | None) -> int:
    hashes = [
        xxh64_intdigest(shingle.encode(), 42) for shingle in get_shingles(text, 3)
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def within_hamming_distance(radius: int):
    return lambda a, b: ((a ^ b) % 2**64).bit_count() <= radius


def signed(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def jaccard(first: set, second: set) -> float:
    return len(first & second) / len(first | second) if first or second else 1.0


def apply_random_edits(text: str, rng: random.Random, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("block", [1, 20, 10_000])
def test_fingerprints_are_independent_of_block_size(monkeypatch, block):
    texts = [
        "",
        " ",
        "A",
        "É\x0bb",
        "a b c",
        "a\xa0b\x1cc d e",
        "a b c d",
        generate_text(1, 200, "bb"),
    ]
    expected = [MinHasher().fingerprint(text.encode()) for text in texts]
    monkeypatch.setattr(shingles, "BLOCK_BYTES", block)
    assert [simhash(text.encode(), 3) % 2**64 for text in texts] == list(
        map(plain_simhash, texts)
    )
    assert [MinHasher().fingerprint(text.encode()) for text in texts] == expected


@pytest.mark.parametrize("radius, shard_rows", [(0, 20), (2, 10_000), (2, 20), (5, 20)])
def test_tiling_and_sharding_preserve_connected_components(spark, radius, shard_rows):
    rng = random.Random(radius)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))]
    for _ in range(500):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(0, radius + 1))
        )
        values.append(rng.choice(values) ^ flip_mask)
    values = list(map(signed, values))
    fingerprints_df = make_df(spark, "value bigint", [(value,) for value in values])
    edges = set(
        rows_of(find_near_duplicate_edges(fingerprints_df, radius, 7, shard_rows))
    )
    assert all(within_hamming_distance(radius)(*edge) for edge in edges)
    actual = components(
        values, lambda a, b: a == b or (a, b) in edges or (b, a) in edges
    )
    assert actual == components(values, within_hamming_distance(radius))


def test_shared_fingerprint_blocks_do_not_skew_shards(spark, monkeypatch):
    max_shard_sizes = []
    original_in_shards = simhash_module._in_shards

    def record_max_shard_size(*args):
        sharded_df = original_in_shards(*args)
        max_shard_sizes.append(
            max(size for _, size in sharded_df.groupBy("shard").count().collect())
        )
        return sharded_df

    monkeypatch.setattr(simhash_module, "_in_shards", record_max_shard_size)
    rng = random.Random(0)
    values = [rng.getrandbits(29) << 35 for _ in range(900)]
    for _ in range(600):
        values.append(
            rng.choice(values) ^ sum(1 << bit for bit in rng.sample(range(64), 2))
        )
    values = list(map(signed, values))
    fingerprints_df = make_df(spark, "value bigint", [(value,) for value in values])
    edges = set(rows_of(find_near_duplicate_edges(fingerprints_df, 2, 7, 10)))
    actual = components(
        values, lambda a, b: a == b or (a, b) in edges or (b, a) in edges
    )
    assert actual == components(values, within_hamming_distance(2))
    assert max_shard_sizes[0] < 150


def test_chain_and_star_components_merge_across_partitions(
    large_data_spark, monkeypatch
):
    monkeypatch.setattr("sojourn.llm.components.LINKS_PER_SHARE", 40)
    monkeypatch.setattr("sojourn.operators.skew.HOT_ROWS", 50)
    edges = [(n, n + 1) for n in range(299)] + [(300, n) for n in range(301, 500)]
    members = [(doc_id, min(doc_id, 500)) for doc_id in range(800)]
    groups_df = assign_document_groups(
        make_df(large_data_spark, "doc_id bigint, node bigint", members),
        make_df(large_data_spark, "a bigint, b bigint", edges),
    )
    expected_groups = [(0, 300)] * 300 + [(300, 200)] * 200 + [(500, 300)] * 300
    assert_same_rows(
        groups_df, [member + group for member, group in zip(members, expected_groups)]
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_simhash_clustering_handles_edge_cases(large_data_spark, rows):
    fingerprints = [signed(plain_simhash(text)) for _, text in rows]
    expected = [
        (doc_id, fingerprint, smallest_id(rows, group), len(group))
        for (doc_id, _), fingerprint, group in zip(
            rows, fingerprints, components(fingerprints, within_hamming_distance(2))
        )
    ]
    assert_same_rows(
        cluster_by_simhash(make_documents_df(large_data_spark, rows)), expected
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(large_data_spark):
    docs_df = make_documents_df(large_data_spark, make_edge_case_rows())
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(n,) for n in (1, 4, 5, 6, 7, None, -(2**63))],
    )


def test_simhash_components_match_brute_force_on_sample_corpus(spark, sample_dir):
    rows = read_sample_rows(sample_dir)
    fingerprints = [plain_simhash(text) for _, text in rows]
    expected = [
        (doc_id, f"{fingerprint:016x}", smallest_id(rows, group))
        for (doc_id, _), fingerprint, group in zip(
            rows, fingerprints, components(fingerprints, within_hamming_distance(2))
        )
    ]
    assert_same_rows(simhash_components(spark, sample_dir), expected)


def test_minhash_estimate_approximates_jaccard_similarity(spark):
    rng = random.Random(0)
    text = generate_text(1, 1000)
    candidates = [
        text.upper(),
        *(apply_random_edits(text, rng, n) for n in (5, 30, 100, 300)),
        generate_text(2, 99),
        None,
    ]
    similarity = estimate_jaccard(
        col("own"), lit(MinHasher().fingerprint(text.encode()))
    )
    docs_df = make_documents_df(spark, list(enumerate(candidates))).withColumn(
        "own", compute_fingerprints("text")[0]
    )
    for candidate, estimate in rows_of(docs_df.select("text", similarity)):
        exact = jaccard(set(get_shingles(text, 5)), set(get_shingles(candidate, 5)))
        assert abs(estimate - exact) <= 3 * (exact * (1 - exact) / 126) ** 0.5


def expected_classes(rows: list[tuple]) -> list[tuple]:
    shingle_sets = [set(get_shingles(text, 5)) for _, text in rows]
    groups = components(shingle_sets, lambda a, b: jaccard(a, b) >= 0.8)
    return [
        (doc_id, smallest_id(rows, group), len(group))
        for (doc_id, _), group in zip(rows, groups)
    ]


def test_near_duplicate_chains_stay_connected_in_large_buckets(large_data_spark):
    rng = random.Random(1)
    texts = [generate_text(n, 150) for n in range(3)]
    for _ in range(200):
        texts.append(
            apply_random_edits(rng.choice(texts), rng, rng.choice([0, 1, 3, 3, 4, 5]))
        )
    rows = list(enumerate(texts))
    # Short LSH bands ensure every similar pair shares a bucket, along with many other candidates.
    clusters_df = cluster_near_duplicates(
        make_documents_df(large_data_spark, rows), band_rows=3, tile_rows=9
    )
    assert_same_rows(clusters_df, expected_classes(rows))


def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch):
    tiled_row_counts = []
    original_in_tiles = minhash._in_tiles

    def record_tiled_row_count(candidates_df):
        tiled_row_counts.append(original_in_tiles(candidates_df).count())
        return original_in_tiles(candidates_df)

    monkeypatch.setattr(minhash, "_in_tiles", record_tiled_row_count)
    texts = [f"{generate_text(0, 150)} {generate_text(n, 50)}" for n in range(1, 300)]
    rows = list(
        enumerate(
            texts
            + [apply_random_edits(text, random.Random(text), 2) for text in texts[:5]]
        )
    )
    docs_df = make_documents_df(spark, rows)
    clusters_df = cluster_near_duplicates(
        docs_df, permutations=16, band_rows=1, tile_rows=2
    )
    assert_same_rows(clusters_df, expected_classes(rows))
    assert tiled_row_counts[0] < 16 * len(rows)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_minhash_clustering_handles_edge_cases(spark, rows):
    assert_same_rows(
        cluster_near_duplicates(make_documents_df(spark, rows)), expected_classes(rows)
    )
