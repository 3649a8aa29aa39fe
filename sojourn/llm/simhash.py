"""Near-duplicate detection using SimHash (Charikar, 2002) with exact, tiled comparison.

A tile holds distinct fingerprints with the same popcount. The Hamming distance between two
fingerprints is at least the difference of their popcounts, so only tiles whose popcounts are within
the radius are paired. NumPy compares each pair of tiles using XOR and popcount.

That alone is quadratic in the corpus size, so large corpora are sharded first. If the bits are
split into radius + 1 blocks, fingerprints within the radius match on at least one block, so each
block serves as a shard key. Skewed groups, as near duplicates produce, are split recursively on
their remaining bits. No edge is lost, and the work per fingerprint stays bounded.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from sojourn.llm.components import UnionFind, assign_document_groups
from sojourn.llm.corpus import (
    DOCUMENT_KEY,
    doc_id,
    map_rows,
    store,
    text_bytes,
    text_hash,
    nest_rows,
)
from sojourn.llm.shingles import iter_word_chunks
from sojourn.operators.joins import lookup_join, force_shuffle_join
from sojourn.operators.ordering import top_per_group
from sojourn.operators.unions import union_all
from sojourn.sources.scratch import Stored

SEED = 42
TILE_ROWS, SHARD_ROWS = 2048, 16_384
# Number of fingerprints from one tile compared against the other tile at a time.
ROWS_PER_CHUNK = 32


def cluster_by_simhash(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    radius: int = 2,
    tile_rows: int = TILE_ROWS,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return ``doc_id``, 64-bit ``fingerprint``, ``component_id`` and ``component_size`` per row.

    Fingerprints are connected if their Hamming distance is at most ``radius``. Each connected
    component is identified by its smallest non-null id. Null, empty and blank texts have
    fingerprint 0 and are matched like any other. Duplicate rows are preserved. Tile and shard
    sizes never change the result.
    """
    fingerprints = _fingerprint_documents(docs, shingle_words).drop("variant")
    edges = find_near_duplicate_edges(
        fingerprints.select("node"), radius, tile_rows, shard_rows
    )
    components = assign_document_groups(fingerprints, edges)
    return components.toDF("doc_id", "fingerprint", "component_id", "component_size")


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep exactly one row per connected component, with all its columns.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by text hash.
    """
    fingerprints = _fingerprint_documents(docs, shingle_words)
    edges = find_near_duplicate_edges(
        fingerprints.select("node"), radius, TILE_ROWS, SHARD_ROWS
    )
    sort_key = struct(isnull("doc_id").alias("nameless"), *DOCUMENT_KEY)
    duplicate_keys = store(
        assign_document_groups(fingerprints, edges, sort_key)
        .filter("group_size > 1")
        .groupBy(DOCUMENT_KEY)
        .agg(count_if(sort_key == col("group_id")).alias("leading_rows"))
        .filter("leading_rows != 1")
    )
    rows = nest_rows(docs)
    deduplicated = lookup_join(
        rows, duplicate_keys.join_side(), DOCUMENT_KEY, "left_anti"
    ).select("row")
    tied_keys = duplicate_keys.rows.filter("leading_rows > 1")
    if not tied_keys.isEmpty():
        tied_rows = lookup_join(
            rows, duplicate_keys.join_side(tied_keys), DOCUMENT_KEY, "left_semi"
        )
        deduplicated = deduplicated.union(
            top_per_group(tied_rows, DOCUMENT_KEY, DOCUMENT_KEY, 1).select("row")
        )
    return deduplicated.select("row.*")


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the bitwise majority of the XXH64 hashes of a text's shingles, as a signed integer."""
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for words in iter_word_chunks(text, shingle_words):
        shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), ">u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(np.packbits(2 * bit_counts > num_shingles), signed=True)


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, tile_rows: int, shard_rows: int
) -> DataFrame:
    """Return edges (``a``, ``b``) connecting a column's values within Hamming distance ``radius``.

    Each pair of tiles emits a spanning forest of its matches rather than every matching pair.
    """
    if not 0 <= radius < 64:
        raise ValueError("The radius must be from 0 to 63 bits")
    tiles = store(
        _build_tiles(fingerprints.toDF("value"), radius, tile_rows, shard_rows)
    )
    candidate_popcounts = explode(sequence("ones", col("ones") + radius)).alias("ones")
    left = tiles.rows.select(
        "shard", candidate_popcounts, struct("ones", "part").alias("own"), "values"
    )
    right = force_shuffle_join(tiles.rows.withColumnRenamed("values", "others"))
    pairs = left.join(right, ["shard", "ones"]).filter(
        col("own") <= struct("ones", "part")
    )

    def compare_tiles(rows: Iterator[tuple]) -> Iterator[tuple]:
        for left_tile, right_tile in rows:
            forest = UnionFind()
            matches = _find_pairs_within_radius(
                np.int64(left_tile), np.int64(right_tile), radius
            )
            yield from (pair for pair in matches if forest.unite(*pair))

    repartitioned = pairs.repartition("shard", "own", "ones", "part")
    return map_rows(
        repartitioned.select("values", "others"), compare_tiles, "a bigint, b bigint"
    )


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's ``doc_id`` and ``variant``, with its fingerprint as ``node``."""

    def compute_fingerprints(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((*key, simhash(text, shingle_words)) for *key, text in rows)

    texts = docs.select(doc_id(), text_hash(), text_bytes())
    return store(
        map_rows(
            texts, compute_fingerprints, "doc_id bigint, variant bigint, node bigint"
        )
    ).rows


def _build_tiles(
    fingerprints: DataFrame, radius: int, tile_rows: int, shard_rows: int
) -> DataFrame:
    """Group fingerprints by ``shard`` and popcount (``ones``) into tiles of about ``tile_rows``."""
    sharded = _in_shards(store(fingerprints.distinct()), radius + 1, shard_rows)
    with_popcount = sharded.withColumn("ones", bit_count("value"))
    tile_counts = with_popcount.groupBy("shard", "ones").agg(
        ceil(count("*") / tile_rows).alias("parts")
    )
    return (
        lookup_join(with_popcount, force_shuffle_join(tile_counts), ["shard", "ones"])
        .groupBy("shard", "ones", pmod(xxhash64("value"), "parts").alias("part"))
        .agg(collect_list("value").alias("values"))
    )


def _in_shards(distinct: Stored, blocks: int, shard_rows: int) -> DataFrame:
    """Replicate each ``value`` so that any two within the radius share a ``shard``.

    A *group* holds the values that match on all blocks extracted so far. A group that would fill
    several shards is split again, as long as its blocks are wide enough to justify the replication.
    At radius 2, 14 bits remain after the fourth split, so no group exceeds 16,384 values.
    """
    skew_threshold = (blocks + 1) * shard_rows
    pending = distinct.rows.selectExpr("value", "value AS rest", "0L AS group")
    finalized = []
    remaining_bits = 64
    skewed_rows = distinct.size
    total_rows = distinct.size
    while skewed_rows >= skew_threshold:
        pending = _explode_blocks(pending, blocks, remaining_bits // blocks)
        remaining_bits -= remaining_bits // blocks
        total_rows += (blocks - 1) * skewed_rows
        if 2 ** (remaining_bits // blocks) <= blocks**3:
            break
        skewed_groups = store(
            pending.groupBy("group").count().filter(col("count") >= skew_threshold)
        )
        if not skewed_groups.size:
            break
        skewed_rows = skewed_groups.rows.agg(F.sum("count")).first()[0]
        finalized.append(
            lookup_join(pending, skewed_groups.join_side(), ["group"], "left_anti")
        )
        pending = store(
            lookup_join(pending, skewed_groups.join_side(), ["group"], "left_semi")
        ).rows
    shard = pmod("group", lit(total_rows // shard_rows + 1)).alias("shard")
    return union_all([*finalized, pending]).select("value", shard)


def _explode_blocks(grouped: DataFrame, blocks: int, width: int) -> DataFrame:
    """Emit each ``value`` once per block, removed from ``rest`` and hashed into ``group``."""

    def extract_block(offset: int) -> Column:
        block = shiftrightunsigned(shiftleft("rest", 64 - offset - width), 64 - width)
        rest = col("rest").bitwiseAND((1 << offset) - 1)
        if offset + width < 64:
            rest = rest.bitwiseOR(
                shiftleft(shiftrightunsigned("rest", offset + width), offset)
            )
        return struct(
            rest.alias("rest"), xxhash64("group", lit(offset), block).alias("group")
        )

    return grouped.select(
        "value", inline(array(*(extract_block(n * width) for n in range(blocks))))
    )


def _find_pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[tuple[int, int]]:
    for start in range(0, len(left), ROWS_PER_CHUNK):
        chunk = left[start : start + ROWS_PER_CHUNK]
        distances = np.bitwise_count((chunk[:, None] ^ right).view(np.uint64))
        rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
        yield from zip(chunk[rows].tolist(), right[columns].tolist())
