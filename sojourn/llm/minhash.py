"""Near-duplicate detection with MinHash (Broder, 1997) and locality-sensitive hashing (LSH).

A fingerprint holds the minimum of each of many universal hash functions over a text's word
shingles. The fraction of positions where two fingerprints match estimates the Jaccard similarity.
Texts that match on a whole *band* of positions hash to the same *bucket*, and only texts that share
a bucket have their shingle sets compared.
"""

from collections.abc import Iterator
from functools import cache, partial
from itertools import groupby, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    length,
    lit,
    md5,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from sojourn.functions.columns import ColumnOrName, as_column
from sojourn.llm.components import UnionFind, assign_document_groups, label_components
from sojourn.llm.corpus import doc_id, map_rows, store, text_bytes
from sojourn.llm.shingles import iter_word_chunks
from sojourn.llm.spans import let
from sojourn.operators.joins import lookup_join, force_shuffle_join
from sojourn.operators.ordering import deduplicate
from sojourn.operators.skew import salted_lookup
from sojourn.sources.scratch import Stored

# With 21 bands of 6 rows, texts with a similarity of 0.8 share a bucket with probability 0.998.
PERMUTATIONS = 126
BAND_ROWS = 6
SHINGLE_WORDS = 5
# Number of shingles hashed with all permutations in one vectorized step.
SHINGLES_PER_CHUNK = 1024
# A bucket that needs more rows of tiles than this is first pruned of texts that cannot match.
HOT_BUCKET_HEIGHT = 8

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class MinHasher:
    """Computes fingerprints with universal multiply-shift hashing (Dietzfelbinger et al., 1997).

    With an odd factor, ``factor * key + term`` permutes the 32-bit keys. Its high-order bits are
    the universal hash, and they determine the minimum.
    """

    def __init__(
        self, permutations: int = PERMUTATIONS, shingle_words: int = SHINGLE_WORDS
    ):
        factors, self._terms = np.uint32(
            np.random.PCG64(0).random_raw((2, permutations, 1)) >> 32
        )
        self._factors = factors | 1
        self._shingle_words = shingle_words

    def fingerprint(self, text: bytes) -> bytes:
        """Return a big-endian 32-bit minimum per permutation; all bits set if there are no words."""
        min_hashes = np.full(len(self._factors), np.iinfo(np.uint32).max, np.uint32)
        keys = np.uint32(shingle_hashes(text, self._shingle_words) >> 32)
        for start in range(0, len(keys), SHINGLES_PER_CHUNK):
            permuted = self._factors * keys[start : start + SHINGLES_PER_CHUNK]
            permuted += self._terms
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return min_hashes.astype(">u4").tobytes()


def shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """Return a 64-bit hash per shingle, in order. A text shorter than a shingle counts as one."""
    chunk_hashes = [np.empty(0, np.uint64)]
    for words in iter_word_chunks(text, shingle_words):
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        n_shingles = max(len(words) - shingle_words + 1, 1)
        shingles = word_hashes[:n_shingles]
        for offset in range(1, len(words) - n_shingles + 1):
            shingles = (
                shingles * _MULTIPLIER + word_hashes[offset : offset + n_shingles]
            )
        chunk_hashes.append(shingles)
    return np.concatenate(chunk_hashes)


def compute_fingerprints(
    *texts: ColumnOrName,
    permutations: int = PERMUTATIONS,
    shingle_words: int = SHINGLE_WORDS,
) -> Column:
    """Return an array column with one binary fingerprint for the full text of each input column.

    Null, empty and blank texts share a fingerprint. Identical texts are hashed once per batch.
    """
    hasher = MinHasher(permutations, shingle_words)

    @arrow_udf("array<binary>")
    def minhash(*columns: pa.Array) -> pa.Array:
        fingerprint_cache: dict[bytes, bytes] = {}

        def get_fingerprint(text: bytes) -> bytes:
            if (digest := xxh3_128_digest(text)) not in fingerprint_cache:
                fingerprint_cache[digest] = hasher.fingerprint(text)
            return fingerprint_cache[digest]

        rows = [
            [get_fingerprint(text.as_py() or b"") for text in row]
            for row in zip(*columns)
        ]
        return pa.array(rows, pa.list_(pa.binary()))

    return minhash(*(as_column(text).cast("binary") for text in texts))


def estimate_jaccard(first: Column, second: Column) -> Column:
    """Estimate Jaccard similarity as the fraction of positions where two fingerprints match."""

    def match_fraction(left: Column, right: Column) -> Column:
        positions = sequence(lit(1), length(left), lit(4))
        matches = F.filter(
            positions, lambda pos: substring(left, pos, 4) == substring(right, pos, 4)
        )
        return size(matches) / size(positions)

    return let(
        first, lambda left: let(second, lambda right: match_fraction(left, right))
    )


def cluster_near_duplicates(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    shingle_words: int = SHINGLE_WORDS,
    permutations: int = PERMUTATIONS,
    band_rows: int = BAND_ROWS,
    tile_rows: int = 128,
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (smallest id in its cluster) and ``class_size``.

    Two texts are joined by an edge if they share a bucket and their shingle sets have a Jaccard
    similarity of at least ``threshold``; clusters are the connected components. Exact duplicates
    map to a single node. Each node is first compared with its bucket's leader, which resolves a
    large group of near duplicates in linear time. Nodes in a bucket that are still disconnected
    are then compared pairwise in tiles of about ``tile_rows`` texts, so no connection is missed.

    Null, empty and blank texts form one cluster. Duplicate rows are preserved, and null ids are
    ignored when choosing ``class_id``.
    """
    texts = docs.select(doc_id(), text_bytes()).withColumn("node", unhex(md5("text")))
    signature = compute_fingerprints(
        "text", permutations=permutations, shingle_words=shingle_words
    )[0]
    band_hashes = [
        xxhash64(lit(offset), substring("signature", 4 * offset + 1, 4 * band_rows))
        for offset in range(0, permutations - band_rows + 1, band_rows)
    ]
    signatures = texts.withColumn("signature", signature)
    doc_buckets = store(
        signatures.select("doc_id", "node", array(*band_hashes).alias("buckets"))
    ).rows
    verify_pairs = partial(
        _verify_candidate_pairs,
        texts=texts,
        threshold=threshold,
        shingle_words=shingle_words,
    )

    members = store(_assign_bucket_leaders(doc_buckets)).rows
    edges = verify_pairs(store(_build_leader_tiles(members))).rows
    labelled = lookup_join(
        members, force_shuffle_join(label_components(edges)), ["node"]
    )
    components = store(
        labelled.select("bucket", "node", coalesce("label", "node").alias("known"))
    )
    unresolved = store(_find_unresolved_members(components.rows, tile_rows)).rows
    if not unresolved.filter(_is_hot_bucket()).isEmpty():
        remaining = store(
            _prune_dissimilar_texts(unresolved, texts, threshold, shingle_words)
        )
        unresolved = _find_unresolved_members(remaining.rows, tile_rows)
    candidate_tiles = store(_in_tiles(unresolved))
    if candidate_tiles.size:
        edges = edges.union(verify_pairs(candidate_tiles).rows)
    clusters = assign_document_groups(doc_buckets.select("doc_id", "node"), edges).drop(
        "node"
    )
    return clusters.toDF("doc_id", "class_id", "class_size")


def _assign_bucket_leaders(doc_buckets: DataFrame) -> DataFrame:
    """Pair each ``bucket``'s smallest node, its ``leader``, with every other ``node`` in it."""
    node_buckets = deduplicate(doc_buckets, "node").select(
        "node", explode("buckets").alias("bucket")
    )
    leaders = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.max("node").alias("last")
    )
    multi_node_buckets = leaders.filter("leader != last").drop("last")
    members = salted_lookup(
        node_buckets, multi_node_buckets, ["bucket"], "inner", spread_by="node"
    )
    return members.filter("node != leader")


def _build_leader_tiles(members: DataFrame) -> DataFrame:
    """Build a two-node tile for each distinct (leader, node) pair that shares a bucket."""
    pairs = members.select("leader", "node").distinct()
    sides = posexplode(array("leader", "node")).alias("side", "node")
    return pairs.select(xxhash64("leader", "node").alias("tile"), sides).selectExpr(
        "tile", "side", "node", "node AS known"
    )


def _find_unresolved_members(members: DataFrame, tile_rows: int) -> DataFrame:
    """Return the non-leader members of buckets in which they span multiple ``known`` components.

    A bucket's ``largest`` component is never compared with itself, so only the other components
    fill the ``height`` rows of the tile grid, while all members fill its ``width`` columns.
    """
    component_sizes = members.groupBy("bucket", "known").count()
    unresolved_buckets = (
        component_sizes.groupBy("bucket")
        .agg(
            F.max(struct("count", "known"))["known"].alias("largest"),
            ceil((F.sum("count") - F.max("count")) / tile_rows).alias("height"),
            ceil(F.sum("count") / tile_rows).alias("width"),
        )
        .filter("height > 0")
    )
    return salted_lookup(
        members, unresolved_buckets, ["bucket"], "inner", spread_by="node"
    )


def _is_hot_bucket() -> Column:
    return col("height") > HOT_BUCKET_HEIGHT


def _prune_dissimilar_texts(
    unsettled: DataFrame, texts: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Drop texts from hot buckets if too many of their shingles occur in no other hot-bucket text.

    Such a text cannot reach the similarity threshold with any of the others. This is typical of
    pages generated from one template, and pruning them avoids an all-pairs comparison.
    """

    def extract_distinct_shingles(rows: Iterator[tuple]) -> Iterator[tuple]:
        for node, text in rows:
            yield node, np.unique(shingle_hashes(text, shingle_words)).view(np.int64)

    hot_members = store(
        unsettled.filter(_is_hot_bucket()).select("bucket", "node", "known")
    )
    dissimilar_nodes = (
        map_rows(
            _lookup_node_texts(hot_members, texts),
            extract_distinct_shingles,
            "node binary, own array<bigint>",
        )
        .select("node", size("own").alias("size"), explode("own").alias("shingle"))
        .groupBy("shingle")
        .agg(count("*").alias("texts"), F.first(struct("node", "size")).alias("owner"))
        .filter("texts = 1")
        .groupBy("owner.node", "owner.size")
        .count()
        .filter((col("size") - col("count")) / col("size") < threshold)
    )
    other_members = unsettled.filter(~_is_hot_bucket()).select(hot_members.rows.columns)
    return lookup_join(
        hot_members.rows, force_shuffle_join(dissimilar_nodes), ["node"], "left_anti"
    ).union(other_members)


def _in_tiles(unsettled: DataFrame) -> DataFrame:
    """Replicate each node to ``side`` 0 of every ``tile`` in its row, and side 1 in its column."""
    row, column = (
        pmod(xxhash64("node"), size_col) + 1 for size_col in ("height", "width")
    )

    def assign_tiles(size_col: str, side: int) -> Column:
        def build_assignment(index: Column) -> Column:
            tile = xxhash64("bucket", *((index, column) if side else (row, index)))
            return struct(tile.alias("tile"), lit(side).alias("side"))

        return transform(sequence(lit(1), size_col), build_assignment)

    both_sides = concat(assign_tiles("width", 0), assign_tiles("height", 1))
    assignments = when(
        col("known") == col("largest"), assign_tiles("height", 1)
    ).otherwise(both_sides)
    return unsettled.select(inline(assignments), "node", "known")


def _lookup_node_texts(nodes: Stored, texts: DataFrame) -> DataFrame:
    node_keys = nodes.join_side(nodes.rows.select("node").distinct())
    return deduplicate(
        lookup_join(texts.select("node", "text"), node_keys, ["node"], "left_semi"),
        "node",
    )


def _verify_candidate_pairs(
    tiles: Stored, texts: DataFrame, threshold: float, shingle_words: int
) -> Stored:
    """Return edges (``a``, ``b``) between similar nodes on opposite sides of each tile.

    Pairs already connected, by an earlier pass or within the same tile, are skipped.
    """

    def is_similar(first: np.ndarray, second: np.ndarray) -> bool:
        intersection_size = len(np.intersect1d(first, second, assume_unique=True))
        union_size = len(first) + len(second) - intersection_size
        return not union_size or intersection_size / union_size >= threshold

    def find_edges(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, tile in groupby(rows, itemgetter(0)):
            union_find, sides = UnionFind(), ([], [])
            get_shingles = cache(
                lambda text: np.unique(shingle_hashes(text, shingle_words))
            )
            for _, side, component, text in tile:
                sides[side].append((component, text))
            for (a, text_a), (b, text_b) in product(*sides):
                if union_find.root(a) != union_find.root(b) and is_similar(
                    get_shingles(text_a), get_shingles(text_b)
                ):
                    union_find.unite(a, b)
                    yield a, b

    tile_texts = salted_lookup(
        tiles.rows, _lookup_node_texts(tiles, texts), ["node"], spread_by="tile"
    )
    sorted_tiles = tile_texts.repartition("tile").sortWithinPartitions("tile")
    candidates = sorted_tiles.select("tile", "side", "known", "text")
    return store(map_rows(candidates, find_edges, "a binary, b binary"))
