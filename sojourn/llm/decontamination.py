"""Detect benchmark contamination with MinHash containment search, using built-in Spark functions.

*Containment* is the fraction of a benchmark item's distinct word shingles found in a document.
Jaccard similarity is near zero for a short item in a long document, so the search is asymmetric:

1. Items are bucketed by size, in powers of two. An item's signature is its smallest shingle
   hashes, a few more than the number of misses allowed for the largest item in its bucket.
2. A document's sketch is its hashes up to the maximum hash in any signature. It is matched only
   against buckets whose items the document is long enough to contain.
3. A document is a candidate if it misses no more signature hashes than the item allows. Step 1
   guarantees that this produces no false negatives.
4. Candidates are verified by comparing the actual shingles.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    broadcast,
    col,
    concat_ws,
    count_distinct,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    lower,
    md5,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    split,
    unhex,
    xxhash64,
)

from sojourn.functions.columns import with_columns_evaluated_once
from sojourn.llm.corpus import (
    DOCUMENT_KEY,
    doc_id,
    store,
    text_hash,
    sanitized_text,
    exclude_documents,
)
from sojourn.operators.joins import is_small, lookup_join, force_shuffle_join
from sojourn.operators.ordering import top_per_group
from sojourn.operators.skew import is_hot_or_null_key, salted_lookup
from sojourn.sources.scratch import Stored

SHINGLE_WORDS = 5
THRESHOLD = 0.8
MIN_PHRASE_WORDS = 3
# Scripts written without spaces, where each character is tokenized as a word.
UNSPACED_SCRIPTS = (
    """Han Hiragana Katakana Bopomofo Yi Thai Lao Khmer Myanmar Tai_Le New_Tai_Lue
    Tai_Tham Tai_Viet Javanese Balinese""".split()
)
# Japanese length, voicing and iteration marks, which Unicode assigns to no specific script.
_KANA_SIGNS = r"\u3006\u3031-\u3035\u303c\u30fc\uff70\uff9e\uff9f"
_UNSPACED = "".join(rf"\p{{Is{script}}}" for script in UNSPACED_SCRIPTS) + _KANA_SIGNS
_LETTER = r"[\p{L}\p{M}\p{N}]"
# None of those scripts starts before U+0E00, so most letters skip the script lookups.
WORD = rf"[a-z0-9[{_LETTER}&&[\x00-\u0dff[^{_UNSPACED}]]]]++|{_LETTER}\p{{M}}*+"
# A candidate shares at least this many hashes with a signature, unless the item has fewer.
REQUIRED_SIGNATURE_MATCHES = 3
# Size, in 64-bit words, of the bitmap filter used when signatures are too large to broadcast.
BITMAP_WORDS = 1 << 19


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    min_phrase_words: int = MIN_PHRASE_WORDS,
) -> DataFrame:
    """Return (``doc_id``, ``item_id``) pairs whose exact ``containment`` is at least ``threshold``.

    ``items`` has ``item_id`` and ``text`` columns. Text is tokenized into lowercase runs of letters
    and digits, ignoring whitespace and punctuation. In scripts without spaces, such as Chinese,
    Japanese or Thai, each character is a word. Items shorter than a shingle are matched as a single
    phrase. Those shorter than ``min_phrase_words`` would cause false positives, so they only match
    documents consisting of exactly those words. Items with null text or no words never match.

    Pairs are deduplicated: rows that share an id, including null, are searched independently and
    the maximum containment is kept. Items with identical words are all reported.
    """
    matches_df = _find_containment_matches(
        docs, items, shingle_words, threshold, min_phrase_words
    )
    return matches_df.groupBy("doc_id", "item_id").agg(
        F.max("containment").alias("containment")
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    min_phrase_words: int = MIN_PHRASE_WORDS,
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns.

    Each row is evaluated on its own text, even when ids are duplicated or null.
    """
    return exclude_documents(
        docs,
        _find_containment_matches(
            docs, items, shingle_words, threshold, min_phrase_words
        ),
    )


def _find_containment_matches(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int,
    threshold: float,
    min_phrase_words: int,
) -> DataFrame:
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("Needs 0 < threshold <= 1 and shingle_words >= 1")
    texts = docs.select(doc_id(), text_hash(), sanitized_text())
    keyed_items_df = items.select("item_id", sanitized_text()).withColumn(
        "passage", unhex(md5(array_join(_tokenize_words(), " ")))
    )
    passages_df = top_per_group(
        keyed_items_df.drop("item_id"), ["passage"], ["passage"], 1
    )
    shingles_df = store(_build_item_shingles(passages_df, shingle_words)).rows
    widths = _get_shingle_widths(shingles_df, min_phrase_words, shingle_words)

    signatures = store(_build_signatures(shingles_df, threshold))
    candidates = store(_find_candidates(texts, signatures, widths))
    join_on_passage = partial(
        salted_lookup,
        key=["passage"],
        how="inner",
        spread_by="doc_id",
        hot=is_hot_or_null_key(candidates.rows, "passage"),
    )
    candidate_docs = lookup_join(
        texts, candidates.join_side(), DOCUMENT_KEY, "left_semi"
    )
    scored_df = _compute_containment(
        candidate_docs, join_on_passage(candidates.rows, shingles_df), widths
    )
    item_ids_df = keyed_items_df.select("passage", "item_id").distinct()
    return join_on_passage(
        scored_df.filter(col("containment") >= threshold), item_ids_df
    )


def _tokenize_words() -> Column:
    return regexp_extract_all(lower("text"), lit(WORD), 0)


def _explode_shingles(
    texts: DataFrame, size: int, **col_fns: Callable[..., Column]
) -> DataFrame:
    """Return one row per shingle, with ``n_shingles`` and ``col_fns`` applied to its words."""
    count = greatest(F.size("words") - (size - 1), lit(1))
    words = [get("words", col("at") + offset) for offset in range(size)]
    return (
        with_columns_evaluated_once(texts, words=_tokenize_words())
        .filter(F.size("words") > 0)
        .withColumn("at", explode(sequence(lit(0), count - 1)))
        .withColumns(
            {"n_shingles": count}
            | {name: func(*words) for name, func in col_fns.items()}
        )
    )


def _explode_shingles_for_widths(
    texts: DataFrame, widths: Sequence[int], **col_fns: Callable[..., Column]
) -> DataFrame:
    return reduce(
        DataFrame.union,
        (_explode_shingles(texts, width, **col_fns) for width in widths),
    )


def _get_shingle_widths(
    shingles_df: DataFrame, min_phrase_words: int, shingle_words: int
) -> list[int]:
    """Return the shingle widths to search: ``shingle_words`` plus the lengths of shorter items."""
    widths_df = shingles_df.select(F.size(split("shingle", " ")).alias("width"))
    short_widths_df = widths_df.filter(
        col("width").between(min_phrase_words, shingle_words - 1)
    )
    return [
        shingle_words,
        *sorted(row.width for row in short_widths_df.distinct().collect()),
    ]


def _join_words(*words: Column) -> Column:
    return concat_ws(" ", *words)


def _build_item_shingles(passages_df: DataFrame, shingle_words: int) -> DataFrame:
    """Return each passage's distinct shingles with their ``hash`` and total count (``size``)."""
    shingles_df = _explode_shingles(
        passages_df, shingle_words, shingle=_join_words, hash=xxhash64
    )
    distinct_df = shingles_df.select("passage", "shingle", "hash").distinct()
    return distinct_df.withColumn(
        "size", F.count("*").over(Window.partitionBy("passage"))
    )


def _build_signatures(shingles_df: DataFrame, threshold: float) -> DataFrame:
    """Return each passage's signature hashes and how many a candidate must match (``needed``).

    ``shortest`` is the minimum shingle count for a document to search the passage's size bucket.
    Hashes shared by many items are ranked last, so a common phrase does not fan out the join to
    every document that uses it.
    """

    def get_max_misses(size: Column) -> Column:
        # The epsilon prevents floating-point error from rounding the limit too low.
        return floor(size * (1 - threshold) + 1e-6)

    size_bucket = length(F.bin("size"))
    min_size = F.pow(2, size_bucket - 1)
    max_size = F.pow(2, size_bucket) - 1
    signature_length = least(
        get_max_misses(max_size) + REQUIRED_SIGNATURE_MATCHES, col("size")
    )
    hash_counts_df = shingles_df.groupBy("hash").agg(F.count("*").alias("sharing"))
    rank_window = Window.partitionBy("passage").orderBy(
        floor(log(16.0, "sharing")), "hash"
    )
    return (
        lookup_join(shingles_df, force_shuffle_join(hash_counts_df), ["hash"])
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= signature_length)
        .select(
            "passage",
            "hash",
            (signature_length - get_max_misses(col("size"))).alias("needed"),
            (min_size - get_max_misses(min_size)).alias("shortest"),
        )
    )


def _find_candidates(
    texts: DataFrame, signatures: Stored, widths: Sequence[int]
) -> DataFrame:
    """Return the (document, passage) pairs with enough matching signature hashes."""
    max_hash = signatures.rows.agg(F.max("hash")).first()[0]
    hashed_df = _explode_shingles_for_widths(texts, widths, hash=xxhash64)
    sketches_df = hashed_df.select(*DOCUMENT_KEY, "n_shingles", "hash").filter(
        col("hash") <= max_hash
    )
    if not is_small(signatures.size):
        sketches_df = _filter_by_bitmap(sketches_df, signatures.rows)
    return (
        sketches_df.join(signatures.join_side(), "hash")
        .filter(col("n_shingles") >= col("shortest"))
        .groupBy(*DOCUMENT_KEY, "passage", "needed")
        .agg(count_distinct("hash").alias("agreements"))
        .filter(col("agreements") >= col("needed"))
        .select(*DOCUMENT_KEY, "passage")
    )


def _filter_by_bitmap(sketches_df: DataFrame, signatures_df: DataFrame) -> DataFrame:
    """Drop most non-matching hashes before the shuffle, using a fixed-size broadcast bitmap."""
    word_index = pmod(shiftright("hash", 6), lit(BITMAP_WORDS))
    mask = expr("shiftleft(1L, int(hash & 63))")
    bitmap_df = signatures_df.groupBy(word_index.alias("word")).agg(
        bit_or(mask).alias("bits")
    )
    is_set = (word_index == col("word")) & (col("bits").bitwiseAND(mask) != 0)
    return sketches_df.join(broadcast(bitmap_df), is_set, "left_semi")


def _compute_containment(
    docs: DataFrame, item_shingles_df: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Compute the fraction of each candidate passage's shingles that appear in the document."""
    doc_shingles_df = _explode_shingles_for_widths(
        docs, widths, shingle=_join_words
    ).select(*DOCUMENT_KEY, "shingle")
    matched_df = lookup_join(
        item_shingles_df,
        force_shuffle_join(doc_shingles_df),
        [*DOCUMENT_KEY, "shingle"],
        "left_semi",
    )
    return matched_df.groupBy(*DOCUMENT_KEY, "passage", "size").agg(
        (F.count("*") / col("size")).alias("containment")
    )
