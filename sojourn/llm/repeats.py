"""Exact substring deduplication using suffix arrays.

A *window* is the first ``min_length`` bytes of a suffix. Its *anchor* is its minimizer, the minimum
hash of its short substrings, so equal windows have equal anchors regardless of position.
Consecutive windows that share an anchor form a *segment* (or stretch). Anchors are only used to
filter and partition the work; matches are always verified on the bytes.

1. Skip segments whose anchor occurs only once, since they cannot be part of any duplicate.
2. Partition the rest by anchor into evenly sized shards. Each shard adds its segments in batches,
   in corpus order, to a :class:`~sojourn.llm.suffix_index.SuffixIndex`. For a hot anchor that
   would skew a shard, such as a licence line, each window is partitioned individually instead.
3. Merge the windows already present in the index into spans and remove them from their documents.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    lit,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from sojourn.llm.corpus import (
    DOCUMENT_KEY,
    doc_id,
    batch_by_weight,
    map_rows,
    slice_batches,
    store,
    text_bytes,
)
from sojourn.llm.suffix_index import SuffixIndex, sliding_view
from sojourn.operators.joins import lookup_join, force_shuffle_join
from sojourn.operators.skew import salted_lookup

# Windows per block when computing anchors, sized to fit in the CPU cache.
BLOCK_WINDOWS = 1 << 15
# Buffer size, in bytes of text or segments, for map-side deduplication before a shuffle.
COMBINE_BYTES = 8 << 20
# Target segments per shard, and the segment count above which an anchor is a hot key.
SHARD_STRETCHES, HOT_STRETCHES = 2048, 16_384
BATCH_BYTES = 1 << 16

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def remove_repeats(
    docs: DataFrame,
    *,
    min_length: int = 100,
    shard_stretches: int = SHARD_STRETCHES,
    hot_stretches: int = HOT_STRETCHES,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also occurs earlier.

    An earlier occurrence starts in a document with a smaller id, or at a smaller offset in the
    same document. Matches are evaluated on the original input, may overlap, and never cross
    documents. Returns each row's ``doc_id``, ``n_bytes``, maximal ``removed`` spans of UTF-8 bytes
    (``start``, exclusive ``end``) and ``kept`` bytes. Spans may split a multi-byte character.

    Null texts are treated as empty, and short texts are unchanged. Duplicate rows count as one
    document and get the same result. Null ids sort first, and different texts with the same id
    are ordered by hash. The other parameters only tune performance and never change the result.
    """
    texts = to_binary_texts(docs)
    spans = find_repeated_spans(
        texts, min_length, shard_stretches, hot_stretches, batch_bytes
    )
    return remove_spans(texts, spans)


def to_binary_texts(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, binary ``text`` and text hash as ``variant``."""
    return docs.select(doc_id(), text_bytes()).withColumn("variant", xxhash64("text"))


def find_repeated_spans(
    texts: DataFrame,
    min_length: int,
    shard_stretches: int = SHARD_STRETCHES,
    hot_stretches: int = HOT_STRETCHES,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Find spans in :func:`to_binary_texts` output that repeat earlier bytes; they may overlap."""
    if min_length < 8:
        raise ValueError("min_length must be at least 8 bytes")
    candidates = store(_find_candidate_starts(texts, min_length, hot_stretches)).rows
    estimated_segments = F.sum(size("starts") + size("hot_anchors") * (min_length // 3))
    num_shards = (
        candidates.agg(estimated_segments).first()[0] or 0
    ) // shard_stretches + 1
    segments = _extract_candidate_segments(texts, candidates, min_length, num_shards)
    return _repeated_windows(segments, min_length, batch_bytes)


def remove_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each text's ``doc_id``, ``n_bytes``, merged ``removed`` spans and ``kept`` bytes."""
    merged = store(_merge_spans(spans)).rows
    empty_spans = array().cast(merged.schema["removed"].dataType)
    return (
        lookup_join(texts, force_shuffle_join(merged), DOCUMENT_KEY)
        .withColumn("removed", coalesce("removed", empty_spans))
        .select(
            "doc_id",
            F.length("text").cast("bigint").alias("n_bytes"),
            "removed",
            _bytes_outside_spans(col("text"), col("removed")).alias("kept"),
        )
    )


def split_into_segments(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and anchor of each segment, using windows of ``length`` bytes."""
    starts = [np.empty(0, np.intp)]
    anchors = [np.empty(0, np.uint64)]
    for offset in range(0, len(text) - length + 1, BLOCK_WINDOWS):
        hashes = (
            sliding_view(text[offset : offset + BLOCK_WINDOWS + length - 1], "<u8")
            * _MULTIPLIER
        )
        covered = 8
        while 4 * covered <= length:
            hashes = (
                hashes[:-covered] ^ hashes[:-covered] >> 29
            ) * _MULTIPLIER + hashes[covered:]
            covered *= 2
        minimizers = hashes
        while covered < length:
            step = min(len(hashes) - len(minimizers) + 1, length - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered += step
        # A segment also ends when its anchor leaves the window, even if an equal hash remains.
        # All its windows then share one occurrence of the anchor, so no two of them are equal.
        is_boundary = (minimizers[1:] != minimizers[:-1]) | (
            hashes[: len(minimizers) - 1] == minimizers[:-1]
        )
        local_starts = np.flatnonzero(np.append(True, is_boundary))
        starts.append(local_starts + offset)
        anchors.append(minimizers[local_starts])
    return np.concatenate(starts), np.concatenate(anchors).view(np.int64)


def _find_candidate_starts(
    texts: DataFrame, length: int, hot_stretches: int
) -> DataFrame:
    """Return, per ``doc_id``, the ``starts`` of segments whose anchor occurs more than once.

    ``hot_anchors`` lists the document's anchors that occur more than ``hot_stretches`` times.
    """

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, COMBINE_BYTES):
            segments = [
                split_into_segments(text.as_py(), length) for text in batch["text"]
            ]
            row_indices = np.repeat(
                np.arange(len(segments)), [len(starts) for starts, _ in segments]
            )
            starts, anchors = map(np.concatenate, zip(*segments))
            _, first_indices, counts = np.unique(
                anchors, return_index=True, return_counts=True
            )
            # Pre-aggregate counts so only an anchor's first occurrence here is shuffled by anchor.
            weights = np.zeros(len(anchors), np.int32)
            weights[first_indices] = counts
            columns = [
                batch["doc_id"].take(row_indices),
                np.int32(starts),
                anchors,
                weights,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "anchor", "weight"])

    is_local_duplicate = col("weight") == 0
    partition_key = when(is_local_duplicate, F.hash("doc_id", "start")).otherwise(
        col("anchor")
    )
    is_hot = col("occurrences") > hot_stretches
    candidates = store(
        texts.select("doc_id", "text")
        .mapInArrow(
            extract_anchors, "doc_id bigint, start int, anchor bigint, weight int"
        )
        .withColumns(
            {
                "meeting": partition_key,
                "anchor": when(is_local_duplicate, col("anchor")),
            }
        )
        .withColumn("occurrences", F.sum("weight").over(Window.partitionBy("meeting")))
        .filter(is_local_duplicate | (col("occurrences") > 1))
        .select(
            "doc_id",
            "start",
            coalesce("anchor", when(is_hot, col("meeting"))).alias("anchor"),
            (is_hot & ~is_local_duplicate).alias("hot"),
        )
    ).rows
    hot_anchors = store(candidates.filter("hot").select("anchor").distinct())
    starts = candidates.select(
        "doc_id", "start", lit(None).cast("bigint").alias("anchor")
    )
    if hot_anchors.size:
        with_anchor = candidates.dropna(subset="anchor")
        hot_rows = salted_lookup(
            with_anchor, hot_anchors.rows, ["anchor"], "semi", spread_by="doc_id"
        )
        starts = starts.union(hot_rows.select(starts.columns))
    return starts.groupBy("doc_id").agg(
        collect_set("start").alias("starts"), collect_set("anchor").alias("hot_anchors")
    )


def _extract_candidate_segments(
    texts: DataFrame, candidates: DataFrame, length: int, num_shards: int
) -> DataFrame:
    """Return the candidate segments with their ``shard`` and ``content``.

    A segment that the task has already seen at an earlier position needs no index lookup. It is
    emitted without content and can go to any shard, which avoids skew even when copies of one
    text make up a third of the corpus.
    """

    def extract_segments(rows: Iterator[tuple]) -> Iterator[tuple]:
        earliest_positions: dict[bytes, tuple] = {}

        def seen_earlier(content: bytes, position: tuple) -> bool:
            if earliest_positions.get(content, position) < position:
                return True
            if len(earliest_positions) * length > COMBINE_BYTES:
                earliest_positions.clear()
            earliest_positions[content] = position
            return False

        for doc, variant, text, candidate_starts, hot_anchors in rows:
            pending = _select_segments(text, length, candidate_starts, hot_anchors)
            while pending:
                start, end, shard_key = pending.pop()
                content = text[start:end]
                if seen_earlier(content, (doc is not None, doc, variant, start)):
                    yield (
                        variant + (doc or 0)
                    ) % num_shards, doc, variant, start, end, None
                elif shard_key is None:
                    pending += _split_into_windows(text, start, end, length)
                else:
                    yield shard_key % num_shards, doc, variant, start, end, content

    candidate_texts = lookup_join(
        texts, force_shuffle_join(candidates), ["doc_id"], "inner"
    )
    schema = "shard bigint, doc_id bigint, variant bigint, start int, end int, content binary"
    return map_rows(
        candidate_texts.select(*DOCUMENT_KEY, "text", "starts", "hot_anchors"),
        extract_segments,
        schema,
        8192,
    )


def _select_segments(
    text: bytes, length: int, candidate_starts: list[int], hot: list[int]
) -> list[tuple]:
    """Return (start, end, shard key) per candidate, in reverse order; the key is None if hot."""
    starts, anchors = split_into_segments(text, length)
    ends = np.append(starts[1:] + (length - 1), len(text))
    shard_keys = (
        np.where(np.isin(anchors, hot), None, anchors >> 16) if hot else anchors >> 16
    )
    selected = np.flatnonzero(np.isin(starts, candidate_starts))[::-1]
    return list(
        zip(*(column[selected].tolist() for column in (starts, ends, shard_keys)))
    )


def _split_into_windows(
    text: bytes, start: int, end: int, length: int
) -> Iterator[tuple]:
    """Yield each window as its own segment, in reverse order, keyed by its content hash."""
    for offset in reversed(range(start, end - length + 1)):
        yield offset, offset + length, xxh3_64_intdigest(text[offset : offset + length])


def _repeated_windows(stretches: DataFrame, length: int, batch_bytes: int) -> DataFrame:
    """Return the spans (``start``, ``end``) of previously seen windows; they may overlap."""

    def scan_shards(rows: Iterator[tuple]) -> Iterator[tuple]:
        distinct_rows = (row for row, _ in groupby(rows))
        for _, shard in groupby(distinct_rows, itemgetter(0)):
            index = SuffixIndex(length)
            for batch in batch_by_weight(
                shard, lambda row: len(row[-1] or b"") + 1, batch_bytes
            ):
                yield from (row[1:-1] for row in batch if row[-1] is None)
                if rows_to_index := [row for row in batch if row[-1] is not None]:
                    _, doc_ids, variants, starts, _, contents = zip(*rows_to_index)
                    for i, start, end in flags_to_spans(
                        index.add(contents), contents, length
                    ):
                        yield doc_ids[i], variants[i], starts[i] + start, starts[
                            i
                        ] + end

    sorted_segments = stretches.repartition("shard").sortWithinPartitions(
        "shard", *DOCUMENT_KEY, "start"
    )
    return map_rows(
        sorted_segments,
        scan_shards,
        "doc_id bigint, variant bigint, start int, end int",
        8192,
    )


def flags_to_spans(
    flags: np.ndarray, strings: tuple[bytes, ...], length: int
) -> Iterator[tuple]:
    """Convert each run of flagged windows to its string index and byte range in that string."""
    boundaries = np.cumsum([0, *(len(string) - length + 1 for string in strings)])
    continues_run = np.append(False, flags) & np.append(flags, False)
    continues_run[boundaries] = False
    first = np.flatnonzero(flags & ~continues_run[:-1])
    last = np.flatnonzero(flags & ~continues_run[1:])
    string_indices = np.searchsorted(boundaries, first, "right") - 1
    offsets = boundaries[string_indices]
    return zip(
        string_indices.tolist(),
        (first - offsets).tolist(),
        (last - offsets + length).tolist(),
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into a sorted ``removed`` array."""
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn("run", count_if("opens").over(doc_window))
        .groupBy(*DOCUMENT_KEY, "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_list("span")).alias("removed"))
    )


def _bytes_outside_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes not covered by the spans, which must be sorted and disjoint."""
    gap_starts = array_prepend(spans["end"], 0)
    gap_ends = array_append(spans["start"], F.length(data))
    gaps = zip_with(
        gap_starts, gap_ends, lambda start, end: substring(data, start + 1, end - start)
    )
    # array_join only accepts strings; casting to string and back preserves every byte.
    return array_join(gaps.cast("array<string>"), "").cast("binary")
