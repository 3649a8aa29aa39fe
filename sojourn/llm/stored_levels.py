"""A persistent set of suffix arrays for deduplicating each new crawl against all previous ones.

Level n holds the batches after ``n & (n - 1)`` up to n, so the active levels correspond to the set
bits of the latest batch number. A level is a table of suffix arrays, one per shard of segments as
in :mod:`~sojourn.llm.repeats`. It is bucketed by shard, so only the new batch is shuffled. A level
stays in place until it is merged with one that holds the same number of batches.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from sojourn.llm.corpus import DOCUMENT_KEY, map_rows, store
from sojourn.llm.repeats import (
    to_binary_texts,
    remove_spans,
    flags_to_spans,
    find_repeated_spans,
    split_into_segments,
)
from sojourn.llm.suffix_index import Level, SuffixIndex
from sojourn.operators.joins import force_shuffle_join
from sojourn.operators.skew import salted_lookup
from sojourn.sources.catalog import sql_literal
from sojourn.sources.folders import Folder
from sojourn.sources.scratch import Stored

SHARD_STRETCHES, BUCKET_SHARDS = 1024, 128
# Spark's default limit on the number of buckets per table.
MAX_BUCKETS = 100_000
# A shard is skewed if it exceeds its target segment count by this factor.
SKEW_FACTOR = 4
ARRAYS = "shard bigint, text binary, suffixes binary"
LOADS = "shard bigint, load bigint"
# Prefix of the empty marker file that commits a level, followed by the level's folder name.
COMPLETION_MARKER_PREFIX = "complete."


class StoredLevel(NamedTuple):
    """The location and sharding scheme of a level.

    Segments are hashed by anchor into ``shards`` shards, of which ``crowded`` are skewed. Segments
    in skewed shards are split into windows and hashed into ``spare_shards`` instead.
    """

    path: str
    min_length: int
    shards: int
    crowded: int
    spare_shards: int
    buckets: int


class RepeatIndex:
    """Incrementally removes repeated passages from batches of documents.

    The index uses about eight bytes per distinct byte of text, before compression, and does not
    need the original documents again. It supports only one writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        min_length: int = 100,
        shard_stretches: int = SHARD_STRETCHES,
    ):
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._length = min_length
        self._shard_stretches = shard_stretches

    def add(self, batch: int, docs: DataFrame) -> DataFrame:
        """Index a batch and deduplicate it like :func:`~sojourn.llm.repeats.remove_repeats`.

        Batches are numbered consecutively from 1 and may be empty. All documents in a previous
        batch count as earlier, regardless of their ids. This is idempotent: each batch number is
        written only once, so a failed job can be rerun with the same result.
        """
        if batch < 1:
            raise ValueError("Batches are numbered from 1")
        levels = {number: self._level(number) for number in level_numbers(batch - 1)}
        texts = to_binary_texts(docs)
        spans = find_repeated_spans(texts, self._length)
        occurrences = store(_extract_segments(texts, self._length)).rows
        new_segments = store(occurrences.select("anchor", "content").distinct()).rows
        if levels:
            matches = reduce(
                DataFrame.union,
                (self._scan(new_segments, level) for level in levels.values()),
            )
            spans = spans.unionByName(_to_document_spans(matches, occurrences))
            new_segments = _drop_covered_segments(matches, new_segments)
        if not self._published(batch):
            to_merge = [
                level
                for number, level in levels.items()
                if number > batch & (batch - 1)
            ]
            self._write(
                batch,
                reduce(DataFrame.union, map(self._unpacked, to_merge), new_segments),
            )
        return remove_spans(texts, spans)

    def folders_in_use(self, batch: int) -> list[str]:
        """Return the folders needed by the batch after ``batch``. The rest are never auto-deleted."""
        return [self._folder.child(str(number)) for number in level_numbers(batch)]

    def _published(self, number: int) -> str | None:
        markers = [
            name
            for name in self._folder.names(str(number))
            if name.startswith(COMPLETION_MARKER_PREFIX)
        ]
        return (
            f"{number}/{min(markers).removeprefix(COMPLETION_MARKER_PREFIX)}"
            if markers
            else None
        )

    def _level(self, number: int) -> StoredLevel:
        if not (path := self._published(number)):
            raise ValueError(f"Batch {number} is not in the index")
        level = StoredLevel(**json.loads(self._folder.read(f"{path}/level.json")))
        if level.min_length != self._length:
            raise ValueError(
                f"The index was built with a min_length of {level.min_length}"
            )
        return level

    def _location(self, level: StoredLevel, table: str) -> str:
        return self._folder.child(f"{level.path}/{table}")

    def _write(self, number: int, segments: DataFrame) -> None:
        """Write a level to a new folder, then commit it, so readers never see a partial write."""
        write_id = uuid.uuid4().hex
        length = self._length
        shard_size = self._shard_stretches
        num_shards = segments.count() // shard_size + 1
        num_windows = F.sum(F.length("content") - (length - 1))
        skewed = self._crowded(
            segments.withColumn("shard", _shard_id("anchor", num_shards)), num_windows
        )
        num_spare = (skewed.rows.agg(F.sum("load")).first()[0] or 0) // shard_size + 1
        min_buckets = min(num_shards, _get_shuffle_partitions(self._spark))
        num_buckets = min(
            max((num_shards + num_spare) // BUCKET_SHARDS, min_buckets), MAX_BUCKETS
        )
        level = StoredLevel(
            f"{number}/{write_id}",
            length,
            num_shards,
            skewed.size,
            num_spare,
            num_buckets,
        )
        skewed.rows.write.parquet(self._location(level, "crowded"))

        def build_suffix_arrays(rows: Iterator[tuple]) -> Iterator[tuple]:
            for shard, shard_rows in groupby(rows, itemgetter(0)):
                index = SuffixIndex(length)
                index.add([content for _, content in shard_rows])
                [(text, suffixes, _)] = index.levels
                yield shard, text, suffixes.astype("<u4").tobytes()

        sharded = self._dealt(segments, level).select("shard", "content").distinct()
        sorted_df = sharded.repartition(num_buckets, "shard").sortWithinPartitions(
            "shard"
        )
        writer = map_rows(sorted_df, build_suffix_arrays, ARRAYS, 16).write.bucketBy(
            num_buckets, "shard"
        )
        with _temporary_table_name(self._spark) as table:
            writer.saveAsTable(table, "parquet", path=self._location(level, "arrays"))
        self._folder.write(f"{level.path}/level.json", json.dumps(level._asdict()))
        self._folder.touch(f"{number}/{COMPLETION_MARKER_PREFIX}{write_id}")

    def _crowded(self, sharded: DataFrame, load: Column) -> Stored:
        """Return each skewed ``shard`` with the given aggregate as ``load``."""
        totals = sharded.groupBy("shard").agg(
            load.alias("load"), count("*").alias("size")
        )
        return store(
            totals.filter(col("size") > SKEW_FACTOR * self._shard_stretches).drop(
                "size"
            )
        )

    def _dealt(self, segments: DataFrame, level: StoredLevel) -> DataFrame:
        """Assign a ``shard`` to each segment or, if skewed, to each window at offset ``at``."""
        loads = self._spark.read.schema(LOADS).parquet(self._location(level, "crowded"))
        is_skewed = col("load").isNotNull()
        max_offset = when(is_skewed, F.length("content") - self._length).otherwise(0)
        window = substring("content", col("at") + 1, self._length)
        spare_shard = level.shards + _shard_id("content", level.spare_shards)
        return (
            segments.select(
                _segment_hash(), "content", _shard_id("anchor", level.shards)
            )
            .join(Stored(loads, level.crowded).join_side(), "shard", "left")
            .withColumn("at", explode(sequence(lit(0), max_offset)))
            .withColumn("content", when(is_skewed, window).otherwise(col("content")))
            .withColumn("shard", when(is_skewed, spare_shard).otherwise(col("shard")))
            .drop("load")
        )

    def _scan(self, segments: DataFrame, level: StoredLevel) -> DataFrame:
        """Return each segment's spans (``first`` to ``stop``) whose windows are in the level."""
        length = self._length

        def merge_scan(rows: Iterator[tuple]) -> Iterator[tuple]:
            for text, suffixes, probes in rows:
                index = SuffixIndex(
                    length, [Level(text, np.frombuffer(suffixes, "<u4"), 1)]
                )
                hashes, offsets, contents = zip(*(probe.values() for probe in probes))
                for i, start, stop in flags_to_spans(
                    index.find(contents), contents, length
                ):
                    yield hashes[i], offsets[i] + start, offsets[i] + stop

        with _temporary_table_name(self._spark) as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({ARRAYS}) USING parquet CLUSTERED BY (shard) "
                f"INTO {level.buckets} BUCKETS LOCATION {sql_literal(self._location(level, 'arrays'))}"
            )
            pairs = self._paired(
                self._spark.table(table), self._dealt(segments, level), level
            )
            return store(
                map_rows(pairs, merge_scan, "stretch binary, first int, stop int")
            ).rows

    def _paired(
        self, arrays: DataFrame, sharded: DataFrame, level: StoredLevel
    ) -> DataFrame:
        """Join each suffix array to a bounded list of ``probes``.

        If the batch is skewed on a shard, its probes are salted and its suffix array is replicated.
        """
        skewed = self._crowded(sharded, ceil(count("*") / self._shard_stretches))
        probes = collect_list(struct("stretch", "at", "content")).alias("probes")
        unskewed = sharded.join(skewed.join_side(), "shard", "anti").repartition(
            level.buckets, "shard"
        )
        pairs = arrays.join(
            force_shuffle_join(unskewed.groupBy("shard").agg(probes)), "shard"
        )
        if skewed.size:
            num_salts = least("load", lit(_get_shuffle_partitions(self._spark)))
            chunk_id = pmod(xxhash64("stretch", "at"), "load").alias("part")
            chunks = sharded.join(skewed.join_side(), "shard").groupBy(
                "shard", "load", chunk_id
            )
            salted = chunks.agg(probes).withColumn("lane", col("part") % num_salts + 1)
            replicated = arrays.join(skewed.join_side(), "shard").select(
                *arrays.columns, explode(sequence(lit(1), num_salts)).alias("lane")
            )
            skewed_pairs = replicated.join(
                force_shuffle_join(salted), ["shard", "lane"]
            )
            pairs = pairs.union(skewed_pairs.select(pairs.columns))
        return pairs.drop("shard")

    def _unpacked(self, level: StoredLevel) -> DataFrame:
        """Return the ``anchor`` and ``content`` of each run of consecutive suffixes in a level."""
        length = self._length

        def unpack(rows: Iterator[tuple]) -> Iterator[tuple]:
            for _, text, suffixes in rows:
                offsets = np.sort(np.frombuffer(suffixes, "<u4"))
                gaps = np.diff(offsets) > 1
                run_starts = offsets[np.append(True, gaps)]
                run_ends = offsets[np.append(gaps, True)]
                starts, anchors = split_into_segments(text, length)
                run_anchors = anchors[np.searchsorted(starts, run_starts, "right") - 1]
                for anchor, first, last in zip(
                    run_anchors.tolist(), run_starts.tolist(), run_ends.tolist()
                ):
                    yield anchor, text[first : last + length]

        arrays = self._spark.read.schema(ARRAYS).parquet(
            self._location(level, "arrays")
        )
        return store(
            map_rows(arrays, unpack, "anchor bigint, content binary", 8192)
        ).rows


def level_numbers(batch: int) -> list[int]:
    """Return the numbers of the levels that cover batches 1 to ``batch``, latest first."""
    return [batch, *level_numbers(batch & (batch - 1))] if batch > 0 else []


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a name for an external table dropped on exit, as bucketing requires a catalog entry."""
    name = f"suffix_level_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _segment_hash() -> Column:
    return unhex(sha2("content", 256)).alias("stretch")


def _shard_id(column: str, num_shards: int) -> Column:
    return pmod(xxhash64(column), lit(num_shards)).alias("shard")


def _extract_segments(texts: DataFrame, length: int) -> DataFrame:
    """Return one row per segment of each text, with its ``start``, ``anchor`` and ``content``."""

    def split_texts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, variant, text in rows:
            starts, anchors = split_into_segments(text, length)
            ends = np.append(starts[1:] + (length - 1), len(text))
            for start, end, anchor in zip(
                starts.tolist(), ends.tolist(), anchors.tolist()
            ):
                yield doc_id, variant, start, anchor, text[start:end]

    schema = "doc_id bigint, variant bigint, start int, anchor bigint, content binary"
    return map_rows(texts.select(*DOCUMENT_KEY, "text"), split_texts, schema, 8192)


def _to_document_spans(matches: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Map each matched segment span to a span in every document that contains the segment."""
    hashed = occurrences.select(
        *DOCUMENT_KEY, "start", _segment_hash(), F.hash("doc_id", "start").alias("salt")
    )
    joined = salted_lookup(hashed, matches, ["stretch"], "inner", spread_by="salt")
    start, end = (col("start") + col(offset) for offset in ("first", "stop"))
    return joined.select(*DOCUMENT_KEY, start.alias("start"), end.alias("end"))


def _drop_covered_segments(matches: DataFrame, segments: DataFrame) -> DataFrame:
    """Drop segments fully covered by a single matched span, as they have no new windows."""
    prefix_matches = store(
        matches.filter("first = 0").select("stretch", "stop")
    ).join_side()
    hashed = segments.select("*", _segment_hash(), F.length("content").alias("stop"))
    return store(
        hashed.join(prefix_matches, ["stretch", "stop"], "anti").select(
            segments.columns
        )
    ).rows
