"""Compute token ids and token counts from a tokenizer file, in batches of equal byte size.

Texts are split at *safe boundaries*, which no token can span. This lets a long text span several
batches, and since most segments repeat, they are cached and encoded only once per task.
"""

from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from sojourn.llm.corpus import doc_id, map_batches, slice_batches, sanitized_text
from sojourn.llm.vocabularies import load_tokenizer, open_vocabulary

BATCH_BYTES = 2 << 20
# Approximate size limit of each task's token id cache, in bytes of segment text.
MEMORY_BYTES = 12 << 20
# Approximate bytes of uncached segments per tokenizer call.
CALL_BYTES = 16 << 10

# Covers each kind of safe boundary, next to whitespace, contractions and marks that could break it.
_PROBE_TEXT = (
    "It's one, two.\nThree  four \n five\n\nsix.) 7,8 b2b and/or "
    "é\n\u0301e\u00a0 x...y\t语 言。\n'd <a>\n"
)

Packer = Callable[[Iterator[tuple[int | None, np.ndarray]], int], Iterable[tuple]]


def count_tokens(
    docs: DataFrame, tokenizer_file: str, *, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, without a shuffle.

    Counts cover the full text, with no truncation or added tokens. Each special token string
    counts as one token, and a null or empty text has none. Rows are counted independently, so
    duplicate rows and null ids are preserved.
    """
    definition = load_tokenizer(docs.sparkSession, tokenizer_file)

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = SegmentEncoder(definition.value, batch_bytes)
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "n_tokens": encoder.lengths(batch["text"]),
                }
            )

    texts = docs.select(doc_id(), sanitized_text())
    return texts.mapInArrow(
        count_batch_tokens, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )


def map_token_ids(
    docs: DataFrame,
    definition: Broadcast,
    end_id: int,
    pack: Packer,
    schema: str,
    batch_rows: int,
) -> DataFrame:
    """Apply ``pack`` to each partition's (document id, token ids) pairs, with ``end_id`` appended.

    ``pack`` also receives the start of a range of 2**32 ids reserved for the partition. Documents
    are sorted by id, so packing is deterministic across task retries.
    """

    def tokenize(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        encoder = SegmentEncoder(definition.value)
        for chunk in slice_batches(batches, BATCH_BYTES):
            ids, lengths = encoder.ids(chunk["text"])
            with_eos = np.insert(ids, np.cumsum(lengths), end_id)
            yield from zip(
                chunk["doc_id"].to_pylist(), np.split(with_eos, np.cumsum(lengths + 1))
            )

    def pack_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for partition_id, group in groupby(
            filter(len, batches), lambda batch: batch["partition"][0]
        ):
            yield from pack(tokenize(group), partition_id.as_py() << 32)

    texts = docs.select(doc_id(), sanitized_text()).sortWithinPartitions(
        "doc_id", "text"
    )
    with_partition_id = texts.withColumn("partition", spark_partition_id())
    return map_batches(with_partition_id, pack_partitions, schema, batch_rows)


class SegmentEncoder:
    """Encodes Arrow arrays of texts by segment, with the same result as encoding each full text.

    Rejects tokenizers whose tokens span the safe boundaries of a probe text.
    """

    def __init__(self, definition: str | bytes, batch_bytes: int = BATCH_BYTES):
        self._vocabulary = open_vocabulary(definition)
        self._segments = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

        self._batch_bytes = BATCH_BYTES
        probe = " ".join(
            [
                _PROBE_TEXT,
                *(f"a {token} b" for token in self._vocabulary.special_strings),
            ]
        )
        [expected_ids] = self._vocabulary.encode_texts([probe])
        if self.ids(pa.array([probe]))[0].tolist() != expected_ids:
            raise ValueError(
                "This tokenizer does not split text into words before encoding it"
            )
        self._batch_bytes = batch_bytes

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text without materializing its ids."""
        zeros = np.zeros(len(texts), np.int64)
        return sum((lengths for _, lengths in self._encoded_batches(texts)), zeros)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each."""
        chunks = [np.empty(0, np.uint32)]
        token_counts = np.zeros(len(texts), np.int64)
        for slots, lengths in self._encoded_batches(texts):
            chunks.append(self._ids.take(slots).flatten().to_numpy())
            token_counts += lengths
        return np.concatenate(chunks), token_counts

    def _encoded_batches(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each batch's segment cache slots and its token count per text."""
        texts = texts.cast(pa.large_string())
        if prefix := self._vocabulary.lead:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, prefix)
            )
        _, offsets_buffer, data = texts.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset
        )
        cursor = offsets[0]
        num_batches = max(round((offsets[-1] - cursor) / self._batch_bytes), 1)
        for start, stop in pairwise(
            np.linspace(cursor, offsets[-1], num_batches + 1, dtype=np.int64)
        ):
            batch = np.frombuffer(data, np.uint8, stop - start, start)
            is_boundary = self._vocabulary.safe_boundaries(batch)
            is_boundary[offsets[(offsets > start) & (offsets <= stop)] - start - 1] = (
                True
            )
            if not is_boundary.any():
                continue
            splits = np.concatenate(
                [[cursor], np.flatnonzero(is_boundary) + (start + 1)]
            )
            cursor = splits[-1]
            segments = pa.LargeStringArray.from_buffers(
                len(splits) - 1, pa.py_buffer(splits), data
            )
            slots = self._remember(segments)
            token_offsets = np.cumulative_sum(
                np.diff(self._ids.offsets)[slots], include_initial=True
            )
            yield slots, np.diff(token_offsets[np.searchsorted(splits[:-1], offsets)])

    def _remember(self, segments: pa.Array) -> np.ndarray:
        """Encode and cache new segments, and return every segment's slot in ``self._ids``."""
        while self._segments.nbytes > MEMORY_BYTES:
            # Evict the newer half of the cache, since frequent segments tend to appear early.
            half = len(self._segments) // 2
            self._segments, self._ids = self._segments[:half], self._ids[:half]

        # Dictionary indices follow first occurrence, so cached segments keep their slots.
        dict_array = (
            pa.chunked_array([self._segments, segments]).dictionary_encode().chunks[-1]
        )
        new_segments = dict_array.dictionary[len(self._segments) :]
        self._segments = dict_array.dictionary
        self._ids = pa.concat_arrays([self._ids, self._encode(new_segments)])
        # These arrays grow with every batch, so the pool cannot reuse previously freed buffers.
        pa.default_memory_pool().release_unused()
        return dict_array.indices.to_numpy()

    def _encode(self, segments: pa.Array) -> pa.Array:
        """Return the token ids of each segment."""
        ids, offsets = array("I"), array("q", [0])
        for chunk in slice_batches(
            [pa.record_batch({"segment": segments})], CALL_BYTES
        ):
            for segment_ids in self._vocabulary.encode_segments(
                chunk["segment"].to_pylist()
            ):
                ids.fromlist(segment_ids)
                offsets.append(len(ids))
        return pa.LargeListArray.from_arrays(np.asarray(offsets), np.asarray(ids))
