"""Pack token ids into fixed-width binary matrices using best-fit decreasing (Ding et al., 2024).

Documents are split only if they are longer than a row. Each task packs pools of a few million
tokens, which is enough to make padding negligible, so no shuffle is needed.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sojourn.llm.corpus import batch_by_weight
from sojourn.llm.harmonic import Piece
from sojourn.llm.tokens import map_token_ids
from sojourn.llm.vocabularies import load_tokenizer, open_vocabulary

SEQUENCES_SCHEMA = """sequence_id bigint, width int, n_tokens int, input_ids binary, position_ids binary,
    cu_seqlens array<int>, doc_ids array<bigint>, doc_starts array<bigint>"""
SEQUENCES_PER_BATCH = 256
ROW_GROUP_BYTES = 32 << 20
# Approximate memory overhead per piece, in tokens, excluding its ids.
PIECE_OVERHEAD = 128


class TrainingBatch(NamedTuple):
    """A training batch. ``cu_seqlens`` spans all rows and treats padding as separate segments."""

    input_ids: np.ndarray
    position_ids: np.ndarray
    cu_seqlens: np.ndarray


def pack_best_fit(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    width: int = 4096,
    pool_tokens: int = 8 << 20,
) -> DataFrame:
    """Tokenize documents and pack them into matrix rows of exactly ``width`` ids.

    ``input_ids`` holds a row's ``n_tokens`` ids, padded with ``end_id``. ``position_ids`` resets
    to 0 at each segment and at the padding. Both are little-endian unsigned integers of two
    bytes, or four if the values require it. Segment i spans ``cu_seqlens[i]`` to
    ``cu_seqlens[i + 1]`` and starts at token offset ``doc_starts[i]`` of document ``doc_ids[i]``,
    so every document can be reconstructed. ``sequence_id`` is unique but not consecutive.

    Every document ends in ``end_id``, so a null or empty text yields only that id. Duplicate rows
    and rows with a null id are packed like any other. Equal-length pieces are packed in id order.
    """
    if width < 1:
        raise ValueError("A row needs a width of at least 1")
    definition = load_tokenizer(docs.sparkSession, tokenizer_file)
    id_dtype = _smallest_uint_dtype(
        max(end_id, open_vocabulary(definition.value).largest_id())
    )

    def pack_partition(
        documents: Iterator[tuple], first_sequence_id: int
    ) -> Iterator[tuple]:
        pieces = (
            Piece(doc_id, start, len(ids), ids[start : start + width].astype(id_dtype))
            for doc_id, ids in documents
            for start in range(0, len(ids), width)
        )
        sequences = (
            [pool[index] for index in indices]
            for pool in batch_by_weight(
                pieces, lambda piece: len(piece.ids) + PIECE_OVERHEAD, pool_tokens
            )
            for indices in best_fit_decreasing(
                [len(piece.ids) for piece in pool], width
            )
        )
        padding = np.full(width, end_id, id_dtype)
        positions = np.arange(width, dtype=_smallest_uint_dtype(width - 1))
        for sequence_id, sequence in enumerate(sequences, first_sequence_id):
            doc_ids, starts, _, segments = zip(*sequence)
            offsets = np.cumsum([0, *map(len, segments)]).tolist()
            segments = [*segments, padding[offsets[-1] :]]
            position_ids = b"".join(positions[: len(segment)] for segment in segments)
            yield sequence_id, width, offsets[-1], b"".join(
                segments
            ), position_ids, offsets, doc_ids, starts

    return map_token_ids(
        docs, definition, end_id, pack_partition, SEQUENCES_SCHEMA, SEQUENCES_PER_BATCH
    )


def write_matrices(sequences: DataFrame, folder: str) -> DataFrame:
    """Write packed rows to a new folder, one Parquet file per task, and read them back.

    Spark commits the files, so a lost executor causes no missing or duplicate rows.
    """
    options = {
        "parquet.block.size": ROW_GROUP_BYTES,
        "parquet.enable.dictionary": False,
    }
    sequences.write.options(**options).parquet(folder)
    return sequences.sparkSession.read.schema(sequences.schema).parquet(folder)


def to_training_batch(rows: pa.Table | pa.RecordBatch) -> TrainingBatch:
    """Convert one or more packed rows to the input arrays for a training step."""
    width = rows["width"][0].as_py()

    def decode_matrix(column: str) -> np.ndarray:
        data = b"".join(rows[column].to_pylist())
        return np.frombuffer(data, f"<u{len(data) // len(rows) // width}").reshape(
            -1, width
        )

    row_offsets = rows["cu_seqlens"].to_pylist()
    boundaries = {
        row * width + pos
        for row, offsets in enumerate(row_offsets)
        for pos in [*offsets, width]
    }
    return TrainingBatch(
        decode_matrix("input_ids"),
        decode_matrix("position_ids"),
        np.int32(sorted(boundaries)),
    )


def best_fit_decreasing(lengths: Sequence[int], width: int) -> list[list[int]]:
    """Bin-pack the indices of ``lengths``, longest first, each into the fullest row it fits."""
    rows: list[list[int]] = []
    open_rows = _CapacityTree(width)
    for index in sorted(range(len(lengths)), key=lambda index: -lengths[index]):
        capacity, row = open_rows.take(lengths[index]) or (width, [])
        if not row:
            rows.append(row)
        row.append(index)
        if capacity > lengths[index]:
            open_rows.put(capacity - lengths[index], row)
    return rows


class _CapacityTree:
    """A max segment tree that indexes open rows by remaining capacity."""

    def __init__(self, width: int):
        self._leaves = 1 << width.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._rows: list[list[list[int]]] = [[] for _ in range(width)]

    def put(self, capacity: int, row: list[int]) -> None:
        self._rows[capacity].append(row)
        self._refresh(capacity)

    def take(self, length: int) -> tuple[int, list[int]] | None:
        """Pop the fullest row that fits ``length`` and return its remaining capacity and the row."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        capacity = node - self._leaves
        row = self._rows[capacity].pop()
        self._refresh(capacity)
        return capacity, row

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        max_capacity = capacity if self._rows[capacity] else 0
        while node and self._largest[node] != max_capacity:
            self._largest[node] = max_capacity
            max_capacity = max(max_capacity, self._largest[node ^ 1])
            node //= 2


def _smallest_uint_dtype(max_value: int) -> str:
    return "<u2" if max_value < 1 << 16 else "<u4"
