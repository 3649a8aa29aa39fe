"""Harmonic bin packing of documents into training sequences (Lee and Lee, 1985).

Size class k holds the pieces longer than 1/(k+1) and at most 1/k of the sequence capacity, and each
of its sequences takes exactly k pieces. Classes and workers are independent, so every task packs
its own partition in a single pass, with one open sequence per class and no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from sojourn.llm.corpus import BATCH_ROWS
from sojourn.llm.tokens import map_token_ids
from sojourn.llm.vocabularies import load_tokenizer

PIECES_SCHEMA = """doc_id bigint, start bigint, length bigint, doc_tokens bigint,
    sequence_id bigint, offset bigint, ids binary"""


class Piece(NamedTuple):
    """A contiguous slice of token ids at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


def pack_harmonic(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    capacity: int = 4096,
    classes: int = 32,
    max_slack: int = 48,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` in its document, ``length``, ``doc_tokens``,
    ``sequence_id`` (unique, not consecutive), ``offset`` in that sequence, and ``ids`` as
    little-endian unsigned 32-bit integers. Each token belongs to exactly one piece.

    A document is split if it exceeds ``capacity`` or would leave more than ``max_slack`` tokens of
    its slot unused; ``max_slack=capacity`` never splits a document that fits. ``end_id`` is
    appended to every document, so a null or empty text yields only that token. Duplicate rows and
    rows with a null id are packed like any other.
    """
    if capacity < 1 or classes < 2 or max_slack < 0:
        raise ValueError("Needs capacity >= 1, classes >= 2 and max_slack >= 0")
    tokenizer_definition = load_tokenizer(docs.sparkSession, tokenizer_file)

    def pack_partition(
        documents: Iterator[tuple], first_sequence_id: int
    ) -> Iterator[tuple]:
        pieces = (
            Piece(doc_id, start, len(ids), ids[start:stop].astype("<u4"))
            for doc_id, ids in documents
            for start, stop in split_into_slots(len(ids), capacity, classes, max_slack)
        )
        sequences = build_harmonic_sequences(pieces, capacity, classes)
        for sequence_id, sequence in enumerate(sequences, first_sequence_id):
            offsets = accumulate((len(piece.ids) for piece in sequence), initial=0)
            for (doc_id, start, doc_tokens, ids), offset in zip(sequence, offsets):
                yield doc_id, start, len(
                    ids
                ), doc_tokens, sequence_id, offset, ids.tobytes()

    return map_token_ids(
        docs, tokenizer_definition, end_id, pack_partition, PIECES_SCHEMA, BATCH_ROWS
    )


def split_into_slots(
    length: int, capacity: int, classes: int, max_slack: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(start, stop)`` for each piece of a document. All but the last fill a slot exactly."""
    start = 0
    while piece_length := length - start:
        size_class = capacity // piece_length
        if (
            size_class == 0
            or size_class < classes
            and capacity // size_class - piece_length > max_slack
        ):
            piece_length = capacity // (size_class + 1)
        yield start, start + piece_length
        start += piece_length


def build_harmonic_sequences(
    pieces: Iterable[Piece], capacity: int, classes: int
) -> Iterator[list[Piece]]:
    """Pack pieces into sequences by size class.

    The last class holds all pieces of at most ``capacity / classes`` tokens and uses next-fit.
    Pieces left in open sequences at the end are repacked together using first-fit decreasing.
    """
    open_sequences: dict[int, list[Piece]] = defaultdict(list)
    last_class_space = capacity
    for piece in pieces:
        size_class = min(capacity // len(piece.ids), classes)
        if size_class == classes:
            if len(piece.ids) > last_class_space:
                yield open_sequences.pop(classes)
                last_class_space = capacity
            last_class_space -= len(piece.ids)
        open_sequences[size_class].append(piece)
        if len(open_sequences[size_class]) == size_class < classes:
            yield open_sequences.pop(size_class)
    yield from _pack_first_fit(
        [piece for sequence in open_sequences.values() for piece in sequence], capacity
    )


def _pack_first_fit(pieces: list[Piece], capacity: int) -> Iterator[list[Piece]]:
    pieces = sorted(pieces, key=lambda piece: -len(piece.ids))
    while pieces:
        sequence, deferred, free_space = [], [], capacity
        for piece in pieces:
            if len(piece.ids) <= free_space:
                sequence.append(piece)
                free_space -= len(piece.ids)
            else:
                deferred.append(piece)
        yield sequence
        pieces = deferred
