"""A common interface and text splitting rules for ``tokenizers`` and SentencePiece files.

A *safe boundary* is a position that no token can span, and a *segment* is the text between two of
them. Concatenating the token ids of a text's segments gives the token ids of the full text.
"""

import os
import re
from collections.abc import Sequence
from pathlib import Path
from typing import Protocol

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

# Matches a word of Latin letters, which covers most segments.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


class Vocabulary(Protocol):
    """The tokenizer interface used for token counting and sequence packing.

    ``lead`` is prepended to every non-empty text before splitting.
    """

    lead: str
    special_strings: Sequence[str]

    def largest_id(self) -> int:
        """Return the largest token id the tokenizer can produce."""

    def safe_boundaries(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the UTF-8 bytes after which it is safe to split."""

    def encode_texts(self, texts: list[str]) -> list[list[int]]:
        """Encode a batch of full texts without added tokens, truncation or padding."""

    def encode_segments(self, segments: list[str]) -> list[list[int]]:
        """Encode a batch of segments as they would be encoded within their full texts."""


def load_tokenizer(spark: SparkSession, file: str) -> Broadcast:
    """Broadcast a tokenizer file, either a SentencePiece ``.model`` or ``tokenizers`` JSON.

    A bare file name is looked up in TOKENIZER_DIR.
    """
    path = Path(file)
    if not os.path.dirname(file):
        path = Path(os.environ.get("TOKENIZER_DIR", "."), file)
    definition = (
        path.read_bytes() if path.suffix == ".model" else path.read_text("utf-8")
    )
    return spark.sparkContext.broadcast(definition)


def open_vocabulary(definition: str | bytes) -> Vocabulary:
    """Build a vocabulary from the definition broadcast by :func:`load_tokenizer`."""
    return (
        SentencePieceVocabulary if isinstance(definition, bytes) else WordVocabulary
    )(definition)


class WordVocabulary:
    """A :class:`Vocabulary` for a ``tokenizers`` file that pre-tokenizes text into words."""

    lead = ""

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spelling = _build_plain_char_map(self._tokenizer)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.special_strings = [token.content for token in added_tokens]

    def largest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def safe_boundaries(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of word boundaries.

        These fall between a visible character and a following space or line break, between a
        letter and a digit or punctuation, and between a single line break and the next word.
        """
        starts_visible, ends_visible = _find_visible_char_boundaries(data)
        lowercase = data | 0x20
        ends_letter = (lowercase >= ord("a")) & (lowercase <= ord("z"))
        # Characters with this lead byte are accented letters, except for × and ÷.
        ends_letter[1:] |= (data[:-1] == 0xC3) & (lowercase[1:] != 0xB7)
        # These lead bytes start Chinese characters. Chinese has its own full stop and no spaces.
        ends_letter[2:] |= (data[:-2] >= 0xE5) & (data[:-2] <= 0xE8)
        starts_non_letter = (data >= ord("!")) & (data <= ord("9")) & (data != ord("'"))
        starts_non_letter[:-2] |= (
            (data[:-2] == 0xE3) & (data[1:-1] == 0x80) & (data[2:] == 0x82)
        )
        line_break = data == ord("\n")
        is_boundary = np.zeros(len(data), bool)
        is_boundary[:-1] = ends_visible[:-1] & (line_break | (data == ord(" ")))[1:]
        is_boundary[:-1] |= ends_letter[:-1] & starts_non_letter[1:]
        is_boundary[1:-1] |= ends_visible[:-2] & line_break[1:-1] & starts_visible[2:]
        return is_boundary

    def encode_texts(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def encode_segments(self, segments: list[str]) -> list[list[int]]:
        """Encode segments, passing plain words directly to the model, which is 3x faster."""
        if not self._spelling:
            return self.encode_texts(segments)
        non_plain = [
            segment for segment in segments if not _PLAIN_WORD.fullmatch(segment)
        ]
        encoded = dict(zip(non_plain, self.encode_texts(non_plain)))
        tokenize = self._tokenizer.model.tokenize
        return [
            (
                encoded[segment]
                if segment in encoded
                else [token.id for token in tokenize(segment.translate(self._spelling))]
            )
            for segment in segments
        ]


class SentencePieceVocabulary:
    """A :class:`Vocabulary` for a SentencePiece model, where a space starts a new token.

    Most models prepend a space to the text. Using that space as ``lead`` makes every segment
    start with one, so the first word needs no special handling.
    """

    special_strings = ()

    def __init__(self, definition: bytes):
        self._processor = SentencePieceProcessor(model_proto=definition)
        self.lead = "" if self._processor.normalize("a") == "a" else " "

    def largest_id(self) -> int:
        return self._processor.vocab_size() - 1

    def safe_boundaries(self, data: np.ndarray) -> np.ndarray:
        """Mark a boundary before each single space between two visible characters."""
        starts_visible, ends_visible = _find_visible_char_boundaries(data)
        is_boundary = np.zeros(len(data), bool)
        is_boundary[:-2] = (
            ends_visible[:-2] & (data[1:-1] == ord(" ")) & starts_visible[2:]
        )
        return is_boundary

    def encode_texts(self, texts: list[str]) -> list[list[int]]:
        return self._processor.encode(texts, num_threads=1)

    def encode_segments(self, segments: list[str]) -> list[list[int]]:
        return self.encode_texts(
            [segment.removeprefix(self.lead) for segment in segments]
        )


def _find_visible_char_boundaries(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the first and last UTF-8 bytes of visible characters.

    Characters that share a lead byte with any whitespace character do not count as visible.
    """
    one_byte = (data > 0x20) & (data < 0x7F)
    two_bytes = (data >= 0xC3) & (data <= 0xDF)
    three_bytes = (data == 0xE0) | (data >= 0xE4) & (data <= 0xEF)
    ends = one_byte.copy()
    ends[1:] |= two_bytes[:-1]
    ends[2:] |= three_bytes[:-2]
    return one_byte | two_bytes | three_bytes, ends


def _build_plain_char_map(tokenizer: Tokenizer) -> list[str] | None:
    """Build a translation table from plain-word code points to the tokenizer model's input.

    Returns None unless the tokenizer leaves plain words unsplit and maps them per character.
    """
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if not tokenizer.pre_tokenizer or any(
        _PLAIN_WORD.fullmatch(t.content) for t in added_tokens
    ):
        return None

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    characters = list(map(chr, range(256)))
    char_map = ["".join(pre_tokenize(character)) for character in characters]
    letters = "".join(filter(_PLAIN_WORD.fullmatch, characters))
    probes = (letters, f" {letters[::-1]}")
    return (
        char_map
        if all(pre_tokenize(text) == [text.translate(char_map)] for text in probes)
        else None
    )
