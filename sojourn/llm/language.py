"""Language identification with hyperdimensional vectors (Joshi, Halseth and Kanerva, 2016).

Every letter has a fixed random vector of +1 and -1. A trigram is encoded by rotating its letter
vectors by position and multiplying them (*binding*). A text profile is the sum of its trigram
vectors (*bundling*), a language prototype is the sum of its text profiles, and the two are compared
by cosine similarity. Vectors are stored as bits, so multiplication is XOR.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct

from sojourn.llm.corpus import (
    doc_id,
    map_rows,
    text_hash,
    sanitized_text,
    exclude_documents,
)

UNDETERMINED = "und"
DIMENSIONS = 2048
MIN_SCORE, MIN_LEAD = 0.05, 0.15
# More distinct labels than this indicates bad data and would not fit in task memory.
MAX_LANGUAGES = 2000
# Below this score, a text is too short to distinguish mixed languages from noise.
CONFIDENT_SCORE = 0.45
# With fewer letters than this, a text can score as low in its own language as in an unknown one.
MIN_CONFIDENT_LETTERS = 32
# Trigrams in long texts are counted in blocks of this many characters.
BLOCK_CHARACTERS = 1 << 20

# Fixed-point scale. Profiles are summed as integers so that the result is order-independent.
_UNIT = 1 << 20
_CODE_BITS = 21
_SPACE = ord(" ")


class LanguageModel(NamedTuple):
    """The trained ``languages`` in alphabetical order, with a unit prototype vector for each."""

    languages: list[str]
    prototypes: np.ndarray


def train_language_model(
    docs: DataFrame, *, dimensions: int = DIMENSIONS
) -> LanguageModel:
    """Train one prototype per ``lang`` from each document's full ``text``, weighting rows equally.

    Rows with a null ``lang`` or no letters are ignored; if none remain, the model has no languages.
    Each task emits one partial sum per language, regardless of how many documents it has.
    """
    if dimensions < 192 or dimensions % 64:
        raise ValueError("dimensions must be a multiple of 64, and at least 192")

    def sum_profiles(rows: Iterator[tuple]) -> Iterator[tuple]:
        profiler = TextProfiler(dimensions)
        sums = defaultdict(lambda: np.zeros(dimensions, np.int64))
        for language, text in rows:
            if (profile := profiler.profile(text)) is not None:
                sums[language] += (profile * _UNIT).astype(np.int64)
            _validate_language_count(len(sums))
        yield from sums.items()

    labelled_docs = docs.select(col("lang").cast("string"), sanitized_text()).dropna()
    totals = (
        map_rows(labelled_docs, sum_profiles, "lang string, vector array<bigint>")
        .select("lang", posexplode("vector").alias("at", "value"))
        .groupBy("lang", "at")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("at", "value")))["value"].alias("vector"))
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    _validate_language_count(len(totals))
    vectors = np.array([row.vector for row in totals], float).reshape(-1, dimensions)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return LanguageModel([row.lang for row in totals], vectors / norms)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = MIN_SCORE,
    min_lead: float = MIN_LEAD,
) -> DataFrame:
    """Predict each row's language, returning ``doc_id``, ``lang_pred``, ``score`` and ``rejected``.

    The score is the cosine similarity, floored at 0; ties are broken alphabetically. Each row is
    classified independently on its full text, so duplicate rows are preserved.
    A text is rejected in three cases:

    - It is null or has no letters. It is labelled ``und`` with a score of 0.
    - It scores below ``min_score``. An unknown script scores 0, +/- about ``1 / sqrt(dimensions)``.
      A word or two in any language can score just as low, so very short texts are exempt.
    - It mixes languages evenly: its margin over the runner-up is less than ``min_lead`` times the
      margin expected of a monolingual text.

    A model with no languages labels every text ``und`` and rejects only the first case.
    """
    return _classify_documents(docs, model, min_score, min_lead).drop("variant")


def drop_rejected(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = MIN_SCORE,
    min_lead: float = MIN_LEAD,
) -> DataFrame:
    """Filter out the rows that :func:`identify_languages` rejects, preserving all columns.

    Each row is classified on its own text, even if its id is duplicated or null.
    """
    return exclude_documents(
        docs, _classify_documents(docs, model, min_score, min_lead).filter("rejected")
    )


def _classify_documents(
    docs: DataFrame, model: LanguageModel, min_score: float, min_lead: float
) -> DataFrame:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def classify_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        languages, prototypes = broadcast_model.value
        profiler = TextProfiler(prototypes.shape[1])
        for *key, text in rows:
            profile = profiler.profile(text)
            if profile is None or not languages:
                yield *key, UNDETERMINED, 0.0, profile is None
            else:
                best_index, score, margin = _find_closest_prototype(prototypes, profile)
                is_mixed = score >= CONFIDENT_SCORE and margin < min_lead
                is_unknown = score < min_score and _has_min_letters(
                    text, MIN_CONFIDENT_LETTERS
                )
                yield *key, languages[best_index], score, is_unknown or is_mixed

    schema = "doc_id bigint, variant bigint, lang_pred string, score double, rejected boolean"
    return map_rows(
        docs.select(doc_id(), text_hash(), sanitized_text()), classify_partition, schema
    )


def letter_vector(code_point: int, dimensions: int) -> np.ndarray:
    """Return a code point's random bit vector as 64-bit words, deterministic across processes."""
    return np.random.PCG64(code_point).random_raw(dimensions // 64)


def _find_closest_prototype(
    prototypes: np.ndarray, profile: np.ndarray
) -> tuple[int, float, float]:
    """Return the closest prototype's index, score, and margin relative to a monolingual text's."""
    similarities = prototypes @ profile
    best, *others = np.argsort(-similarities, kind="stable")[:2]
    runner_up = others[0] if others else best
    expected_margin = similarities[best] * (
        1 - prototypes[best] @ prototypes[runner_up]
    )
    margin = (
        (similarities[best] - similarities[runner_up]) / expected_margin
        if expected_margin > 1e-9
        else 1.0
    )
    return best, min(max(float(similarities[best]), 0.0), 1.0), float(margin)


def _has_min_letters(text: str, count: int) -> bool:
    return any(islice(filter(str.isalpha, text), count - 1, None))


def _validate_language_count(n_languages: int) -> None:
    if n_languages > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} different values"
        )


class TextProfiler:
    """Encodes texts as profile vectors. Letters get ids when first seen; id 0 is the separator."""

    def __init__(self, dimensions: int):
        self._dimensions = dimensions
        self._numbers = np.full(0x110000, -1, np.int64)
        self._rotated = self._rotations([_SPACE])

    def profile(self, text: str) -> np.ndarray | None:
        """Encode a text as a unit vector, or return None if it has no letters.

        Letters are lowercased, and each run of non-letters collapses to one separator. Trigrams are
        weighted by the rounded square root of their count, so repeated words do not dominate.
        """
        trigrams, counts = self._count(f" {text.lower()} ")
        if not len(trigrams):
            return None
        trigrams = np.repeat(trigrams, np.rint(np.sqrt(counts)).astype(np.intp))
        letter_ids = [
            trigrams >> (_CODE_BITS * offset) & (1 << _CODE_BITS) - 1
            for offset in range(3)
        ]
        bit_counts = np.zeros(self._dimensions, np.int32)
        # Batches of 255 can be summed as uint8 without overflow, which is several times faster.
        for start in range(0, len(trigrams), 255):
            last, middle, first = (
                vectors.take(ids[start : start + 255], axis=0)
                for vectors, ids in zip(self._rotated, letter_ids)
            )
            bits = np.unpackbits((first ^ middle ^ last).view(np.uint8), axis=1)
            bit_counts += bits.sum(axis=0, dtype=np.uint8)
        text_vector = 2.0 * bit_counts - len(trigrams)
        return text_vector / np.linalg.norm(text_vector)

    def _count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's distinct trigrams, each as three packed letter ids, and their counts."""
        letter_ids, trigrams, counts = (np.empty(0, np.int64),) * 3
        for start in range(0, len(text), BLOCK_CHARACTERS):
            letter_ids = np.append(
                letter_ids[-2:], self._spell(text[start : start + BLOCK_CHARACTERS])
            )
            letter_ids = letter_ids[
                np.append(True, letter_ids[1:] | letter_ids[:-1] > 0)
            ]
            new_trigrams = (
                letter_ids[:-2] << 2 * _CODE_BITS
                | letter_ids[1:-1] << _CODE_BITS
                | letter_ids[2:]
            )
            new_trigrams, new_counts = np.unique(new_trigrams, return_counts=True)
            if len(trigrams):
                new_trigrams, inverse = np.unique(
                    np.append(trigrams, new_trigrams), return_inverse=True
                )
                new_counts = np.bincount(inverse, np.append(counts, new_counts))
            trigrams, counts = new_trigrams, new_counts
        return trigrams, counts

    def _spell(self, text: str) -> np.ndarray:
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        letter_ids = self._numbers.take(codes)
        if letter_ids.min() >= 0:
            return letter_ids
        unseen_codes = np.unique(codes[letter_ids < 0]).tolist()
        self._numbers[unseen_codes] = 0
        if letters := [code for code in unseen_codes if chr(code).isalpha()]:
            self._numbers[letters] = self._rotated.shape[1] + np.arange(len(letters))
            self._rotated = np.concatenate(
                [self._rotated, self._rotations(letters)], axis=1
            )
        return self._numbers.take(codes)

    def _rotations(self, letters: list[int]) -> np.ndarray:
        """Return the letter vectors rotated for the last, middle and first trigram positions."""
        vectors = np.array(
            [letter_vector(letter, self._dimensions) for letter in letters]
        )
        return np.array([np.roll(vectors, offset, axis=1) for offset in range(3)])
