"""PII detection and redaction using built-in Spark functions, without a shuffle.

A regular expression finds candidate spans, a validator such as a checksum confirms them, and
context words raise or lower their scores. Kinds with a distinctive format meet the default
threshold in any context. Those that look like ordinary numbers need a supporting word nearby.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    flatten,
    forall,
    greatest,
    least,
    left,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from sojourn.llm.corpus import doc_id, sanitized_text
from sojourn.llm.spans import between, encode_utf32, let, find_matches, redact

MIN_SCORE = 0.5
# Size of the context window before and after a span, in characters.
CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20
SUPPORT, DOUBT = 0.3, 0.2
# Context words that suggest a number or address is not PII.
NEGATIVE_CONTEXT_WORDS = (
    "version|build|isbn|serial|order|invoice|tracking|sku|dummy|sample|placeholder"
)
MIN_CARD_DIGITS, MAX_CARD_DIGITS = 14, 19
# Maps each IBAN length to the countries that use it.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}

_SPANS_TYPE = (
    "array<struct<start: int, rank: int, end: int, kind: string, score: double>>"
)


class Recognizer(NamedTuple):
    """The rules for matching, validating and scoring one kind of PII.

    ``score`` is a constant or a function of the span's value. If ``parts`` is set, it extracts
    sub-spans from each validated match, and these are reported instead of the match.
    """

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float | Callable[[Column], Column]
    support_words: str
    parts: Callable[[Column], Column] | None = None


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _weighted_digit_sum(
    digits: Column, apply_weight: Callable[[Column, Column], Column]
) -> Column:
    values = transform(split(digits, "").cast("array<int>"), apply_weight)
    return aggregate(values, lit(0), lambda total, value: total + value)


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string ends in a valid Luhn check digit."""

    def apply_weight(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return _weighted_digit_sum(reverse(digits), apply_weight) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Check whether an IBAN, given without spaces, has valid mod-97 check digits."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    rotated = concat(substr(iban, lit(5)), left(iban, lit(4)))
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(value: Column) -> Column:
    has_valid_length = F.length(_extract_digits(value)).between(
        MIN_CARD_DIGITS, MAX_CARD_DIGITS
    )
    return when(has_valid_length, passes_luhn(_extract_digits(value))).otherwise(False)


def _find_card_numbers(run: Column) -> Column:
    """Find all valid card numbers formed by consecutive whole digit groups in a matched run."""

    def build_candidate(group: Column, value: Column) -> Column:
        start = run["start"] + group["start"]
        end = start + F.length(value)
        return struct(value.alias("value"), start.alias("start"), end.alias("end"))

    def find_valid_cards(groups: Column, pattern: Column) -> Column:
        candidates = zip_with(
            groups, regexp_extract_all(run["value"], pattern, 1), build_candidate
        )
        return F.filter(candidates, lambda candidate: _is_card(candidate["value"]))

    # For every digit group, each pattern captures the n-digit candidate that starts there, or "".
    lengths = range(MIN_CARD_DIGITS, MAX_CARD_DIGITS + 1)
    patterns = lit(
        [f"(?=([0-9](?:[ -]?[0-9]){{{n - 1}}}(?![0-9])|))[0-9]++" for n in lengths]
    )
    return let(
        find_matches(run["value"], "[0-9]++"),
        lambda groups: flatten(
            transform(patterns, lambda pattern: find_valid_cards(groups, pattern))
        ),
    )


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


def _iban_pattern() -> str:
    """Build the IBAN regex, using exact country lengths where known to exclude trailing words."""
    country_patterns = (
        f"(?:{'|'.join(countries.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_LENGTHS.items()
    )
    fallback_pattern = "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
    return rf"(?=[A-Z]{{2}}[0-9])(?<![A-Za-z0-9])(?:{'|'.join([*country_patterns, fallback_pattern])})\b"


def _is_iban(value: Column) -> Column:
    iban = replace(value, lit(" "))
    return F.length(iban).between(15, 34) & passes_mod_97(iban)


def _is_routing_number(value: Column) -> Column:
    return (
        _weighted_digit_sum(
            value, lambda digit, index: digit * lit([3, 7, 1])[index % 3]
        )
        % 10
        == 0
    )


# The lookbehinds and possessive quantifiers do not change the matches. They keep matching linear
# and prevent stack overflows on long runs of digits or dots.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
        0.9,
        "e-?mail|mailto|contact|write|courriel|correo",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip,
        0.7,
        "ip|host|client|address|login",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _is_card,
        0.8,
        "card|credit|debit|visa|mastercard|amex|kreditkarte|carte|tarjeta",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _is_phone,
        0.7,
        "phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
    ),
    Recognizer(
        "iban",
        _iban_pattern(),
        _is_iban,
        0.8,
        "iban|account|bank|transfer|konto|compte|cuenta",
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda value: ~value.rlike("^(000|666|9)|-00-|0000$"),
        0.5,
        "ssn|social security|taxpayer",
    ),
    Recognizer(
        "routing",
        r"(?<![0-9])[0-9]{9}(?![0-9])",
        _is_routing_number,
        0.3,
        "routing|aba|rtn|wire",
    ),
    Recognizer(
        "tel",
        r"(?=[(0-9])(?<![0-9+)-])(?<![0-9][ .])"
        r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        lambda value: _extract_digits(value).rlike("^[2-9]..[2-9]"),
        0.3,
        "phone|tel|call|mobile|cell|fax",
    ),
    # Card numbers embedded in a longer digit run that fails validation as a whole, e.g. next to an
    # expiry date or another card. Any list of numbers has substrings that pass the Luhn check by
    # chance, so only a number without separators is reported without supporting context.
    Recognizer(
        "pan",
        rf"[0-9](?:[ -]?[0-9]){{{MIN_CARD_DIGITS},}}+",
        lambda value: ~_is_card(value),
        lambda value: when(value.rlike("[ -]"), 0.3).otherwise(0.7),
        "card|credit|debit|visa|mastercard|amex|exp|expiry|expires|cvv|cvc",
        _find_card_numbers,
    ),
)


def find_pii_spans(text: Column, *, min_score: float = MIN_SCORE) -> Column:
    """Return an array of validated PII spans, each with ``kind``, ``start``, ``end`` and ``score``.

    Spans are sorted by start offset, then by recognizer order. A match that fails validation is
    dropped entirely. Spans of the same kind never overlap, except for ``pan``: a digit run may
    contain overlapping card numbers, and all are reported. A null or empty text has no spans.
    """
    spans = concat(
        *(
            _find_scored_spans(text, recognizer, rank)
            for rank, recognizer in enumerate(RECOGNIZERS)
        )
    )
    # Every kind contains a digit or an @, so this cheap pre-check skips all searches for most prose.
    spans = when(text.rlike("[0-9@]"), spans).otherwise(array().cast(_SPANS_TYPE))
    return transform(
        sort_array(F.filter(spans, lambda span: span["score"] >= min_score)),
        lambda span: struct(
            *(span[field].alias(field) for field in ("kind", "start", "end", "score"))
        ),
    )


def find_personal_data(docs: DataFrame, *, min_score: float = MIN_SCORE) -> DataFrame:
    """Apply :func:`find_pii_spans` to each row's full text, returning ``doc_id`` and ``spans``.

    Rows are scanned independently, so duplicate rows and null ids are preserved.
    """
    spans = find_pii_spans(col("text"), min_score=min_score)
    return docs.select(doc_id(), sanitized_text()).select(
        "doc_id", spans.alias("spans")
    )


def redact_personal_data(docs: DataFrame, *, min_score: float = MIN_SCORE) -> DataFrame:
    """Replace PII in ``text`` with placeholders like ``[CARD]``, preserving all rows and columns.

    A null text stays null.
    """

    def redact_text(text: Column) -> Column:
        return let(
            find_pii_spans(text, min_score=min_score), lambda spans: redact(text, spans)
        )

    return docs.withColumn(
        "text", when(col("text").isNotNull(), let(sanitized_text(), redact_text))
    )


def _find_scored_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    def score_match(utf32_text: Column, match: Column) -> Column:
        start, end = match["start"], match["end"]
        left_context = between(
            utf32_text, greatest(start - CONTEXT_BEFORE, lit(0)), start
        )
        context = concat_ws(
            " ", left_context, between(utf32_text, end, end + CONTEXT_AFTER)
        )
        has_support_word, has_negative_word = (
            context.rlike(rf"(?iU)\b(?:{words})\b").cast("int")
            for words in (recognizer.support_words, NEGATIVE_CONTEXT_WORDS)
        )
        base_score = (
            recognizer.score(match["value"])
            if callable(recognizer.score)
            else recognizer.score
        )
        score = least(
            F.round(
                base_score + SUPPORT * has_support_word - DOUBT * has_negative_word, 2
            ),
            lit(1),
        )
        return struct(start, lit(rank), end, lit(recognizer.kind), score)

    def score_if_nonempty(matches: Column) -> Column:
        spans = let(
            encode_utf32(text),
            lambda utf32_text: transform(
                matches, lambda match: score_match(utf32_text, match)
            ),
        )
        return when(size(matches) > 0, spans)

    candidates = find_matches(text, recognizer.pattern)
    valid_matches = F.filter(
        candidates, lambda match: recognizer.confirms(match["value"])
    )
    if recognizer.parts:
        valid_matches = flatten(transform(valid_matches, recognizer.parts))
    return coalesce(
        let(valid_matches, score_if_nonempty).cast(_SPANS_TYPE),
        array().cast(_SPANS_TYPE),
    )
