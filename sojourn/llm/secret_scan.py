"""Secret detection that uses compressibility to tell credentials from identifiers and words.

A *candidate* is a string in a sensitive context: assigned to a name such as ``auth_key``, used as a
bearer token or embedded in a URL. Its *novelty* is the bytes per character that it adds to the
Zstandard-compressed size of the surrounding code, using a dictionary of identifiers. Names and
placeholders reuse substrings from the context or dictionary, so they compress well. A generated
secret costs about as much as a random string of the same length and alphabet in that context.
"""

import hashlib
import re
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count_distinct,
    desc,
    explode,
    lit,
    lower,
    regexp_extract_all,
)

from sojourn.llm.corpus import doc_id, map_rows, sanitized_text

# Minimum novelty for a candidate to be reported, as a fraction of a random string's novelty.
MIN_NOVELTY = 0.7
# Compressed sizes are discrete, so the baseline is the minimum cost of this many random strings.
RANDOM_DRAWS = 8
# Removing a value from a regular list has its own cost, which can push any novelty to zero. The
# margin below the baseline is therefore a fraction of at least this novelty, that of a hex digit.
MIN_RANDOM_NOVELTY = 0.5
# Characters of context on each side of a candidate.
CONTEXT_CHARS = 512
# On inputs this short, higher levels skip matches that this level finds.
COMPRESSION_LEVEL = 8
NOVEL = "novel"

# Patterns reported regardless of novelty, as (kind, pattern, minimum value length). The value is
# the pattern's capture group.
KNOWN_SECRET_PATTERNS = (
    (
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 16),
    ("hex", r"([0-9a-f]{32,})", 32),
)
# Text preceding a candidate: assignment to a sensitive name, an HTTP auth scheme or a URL username.
SENSITIVE_CONTEXT_PATTERNS = (
    r"""(?:pass(?:w|phrase)|pwd|secret|token|key|auth|credential|signature|cookie|session|salt)"""
    r"""[\w.-]{0,40}+["'\]]{0,2}[ \t]{0,40}+(?:=>|:=|[:=])[ \t]{0,40}+["']?""",
    r"(?:bearer|authorization\W{1,4}basic) ",
    r"://[\w.%-]{1,64}+:",
)
MIN_LENGTH = 12
CANDIDATE_PATTERN = rf"[A-Za-z0-9+/_.=~!#$%^*-]{{{MIN_LENGTH},}}"
# Words commonly used in identifiers and placeholders.
COMMON_IDENTIFIERS = """
    access account address admin application argument authentication authorization bearer
    certificate changeme client configuration connection constant context cookie credentials
    current database default description development dummy encrypted environment example
    function generate header here identifier information insert internal manager message name
    number options parameter password placeholder private production properties provider public
    redacted refresh replace request required resource response sample secret security self
    server service session settings signature storage string system test token undefined username
    value variable your
""".split()
# The compressor does not match in the last bytes of its input; padding keeps candidates out of them.
_PADDING = bytes(32)
# A substring with a single alphabet: a long hex number, or any other alphanumeric run.
_HEX_NUMBER = f"[0-9A-Fa-f]{{{MIN_LENGTH},}}"
_PIECE = f"{_HEX_NUMBER}|(?:(?!{_HEX_NUMBER})[0-9A-Za-z])++"


class Finding(NamedTuple):
    """A detected secret, with its offsets in code points and the novelty of its value."""

    kind: str
    start: int
    end: int
    novelty: float


def learn_identifiers(docs: DataFrame, *, size: int = 4096) -> list[str]:
    """Return the ``size`` words that appear in the most distinct identifiers in the corpus.

    Identifiers are snake_case or camelCase compounds. Each counts once, and a word must appear in
    at least three, so a secret cannot enter the dictionary just by being copied often.
    """
    identifier_pattern = (
        r"(?<!\w)[A-Za-z][a-z]++(?:[A-Z][a-z]++|_[A-Za-z][a-z]++)++(?!\w)"
    )
    names = docs.select(
        explode(regexp_extract_all(sanitized_text(), lit(identifier_pattern), 0))
    )
    parts = regexp_extract_all("name", lit("[A-Za-z][a-z]{3,30}"), 0)
    words = names.toDF("name").distinct().select("name", explode(parts).alias("word"))
    counts = words.groupBy(lower("word").alias("word")).agg(
        count_distinct("name").alias("n")
    )
    return [
        row.word
        for row in counts.filter("n >= 3").orderBy(desc("n"), "word").take(size)
    ]


def find_secrets(
    docs: DataFrame,
    identifiers: Sequence[str] = (),
    *,
    min_novelty: float = MIN_NOVELTY,
) -> DataFrame:
    """Scan each row for secrets and return its ``doc_id`` and ``spans``.

    Each span has a ``kind``, ``start``, exclusive ``end`` and ``novelty``. Known patterns are always
    reported. Any other candidate is reported as ``novel`` if it reaches ``min_novelty`` times the
    novelty of a comparable random string. Spans are sorted by start, then by kind in pattern order.
    ``identifiers`` extends the built-in dictionary. Texts are scanned in full; null or empty texts
    have no spans. Duplicate rows and null ids are preserved.
    """

    def scan_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        scanner = SecretScanner(identifiers, min_novelty)
        return ((doc, scanner.scan(text)) for doc, text in rows)

    spans_field = (
        "spans array<struct<kind: string, start: int, end: int, novelty: double>>"
    )
    return map_rows(
        docs.select(doc_id(), sanitized_text()),
        scan_partition,
        f"doc_id bigint, {spans_field}",
    )


class SecretScanner:
    """Scans texts for secrets, reusing one compressor with a precomputed dictionary."""

    def __init__(
        self, identifiers: Sequence[str] = (), min_novelty: float = MIN_NOVELTY
    ):
        self._min_novelty = min_novelty
        self._known = [
            (kind, re.compile(pattern, re.A), min_length)
            for kind, pattern, min_length in KNOWN_SECRET_PATTERNS
        ]
        self._candidate = re.compile(
            f"(?i:{'|'.join(SENSITIVE_CONTEXT_PATTERNS)})({CANDIDATE_PATTERN})", re.A
        )

        # Shorter match offsets are cheaper to encode, so put the most common words last.
        words = [*reversed(identifiers), *COMMON_IDENTIFIERS]
        case_variants = "".join(
            f"_{word}_{word.upper()}_{word.title()}" for word in words
        )
        dictionary = zstandard.ZstdCompressionDict(
            case_variants.encode(), zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(level=COMPRESSION_LEVEL)
        self._compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, write_content_size=False
        )

    def scan(self, text: str) -> list[Finding]:
        """Return all findings in a text, sorted by start offset."""
        findings = [
            Finding(kind, *match.span(), self.novelty(text, *match.span(1)))
            for kind, pattern, min_length in self._known
            for match in pattern.finditer(text)
            if len(match[1]) >= min_length
        ]
        known_starts = {finding.end: finding.start for finding in reversed(findings)}
        for match in self._candidate.finditer(text):
            start, end = match.span(1)
            if known_starts.get(end, end) > start:
                novelty = self.novelty(text, start, end)
                if self._is_novel(text, start, end, novelty):
                    findings.append(Finding(NOVEL, start, end, novelty))
        return sorted(findings, key=lambda finding: finding.start)

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the compressed bytes per character that a span adds to its context.

        Copies of the span are removed from the context; otherwise a secret used twice would
        compress well and go undetected.
        """
        return self._cost(text[start:end], *_get_context(text, start, end))

    def _is_novel(self, text: str, start: int, end: int, novelty: float) -> bool:
        """Check whether a span's novelty is close to a random string's in the same context."""
        # Even a random string costs at most one byte per character when stored uncompressed.
        if novelty >= self._min_novelty:
            return True
        value = text[start:end]
        context = _get_context(text, start, end)
        # Words cost nearly as much as random letters, so halve the margin if there are no digits.
        margin = (1 - self._min_novelty) / (1 if re.search("[0-9]", value) else 2)
        prefix_len = _shared_prefix_length(value, " ".join(context))
        samples = (
            value[:prefix_len] + _random_like(value[prefix_len:], seed)
            for seed in range(RANDOM_DRAWS)
        )
        costs = (self._cost(sample, *context) for sample in samples)
        return any(
            cost - novelty <= margin * max(cost, MIN_RANDOM_NOVELTY) for cost in costs
        )

    def _cost(self, value: str, before: str, after: str) -> float:
        return (self._size(before + value + after) - self._size(before + after)) / len(
            value
        )

    def _size(self, text: str) -> int:
        return len(self._compressor.compress(text.encode() + _PADDING))


def _get_context(text: str, start: int, end: int) -> tuple[str, str]:
    value = text[start:end]
    window_size = CONTEXT_CHARS + end - start
    before = text[max(start - window_size, 0) : start].replace(value, "")[
        -CONTEXT_CHARS:
    ]
    return before, text[end : end + window_size].replace(value, "")[:CONTEXT_CHARS]


def _shared_prefix_length(value: str, context: str) -> int:
    """Return the length of the longest prefix also in the context, such as a key issuer's prefix.

    Returns 0 if there is none, or if the remainder is too short to be a candidate itself.
    """
    length = next((i for i in range(len(value)) if value[: i + 1] not in context), 0)
    return length if len(value) - length >= MIN_LENGTH else 0


def _random_like(value: str, seed: int) -> str:
    """Deterministically resample each alphanumeric run of a value from that run's alphabet."""
    random_bytes = hashlib.shake_128(f"{seed} {value}".encode()).digest(len(value))

    def resample(match: re.Match) -> str:
        chars = set(match[0])
        letters = (
            "abcdef" if chars.issubset(string.hexdigits) else string.ascii_lowercase
        )
        charsets = (string.digits, letters, letters.upper())
        alphabet = "".join(
            charset for charset in charsets if not chars.isdisjoint(charset)
        )
        return "".join(
            alphabet[byte % len(alphabet)]
            for byte in random_bytes[slice(*match.span())]
        )

    return re.sub(_PIECE, resample, value)
