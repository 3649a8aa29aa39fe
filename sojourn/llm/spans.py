"""Column expressions for finding, formatting and redacting text spans.

A span is a struct with a ``kind``, a ``start`` and an exclusive ``end`` in code points. All
expressions operate on a single row and run in roughly linear time regardless of the span count.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    call_function,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    upper,
    when,
)

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often it is referenced."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan (e.g. running sum or max), doubling the stride each pass."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def run_scan(initial: Column) -> Column:
        last_step = log2(greatest(size(initial), lit(1))).cast("int")
        return aggregate(sequence(lit(0), last_step), initial, scan_step)

    return let(values.cast("array<int>"), run_scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Find the leftmost non-overlapping matches of a pattern, which must not match an empty string.

    Each match has a ``value``, ``start`` and ``end``. Returns null if there are no matches.
    """

    def add_offsets(values: Column, gaps: Column) -> Column:
        lengths = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return transform(
            prefix_scan(lengths, lambda acc, x: acc + x),
            lambda end, i: struct(
                values[i].alias("value"),
                (end - length(values[i])).alias("start"),
                end.alias("end"),
            ),
        )

    def build_matches(values: Column) -> Column:
        matches = let(split(text, pattern), lambda gaps: add_offsets(values, gaps))
        return when(size(values) > 0, matches)

    return let(regexp_extract_all(text, lit(pattern), 0), build_matches)


def encode_utf32(text: Column) -> Column:
    """Encode text as UTF-32 (four bytes per character) for use with :func:`between`."""
    return encode(text, "UTF-32")


def between(encoded: Column, start: Column, stop: Column) -> Column:
    """Return a substring of :func:`encode_utf32` output without scanning the preceding text."""
    # Prepend a byte order mark, or decoding would strip a leading U+FEFF from the substring.
    substring = F.substring(encoded, 4 * start + 1, 4 * (stop - start))
    return decode(concat(lit(_BYTE_ORDER_MARK), substring), "UTF-32")


def redact(text: Column, spans: Column) -> Column:
    """Replace spans, which must be sorted by start, with a label for their kind, e.g. ``[EMAIL]``.

    Overlapping spans become one label. Text without spans, including null, is returned unchanged.
    """

    def replace_spans(encoded: Column, max_ends: Column) -> Column:
        def render_span(span: Column, i: Column) -> Column:
            label = concat(lit("["), upper(span["kind"]), lit("]"))
            preceding_text = between(encoded, max_ends[i], span["start"])
            return when(span["start"] >= max_ends[i], concat(preceding_text, label))

        trailing_text = between(encoded, element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, render_span), ""), trailing_text)

    encoded = encode_utf32(text)
    ends = prefix_scan(array_prepend(spans["end"], 0), greatest)
    redacted = let(
        encoded, lambda data: let(ends, lambda max_ends: replace_spans(data, max_ends))
    )
    return when(size(spans) > 0, redacted).otherwise(text)


def filter_by_kind(spans: Column, *kinds: str) -> Column:
    """Return the spans whose kind is in ``kinds``."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")
