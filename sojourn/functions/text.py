"""Parse and normalize join keys from free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    java_method,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    trim,
    when,
)

from sojourn.functions.columns import ColumnOrName, as_column

# In Java regexes, \s and \d match ASCII characters only.
BLANK = r"\A\s*\z"
PLAIN_NUMBER = r"\A\d{1,18}\z"
HOTEL_ID_PATTERN = r"\A\s*+([+-]?\d++)(?:\.\d*+)?\s*+\z"


def is_blank(text: ColumnOrName) -> Column:
    """Return whether a string is null, empty or only whitespace."""
    text = as_column(text)
    return text.isNull() | text.rlike(BLANK)


def hotel_number(text: ColumnOrName) -> Column:
    """Parse a string as a 64-bit hotel id, returning null if invalid.

    Padding, a sign, leading zeros and decimals are allowed: ``' 012 '``, ``'+12'`` and
    ``'12.7'`` all parse as 12, while ``'H-12'`` and ``'1e3'`` return null.
    """
    text = as_column(text)
    # Fast path: nearly all ids are plain digits, and matching is much cheaper than extracting.
    digits = when(text.rlike(PLAIN_NUMBER), text)
    return digits.otherwise(regexp_extract(text, HOTEL_ID_PATTERN, 1)).try_cast(
        "bigint"
    )


def match_key(text: ColumnOrName) -> Column:
    """Normalize a name or address into a key for matching listings; return null if blank.

    The key is lowercase Unicode NFC with whitespace trimmed and collapsed. Spark has no NFC
    function, so this calls its bundled ICU library, which keeps execution in the JVM.
    """
    trimmed = trim(regexp_replace(text, r"\s+", " "))
    normalized = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), trimmed, lit(False)
    )
    return when(~is_blank(text), lower(normalized))
