"""Date parsing and arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    rint,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)

from sojourn.functions.columns import ColumnOrName, as_column

# Accepted date formats. Year 0000 is rejected because it is not a valid calendar year.
STRICT_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
LOOSE_DATE = r"(?s)\A\s*(?!0000)\d{4}(?:-\d\d?(?:-\d\d?(?:[ T].*)?)?)?\s*\z"

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 1440 * MICROS_PER_MINUTE


def strict_date(text: ColumnOrName) -> Column:
    """Parse a date in exactly ``yyyy-MM-dd`` format, returning null if invalid."""
    text = as_column(text)
    return when(text.rlike(STRICT_DATE), text.try_cast("date"))


def loose_date(text: ColumnOrName) -> Column:
    """Parse ``yyyy``, ``yyyy-m`` or ``yyyy-m-d`` as a date, returning null if invalid.

    Surrounding whitespace is ignored, as is anything after a space or ``T`` that follows
    the day. A missing month or day defaults to 1.
    """
    text = as_column(text)
    # Check the strict pattern first: it is cheaper and matches nearly all dates.
    return when(text.rlike(STRICT_DATE) | text.rlike(LOOSE_DATE), text.try_cast("date"))


def utc_day(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    micros = unix_micros(instant)
    midnight_micros = micros - pmod(micros, lit(MICROS_PER_DAY))
    return date_from_unix_date(rint(midnight_micros / MICROS_PER_DAY).cast("int"))


def utc_midnight(day: ColumnOrName) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return timestamp_micros(unix_date(day) * MICROS_PER_DAY)
