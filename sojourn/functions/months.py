"""Calendar month arithmetic and SQL functions that list the months a stay spans.

Jobs represent a month as a *month number*, ``12 * year + month - 1``, which is cheap to explode,
shuffle and compare, and format it as ``yyyy-MM`` only after aggregating.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, make_date, month, sequence, when, year

from sojourn.functions.columns import ColumnOrName, as_column
from sojourn.functions.text import BLANK

# Only the month is needed, so accept yyyy-MM-dd with any day from 01 to 31.
VISIT_DATE = r"\A(?!0000)\d{4}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])\z"

_STAY_MONTHS_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION `{name}`(check_in STRING, check_out STRING)
RETURNS ARRAY<STRING>
COMMENT 'The yyyy-MM months of a stay, from check-in to check-out'
RETURN {months}
"""

_MONTH_LIST_SQL = """CASE
    WHEN check_in RLIKE r'{date}' AND check_out RLIKE r'{date}' THEN CASE
        WHEN startswith(check_out, left(check_in, 7)) THEN array(left(check_in, 7))
        WHEN check_out < check_in THEN array()
        ELSE transform(
            sequence(
                12 * int(left(check_in, 4)) + int(substr(check_in, 6, 2)) - 1,
                12 * int(left(check_out, 4)) + int(substr(check_out, 6, 2)) - 1),
            m -> concat(lpad(string(m div 12), 4, '0'), '-', lpad(string(m % 12 + 1), 2, '0')))
    END
    WHEN {strict} AND check_in NOT RLIKE r'{blank}' AND check_out NOT RLIKE r'{blank}'
        THEN raise_error(concat('Malformed stay dates: ', check_in, ' to ', check_out))
    ELSE array()
END
"""

_VISITED_MONTHS_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION `{name}`(check_in STRING, check_out STRING)
RETURNS TABLE (month_visited STRING)
COMMENT 'A row for each yyyy-MM month of a stay, from check-in to check-out'
RETURN SELECT explode({months}) AS month_visited
"""


def month_number(date_col: ColumnOrName) -> Column:
    """Convert a date to its month number."""
    return year(date_col) * 12 + month(date_col) - 1


def month_start(number: ColumnOrName) -> Column:
    """Convert a month number to the first day of that month."""
    number = as_column(number)
    return make_date((number / 12).cast("int"), number % 12 + 1, lit(1))


def month_text(number: ColumnOrName) -> Column:
    """Format a month number as ``yyyy-MM``."""
    return format_year_month(month_start(number))


def format_year_month(date_col: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``."""
    return as_column(date_col).cast("string").substr(1, 7)


def parse_visit_month(text: ColumnOrName) -> Column:
    """Parse a check-in or check-out string into a month number, returning null if malformed.

    Only the month matters, so ``2023-02-31`` parses as February.
    """
    text = as_column(text)
    number = (
        text.substr(1, 4).try_cast("int") * 12 + text.substr(6, 2).try_cast("int") - 1
    )
    return when(text.rlike(VISIT_DATE), number)


def month_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return an inclusive range of month numbers; null if a bound is null or ``start > end``."""
    return when(as_column(start) <= as_column(end), sequence(start, end))


def register_stay_months(
    spark: SparkSession, name: str = "stay_months", *, strict: bool = False
) -> None:
    """Register the SQL function ``name(check_in, check_out)``, which lists a stay's months.

    It returns an empty array for blank dates or a reversed month range. Malformed dates also give
    an empty array, or fail the query if ``strict``. The body is SQL, so Spark inlines it.
    Spark does not allow SQL UDFs inside ``explode``: select the array first, then explode it.
    """
    spark.sql(_render_function_sql(_STAY_MONTHS_FUNCTION, name, strict))


def register_visited_months(
    spark: SparkSession, name: str = "visited_months", *, strict: bool = False
) -> None:
    """Register a table-valued version of :func:`register_stay_months`, with one row per month.

    Use it in a lateral join: ``FROM bookings, LATERAL visited_months(srch_ci, srch_co)``.
    """
    spark.sql(_render_function_sql(_VISITED_MONTHS_FUNCTION, name, strict))


def _render_function_sql(template: str, name: str, strict: bool) -> str:
    months_sql = _MONTH_LIST_SQL.format(date=VISIT_DATE, blank=BLANK, strict=strict)
    return template.format(name=name.replace("`", "``"), months=months_sql)
