"""Visits per hotel and month, where a stay counts in every month that it overlaps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode_outer, when

from sojourn.functions.months import (
    month_range,
    month_text,
    register_stay_months,
    register_visited_months,
)
from sojourn.functions.text import is_blank
from sojourn.operators.ordering import number_rows, top_per_group
from sojourn.plans.stays import visit_rank_order, count_monthly_visits, with_visit_span
from sojourn.sources.feeds import read_feed
from sojourn.sources.scratch import materialize_with_count
from sojourn.sources.warehouse import Warehouse

RANK_TABLE = "hotel_months_count"
MALFORMED_TABLE = "bookings_malformed_dates"
# Beyond this many hotel-months, a month is no longer sorted in a single task.
PLAIN_RANKING_ROWS = 1_000_000

BOOKING_MONTHS_SQL = """
SELECT booking_id, hotel_id, month_visited, position + 1 AS month_number
FROM (SELECT booking_id, hotel_id, stay_months(srch_ci, srch_co) AS months FROM {bookings})
LATERAL VIEW OUTER posexplode(months) AS position, month_visited
WHERE month_visited IS NOT NULL
"""

CARRYOVER_VISITS_SQL = """
SELECT hotel_id, month_visited, count(*) AS visit_count,
    count_if(NOT startswith(srch_ci, month_visited)) AS carried_in,
    count_if(NOT startswith(srch_co, month_visited)) AS carried_out
FROM {bookings}, LATERAL visited_months(srch_ci, srch_co)
GROUP BY hotel_id, month_visited
"""


class MalformedDatesError(ValueError):
    """Raised in strict mode when a booking date cannot be parsed to a month."""


def select_rank_columns(ranked: DataFrame) -> DataFrame:
    """Project ranked visit counts to the schema used for storage and reporting."""
    month = month_text("month").alias("month_visited")
    return ranked.select("hotel_id", month, "visit_count", col("rank").cast("int"))


def rank_all_hotels(
    counts: DataFrame, month: str = "month", *, size: int | None = None
) -> DataFrame:
    """Add every hotel's ``rank`` within its ``month``.

    The ranking strategy depends on the row count. Unless ``size`` gives an upper bound, the input
    is materialized and counted.
    """
    if size is None:
        counts, size = materialize_with_count(counts)
    return number_rows(
        counts, [month], visit_rank_order(), "rank", hot=size > PLAIN_RANKING_ROWS
    )


def rank_top_hotels(counts: DataFrame, count: int = 10) -> DataFrame:
    """Keep each month's top ``count`` hotels, with their ``rank``, without ranking the others."""
    return top_per_group(counts, ["month"], visit_rank_order(), count)


def busiest_hotels(ranks: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` rows per month of a rank table, ordered by month and rank."""
    return ranks.filter(col("rank") <= count).orderBy("month_visited", "rank")


def store_visit_ranks(
    warehouse: Warehouse, bookings: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Overwrite the table ``hotel_months_count`` and read it back.

    Bookings with a malformed date are quarantined in ``bookings_malformed_dates``. If ``strict``,
    they raise :class:`MalformedDatesError` instead, before any table changes.
    """
    diagnostic_columns = [
        name
        for name in ("booking_id", "srch_ci", "srch_co")
        if name in bookings.columns
    ]
    all_counts, size = materialize_with_count(
        _count_visits_and_malformed(bookings, diagnostic_columns)
    )
    has_month = col("month").isNotNull()
    counts = all_counts.filter(has_month).select(
        "hotel_id", "month", col("count").alias("visit_count")
    )
    malformed = all_counts.filter(~has_month).select(
        *diagnostic_columns, "hotel_id", col("count").alias("copies")
    )
    if strict and (example := malformed.first()):
        raise MalformedDatesError(
            f"Bookings have malformed dates, such as {example.asDict()}"
        )
    warehouse.overwrite(MALFORMED_TABLE, malformed)
    return warehouse.overwrite(
        RANK_TABLE, select_rank_columns(rank_all_hotels(counts, size=size))
    )


def _count_visits_and_malformed(
    bookings: DataFrame, diagnostic_columns: list[str]
) -> DataFrame:
    """Count visits per hotel and ``month``, and malformed bookings, in one pass over the feed.

    Only malformed bookings keep their ``diagnostic_columns`` values, and their month is null. A
    booking with a blank date is incomplete rather than malformed, regardless of its other date.
    """
    is_unparseable = col("first_month").isNull() | col("last_month").isNull()
    is_malformed = is_unparseable & ~is_blank("srch_ci") & ~is_blank("srch_co")
    return (
        with_visit_span(bookings)
        .withColumns(
            {name: when(is_malformed, col(name)) for name in diagnostic_columns}
        )
        .withColumn("month", explode_outer(month_range("first_month", "last_month")))
        .filter(col("month").isNotNull() | col("srch_ci").isNotNull())
        .groupBy("hotel_id", "month", *diagnostic_columns)
        .count()
    )


def monthly_visit_rank_table(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Build and store every hotel's visit count and rank per month.

    The table ``hotel_months_count`` keeps all ranks of all months. Ties are broken by hotel id,
    and bookings with a null hotel id are ranked as one group. See :func:`store_visit_ranks` for
    how malformed dates are handled.
    """
    bookings = read_feed(spark, data_dir, "bookings")
    return store_visit_ranks(
        warehouse or Warehouse.temporary(spark), bookings, strict=strict
    )


def busiest_hotels_per_month(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    count: int = 10,
    strict: bool = False,
) -> DataFrame:
    """Report the most visited hotels of every month, from the stored rank table.

    The report has the top ``count`` ranks of every visited month, ordered by month and rank.
    """
    ranks = monthly_visit_rank_table(spark, data_dir, warehouse, strict=strict)
    return busiest_hotels(ranks, count)


def busiest_hotels_from_feed(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Report the most visited hotels of every month in one query, without writing any tables.

    Returns the same rows as :func:`busiest_hotels_per_month`. Use this when the full ranking is
    not needed: each task keeps only its local top hotels before the shuffle by month.
    """
    counts = count_monthly_visits(read_feed(spark, data_dir, "bookings"))
    return busiest_hotels(select_rank_columns(rank_top_hotels(counts, count)), count)


def stay_months_sql_function(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Register the SQL function ``stay_months`` and list every booking's months with it.

    The query explodes with ``OUTER`` and filters afterwards. With a plain explode, Spark infers
    a non-empty filter on the array, so the function is evaluated three times.
    """
    register_stay_months(spark, strict=strict)
    return spark.sql(
        BOOKING_MONTHS_SQL, bookings=read_feed(spark, data_dir, "bookings")
    )


def stay_months_table_function(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Join the bookings to the SQL table function ``visited_months``, and count carryover visits.

    For each hotel and month, ``carried_in`` counts the visits that began in an earlier month and
    ``carried_out`` those that end in a later one.
    """
    register_visited_months(spark, strict=strict)
    return spark.sql(
        CARRYOVER_VISITS_SQL, bookings=read_feed(spark, data_dir, "bookings")
    )
