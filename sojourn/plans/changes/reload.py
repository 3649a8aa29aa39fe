"""Store bookings partitioned by check-in month so that individual months can be reloaded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from sojourn.functions.columns import with_columns_evaluated_once
from sojourn.functions.dates import strict_date
from sojourn.functions.months import format_year_month
from sojourn.operators.ordering import deduplicate
from sojourn.sources.feeds import read_raw_feed
from sojourn.sources.warehouse import (
    Warehouse,
    has_enough_rows_per_file,
    unsorted_writes,
)

TABLE = "bookings_by_month"
MONTH = "check_in_month"
NO_MONTH = "unknown"


def write_by_month(warehouse: Warehouse, bookings: DataFrame) -> DataFrame:
    """Overwrite ``bookings_by_month`` with all rows and return the stored table."""
    df = _with_check_in_month(bookings)
    with unsorted_writes(df.sparkSession):
        staged_version = warehouse.stage(
            TABLE, df, [MONTH], arranged=has_enough_rows_per_file(df, MONTH)
        )
    return warehouse.publish(TABLE, staged_version)


def reload_months(
    warehouse: Warehouse, bookings: DataFrame, months: Sequence[str]
) -> DataFrame:
    """Overwrite only the partitions for ``months`` with their deduplicated bookings."""
    deduplicated = deduplicate(
        _with_check_in_month(bookings).filter(col(MONTH).isin(list(months))),
        "booking_id",
    )
    partitions = [f"{MONTH}={month}" for month in months]
    return warehouse.publish(
        TABLE, warehouse.stage(TABLE, deduplicated, [MONTH], replacing=partitions)
    )


def _with_check_in_month(bookings: DataFrame) -> DataFrame:
    month = coalesce(format_year_month(strict_date("srch_ci")), lit(NO_MONTH))
    return with_columns_evaluated_once(bookings, **{MONTH: month})


def reload_check_in_months(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    months: Sequence[str] = ("2024-01", "2024-02", "2024-03"),
    reload: bool = True,
) -> DataFrame:
    """Store bookings by check-in month, reload ``months`` deduplicated, and return counts.

    Bookings whose check-in date fails strict parsing go to the ``unknown`` partition. The result
    has row and distinct booking counts for every stored month; the two are only guaranteed to
    match for reloaded months. If ``reload`` is false, the table from a previous run is reused and
    only the selected months are written.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    bookings = read_raw_feed(spark, data_dir, "bookings")
    if reload or not warehouse.edition(TABLE):
        write_by_month(warehouse, bookings)
    stored = reload_months(warehouse, bookings, months)
    return stored.groupBy(MONTH).agg(
        count("*").alias("row_count"),
        count_distinct("booking_id").alias("booking_count"),
    )
