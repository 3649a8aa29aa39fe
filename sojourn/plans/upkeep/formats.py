"""Conversion of stored tables to another file format."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, xxhash64, zeroifnull
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampType,
)

from sojourn.operators.ordering import find_duplicate_keys
from sojourn.operators.skew import repartition_by_size, find_hot_keys
from sojourn.operators.unions import union_all
from sojourn.plans.changes.bookings import CurrentBookings, merge_booking_changes
from sojourn.plans.changes.reload import TABLE, reload_check_in_months, write_by_month
from sojourn.plans.reports.run import MAIN_TABLES, build_tables
from sojourn.sources.catalog import quoted
from sojourn.sources.feeds import read_raw_feed
from sojourn.sources.warehouse import Warehouse

# Equal values of these types have equal hashes.
_HASHED_TYPES = (BooleanType, DateType, NumericType, StringType, TimestampType)

log = logging.getLogger(__name__)


class CopyMismatchError(RuntimeError):
    """Raised when a converted copy's rows do not exactly match the original table's."""


def _row_hash(df: DataFrame) -> Column:
    """Return a ``hash`` column that has the same value for equal rows."""
    hashable_columns = [
        field.name for field in df.schema if isinstance(field.dataType, _HASHED_TYPES)
    ]
    return xxhash64(lit(0), *map(quoted, hashable_columns)).alias("hash")


def diff_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each ``row`` whose counts differ, with ``surplus`` as the left minus right count.

    Nearly all rows are distinct, so map-side aggregation would only make each task buffer its
    entire input. Rows are first repartitioned into bounded-size partitions, except for hot rows
    that have too many duplicates for one task.
    """
    row_hash = _row_hash(left)
    signed = union_all(
        df.select(struct(*left.columns).alias("row"), lit(sign).alias("sign"), row_hash)
        for df, sign in ((left, 1), (right, -1))
    )
    is_hot = col("hash").isin(find_hot_keys(left.select(row_hash), "hash"))
    parts = [
        repartition_by_size(signed.filter(~is_hot), ["row"], left.count()),
        signed.filter(is_hot),
    ]
    count_diffs = union_all(
        part.groupBy("row").agg(F.sum("sign").alias("surplus")) for part in parts
    )
    return count_diffs.filter("surplus != 0")


def have_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Check whether two tables are equal as multisets; null equals null, and NaN equals NaN."""
    return diff_rows(left, right).isEmpty()


def convert_tables(warehouse: Warehouse, table_format: str) -> list[str]:
    """Convert every stored table not already in ``table_format``, and return their names.

    Each copy is published only after it is read back and verified against the original, so a
    failed conversion leaves each table readable in one format or the other, and can be rerun.
    Partitions and batch numbers are preserved, and later writes use the new format.
    """
    warehouse.table_format = table_format = table_format.lower()
    converted = []
    for name in warehouse.register_all():
        original = warehouse.edition(name)
        if original.table_format == table_format:
            continue
        df = warehouse.staged(name, original)
        copy = warehouse.restage(name, df)
        if not have_same_rows(df, warehouse.staged(name, copy)):
            raise CopyMismatchError(
                f"{name} would change in {table_format}, and stays as it is"
            )
        warehouse.publish(name, copy)
        log.info("Converted %s to %s", name, table_format)
        converted.append(name)
    return converted


def compute_row_counts(df: DataFrame) -> DataFrame:
    """Compute the exact ``row_count`` and ``distinct_rows`` of a table.

    A row with a unique hash has no duplicates, so only the rest are shuffled and compared in full.
    """
    hashed = df.select(struct("*").alias("row"), _row_hash(df))
    candidate_counts = (
        find_duplicate_keys(hashed, "hash").candidates(hashed).groupBy("row").count()
    )
    total = lit(df.count()).cast("bigint")
    duplicates = zeroifnull(F.sum(col("count") - 1))
    return candidate_counts.agg(
        total.alias("row_count"), (total - duplicates).alias("distinct_rows")
    )


def compute_table_stats(warehouse: Warehouse, names: list[str]) -> DataFrame:
    """Return the format, row count and distinct row count of each table."""
    return union_all(
        compute_row_counts(warehouse.table(name)).select(
            lit(name).alias("table_name"),
            lit(warehouse.edition(name).table_format).alias("table_format"),
            "row_count",
            "distinct_rows",
        )
        for name in names
    )


def convert_warehouse_format(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    to: str = "orc",
) -> DataFrame:
    """Exercise a format migration end to end: write the tables, convert them, then update them.

    After the main run, the bookings by month and the current bookings are stored and converted,
    three months are reloaded and the changes merged. Returns each table's format and row counts.
    To convert an existing warehouse, call :func:`convert_tables` or ``sojourn convert``.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    bookings = read_raw_feed(spark, data_dir, "bookings")
    build_tables(warehouse, bookings, read_raw_feed(spark, data_dir, "hotel_weather"))
    write_by_month(warehouse, bookings)
    current = CurrentBookings(warehouse)
    current.load(bookings)

    convert_tables(warehouse, to)
    reload_check_in_months(spark, data_dir, warehouse, reload=False)
    merge_booking_changes(spark, data_dir, warehouse, reload=False)
    return compute_table_stats(warehouse, [*MAIN_TABLES, TABLE, current.table.name])
