"""The end-to-end pipeline, from raw files to reports."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from sojourn.operators.unions import union_all
from sojourn.plans.reports.ingest import BOOKINGS_TABLE, WEATHER_COLUMNS, WEATHER_TABLE
from sojourn.plans.reports.temperatures import (
    TEMPERATURE_TABLE,
    store_monthly_extremes,
    widest_ranges,
)
from sojourn.plans.reports.trends import TREND_TABLE, preview, store_stay_trends
from sojourn.plans.reports.visits import RANK_TABLE, busiest_hotels, store_visit_ranks
from sojourn.sources.feeds import read_raw_feed, require_columns
from sojourn.sources.warehouse import Warehouse

MAIN_TABLES = (
    BOOKINGS_TABLE,
    WEATHER_TABLE,
    TEMPERATURE_TABLE,
    RANK_TABLE,
    TREND_TABLE,
)
# Maps each report name to its source table and transformation.
REPORTS = {
    "top_temperature_ranges": (TEMPERATURE_TABLE, widest_ranges),
    "busiest_hotels_per_month": (RANK_TABLE, busiest_hotels),
    "extended_stay_preview": (TREND_TABLE, preview),
}
# Directory where a run with a run id writes a completion marker for each table.
JOURNAL_DIR = "_runs"

log = logging.getLogger(__name__)


def build_tables(
    warehouse: Warehouse,
    bookings: DataFrame,
    weather: DataFrame,
    *,
    strict: bool = False,
    run_id: str | None = None,
) -> dict[str, DataFrame]:
    """Store both feeds, build the three analysis tables from them, and return all five tables.

    Every step overwrites its table, so a run can be safely restarted after a failure at any point.
    Restarting with the same ``run_id`` skips the tables that were already completed.
    """
    require_columns(bookings, "bookings", ["hotel_id", "srch_ci", "srch_co"])
    require_columns(weather, "hotel_weather", WEATHER_COLUMNS)
    warehouse.make_current()
    journal_path = f"{JOURNAL_DIR}/{run_id}"
    completed = warehouse.folder.names(journal_path) if run_id else []
    tables = {}

    def run_step(table: str, write_table: Callable[[], DataFrame]) -> DataFrame:
        tables[table] = warehouse.table(table) if table in completed else write_table()
        if run_id:
            warehouse.folder.touch(f"{journal_path}/{table}")
        log.info("%s %s", "Kept" if table in completed else "Stored", table)
        return tables[table]

    stored_bookings = run_step(
        BOOKINGS_TABLE, lambda: warehouse.overwrite(BOOKINGS_TABLE, bookings)
    )
    stored_weather = run_step(
        WEATHER_TABLE, lambda: warehouse.overwrite(WEATHER_TABLE, weather)
    )
    run_step(
        TEMPERATURE_TABLE, lambda: store_monthly_extremes(warehouse, stored_weather)
    )
    run_step(
        RANK_TABLE, lambda: store_visit_ranks(warehouse, stored_bookings, strict=strict)
    )
    run_step(
        TREND_TABLE,
        lambda: store_stay_trends(warehouse, stored_bookings, stored_weather),
    )
    return tables


def build_reports(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Build the three reports from the stored analysis tables, in display order."""
    return {
        name: transform(warehouse.table(table))
        for name, (table, transform) in REPORTS.items()
    }


def store_reports(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Write each report from :func:`build_reports` to a table of the same name."""
    return {
        name: warehouse.overwrite(name, df)
        for name, df in build_reports(warehouse).items()
    }


def run_reports(
    warehouse: Warehouse,
    bookings: DataFrame,
    weather: DataFrame,
    *,
    strict: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Run :func:`build_tables`, store the three reports, and count the rows of all eight tables."""
    outputs = build_tables(warehouse, bookings, weather, strict=strict, run_id=run_id)
    outputs |= store_reports(warehouse)
    return union_all(
        df.agg(lit(name).alias("output_name"), count("*").alias("row_count"))
        for name, df in outputs.items()
    )


def run_all_reports(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    bookings_format: str | None = None,
    weather_format: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest both feeds, store the three analyses and their reports, and return row counts.

    This is the entry point for scheduled runs. It returns one row per stored table and report. The
    run is idempotent: rerunning it on the same files produces the same tables.
    """
    return run_reports(
        warehouse or Warehouse.temporary(spark),
        read_raw_feed(spark, data_dir, "bookings", bookings_format),
        read_raw_feed(spark, data_dir, "hotel_weather", weather_format),
        strict=strict,
    )
