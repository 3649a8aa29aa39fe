"""Use fault injection on real storage to verify that an interrupted run can be restarted."""

import logging
import uuid

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, raise_error

from sojourn.operators.unions import union_all
from sojourn.plans.reports.run import build_tables
from sojourn.plans.reports.visits import RANK_TABLE
from sojourn.sources.feeds import read_raw_feed
from sojourn.sources.warehouse import Warehouse

INJECTED_FAILURE_MESSAGE = "This write was stopped on purpose"

log = logging.getLogger(__name__)


class InjectedFailureError(RuntimeError):
    """Raised when an injected failure interrupts the run."""


class FaultInjectingWarehouse(Warehouse):
    """A warehouse that injects a task failure while writing the ``stop_during`` table."""

    def __init__(self, warehouse: Warehouse, stop_during: str):
        super().__init__(
            warehouse.spark,
            warehouse.folder.uri,
            warehouse.database,
            warehouse.table_format,
        )
        self._stop_during = stop_during

    def write_files(self, name: str, df: DataFrame, *destination: str) -> None:
        if name != self._stop_during:
            return super().write_files(name, df, *destination)
        # The failing task comes after all others, and exists even if the table has no rows.
        failing_df = self.spark.range(0, 1, 1, 1).filter(
            raise_error(INJECTED_FAILURE_MESSAGE).isNull()
        )
        try:
            super().write_files(
                name, union_all([df, failing_df.select()]), *destination
            )
        except SparkRuntimeException as exc:
            if INJECTED_FAILURE_MESSAGE not in str(exc):
                raise
            raise InjectedFailureError(f"Stopped while writing {name}") from exc


def restart_stopped_run(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    stop_during: str = RANK_TABLE,
) -> DataFrame:
    """Interrupt a run mid-write, restart it, and summarise the rank table per month.

    There is no cleanup between attempts: the database, the completed tables and any partial output
    remain in place. The resulting tables match those of an uninterrupted run.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    bookings = read_raw_feed(spark, data_dir, "bookings")
    weather = read_raw_feed(spark, data_dir, "hotel_weather")
    run_id = f"drill-{uuid.uuid4().hex}"
    try:
        build_tables(
            FaultInjectingWarehouse(warehouse, stop_during),
            bookings,
            weather,
            run_id=run_id,
        )
    except InjectedFailureError as exc:
        log.info("%s; starting again with the leftover files in place", exc)
    else:
        raise ValueError(f"The run writes no table named {stop_during}")

    ranks = build_tables(warehouse, bookings, weather, run_id=run_id)[RANK_TABLE]
    return ranks.groupBy("month_visited").agg(
        count("*").alias("hotel_rows"),
        F.sum("visit_count").alias("visits"),
        F.max("visit_count").alias("top_visit_count"),
    )
