"""Maintain live booking counts per hotel from the stream of booking changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from sojourn.plans.changes.bookings import (
    UPDATE_SCHEMA,
    CurrentBookings,
    to_signed_deltas,
)
from sojourn.sources.feeds import FEED_SCHEMAS, read_feed
from sojourn.sources.incremental import AppendTable, KeyedTable
from sojourn.sources.warehouse import Warehouse
from sojourn.streaming.job import StreamJob
from sojourn.streaming.replay import replay


class LiveBookings(StreamJob):
    """Count live bookings per hotel, retracting those that are moved or cancelled.

    ``bookings`` is the initial snapshot. It is loaded on the first run only.
    """

    name = "live_bookings"
    feeds = {"booking_changes": list(FEED_SCHEMAS["booking_changes"])}

    def __init__(self, warehouse: Warehouse, bookings: DataFrame):
        super().__init__(warehouse)
        self.bookings = CurrentBookings(warehouse, f"{self.name}_state")
        self.updates = AppendTable(warehouse, f"{self.name}_updates", UPDATE_SCHEMA)
        self.table = KeyedTable(
            warehouse,
            self.name,
            "hotel_id bigint, live_bookings bigint, changed_bookings bigint",
            key=["hotel_id"],
        )
        if not self.table.is_loaded:
            self.bookings.load(bookings)
            self.table.load(
                _aggregate_by_hotel(self.bookings.live().withColumn("sign", lit(1)))
            )

    def transform(self, changes: DataFrame) -> DataFrame:
        return changes

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Write the updates first so that all tables get the same ones, wherever a retry resumes.
        updates = self.updates.append(batch_id, self.bookings.updates(batch_df))
        self.table.add(_aggregate_by_hotel(to_signed_deltas(updates)), batch_id)
        self.bookings.apply(updates, batch_id)

    def result(self) -> DataFrame:
        return self.table.rows()


def _aggregate_by_hotel(deltas: DataFrame) -> DataFrame:
    changed_delta = when(col("last_change_id").isNotNull(), col("sign")).otherwise(0)
    return deltas.groupBy("hotel_id").agg(
        F.sum("sign").alias("live_bookings"),
        F.sum(changed_delta).alias("changed_bookings"),
    )


def stream_live_bookings(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the booking changes and return the live booking count per hotel.

    The most recently made change determines a booking's state, regardless of arrival order.
    ``changed_bookings`` counts the live bookings with at least one change.
    """
    bookings = read_feed(spark, data_dir, "bookings")
    return replay(
        LiveBookings(warehouse or Warehouse.temporary(spark), bookings), data_dir
    )
