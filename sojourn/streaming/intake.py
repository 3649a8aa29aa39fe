"""Streaming jobs that ingest, rank and aggregate bookings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, shiftright, window

from sojourn.functions.dates import utc_day, utc_midnight
from sojourn.functions.months import month_text
from sojourn.operators.joins import broadcast_if_small, force_shuffle_join
from sojourn.operators.ordering import deduplicate, top_per_group
from sojourn.plans.changes.bookings import BOOKED_STAY
from sojourn.plans.stays import visit_rank_order, count_monthly_visits
from sojourn.sources.feeds import FEED_SCHEMAS, feed_schema, read_feed
from sojourn.sources.incremental import AppendTable, KeyedTable, id_block
from sojourn.sources.warehouse import Warehouse
from sojourn.streaming.job import StreamJob
from sojourn.streaming.replay import replay

# A batch spans few ID blocks, so write it in buckets of 2**17 consecutive IDs for parallelism.
ID_BUCKET_BITS = 17


class BookingDeduplicator(AppendTable):
    """Append-only table that deduplicates bookings across batches, keeping the first arrival.

    Duplicates can arrive arbitrarily late, so streaming state would have to keep every ID forever.
    The table already stores those IDs, and each batch reads only the ID blocks that it touches.
    """

    def __init__(self, warehouse: Warehouse, name: str, columns: Sequence[str]):
        super().__init__(
            warehouse, name, feed_schema("bookings", columns), id_block("booking_id")
        )

    def add_unseen(self, batch_id: int, batch_df: DataFrame) -> DataFrame:
        """Append the bookings not seen in earlier batches and read them back."""
        new_df = deduplicate(batch_df, "booking_id")
        if self.is_loaded and batch_id > self.last_batch:
            ids_df = batch_df.select("booking_id")
            blocks, row_count = ids_df.agg(
                collect_set(self.block), F.count("*")
            ).first()
            existing_df = self.rows(blocks).join(
                broadcast_if_small(ids_df, row_count), "booking_id", "left_semi"
            )
            new_df = new_df.join(
                force_shuffle_join(existing_df), "booking_id", "left_anti"
            )
        return self.append(batch_id, new_df, shiftright("booking_id", ID_BUCKET_BITS))


class BookingIngest(StreamJob):
    """Ingest each booking exactly once, with all its columns."""

    name = "streamed_bookings"
    feeds = {"bookings": list(FEED_SCHEMAS["bookings"])}

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.table = BookingDeduplicator(warehouse, self.name, self.feeds["bookings"])

    def transform(self, bookings_df: DataFrame) -> DataFrame:
        return bookings_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.add_unseen(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.table.rows()


class BusiestHotels(StreamJob):
    """Maintain the top hotels by visit count for each month.

    Streaming state holds every hotel's counts. Counts only increase, so the new top N can be
    computed from the previous top N and the hotels updated in the current batch.
    """

    name = "streamed_busiest_hotels"
    feeds = {"bookings": BOOKED_STAY}
    columns = "hotel_id bigint, month_visited string, visit_count bigint, rank int"

    def __init__(self, warehouse: Warehouse, count: int = 10):
        super().__init__(warehouse)
        self.count = count
        if not warehouse.edition(self.name):
            empty_df = warehouse.spark.createDataFrame([], self.columns).limit(0)
            warehouse.overwrite(self.name, empty_df)

    def transform(self, bookings_df: DataFrame) -> DataFrame:
        month = month_text("month").alias("month_visited")
        return count_monthly_visits(bookings_df).select(
            "hotel_id", month, "visit_count"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = (
            self.result()
            .drop("rank")
            .unionByName(batch_df)
            .groupBy("hotel_id", "month_visited")
            .agg(F.max("visit_count").alias("visit_count"))
        )
        top_hotels_df = top_per_group(
            candidates_df, ["month_visited"], visit_rank_order(), self.count
        )
        self.warehouse.overwrite(self.name, top_hotels_df)

    def result(self) -> DataFrame:
        return self.warehouse.table(self.name)


class WeeklyBookings(StreamJob):
    """Count bookings per destination country in seven-day windows that slide by one UTC day.

    Each batch is pre-aggregated by hotel and day before joining the hotel dimension, then by
    country and day before being expanded into seven windows.
    """

    name = "weekly_bookings"
    feeds = {"bookings": ["booking_id", "booked_at", "hotel_id", "is_package"]}

    def __init__(self, warehouse: Warehouse, hotels: DataFrame):
        super().__init__(warehouse)
        self.countries = hotels.select("hotel_id", "country")
        self.counted = BookingDeduplicator(
            warehouse, f"{self.name}_seen", self.feeds["bookings"]
        )
        self.table = KeyedTable(
            warehouse,
            self.name,
            "window_start date, country string, booking_count bigint, package_count bigint",
            key=["window_start", "country"],
        )

    def transform(self, bookings_df: DataFrame) -> DataFrame:
        return bookings_df.filter(col("booked_at").isNotNull())

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        sum_exprs = [
            F.sum(name).alias(name) for name in ("booking_count", "package_count")
        ]
        window_counts_df = (
            self.counted.add_unseen(batch_id, batch_df)
            .groupBy("hotel_id", utc_day("booked_at").alias("day"))
            .agg(
                F.count("*").alias("booking_count"),
                count_if("is_package").alias("package_count"),
            )
            .join(self.countries, "hotel_id", "left")
            .groupBy("country", "day")
            .agg(*sum_exprs)
            .groupBy("country", window(utc_midnight("day"), "7 days", "1 day"))
            .agg(*sum_exprs)
        )
        self.table.add(
            window_counts_df.withColumn("window_start", utc_day("window.start")),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.table.rows()


def stream_ingest_bookings(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream bookings into a table that contains each booking exactly once.

    Duplicates are dropped however late they arrive, and the first occurrence is always kept.
    """
    return replay(BookingIngest(warehouse or Warehouse.temporary(spark)), data_dir)


def stream_busiest_hotels(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute each month's ten busiest hotels from the bookings stream.

    The stored report is updated after every micro-batch and converges to the batch report.
    """
    return replay(BusiestHotels(warehouse or Warehouse.temporary(spark)), data_dir)


def stream_weekly_bookings(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute sliding weekly counts per destination country from the bookings stream.

    Each booking with a timestamp counts once in each of the seven windows that contain it, however
    late it arrives. Bookings at unknown hotels are counted under a null country.
    """
    hotels_df = read_feed(spark, data_dir, "hotels")
    return replay(
        WeeklyBookings(warehouse or Warehouse.temporary(spark), hotels_df), data_dir
    )
