"""Sessionize the booking stream by user."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    shiftright,
    unix_micros,
    when,
)

from sojourn.functions.dates import MICROS_PER_MINUTE
from sojourn.operators.intervals import sessionize
from sojourn.operators.skew import find_hot_keys, split_hot_keys
from sojourn.sources.incremental import KeyedTable, blocks_of
from sojourn.sources.warehouse import Warehouse
from sojourn.streaming.intake import BookingDeduplicator
from sojourn.streaming.job import StreamJob
from sojourn.streaming.replay import replay

# A session is stored as one row per hotel, with start and end times in epoch microseconds.
PARTIAL_SESSION_SCHEMA = (
    "user_id bigint, first_at bigint, last_at bigint, hotel_id bigint, bookings bigint"
)
SESSION_KEYS = ["user_id", "first_at", "last_at"]
# Sessions are partitioned into time buckets of 2**41 microseconds, about 25 days. The few that
# cross a bucket boundary go to a dedicated partition.
TIME_BUCKET_BITS = 41
SPANNING_BUCKET = -(2**31)

SESSIONS_SQL = """
SELECT user_id,
    timestamp_micros(first_at) AS session_start,
    timestamp_micros(last_at) AS session_end,
    sum(bookings) AS booking_count,
    count(hotel_id) AS hotel_count
FROM {database}.booking_sessions_by_hotel
GROUP BY user_id, first_at, last_at
"""


def merge_sessions(sessions: DataFrame, gap: int) -> DataFrame:
    """Merge each user's sessions that are at most ``gap`` microseconds apart."""

    def merge_subset(df: DataFrame, hot: bool) -> DataFrame:
        start, end = col("first_at"), col("last_at")
        return (
            sessionize(df, ["user_id"], start=start, end=end, gap=gap, hot=hot)
            .groupBy("user_id", "chain_start", "chain_end", "hotel_id")
            .agg(F.sum("bookings").alias("bookings"))
            .withColumnsRenamed({"chain_start": "first_at", "chain_end": "last_at"})
        )

    return split_hot_keys(
        sessions,
        "user_id",
        find_hot_keys(sessions, "user_id"),
        merge_subset,
        sessions.count(),
    )


class BookingSessions(StreamJob):
    """Maintain each user's sessions; a late booking may extend one session or merge two.

    Spark's built-in session windows emit a session only after the watermark closes it. This job
    treats each new booking as a single-event session and merges it with adjacent stored sessions.
    Storing one row per session and hotel gives exact hotel counts without rereading the bookings.
    """

    name = "booking_sessions"
    feeds = {"bookings": ["booking_id", "user_id", "booked_at", "hotel_id"]}

    def __init__(self, warehouse: Warehouse, gap_minutes: int = 30):
        super().__init__(warehouse)
        self.gap = gap_minutes * MICROS_PER_MINUTE
        self.counted = BookingDeduplicator(
            warehouse, f"{self.name}_seen", self.feeds["bookings"]
        )
        start_bucket = _time_bucket(col("first_at"))
        end_bucket = _time_bucket(col("last_at"))
        partition_expr = when(start_bucket == end_bucket, start_bucket).otherwise(
            SPANNING_BUCKET
        )
        self.pieces = KeyedTable(
            warehouse,
            f"{self.name}_by_hotel",
            PARTIAL_SESSION_SCHEMA,
            SESSION_KEYS,
            partition_expr,
        )
        warehouse.define_view(self.name, SESSIONS_SQL)

    def transform(self, bookings: DataFrame) -> DataFrame:
        return bookings.dropna(subset=["user_id", "booked_at"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        booked_micros = unix_micros("booked_at")
        new_sessions = (
            self.counted.add_unseen(batch_id, batch_df)
            .withColumns(
                {
                    "first_at": booked_micros,
                    "last_at": booked_micros,
                    "bookings": lit(1),
                }
            )
            .select(self.pieces.columns)
        )
        # These partitions are rewritten anyway, and unaffected sessions pass through unchanged.
        partitions = self._around(new_sessions)
        merged = merge_sessions(
            new_sessions.unionByName(self.pieces.rows(partitions)), self.gap
        )
        self.pieces.replace_blocks(partitions, merged, batch_id)

    def result(self) -> DataFrame:
        return self.warehouse.table(self.name)

    def _around(self, new_sessions: DataFrame) -> set[int]:
        """Return the partitions that merging ``new_sessions`` may read from or write to."""
        bucket_bounds = (
            _time_bucket(col("first_at") + offset) for offset in (-self.gap, self.gap)
        )
        return {SPANNING_BUCKET} | blocks_of(
            new_sessions, explode(sequence(*bucket_bounds))
        )


def _time_bucket(epoch_micros: Column) -> Column:
    return shiftright(epoch_micros, TIME_BUCKET_BITS)


def stream_booking_sessions(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    gap_minutes: int = 30,
) -> DataFrame:
    """Stream the bookings and group them into sessions per user.

    A session ends when the user books nothing for more than ``gap_minutes``. The result has one row
    per session with its booking and hotel counts, showing how many stays are booked together.
    """
    return replay(
        BookingSessions(warehouse or Warehouse.temporary(spark), gap_minutes), data_dir
    )
