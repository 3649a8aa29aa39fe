"""Per-user stay analyses: overlaps, trips and transitions between hotels.

Regular users are partitioned by a single shuffle that all per-user steps reuse. An agency account
can be a hot key with a large share of all bookings, so its stays are spread across many tasks to
avoid skew. Stays are never compared pairwise in a self-join.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_from_unix_date,
    datediff,
    lit,
    unix_date,
)

from sojourn.operators.graphs import page_rank
from sojourn.operators.intervals import count_overlaps, sessionize
from sojourn.operators.ordering import number_rows
from sojourn.operators.skew import Plan
from sojourn.plans.stays import (
    EXTENDED_NIGHTS,
    NIGHT_RANGE_COLUMNS,
    transform_stays_by_key,
    with_last_night,
)
from sojourn.sources.feeds import read_feed
from sojourn.sources.scratch import materialize


def apply_per_user(bookings: DataFrame, plan: Plan) -> DataFrame:
    """Run ``plan`` separately on the valid stays of regular users and of hot-key accounts."""
    user_bookings = bookings.filter(col("user_id").isNotNull())
    return transform_stays_by_key(user_bookings, "user_id", plan, "user_id")


def count_overlapping_stays(bookings: DataFrame) -> DataFrame:
    """Return stays that overlap others by the same user, with total and same-hotel counts."""

    def count_user_overlaps(stays: DataFrame, hot: bool) -> DataFrame:
        def with_overlap_count(
            df: DataFrame, key: list[str], output_col: str
        ) -> DataFrame:
            # Materialize because the hot-key path scans its input twice.
            df = materialize(df) if hot else df
            return count_overlaps(
                df, NIGHT_RANGE_COLUMNS, key=key, name=output_col, hot=hot
            )

        stays_with_counts = with_overlap_count(
            with_last_night(stays), ["user_id"], "overlap_count"
        )
        overlapping = stays_with_counts.filter(col("overlap_count") > 0)
        return with_overlap_count(
            overlapping, ["user_id", "hotel_id"], "same_hotel_count"
        )

    overlap_counts = apply_per_user(bookings, count_user_overlaps)
    return overlap_counts.select(
        "booking_id", "user_id", "overlap_count", "same_hotel_count"
    )


def merge_stays_into_trips(bookings: DataFrame) -> DataFrame:
    """Merge each user's overlapping and back-to-back stays into trips."""

    def merge_stays(stays: DataFrame, hot: bool) -> DataFrame:
        start = unix_date("check_in")
        end = unix_date("check_out")
        sessionized = sessionize(
            stays, ["user_id"], start=start, end=end, gap=0, hot=hot
        )
        trip_start = date_from_unix_date("chain_start").alias("trip_start")
        return sessionized.groupBy("user_id", trip_start).agg(
            F.max("check_out").alias("trip_end"),
            count("*").alias("stays"),
            count_distinct("hotel_id").alias("hotel_count"),
        )

    is_extended = datediff("trip_end", "trip_start") > EXTENDED_NIGHTS
    return apply_per_user(bookings, merge_stays).withColumn("is_extended", is_extended)


def count_hotel_transitions(bookings: DataFrame) -> DataFrame:
    """Count guest transitions between hotels as ``source``, ``target``, ``weight`` edges."""

    def with_next_hotel(stays: DataFrame, hot: bool) -> DataFrame:
        order = ["check_in", "booking_id"]
        lead_columns = {"target": "hotel_id"}
        return number_rows(
            stays, ["user_id"], order, "stay_no", following=lead_columns, hot=hot
        )

    return (
        apply_per_user(bookings, with_next_hotel)
        .filter(col("target") != col("hotel_id"))
        .groupBy(col("hotel_id").alias("source"), "target")
        .agg(count("*").alias("weight"))
    )


def compute_hotel_page_rank(bookings: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each hotel's PageRank and weighted in-degree in the guest transition graph."""
    transitions = materialize(count_hotel_transitions(bookings))
    in_degrees = transitions.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("moves_in")
    )
    return (
        page_rank(transitions, iterations=iterations)
        .join(in_degrees, "node", "left")
        .select(
            col("node").alias("hotel_id"),
            coalesce("moves_in", lit(0)).alias("moves_in"),
            "score",
        )
    )


def overlapping_guest_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bookings that share a night with another booking by the same user.

    Double bookings inflate visit counts. Each overlapping valid stay is returned with its total
    and same-hotel overlap counts. Checking in on another stay's check-out day is not an overlap.
    """
    return count_overlapping_stays(read_feed(spark, data_dir, "bookings"))


def guest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each user's stays into trips to identify extended stays split across bookings.

    A valid stay at any hotel continues a trip if it starts on or before the trip's current end
    date. Returns one row per trip, including single-stay trips.
    """
    return merge_stays_into_trips(read_feed(spark, data_dir, "bookings"))


def hotel_flow_rank(
    spark: SparkSession, data_dir: str, *, iterations: int = 20
) -> DataFrame:
    """Rank hotels by PageRank over guest transitions.

    A transition is a pair of consecutive valid stays by the same user at different hotels. Scores
    measure how well a hotel attracts guests from other hotels rather than its size, and sum to one.
    """
    return compute_hotel_page_rank(read_feed(spark, data_dir, "bookings"), iterations)
