"""Nightly and monthly hotel occupancy, and length-of-stay statistics.

Occupancy is computed as a running total of check-in and check-out events. Stays are never
exploded into one row per night, so the cost of a stay does not depend on its length.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    greatest,
    last_day,
    least,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from sojourn.functions.months import month_number, month_start, month_text
from sojourn.operators.intervals import sum_open_ranges
from sojourn.plans.stays import (
    EXTENDED_NIGHTS,
    stay_nights,
    get_valid_stays,
    transform_stays_by_key,
)
from sojourn.sources.feeds import read_feed

PERCENTILES = {"median_nights": 50, "p90_nights": 90, "p99_nights": 99}


def compute_occupancy_levels(bookings: DataFrame) -> DataFrame:
    """Return date ranges of constant occupancy per hotel, counting at least one room per stay."""

    def sum_occupied_rooms(stays: DataFrame, _hot: bool) -> DataFrame:
        room_counts = {"rooms": greatest("srch_rm_cnt", lit(1))}
        return sum_open_ranges(
            stays, ["hotel_id"], start="check_in", end="check_out", amounts=room_counts
        )

    return transform_stays_by_key(
        bookings, "hotel_id", sum_occupied_rooms, "srch_rm_cnt"
    )


def occupancy_by_night(bookings: DataFrame) -> DataFrame:
    """Return stay, room and arrival counts for each hotel and occupied night."""
    day_offsets = sequence(lit(0), datediff("last_day", "first_day"))
    return (
        compute_occupancy_levels(bookings)
        .withColumn("offset", explode(day_offsets))
        .select(
            "hotel_id",
            date_add("first_day", "offset").alias("night"),
            col("open").alias("stays"),
            "rooms",
            when(col("offset") == 0, col("opened")).otherwise(0).alias("arrivals"),
        )
    )


def occupancy_by_month(bookings: DataFrame) -> DataFrame:
    """Return room nights, peak rooms and the earliest peak night for each hotel and month."""
    months = sequence(month_number("first_day"), month_number("last_day"))
    clipped_start = greatest("first_day", month_start("month"))
    clipped_end = least("last_day", last_day(month_start("month")))
    return (
        compute_occupancy_levels(bookings)
        .withColumn("month", explode(months))
        .withColumns({"first_day": clipped_start, "last_day": clipped_end})
        .groupBy("hotel_id", "month")
        .agg(
            F.sum(col("rooms") * (datediff("last_day", "first_day") + 1)).alias(
                "room_nights"
            ),
            F.max("rooms").alias("peak_rooms"),
            min_by("first_day", struct(-col("rooms"), "first_day")).alias("peak_night"),
        )
        .withColumn("month", month_text("month"))
        .withColumnRenamed("month", "stay_month")
    )


def compute_stay_length_percentiles(bookings: DataFrame) -> DataFrame:
    """Compute exact length-of-stay percentiles per hotel from a histogram of stay lengths."""
    histogram = (
        get_valid_stays(bookings)
        .groupBy("hotel_id", stay_nights().alias("nights"))
        .count()
    )
    running_window = Window.partitionBy("hotel_id").orderBy("nights")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("so_far") * 100 >= col("total") * percent, col("nights")))

    extended_count = when(col("nights") > EXTENDED_NIGHTS, col("count")).otherwise(0)
    return (
        histogram.withColumns(
            {
                "so_far": F.sum("count").over(running_window),
                "total": F.sum("count").over(full_window),
            }
        )
        .groupBy("hotel_id")
        .agg(
            F.sum("count").alias("stays"),
            *(percentile(percent).alias(name) for name, percent in PERCENTILES.items()),
            F.max("nights").alias("max_nights"),
            (F.sum(extended_count) / F.sum("count")).alias("extended_share"),
        )
    )


def nightly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stays, rooms and arrivals per hotel and night.

    A valid stay occupies its rooms from the night of check-in to the night before check-out.
    Nights with zero occupancy are omitted.
    """
    return occupancy_by_night(read_feed(spark, data_dir, "bookings"))


def monthly_room_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate room nights by calendar month and find each hotel's peak night per month.

    Unlike visit counts, this weights each valid stay by its rooms and nights, and a check-out on
    the first of a month adds nothing to that month.
    """
    return occupancy_by_month(read_feed(spark, data_dir, "bookings"))


def stay_length_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact length-of-stay percentiles and the share of extended stays per hotel.

    This shows how well the one-week threshold suits a hotel. Percentiles use the nearest-rank
    method over valid stays, without interpolation.
    """
    return compute_stay_length_percentiles(read_feed(spark, data_dir, "bookings"))
