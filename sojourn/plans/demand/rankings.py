"""Reports based on the monthly visit ranking. All exclude bookings with a null hotel ID."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    grouping,
    lit,
    struct,
    when,
)

from sojourn.functions.months import month_number, month_text
from sojourn.operators.intervals import label_consecutive_runs
from sojourn.plans.readings import get_finite_readings
from sojourn.plans.reports.visits import rank_all_hotels, rank_top_hotels
from sojourn.plans.stays import (
    drop_null_hotel_ids,
    visit_rank_order,
    count_monthly_visits,
)
from sojourn.sources.feeds import read_feed
from sojourn.sources.scratch import materialize


def get_top_hotels_with_weather(
    bookings: DataFrame, weather: DataFrame, hotels: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each month's top hotels by visits, with names and monthly min and max temperatures.

    The ranking is materialized first so that Spark knows its size. It can then semi-join the hotel
    and weather data against it without a shuffle, and shuffle only the matching rows.
    """
    top_hotels = materialize(
        rank_top_hotels(count_monthly_visits(drop_null_hotel_ids(bookings)), top_n)
    )
    hotel_names = hotels.join(top_hotels, "hotel_id", "left_semi").select(
        "hotel_id", "name"
    )
    temperature_extremes = (
        get_finite_readings(weather)
        .withColumn("month", month_number("weather_day"))
        .groupBy("hotel_id", "month")
        .agg(
            F.max("temperature").alias("max_temp"),
            F.min("temperature").alias("min_temp"),
        )
        .join(top_hotels, ["hotel_id", "month"], "left_semi")
    )
    return (
        top_hotels.join(hotel_names, "hotel_id", "left")
        .join(temperature_extremes, ["hotel_id", "month"], "left")
        .select(
            _month_visited(),
            "rank",
            "hotel_id",
            "name",
            "visit_count",
            "max_temp",
            "min_temp",
        )
    )


def compute_rank_changes(bookings: DataFrame) -> DataFrame:
    """Return monthly visits, rank and share per hotel, with prior-month and prior-year values."""
    ranks = rank_all_hotels(count_monthly_visits(drop_null_hotel_ids(bookings)))
    monthly_totals = ranks.groupBy("month").agg(
        F.sum("visit_count").alias("month_visits")
    )
    hotel_window = Window.partitionBy("hotel_id").orderBy("month")

    def lag_by_months(column: str, months: int) -> Column:
        return F.max(column).over(hotel_window.rangeBetween(-months, -months))

    # There are fewer than 120,000 possible months, so the totals are always safe to broadcast.
    return ranks.join(broadcast(monthly_totals), "month").select(
        "hotel_id",
        _month_visited(),
        "visit_count",
        col("rank").cast("int"),
        (col("visit_count") / col("month_visits")).alias("visit_share"),
        coalesce(lag_by_months("visit_count", 1), lit(0)).alias("previous_count"),
        lag_by_months("rank", 1).cast("int").alias("previous_rank"),
        coalesce(lag_by_months("visit_count", 12), lit(0)).alias("year_ago_count"),
    )


def find_top_hotel_streaks(bookings: DataFrame, top_n: int = 10) -> DataFrame:
    """Find the runs of consecutive months in which a hotel ranked in the ``top_n`` by visits."""
    top_hotels = rank_top_hotels(
        count_monthly_visits(drop_null_hotel_ids(bookings)), top_n
    )
    return (
        label_consecutive_runs(top_hotels, ["hotel_id"], "month", "streak")
        .groupBy("hotel_id", "streak")
        .agg(
            month_text(F.min("month")).alias("first_month"),
            month_text(F.max("month")).alias("last_month"),
            count("*").cast("int").alias("month_count"),
            F.min("rank").alias("best_rank"),
            F.sum("visit_count").alias("visits"),
        )
        .drop("streak")
    )


def roll_up_visits_by_location(bookings: DataFrame, hotels: DataFrame) -> DataFrame:
    """Aggregate monthly visits by city, by country and overall, with each group's busiest hotel.

    Each hotel belongs to one city, so higher levels can be rolled up from the city aggregates.
    """
    city_totals = (
        count_monthly_visits(drop_null_hotel_ids(bookings))
        .join(hotels.select("hotel_id", "country", "city"), "hotel_id", "left")
        .groupBy("month", "country", "city")
        .agg(
            F.sum("visit_count").alias("visits"),
            count("*").alias("hotel_count"),
            F.min(struct(*visit_rank_order())).alias("busiest"),
        )
    )
    grouping_sets = [["month", "country", "city"], ["month", "country"], ["month"]]
    place_level = (
        when(grouping("city") == 0, "city")
        .when(grouping("country") == 0, "country")
        .otherwise("all")
    )
    totals = city_totals.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        place_level.alias("place_level"),
        F.sum("visits").alias("visits"),
        F.sum("hotel_count").alias("hotel_count"),
        F.min("busiest")["hotel_id"].alias("busiest_hotel_id"),
    )
    measures = ["visits", "hotel_count", "busiest_hotel_id"]
    return totals.select(_month_visited(), "place_level", "country", "city", *measures)


def _month_visited() -> Column:
    return month_text("month").alias("month_visited")


def busiest_hotels_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each month's ten busiest hotels with their names and min and max temperatures.

    Temperatures come from the hotel's finite readings in that month. A hotel missing from the
    hotel or weather feed keeps its rank, with nulls for the missing values.
    """
    return get_top_hotels_with_weather(
        read_feed(spark, data_dir, "bookings"),
        read_feed(spark, data_dir, "hotel_weather"),
        read_feed(spark, data_dir, "hotels"),
    )


def visit_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hotel's visits and rank month over month, and its visits year over year.

    Returns one row per hotel and month with visits. Comparisons use calendar months, so after a
    month without visits the previous count is zero and the previous rank is null.
    """
    return compute_rank_changes(read_feed(spark, data_dir, "bookings"))


def top_ten_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each hotel's streaks of consecutive months in the top ten by visits.

    Returns one row per streak, including single-month streaks, with its best rank and total
    visits. This distinguishes consistently popular hotels from seasonal ones.
    """
    return find_top_hotel_streaks(read_feed(spark, data_dir, "bookings"))


def visit_rollup_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly visits by city, by country and overall.

    ``place_level`` identifies the aggregation level, because a null city or country can also mean
    that the location is unknown. Each row includes the ID of its busiest hotel.
    """
    return roll_up_visits_by_location(
        read_feed(spark, data_dir, "bookings"), read_feed(spark, data_dir, "hotels")
    )
