"""Guest retention, with cohorts defined by the month of each guest's first stay."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    posexplode,
    sort_array,
)

from sojourn.functions.months import month_number, month_text
from sojourn.plans.stays import filter_valid_bookings
from sojourn.sources.feeds import read_feed


def compute_cohort_retention(bookings: DataFrame) -> DataFrame:
    """Count active users and same-hotel repeat users per cohort and month.

    Rows are aggregated by month before being collected or windowed, so each array and window
    partition has at most one entry per month, even for the largest account or hotel.
    """
    stays = filter_valid_bookings(bookings.filter(col("user_id").isNotNull()), 1)
    user_months = (
        stays.groupBy("user_id", "hotel_id")
        .agg(sort_array(collect_set(month_number("check_in"))).alias("months"))
        .select("user_id", posexplode("months").alias("earlier_months", "month"))
        .groupBy("user_id", "month")
        .agg((F.max("earlier_months") > 0).alias("at_known_hotel"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
    )
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort"))
    return (
        user_months.groupBy("cohort", "month")
        .agg(
            count("*").alias("active_users"), count_if("at_known_hotel").alias("loyal")
        )
        .select(
            month_text("cohort").alias("cohort_month"),
            (col("month") - col("cohort")).alias("months_later"),
            cohort_users.alias("cohort_users"),
            "active_users",
            (col("active_users") / cohort_users).alias("active_share"),
            col("loyal").alias("same_hotel_users"),
        )
    )


def guest_return_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly cohort retention, overall and at previously visited hotels.

    A guest is active in any month in which they check in for a valid stay, and their first active
    month is their cohort. A hotel counts as previously visited if they checked in there in an
    earlier month.
    """
    return compute_cohort_retention(read_feed(spark, data_dir, "bookings"))
