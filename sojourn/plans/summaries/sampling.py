"""Uniform, reproducible sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from sojourn.functions.months import month_number, month_text
from sojourn.operators.joins import lookup_join
from sojourn.operators.ordering import top_per_group
from sojourn.plans.stays import STAY_KEYS, get_distinct_extended_stays, raw_stay_columns
from sojourn.sources.feeds import read_feed


def sample_stays_by_month(
    bookings: DataFrame, *, count: int = 20, seed: int = 0
) -> DataFrame:
    """Uniformly sample ``count`` distinct extended stays per check-in month.

    The stays with the lowest seeded hash are selected, so the sample is independent of row order
    and partitioning.
    """
    stays = get_distinct_extended_stays(bookings).withColumn(
        "month", month_number("check_in")
    )
    hash_order = [xxhash64(lit(seed), *STAY_KEYS), *STAY_KEYS]
    sampled = top_per_group(stays, ["month"], hash_order, count, "draw_no")
    populations = stays.groupBy("month").agg(F.count("*").alias("population"))
    return lookup_join(sampled, populations, ["month"]).select(
        month_text("month").alias("check_in_month"),
        "draw_no",
        *raw_stay_columns(),
        "population"
    )


def sample_extended_stays(
    spark: SparkSession, data_dir: str, *, count: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a uniform, reproducible sample of extended stays per check-in month for inspection.

    Unlike the preview, the sample is not biased towards any hotel. The same ``seed`` selects the
    same stays, and ``population`` is the month's number of stays before sampling.
    """
    return sample_stays_by_month(
        read_feed(spark, data_dir, "bookings"), count=count, seed=seed
    )
