"""Approximate aggregations using sketches that are built per task and merged losslessly."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    min_by,
    percentile_approx,
    pmod,
    rand,
    spark_partition_id,
)

from sojourn.functions.columns import with_columns_evaluated_once
from sojourn.functions.dates import strict_date
from sojourn.functions.months import month_number, month_text
from sojourn.functions.numbers import is_finite
from sojourn.operators.joins import lookup_join
from sojourn.plans.reports.visits import rank_top_hotels
from sojourn.plans.stays import drop_null_hotel_ids, explode_visit_months
from sojourn.sources.feeds import read_feed
from sojourn.sources.scratch import materialize_with_count
from sojourn.sources.warehouse import Warehouse

# 2**13 HyperLogLog registers: at most 8 KiB per sketch, with a standard error of about 1.2%.
GUEST_SKETCH_BITS = 13
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# With this many counters, the estimation error is below 0.03% of the month's visits.
TRACKED_HOTELS = 10_000
# Number of tasks whose sketches are pre-merged before each month's final merge in a single task.
MERGED_TASKS = 1000
# Maximum number of hotels sampled per month as candidates, in addition to those from the sketch.
SAMPLED_HOTELS = 10_000


def build_guest_sketches(bookings: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of user ids per hotel and ``month_visited``."""
    visits = explode_visit_months(
        bookings.dropna(subset=["hotel_id", "user_id"]), "user_id"
    )
    return (
        visits.groupBy("hotel_id", "month")
        .agg(hll_sketch_agg("user_id", GUEST_SKETCH_BITS).alias("sketch"))
        .select("hotel_id", month_text("month").alias("month_visited"), "sketch")
    )


def estimate_distinct_guests(sketches: DataFrame, period: str) -> DataFrame:
    """Estimate each hotel's distinct guests over all the given sketches, labelled ``period``."""
    guests = hll_sketch_estimate(hll_union_agg("sketch")).alias("guests")
    return sketches.groupBy("hotel_id").agg(lit(period).alias("period"), guests)


def compute_temperature_quantiles(weather: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th temperature percentiles per country and month."""
    finite_readings = weather.filter(is_finite("avg_tmpr_c"))
    estimates = percentile_approx(
        "avg_tmpr_c", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        with_columns_evaluated_once(finite_readings, day=strict_date("wthr_date"))
        .dropna(subset="day")
        .groupBy("country", month_number("day").alias("month"))
        .agg(F.count("*").alias("readings"), estimates.alias("estimates"))
        .select(
            "country",
            month_text("month").alias("weather_month"),
            "readings",
            *(
                col("estimates")[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def find_frequent_hotels(bookings: DataFrame, count: int = 10) -> DataFrame:
    """Find each month's busiest hotels by counting a bounded candidate set in a second pass.

    A frequent-items sketch finds the heavy hitters whose counts exceed its error bound. In case
    there are too few, sampling adds more candidates: hotels are hashed into buckets and one visit
    is sampled per bucket, so busier hotels are more likely to be selected.
    """
    visits = explode_visit_months(drop_null_hotel_ids(bookings))
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {TRACKED_HOTELS}), {count})"
    sketch_candidates = (
        visits.withColumn("task_group", floor(spark_partition_id() / MERGED_TASKS))
        .groupBy("month", "task_group")
        .agg(
            expr(f"approx_top_k_accumulate(hotel_id, {TRACKED_HOTELS})").alias("sketch")
        )
        .groupBy("month")
        .agg(expr(top_k_expr).alias("leaders"))
        .select("month", explode("leaders.item").alias("hotel_id"))
    )
    sampled_candidates = (
        visits.withColumn("lot", rand(0))
        .groupBy("month", pmod(F.hash("hotel_id"), lit(SAMPLED_HOTELS)))
        .agg(min_by("hotel_id", "lot").alias("hotel_id"))
        .select(sketch_candidates.columns)
    )
    candidates = materialize_with_count(
        sketch_candidates.union(sampled_candidates)
        .distinct()
        .withColumn("candidate", col("hotel_id"))
    )
    visit_counts = (
        lookup_join(visits, candidates.join_side(), ["month", "hotel_id"])
        .groupBy("month", col("candidate").alias("hotel_id"))
        .agg(F.count("*").alias("visit_count"))
        .withColumn(
            "month_visits", F.sum("visit_count").over(Window.partitionBy("month"))
        )
    )
    return rank_top_hotels(drop_null_hotel_ids(visit_counts), count).select(
        month_text("month").alias("month_visited"),
        "rank",
        "hotel_id",
        col("visit_count").alias("visit_estimate"),
        "month_visits",
    )


def approx_distinct_guests(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate distinct guests per hotel, by month and overall, from stored monthly sketches.

    Distinct counts are not additive, but the sketches in the ``guest_sketches`` table can be
    merged: see :func:`estimate_distinct_guests`. The period ``all`` is computed that way, without
    rescanning the bookings.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    bookings = read_feed(spark, data_dir, "bookings")
    sketches = warehouse.overwrite("guest_sketches", build_guest_sketches(bookings))
    monthly = sketches.select(
        "hotel_id",
        col("month_visited").alias("period"),
        hll_sketch_estimate("sketch").alias("guests"),
    )
    return monthly.unionByName(estimate_distinct_guests(sketches, "all"))


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a temperature range per country and month that is robust to sensor spikes.

    The 5th, 50th and 95th percentiles are actual finite readings with a relative rank error of at
    most 0.1%. The number of readings is exact.
    """
    return compute_temperature_quantiles(read_feed(spark, data_dir, "hotel_weather"))


def approx_busiest_hotels(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Estimate each month's busiest hotels without counting every hotel.

    Shuffle size does not grow with the number of hotels. The visit counts of listed hotels and
    the month's total are exact. A busier hotel can be missed only if its lead over a listed hotel
    is less than 0.1% of the month's visits.
    """
    return find_frequent_hotels(read_feed(spark, data_dir, "bookings"), count)
