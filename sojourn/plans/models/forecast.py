"""Forecast monthly visits with the pickup method: booked visits plus expected late bookings.

Past months give the ratio of late to early bookings at lead times of one, two and three months.
Applying it to current bookings gives the expected market-wide pickup, which captures seasonality
and trend. Per-hotel bookings are too sparse for this, so pickup is allocated in proportion to each
hotel's recent visits. All available history is used, weighted by exponential decay.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from sojourn.functions.dates import utc_day
from sojourn.functions.months import month_number, month_text
from sojourn.plans.models.features import is_booked_before
from sojourn.plans.stays import (
    drop_null_hotel_ids,
    explode_visit_months,
    count_monthly_visits,
)
from sojourn.sources.feeds import read_feed
from sojourn.sources.scratch import materialize
from sojourn.sources.warehouse import Warehouse

HALF_LIFE_MONTHS = 6.0


def forecast_visits(
    bookings: DataFrame,
    year: int,
    month: int,
    num_months: int = 3,
    half_life: float = HALF_LIFE_MONTHS,
) -> DataFrame:
    """Forecast ``num_months`` months from the given month, using only bookings made before it.

    ``last_month_visits``, the hotel's known visits in the preceding month, is the naive baseline.
    """
    start_month = 12 * year + month - 1
    known_bookings = drop_null_hotel_ids(bookings).filter(
        is_booked_before(datetime(year, month, 1, tzinfo=UTC))
    )
    lead_months = col("month") - month_number(utc_day("booked_at"))
    visit_counts = materialize(
        explode_visit_months(known_bookings, "booked_at")
        .groupBy(
            "hotel_id",
            (col("month") - start_month).alias("offset"),
            least(greatest(lead_months, lit(0)), lit(num_months)).alias("notice"),
        )
        .count()
    )

    offset = col("offset")
    horizon = col("horizon")
    count = col("count")
    decayed_count = count * F.pow(0.5, greatest(-offset, lit(0)) / half_life)
    measure_specs = {
        "known_visits": (offset == horizon, count),
        "last_month_visits": (offset == -1, count),
        "recent": (offset < num_months, decayed_count),
        "came_early": ((offset < 0) & (col("notice") > horizon), decayed_count),
        "came_late": ((offset < 0) & (col("notice") <= horizon), decayed_count),
    }
    measures = {
        name: F.sum(when(*spec).otherwise(0)) for name, spec in measure_specs.items()
    }
    by_horizon = visit_counts.withColumn(
        "horizon", explode(lit(list(range(num_months))))
    )
    hotel_totals = by_horizon.groupBy("hotel_id", "horizon").agg(
        *(
            measures[name].alias(name)
            for name in ("known_visits", "last_month_visits", "recent")
        )
    )
    pickup = measures["known_visits"] * try_divide(
        measures["came_late"], measures["came_early"]
    )
    pickup_rate = coalesce(try_divide(pickup, measures["recent"]), lit(0.0))
    rates_by_horizon = broadcast(
        by_horizon.groupBy("horizon").agg(pickup_rate.alias("rate"))
    )
    return hotel_totals.join(rates_by_horizon, "horizon").select(
        "hotel_id",
        month_text(horizon + start_month).alias("month_visited"),
        "known_visits",
        (col("known_visits") + col("recent") * col("rate")).alias("forecast_visits"),
        "last_month_visits",
    )


def evaluate_forecast(forecast: DataFrame, bookings: DataFrame) -> DataFrame:
    """Compute the total absolute error of the forecast and naive baseline against all bookings."""
    actuals = count_monthly_visits(drop_null_hotel_ids(bookings)).withColumn(
        "month_visited", month_text("month")
    )
    actual_visits = coalesce("visit_count", lit(0))
    return forecast.join(actuals, ["hotel_id", "month_visited"], "left").agg(
        F.sum(F.abs(col("forecast_visits") - actual_visits)).alias("model_error"),
        F.sum(F.abs(col("last_month_visits") - actual_visits)).alias("baseline_error"),
    )


def forecast_monthly_visits(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    year: int = 2024,
    month: int = 4,
    half_life: float = HALF_LIFE_MONTHS,
) -> DataFrame:
    """Forecast and save three months of visits per hotel, as of the start of the given month.

    The weight of a past month halves every ``half_life`` months. Errors against actual visits,
    including those booked later, are written to ``visit_forecast_errors``.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    bookings = read_feed(spark, data_dir, "bookings")
    forecast = forecast_visits(bookings, year, month, half_life=half_life)
    saved_forecast = warehouse.overwrite("visit_forecast", forecast)
    warehouse.report(
        "visit_forecast_errors", evaluate_forecast(saved_forecast, bookings)
    )
    return saved_forecast.drop("last_month_visits")
