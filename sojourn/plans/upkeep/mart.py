"""Star schema for stays and their weather: a fact table with hotel and calendar dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    date_sub,
    lit,
    unix_date,
    weekday,
)

from sojourn.functions.months import format_year_month
from sojourn.operators.joins import broadcast_if_small, lookup_join, force_shuffle_join
from sojourn.operators.skew import salted_lookup
from sojourn.operators.unions import union_all
from sojourn.plans.readings import get_finite_readings
from sojourn.plans.reports.trends import aggregate_by_day, aggregate_by_stay
from sojourn.plans.stays import STAY_KEYS, stay_nights, get_valid_stays
from sojourn.sources.feeds import read_feed
from sojourn.sources.scratch import materialize
from sojourn.sources.warehouse import Warehouse

FACTS = "fact_stay"
HOTELS = "dim_hotel"
CALENDAR = "dim_calendar"
# Maps each dimension to its primary key and the fact table's foreign key.
FOREIGN_KEYS = {HOTELS: ("hotel_key", "hotel_key"), CALENDAR: ("day", "check_in")}


class ReferentialIntegrityError(RuntimeError):
    """Raised when a key does not match exactly one dimension row."""


def build_stay_facts(stays: DataFrame, weather: DataFrame) -> DataFrame:
    """Return each valid stay with its ``nights`` and the mean of its finite readings, if any."""
    totals = aggregate_by_stay(
        stays.select(STAY_KEYS).distinct(),
        aggregate_by_day(get_finite_readings(weather)),
    )
    means = totals.select(
        *STAY_KEYS, (col("total") / col("readings")).alias("avg_temperature")
    )
    facts = lookup_join(stays, force_shuffle_join(means), STAY_KEYS).withColumn(
        "nights", stay_nights()
    )
    return facts.withColumnRenamed("hotel_id", "hotel_key")


def build_hotel_dimension(stays: DataFrame, hotels: DataFrame) -> DataFrame:
    """Build the dimension of all registered or booked hotels.

    The hotel id serves as a natural key, so keys are stable across loads without keeping state.
    """
    registered = hotels.withColumnRenamed("name", "hotel_name").withColumn(
        "registered", lit(True)
    )
    booked = stays.select("hotel_id", lit(False).alias("registered")).distinct()
    all_hotels = union_all(
        [registered, booked.join(force_shuffle_join(hotels), "hotel_id", "left_anti")]
    )
    return all_hotels.select(col("hotel_id").alias("hotel_key"), "*")


def build_calendar_dimension(stays: DataFrame) -> DataFrame:
    """Generate every ``day`` from first check-in to last check-out, with its week and month."""
    first_day, last_day = stays.agg(
        unix_date(F.min("check_in")), unix_date(F.max("check_out"))
    ).first()
    epoch_days = stays.sparkSession.range(
        first_day or 0, 0 if last_day is None else last_day + 1
    )
    return epoch_days.select(
        date_from_unix_date(col("id").cast("int")).alias("day")
    ).select(
        "day",
        date_sub("day", weekday("day")).alias("week"),
        format_year_month("day").alias("month"),
    )


def publish_mart(warehouse: Warehouse, tables: dict[str, DataFrame]) -> None:
    """Stage the three tables, check referential integrity on the staged files, then publish."""
    editions = {
        name: warehouse.stage(name, tables[name]) for name in (*FOREIGN_KEYS, FACTS)
    }
    staged = {
        name: warehouse.staged(name, edition) for name, edition in editions.items()
    }
    for dimension, (primary_key, foreign_key) in FOREIGN_KEYS.items():
        fact_keys = staged[FACTS].select(
            col(foreign_key).alias("key"), lit(0).alias("rows")
        )
        dimension_keys = staged[dimension].select(primary_key, lit(1)).dropna()
        match_counts = (
            fact_keys.union(dimension_keys)
            .groupBy("key")
            .agg(F.sum("rows").alias("rows"))
        )
        if violation := match_counts.filter("rows != 1").first():
            raise ReferentialIntegrityError(
                f"{dimension} has {violation.rows} rows for {violation.key}"
            )
    for name, edition in editions.items():
        warehouse.publish(name, edition)


def build_stay_mart(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish ``fact_stay``, ``dim_hotel`` and ``dim_calendar`` for dashboards, and join them.

    Every valid stay is a fact row that matches exactly one hotel and one check-in day. Hotels
    missing from the hotels feed are added to the dimension with a null name and ``registered``
    set to false.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    stays = materialize(get_valid_stays(read_feed(spark, data_dir, "bookings")))
    tables = {
        FACTS: build_stay_facts(stays, read_feed(spark, data_dir, "hotel_weather")),
        HOTELS: build_hotel_dimension(stays, read_feed(spark, data_dir, "hotels")),
        CALENDAR: build_calendar_dimension(stays),
    }
    publish_mart(warehouse, tables)

    facts, hotels, calendar = map(warehouse.table, tables)
    weeks = calendar.select(
        col("day").alias("check_in"), col("week").alias("check_in_week")
    )
    return (
        salted_lookup(facts, hotels, ["hotel_key"], "inner", spread_by="booking_id")
        .join(broadcast_if_small(weeks, calendar.count()), "check_in")
        .select(
            *(
                "booking_id",
                "hotel_key",
                "hotel_id",
                "registered",
                "hotel_name",
                "country",
            ),
            *("check_in", "check_in_week", "nights", "avg_temperature"),
        )
    )
