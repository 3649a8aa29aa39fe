"""Split each feed into a validated table and a quarantine table with rejection reasons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, datediff, first, lit, when

from sojourn.functions.columns import with_columns_evaluated_once
from sojourn.functions.dates import strict_date
from sojourn.functions.text import is_blank
from sojourn.operators.joins import is_small, force_shuffle_join
from sojourn.operators.skew import salted_lookup
from sojourn.operators.unions import union_all
from sojourn.plans.readings import HOTEL_DAY_KEYS, with_hotel_day
from sojourn.sources.feeds import read_raw_feed, read_feed, require_columns
from sojourn.sources.scratch import materialize, materialize_with_count
from sojourn.sources.warehouse import Warehouse

STATUS_ACCEPTED = "ok"
# Daily means outside these bounds, in degrees Celsius, are invalid.
COLDEST, HOTTEST = -90.0, 60.0


def judged_bookings(bookings: DataFrame, hotels: DataFrame) -> DataFrame:
    """Deduplicate bookings, keeping all columns and adding ``copies`` and a validation ``status``.

    Full rows are shuffled only once, by booking id, after map-side partial aggregation.
    """
    require_columns(
        bookings, "bookings", ["booking_id", "hotel_id", "srch_ci", "srch_co"]
    )
    require_columns(hotels, "hotels", ["hotel_id"])
    first_values = [
        first(name).alias(name) for name in bookings.columns if name != "booking_id"
    ]
    deduplicated = bookings.groupBy("booking_id").agg(
        *first_values, F.count("*").alias("copies")
    )
    unknown_refs = _find_unknown_hotel_references(bookings, hotels)
    flagged = deduplicated.join(
        unknown_refs.withColumn("_unknown", lit(True)), unknown_refs.columns, "left"
    )
    nights = col("_nights")
    status = (
        when(col("hotel_id").isNull(), "no_hotel")
        .when(col("_unknown"), "unknown_hotel")
        .when(nights > 0, STATUS_ACCEPTED)
        .when(nights == 0, "no_nights")
        .when(nights < 0, "reversed_dates")
        .when(is_blank("srch_ci") | is_blank("srch_co"), "missing_date")
        .otherwise("malformed_date")
    )
    with_nights = with_columns_evaluated_once(
        flagged, _nights=datediff(strict_date("srch_co"), strict_date("srch_ci"))
    )
    return with_nights.select(*deduplicated.columns, status.alias("status"))


def _find_unknown_hotel_references(bookings: DataFrame, hotels: DataFrame) -> DataFrame:
    """Return the booked hotel ids that are missing from ``hotels``.

    If there are too many to broadcast, return the ids of the bookings that reference them instead.
    """
    booked_hotels = bookings.select("hotel_id").dropna().distinct()
    unknown_hotels, count = materialize_with_count(
        booked_hotels.join(force_shuffle_join(hotels), "hotel_id", "anti")
    )
    if is_small(count):
        return broadcast(unknown_hotels)
    booking_keys = bookings.select("booking_id", "hotel_id")
    orphaned_bookings = salted_lookup(
        booking_keys, unknown_hotels, ["hotel_id"], "semi", spread_by="booking_id"
    )
    return force_shuffle_join(orphaned_bookings.select("booking_id").distinct())


def store_validated_bookings(
    warehouse: Warehouse, bookings: DataFrame, hotels: DataFrame
) -> DataFrame:
    """Split :func:`judged_bookings` output into ``bookings_accepted`` and ``bookings_quarantine``.

    Overwrites both tables and returns their union.
    """
    validated = materialize(judged_bookings(bookings, hotels))
    is_accepted = col("status") == STATUS_ACCEPTED
    accepted = warehouse.overwrite("bookings_accepted", validated.filter(is_accepted))
    stored = accepted.unionByName(
        warehouse.overwrite("bookings_quarantine", validated.filter(~is_accepted))
    )
    counts = stored.groupBy("status").agg(
        F.count("*").alias("bookings"), F.sum("copies").alias("rows")
    )
    warehouse.report("booking_status_counts", counts)
    return stored


def validate_readings(weather: DataFrame) -> DataFrame:
    """Add the parsed hotel id and day, and a rejection ``reason`` that is null for valid rows."""
    is_in_range = col("avg_tmpr_c").between(COLDEST, HOTTEST).eqNullSafe(True)
    reason = (
        when(col("hotel_id").isNull(), "bad_id")
        .when(col("weather_day").isNull(), "bad_date")
        .when(~is_in_range, "bad_temperature")
    )
    return with_hotel_day(weather).withColumn("reason", reason)


def store_daily_weather(warehouse: Warehouse, weather: DataFrame) -> DataFrame:
    """Overwrite ``daily_weather`` and ``weather_quarantine``, and return ``daily_weather``."""
    validated = validate_readings(weather)
    is_valid = col("reason").isNull()
    rejected = warehouse.overwrite(
        "weather_quarantine", validated.filter(~is_valid).drop(*HOTEL_DAY_KEYS)
    )
    by_hotel_day = validated.filter(is_valid).groupBy(HOTEL_DAY_KEYS)
    daily = warehouse.overwrite(
        "daily_weather",
        by_hotel_day.agg(
            F.max("avg_tmpr_c").alias("temperature"),
            F.count("*").alias("readings"),
            (F.max("avg_tmpr_c") != F.min("avg_tmpr_c")).alias("conflicting"),
        ),
    )
    outcomes = union_all(
        [
            rejected.select("reason", lit(1).alias("readings")),
            daily.select(lit(STATUS_ACCEPTED).alias("reason"), "readings"),
        ]
    )
    counts = outcomes.groupBy("reason").agg(F.sum("readings").alias("rows"))
    warehouse.report("weather_reason_counts", counts)
    return daily


def validate_bookings(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Deduplicate bookings, accept or quarantine each one, and return their statuses.

    The status is ``ok`` or the first failed check, with hotel checks running before date checks.
    No values are corrected. ``copies`` is the number of input rows for the booking. Totals per
    status are written to ``booking_status_counts``.
    """
    stored = store_validated_bookings(
        warehouse or Warehouse.temporary(spark),
        read_raw_feed(spark, data_dir, "bookings"),
        read_raw_feed(spark, data_dir, "hotels"),
    )
    return stored.select("booking_id", "status", "copies")


def clean_daily_weather(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store one temperature per parsed hotel id and day, and quarantine invalid readings.

    A valid reading has a parseable hotel id, a date that passes strict parsing and an in-range
    temperature. Each day keeps its maximum and is flagged ``conflicting`` if its readings differ.
    Totals per reason are written to ``weather_reason_counts``.
    """
    weather = read_feed(spark, data_dir, "hotel_weather")
    return store_daily_weather(warehouse or Warehouse.temporary(spark), weather)
