"""Geospatial nearest-neighbour search and clustering for hotels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sojourn.functions.geo import (
    km_to_chord,
    chord_to_km,
    has_valid_coordinates,
    to_cartesian,
)
from sojourn.operators.joins import lookup_join
from sojourn.operators.spatial import find_nearest_within, cluster_by_proximity
from sojourn.plans.readings import get_finite_readings
from sojourn.plans.reports.trends import FULL_RANGE_COLUMNS, compute_full_range_trends
from sojourn.plans.stays import STAY_KEYS, get_distinct_extended_stays, raw_stay_columns
from sojourn.sources.feeds import read_feed
from sojourn.sources.scratch import materialize


def get_hotel_points(hotels: DataFrame) -> DataFrame:
    """Convert hotels with valid coordinates to Cartesian points."""
    valid_hotels = hotels.filter(has_valid_coordinates("latitude", "longitude"))
    return valid_hotels.select(
        col("hotel_id").alias("id"), *to_cartesian("latitude", "longitude")
    )


def find_weather_proxies(
    hotels: DataFrame, weather: DataFrame, within_km: float = 25.0
) -> DataFrame:
    """Map each hotel without readings to the nearest one with readings; null if out of range."""
    measured_ids = (
        get_finite_readings(weather)
        .select("hotel_id", lit(True).alias("measured"))
        .distinct()
    )
    hotels = materialize(
        hotels.select("hotel_id", "latitude", "longitude").join(
            measured_ids, "hotel_id", "left"
        )
    )
    targets = hotels.filter(col("measured").isNull())
    sources = hotels.filter("measured")
    nearest = find_nearest_within(
        get_hotel_points(targets), get_hotel_points(sources), km_to_chord(within_km)
    ).select(
        col("id").alias("hotel_id"),
        col("source_id").alias("source_hotel_id"),
        chord_to_km("distance").alias("distance_km"),
    )
    return targets.select("hotel_id").join(nearest, "hotel_id", "left")


def compute_proxy_trends(
    bookings: DataFrame, weather: DataFrame, proxies: DataFrame
) -> DataFrame:
    """Compute extended-stay weather trends using the hotels from :func:`find_weather_proxies`.

    One hotel may be the proxy for a whole city, so its date ranges are deduplicated before they
    are joined to its readings.
    """
    proxy_lookup = proxies.dropna(subset="source_hotel_id").select(
        "hotel_id", "source_hotel_id"
    )
    stays = materialize(
        get_distinct_extended_stays(bookings).join(proxy_lookup, "hotel_id")
    )
    join_keys = ["source_hotel_id", "check_in", "check_out"]
    trends = compute_full_range_trends(
        stays.select(join_keys).distinct().toDF(*STAY_KEYS), weather
    )
    stay_trends = lookup_join(
        stays, trends.toDF(*join_keys, *FULL_RANGE_COLUMNS), join_keys, "inner"
    )
    return stay_trends.select(
        *raw_stay_columns(), "source_hotel_id", *FULL_RANGE_COLUMNS
    )


def cluster_hotels_by_distance(hotels: DataFrame, within_km: float = 2.0) -> DataFrame:
    """Cluster hotels into areas by transitively linking those up to ``within_km`` apart."""
    clusters = cluster_by_proximity(get_hotel_points(hotels), km_to_chord(within_km))
    areas = clusters.toDF("hotel_id", "area_id", "area_size")
    return hotels.select("hotel_id").join(areas, "hotel_id", "left")


def nearest_weather_hotel(
    spark: SparkSession, data_dir: str, *, within_km: float = 25.0
) -> DataFrame:
    """For each hotel without weather data, find the nearest hotel that can serve as a proxy.

    Uses great-circle distance and breaks ties by lowest id. A hotel without valid coordinates, or
    with no proxy within ``within_km``, is returned with nulls.
    """
    hotels = read_feed(spark, data_dir, "hotels")
    return find_weather_proxies(
        hotels, read_feed(spark, data_dir, "hotel_weather"), within_km
    )


def stand_in_stay_trends(
    spark: SparkSession, data_dir: str, *, within_km: float = 25.0
) -> DataFrame:
    """Impute mean temperature and trend for extended stays at hotels without weather data.

    Values come from the nearest hotel with readings. Most hotels have none of their own, so their
    stays are missing from the trend table.
    """
    weather = read_feed(spark, data_dir, "hotel_weather")
    proxies = find_weather_proxies(
        read_feed(spark, data_dir, "hotels"), weather, within_km
    )
    return compute_proxy_trends(
        read_feed(spark, data_dir, "bookings"), weather, proxies
    )


def hotel_areas(
    spark: SparkSession, data_dir: str, *, within_km: float = 2.0
) -> DataFrame:
    """Cluster neighbouring hotels into areas, regardless of their listed city.

    Hotels up to ``within_km`` apart share an area, and membership is transitive. The area id is
    its lowest hotel id, and is null for hotels without valid coordinates.
    """
    return cluster_hotels_by_distance(read_feed(spark, data_dir, "hotels"), within_km)
