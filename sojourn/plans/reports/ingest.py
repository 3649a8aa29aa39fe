"""Ingest raw files into catalog tables without transformation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from sojourn.sources.catalog import register_table
from sojourn.sources.feeds import read_raw_feed
from sojourn.sources.warehouse import Warehouse

BOOKINGS_TABLE = "bookings"
WEATHER_TABLE = "hotel_weather"
WEATHER_COLUMNS = ["id", "name", "address", "avg_tmpr_c", "wthr_date"]


def ingest_bookings(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    source: str | None = None,
    file_format: str | None = None,
) -> DataFrame:
    """Load the Avro or Parquet booking files into the ``bookings`` table.

    All rows and columns, including new columns, are preserved, and any previous load is
    overwritten. ``source`` overrides the default input path under ``data_dir``. Returns the table
    as read back from the catalog.
    """
    raw_bookings = read_raw_feed(spark, data_dir, "bookings", file_format, source)
    return (warehouse or Warehouse.temporary(spark)).overwrite(
        BOOKINGS_TABLE, raw_bookings
    )


def ingest_hotel_weather(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    source: str | None = None,
    file_format: str | None = None,
) -> DataFrame:
    """Load the weather files into the ``hotel_weather`` table; see :func:`ingest_bookings`."""
    raw_weather = read_raw_feed(spark, data_dir, "hotel_weather", file_format, source)
    return (warehouse or Warehouse.temporary(spark)).overwrite(
        WEATHER_TABLE, raw_weather
    )


def reregister_changed_table(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reload a registered weather table with a wider schema and count its readings per city.

    The table starts with the columns that the reports need. The reload adds the others to the data
    files, but the catalog keeps the original schema until the table is re-registered.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    warehouse.make_current()
    name = "weather_readings"
    table_format = warehouse.format_of(name)
    register_args = (
        spark,
        warehouse.qualified(name),
        warehouse.folder.child(name),
        table_format,
    )

    weather = read_raw_feed(spark, data_dir, "hotel_weather")
    for df in (weather.select(WEATHER_COLUMNS), weather):
        warehouse.write_files(name, df, name, table_format)
        register_table(*register_args, replace=False)
    register_table(*register_args, replace=True)

    by_city = spark.table(name).groupBy("country", "city")
    return by_city.agg(
        count("*").alias("readings"), count_distinct("id").alias("distinct_ids")
    )
