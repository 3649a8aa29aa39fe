"""Schemas and readers for the five source feeds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sojourn.sources.folders import Folder

FEED_SCHEMAS = {
    "bookings": {
        "booking_id": "bigint",
        "booked_at": "timestamp",
        "user_id": "bigint",
        "user_country": "string",
        "distance_km": "double",
        "is_mobile": "boolean",
        "is_package": "boolean",
        "channel": "string",
        "srch_ci": "string",
        "srch_co": "string",
        "srch_adults_cnt": "int",
        "srch_children_cnt": "int",
        "srch_rm_cnt": "int",
        "hotel_id": "bigint",
        "guest_note": "string",
    },
    "hotel_weather": {
        "id": "string",
        "name": "string",
        "address": "string",
        "city": "string",
        "country": "string",
        "avg_tmpr_c": "double",
        "wthr_date": "string",
    },
    "hotels": {
        "hotel_id": "bigint",
        "name": "string",
        "address": "string",
        "city": "string",
        "country": "string",
        "latitude": "double",
        "longitude": "double",
    },
    "booking_changes": {
        "change_id": "bigint",
        "booking_id": "bigint",
        "changed_at": "timestamp",
        "op": "string",
        "hotel_id": "bigint",
        "srch_ci": "string",
        "srch_co": "string",
    },
    "weather_corrections": {
        "correction_id": "bigint",
        "issued_at": "timestamp",
        "id": "string",
        "name": "string",
        "address": "string",
        "avg_tmpr_c": "double",
        "wthr_date": "string",
    },
}

# Supported feed formats, in order of precedence.
FEED_FORMATS = ("parquet", "avro")

# Spark ships the Avro reader and writer, but only the optional module registers the short name.
_PROVIDERS = {"avro": "org.apache.spark.sql.avro.AvroFileFormat"}


class SchemaMismatchError(ValueError):
    """Raised when a required column is missing from the source files or has the wrong type."""


def resolve_provider(file_format: str) -> str:
    """Return the Spark data source provider for a file format."""
    return _PROVIDERS.get(file_format.lower(), file_format)


def feed_path(data_dir: str, feed: str, file_format: str = "parquet") -> str:
    """The file or folder that holds a feed, such as ``<data_dir>/bookings.avro``."""
    return f"{str(data_dir).rstrip('/')}/{feed}.{file_format}"


def feed_schema(feed: str, columns: Sequence[str] = ()) -> str:
    """Return a feed's declared schema as a DDL string, optionally limited to ``columns``."""
    column_types = FEED_SCHEMAS[feed]
    return ", ".join(
        f"{column} {column_types[column]}" for column in columns or column_types
    )


def read_files(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read self-describing files, merging schemas across Parquet files."""
    return (
        spark.read.format(resolve_provider(file_format))
        .option("mergeSchema", True)
        .load(path)
    )


def detect_feed_format(spark: SparkSession, data_dir: str, feed: str) -> str:
    """Detect the file format of a feed in ``data_dir`` from its extension."""
    folder = Folder(spark, data_dir)
    for file_format in FEED_FORMATS:
        if folder.exists(f"{feed}.{file_format}"):
            return file_format
    expected = " or ".join(f"{feed}.{file_format}" for file_format in FEED_FORMATS)
    raise FileNotFoundError(f"{data_dir} holds no {expected}")


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read a feed using its declared schema."""
    file_format = detect_feed_format(spark, data_dir, feed)
    reader = spark.read.schema(feed_schema(feed)).format(resolve_provider(file_format))
    return reader.load(feed_path(data_dir, feed, file_format))


def read_raw_feed(
    spark: SparkSession,
    data_dir: str,
    feed: str,
    file_format: str | None = None,
    source_path: str | None = None,
) -> DataFrame:
    """Read a feed, inferring the schema from its files.

    The feed is located by name in ``data_dir`` unless ``source_path`` is given.
    """
    if source_path:
        has_avro_suffix = source_path.rstrip("/").endswith(".avro")
        return read_files(
            spark,
            source_path,
            file_format or ("avro" if has_avro_suffix else "parquet"),
        )
    file_format = file_format or detect_feed_format(spark, data_dir, feed)
    return read_files(spark, feed_path(data_dir, feed, file_format), file_format)


def require_columns(df: DataFrame, feed: str, columns: Sequence[str]) -> None:
    """Raise :class:`SchemaMismatchError` unless ``df`` has ``columns`` with the declared types."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{column} must be {FEED_SCHEMAS[feed][column]} but is {actual_types.get(column, 'missing')}"
        for column in columns
        if actual_types.get(column) != FEED_SCHEMAS[feed][column]
    ]
    if mismatches:
        raise SchemaMismatchError(f"{feed}: {'; '.join(mismatches)}")
