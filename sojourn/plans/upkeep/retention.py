"""PII erasure for guests with no activity within the retention period."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, greatest, lit, when

from sojourn.functions.dates import strict_date, utc_day
from sojourn.operators.skew import salted_lookup
from sojourn.plans.reports.ingest import BOOKINGS_TABLE, ingest_bookings
from sojourn.sources.scratch import materialize
from sojourn.sources.warehouse import Warehouse

PII_COLUMNS = ["user_id", "user_country", "distance_km", "guest_note"]
RETENTION_CUTOFF = datetime(2024, 1, 1, tzinfo=UTC)


class IncompleteErasureError(RuntimeError):
    """Raised when PII was erased from the table but may remain in its orphaned folders."""


def is_recent(cutoff: datetime) -> Column:
    """Check whether a booking was made, begins or ends at or after ``cutoff``."""
    last_day = greatest(strict_date("srch_ci"), strict_date("srch_co"))
    recent = (col("booked_at") >= lit(cutoff)) | (last_day >= utc_day(lit(cutoff)))
    return recent.eqNullSafe(True)


def with_expired_flag(bookings: DataFrame, cutoff: datetime) -> DataFrame:
    """Add ``_expired``, true when neither the booking nor any other by its user is recent."""
    active_users = bookings.filter(is_recent(cutoff)).select(
        "user_id", lit(True).alias("_active")
    )
    joined = salted_lookup(
        bookings, active_users.dropna().distinct(), ["user_id"], spread_by="booking_id"
    )
    return joined.withColumn("_expired", col("_active").isNull() & ~is_recent(cutoff))


def erase_expired_pii(warehouse: Warehouse, cutoff: datetime) -> DataFrame:
    """Null out the PII columns of expired rows in the table ``bookings``, and read it back.

    The table is written twice, because the first write leaves the previous edition in the table's
    other folder. No row is written anywhere else. The numbers of erased users and rows are
    reported in ``erasure_counts``. Orphaned folders from earlier editions are never deleted here:
    :class:`IncompleteErasureError` lists them after the table itself has been rewritten.
    """
    bookings = warehouse.staged(BOOKINGS_TABLE, warehouse.edition(BOOKINGS_TABLE))
    already_erased = (
        col("erased").eqNullSafe(True) if "erased" in bookings.columns else lit(False)
    )
    flagged = with_expired_flag(bookings, cutoff)
    is_expired = col("_expired")
    count_exprs = count_distinct("user_id").alias("erased_users"), count("*").alias(
        "erased_rows"
    )
    counts = materialize(flagged.filter(is_expired & ~already_erased).agg(*count_exprs))

    redactions = {column: when(~is_expired, col(column)) for column in PII_COLUMNS}
    redacted = flagged.withColumns(
        redactions | {"erased": is_expired | already_erased}
    ).drop("_active", "_expired")
    rewritten_folders = set()
    for _ in range(2):
        edition = warehouse.restage(BOOKINGS_TABLE, redacted)
        warehouse.publish(BOOKINGS_TABLE, edition)
        rewritten_folders |= set(map(edition.folder, edition.sides))
        redacted = warehouse.staged(BOOKINGS_TABLE, edition)
    warehouse.report("erasure_counts", counts)
    if (
        orphaned_folders := warehouse.folder.with_files(BOOKINGS_TABLE)
        - rewritten_folders
    ):
        raise IncompleteErasureError(
            f"Remove {sorted(orphaned_folders)} from {warehouse.folder.child(BOOKINGS_TABLE)}"
        )
    return warehouse.table(BOOKINGS_TABLE)


def erase_inactive_guests(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    cutoff: datetime = RETENTION_CUTOFF,
) -> DataFrame:
    """Permanently remove the PII of inactive guests from the stored bookings.

    A guest is active if any of their bookings was made, begins or ends at or after ``cutoff``.
    All other guests' rows have their user, country, distance and note set to null, and are marked
    ``erased``. Hotels and dates are kept, so no report changes. The feed is ingested first if the
    warehouse has no bookings, and is never modified. Tables that other jobs derived from the feed
    are not touched.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    if not warehouse.edition(BOOKINGS_TABLE):
        ingest_bookings(spark, data_dir, warehouse)
    return erase_expired_pii(warehouse, cutoff)
