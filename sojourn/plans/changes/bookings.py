"""Maintain the current state of each booking and the visit ranks derived from it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, substring, when

from sojourn.functions.months import month_text
from sojourn.operators.joins import force_shuffle_join
from sojourn.operators.ordering import deduplicate
from sojourn.plans.changes.batches import AmendedTable, split_by_arrival
from sojourn.plans.reports.visits import rank_all_hotels, select_rank_columns
from sojourn.plans.stays import explode_visit_months, count_monthly_visits
from sojourn.sources.feeds import feed_schema, read_feed
from sojourn.sources.incremental import AppendTable, KeyedTable, id_block
from sojourn.sources.scratch import materialize, materialize_with_count
from sojourn.sources.warehouse import NO_BATCH, Warehouse, unsorted_writes

BOOKED_STAY = ["hotel_id", "srch_ci", "srch_co"]
CHANGE_RECENCY = ["changed_at", "change_id"]
_STATE_COLUMNS = f"{feed_schema('bookings', BOOKED_STAY)}, last_change_id bigint"
UPDATE_SCHEMA = f"{feed_schema('booking_changes')}, before struct<{_STATE_COLUMNS}>"


def is_cancel() -> Column:
    """Return whether a change is a cancellation."""
    return col("op") == "cancel"


def bookings_by_id(warehouse: Warehouse, name: str, columns: str) -> KeyedTable:
    """Return a bookings table keyed by ``booking_id``."""
    return KeyedTable(warehouse, name, columns, ["booking_id"], id_block("booking_id"))


def monthly_ranks_table(warehouse: Warehouse, name: str) -> KeyedTable:
    """Return a visit ranks table keyed by month and partitioned by year."""
    columns = "hotel_id bigint, month_visited string, visit_count bigint, rank int"
    year = substring("month_visited", 1, 4)
    return KeyedTable(warehouse, name, columns, ["month_visited"], year)


class CurrentBookings(AmendedTable):
    """The ``current_bookings`` table: active bookings after all changes applied so far."""

    def __init__(self, warehouse: Warehouse, name: str = "current_bookings"):
        table = bookings_by_id(warehouse, name, f"booking_id bigint, {_STATE_COLUMNS}")
        super().__init__(table, "booking_changes", CHANGE_RECENCY)

    def load(self, bookings: DataFrame, batch: int = NO_BATCH) -> None:
        """Reset the table to the original bookings, numbering later merges after ``batch``."""
        deduplicated = deduplicate(
            bookings.select("booking_id", *BOOKED_STAY), "booking_id"
        )
        with unsorted_writes(bookings.sparkSession):
            self.start_over(
                deduplicated.withColumn("last_change_id", lit(None).cast("bigint")),
                batch,
            )

    def updates(self, changes: DataFrame) -> DataFrame:
        """Return the effective changes, with each active booking's prior state in ``before``."""
        state = struct(*BOOKED_STAY, "last_change_id").alias("before")
        before = self.table.matching(changes).select("booking_id", state)
        return self.effective(changes).join(
            force_shuffle_join(before), "booking_id", "left"
        )

    def apply(self, effective_changes: DataFrame, batch: int | None = None) -> None:
        """Commit changes already known to be effective. They must not be read from this table."""
        upserts = effective_changes.filter(~is_cancel()).withColumnRenamed(
            "change_id", "last_change_id"
        )
        self.commit(effective_changes, upserts, batch)

    def merge(self, changes: DataFrame) -> None:
        """Merge a batch of changes, ignoring any that were already applied."""
        effective_changes = materialize_with_count(self.effective(changes))
        if effective_changes.size:
            with unsorted_writes(changes.sparkSession):
                self.apply(effective_changes.rows)

    def live(self) -> DataFrame:
        """Return the active (not cancelled) bookings."""
        return self.table.rows()


def to_signed_deltas(updates: DataFrame) -> DataFrame:
    """Convert updates to booking count deltas: ``sign`` is -1 for old rows and +1 for new rows."""
    after = when(
        ~is_cancel(), struct(*BOOKED_STAY, col("change_id").alias("last_change_id"))
    )
    old = col("before").withField("sign", lit(-1))
    new = after.withField("sign", lit(1))
    return updates.select(inline(array(old, new))).filter(col("sign").isNotNull())


class CurrentVisitRanks:
    """The ``current_visit_ranks`` table: monthly visit counts and ranks for active bookings."""

    def __init__(self, warehouse: Warehouse):
        self.bookings = CurrentBookings(warehouse, "ranked_bookings")
        self.updates = AppendTable(warehouse, "ranked_booking_updates", UPDATE_SCHEMA)
        self.table = monthly_ranks_table(warehouse, "current_visit_ranks")

    def load(self, bookings: DataFrame) -> None:
        """Rebuild the booking state and ranks from the original bookings."""
        self.bookings.load(bookings, self.updates.last_batch)
        self.table.load(
            select_rank_columns(
                rank_all_hotels(count_monthly_visits(self.bookings.live()))
            )
        )

    def refresh(self, changes: DataFrame) -> None:
        """Update visit counts for changed bookings and re-rank the months whose counts changed.

        Booking updates are logged first, then applied to all tables under the same batch
        number. If a refresh fails partway through, the next one completes it.
        """
        if self.updates.last_batch > self.bookings.applied.last_batch:
            self._apply(self.updates.last_batch)
        batch = self.updates.last_batch + 1
        self.updates.append(batch, self.bookings.updates(changes))
        self._apply(batch)

    def _apply(self, batch: int) -> None:
        updates = self.updates.batch(batch)
        visit_deltas = materialize(
            explode_visit_months(to_signed_deltas(updates), "sign")
            .groupBy("hotel_id", "month")
            .agg(F.sum("sign").alias("visit_count"))
            .filter(col("visit_count") != 0)
            .select(
                "hotel_id", month_text("month").alias("month_visited"), "visit_count"
            )
        )
        affected_months = visit_deltas.select("month_visited").distinct()
        counts = (
            self.table.matching(affected_months)
            .drop("rank")
            .unionByName(visit_deltas)
            .groupBy("hotel_id", "month_visited")
            .agg(F.sum("visit_count").alias("visit_count"))
            .filter(col("visit_count") > 0)
        )
        ranks = rank_all_hotels(counts, "month_visited")
        self.table.replace(
            affected_months, ranks.withColumn("rank", col("rank").cast("int")), batch
        )
        self.bookings.apply(updates, batch)


def merge_booking_changes(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    batches: int = 2,
    reload: bool = True,
) -> DataFrame:
    """Load the bookings and merge in amendments, new bookings and cancellations.

    Changes are processed in ``batches`` in arrival order. The latest change to each booking takes
    precedence regardless of batch boundaries. The last batch is replayed to simulate a retry
    after a failure, which is a no-op. Returns the bookings that are not cancelled.
    If ``reload`` is false, the table from a previous run is reused.
    """
    current_bookings = CurrentBookings(warehouse or Warehouse.temporary(spark))
    if reload or not current_bookings.table.is_loaded:
        current_bookings.load(read_feed(spark, data_dir, "bookings"))
    changes = read_feed(spark, data_dir, "booking_changes")
    change_batches = split_by_arrival(changes, "change_id", batches)
    for batch in change_batches + change_batches[-1:]:
        current_bookings.merge(batch)
    return current_bookings.live()


def refresh_visit_ranks(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    reload: bool = True,
) -> DataFrame:
    """Store the monthly visit ranks and update them incrementally from the booking changes.

    Bookings are deduplicated. The previous visits of amended and cancelled bookings are
    subtracted, so the result matches a full rebuild from the active bookings. If ``reload`` is
    false, the table from a previous run is reused.
    """
    ranks = CurrentVisitRanks(warehouse or Warehouse.temporary(spark))
    if reload or not ranks.table.is_loaded:
        ranks.load(read_feed(spark, data_dir, "bookings"))
    ranks.refresh(read_feed(spark, data_dir, "booking_changes"))
    return ranks.table.rows()
