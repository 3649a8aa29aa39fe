"""Apply amendments that arrive in batches and out of order."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from sojourn.operators.joins import lookup_join, force_shuffle_join
from sojourn.operators.ordering import latest_per_key
from sojourn.sources.feeds import feed_schema
from sojourn.sources.incremental import KeyedTable
from sojourn.sources.warehouse import NO_BATCH


def split_by_arrival(
    backlog: DataFrame, arrival_id_col: str, num_batches: int
) -> list[DataFrame]:
    """Split a backlog into at most ``num_batches`` ascending id ranges that cover every row."""
    if num_batches < 1:
        raise ValueError("A backlog needs at least one batch")
    min_id, max_id = backlog.agg(F.min(arrival_id_col), F.max(arrival_id_col)).first()
    if min_id is None:
        return []
    bounds = [
        min_id + (max_id + 1 - min_id) * i // num_batches
        for i in range(num_batches + 1)
    ]
    return [
        backlog.filter(col(arrival_id_col).between(start, end - 1))
        for start, end in pairwise(bounds)
        if start < end
    ]


class AmendedTable:
    """A keyed ``table`` updated from an amendment ``feed``, with last-write-wins by ``recency``.

    The table ``<name>_applied`` tracks the latest amendment for each key, including deletes, so
    an older amendment that arrives late cannot overwrite newer data or restore deleted rows.
    """

    def __init__(self, table: KeyedTable, feed: str, recency: Sequence[str]):
        self.table, self._recency = table, list(recency)
        schema = feed_schema(feed, [*table.key, *recency])
        self.applied = KeyedTable(
            table.warehouse, f"{table.name}_applied", schema, table.key, table.block
        )
        if not table.is_in_blocks:
            self.applied.clear()

    def start_over(
        self, df: DataFrame, batch_id: int = NO_BATCH, *, scanned: bool = False
    ) -> None:
        """Clear the applied amendments and overwrite the table with unamended rows."""
        self.applied.clear(batch_id)
        self.table.load(df, batch_id, scanned=scanned)

    def effective(self, amendments: DataFrame) -> DataFrame:
        """Return the latest amendment per key, unless it or a later one was already applied."""
        key = self.table.key
        recency = struct(*self._recency)
        last_applied = self.applied.matching(amendments).select(
            *key, recency.alias("_standing")
        )
        latest = latest_per_key(amendments, key, self._recency)
        is_newer = col("_standing").isNull() | (recency > col("_standing"))
        return (
            lookup_join(latest, force_shuffle_join(last_applied), key)
            .filter(is_newer)
            .drop("_standing")
        )

    def commit(
        self, amendments: DataFrame, new_rows: DataFrame, batch_id: int | None = None
    ) -> None:
        """Replace the rows for the keys of effective ``amendments``, then mark those as applied."""
        self.table.replace(amendments, new_rows, batch_id)
        self.applied.merge(amendments, batch_id)
