"""Lookup joins, date range joins and as-of joins."""

import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    date_add,
    datediff,
    explode,
    lead,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    unix_date,
    xxhash64,
)

from sojourn.operators.unions import union_all

# Range joins bin dates into blocks of 2**5 days. Block ids wrap around after about eleven years.
BLOCK_BITS = 5
BLOCKS = 128
# Broadcast thresholds for a table's measured row count and bytes of text.
BROADCAST_ROWS = 500_000
BROADCAST_TEXT_BYTES = 16 << 20
# Larger key sets are broadcast as a Bloom filter of at most this many 64-bit words.
FILTER_WORDS = 1 << 20
KEYS_PER_WORD = 8


def force_shuffle_join(rows: DataFrame) -> DataFrame:
    """Force a sort-merge join on ``rows``, for joins where both sides grow with the feeds.

    Spark estimates a join side from its file size. Readings compress so well that it would
    broadcast millions of them, at a hundred times the estimated size.
    """
    return rows.hint("merge")


def is_small(count: int, text_bytes: int = 0) -> bool:
    """Return whether a table of this measured size is small enough to broadcast."""
    return count <= BROADCAST_ROWS and text_bytes <= BROADCAST_TEXT_BYTES


def broadcast_if_small(rows: DataFrame, count: int, text_bytes: int = 0) -> DataFrame:
    """Hint a broadcast join if the measured size of ``rows`` allows, or a shuffle join otherwise.

    Unless ``text_bytes`` is given, ``rows`` must have only a few numeric columns.
    """
    return broadcast(rows) if is_small(count, text_bytes) else force_shuffle_join(rows)


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a lookup table with few rows per key.

    Null keys match each other. Adaptive execution splits a hot key over several tasks only if
    both sides are shuffled for the join itself, which a plain join skips when ``lookup_df`` was
    just grouped by the key. The null-safe comparison always forces that shuffle.
    """
    right_keys = {column: f"_their_{column}" for column in key}
    condition = reduce(
        operator.and_, (col(c).eqNullSafe(col(right_keys[c])) for c in key)
    )
    return rows.join(lookup_df.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


class KeySet(NamedTuple):
    """``keys`` of known size, used to filter a much larger table without shuffling all of it.

    A small key set is broadcast. For a large one, a Bloom filter is broadcast and only the rows
    that pass it are shuffled for the exact join. Keys may repeat, and matching is null-safe.
    """

    keys: DataFrame
    size: int
    text_bytes: int = 0

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match a key, possibly with false positives, without a shuffle."""
        return self.among(rows) if self._is_small else self._sifted(rows, passing=True)

    def among(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match a key (semi join)."""
        return self._joined(
            rows if self._is_small else self.candidates(rows), "left_semi"
        )

    def outside(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match no key (anti join)."""
        return union_all(self.parts_outside(rows))

    def parts_outside(self, rows: DataFrame) -> list[DataFrame]:
        """Return :meth:`outside` as separate DataFrames, the first of which needs no shuffle."""
        if self._is_small:
            return [self._joined(rows, "left_anti")]
        return [
            self._sifted(rows, passing=False),
            self._joined(self.candidates(rows), "left_anti"),
        ]

    @property
    def _is_small(self) -> bool:
        return is_small(self.size, self.text_bytes)

    def _joined(self, rows: DataFrame, how: str) -> DataFrame:
        keys = broadcast_if_small(self.keys, self.size, self.text_bytes)
        return lookup_join(rows, keys, self.keys.columns, how)

    def _sifted(self, rows: DataFrame, passing: bool) -> DataFrame:
        key = self.keys.columns
        # Equal values of different types hash differently, so the filter cannot rule out any row.
        if rows.select(key).dtypes != self.keys.dtypes:
            return rows.filter(lit(passing))
        key_hash = xxhash64(*key)
        word_index = pmod(
            shiftright(key_hash, 12), min(self.size // KEYS_PER_WORD + 1, FILTER_WORDS)
        )
        first_bit, second_bit = (
            call_function(
                "shiftleft", lit(1).cast("bigint"), h.bitwiseAND(63).cast("int")
            )
            for h in (key_hash, shiftright(key_hash, 6))
        )
        mask = first_bit.bitwiseOR(second_bit)
        bloom_filter = self.keys.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
        might_contain = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        joined = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
        return joined.filter(might_contain if passing else ~might_contain).drop(
            "_word", "_bits"
        )


def join_days_in_range(
    ranges: DataFrame,
    days: DataFrame,
    key: str,
    *,
    first: str,
    last: str,
    day: str,
    keep_empty: bool = False,
) -> DataFrame:
    """Join each range to its key's rows with ``day`` between ``first`` and ``last``, inclusive.

    Joining on the key alone would compare every range with the key's whole history in one task.
    Instead, each range is exploded to the date blocks it overlaps and joined on key and block. A
    day belongs to one block, so no pair is duplicated, and because block ids wrap around, even a
    range that ends in the year 9999 is replicated at most ``BLOCKS`` times.

    With ``keep_empty``, a range also gets a row of nulls for each block without a match.
    """

    def to_block_id(date_col: str) -> Column:
        return shiftright(unix_date(date_col), BLOCK_BITS)

    first_block = to_block_id(first)
    block_ids = sequence(
        first_block, least(to_block_id(last), first_block + (BLOCKS - 1))
    )
    range_blocks = ranges.filter(col(first) <= col(last)).withColumn(
        "_block", explode(block_ids)
    )
    condition = (
        (col("_day_key") == col(key))
        & (
            to_block_id(day).bitwiseAND(BLOCKS - 1)
            == col("_block").bitwiseAND(BLOCKS - 1)
        )
        & col(day).between(col(first), col(last))
    )
    days = force_shuffle_join(days.withColumnRenamed(key, "_day_key"))
    return days.join(range_blocks, condition, "right" if keep_empty else "inner").drop(
        "_day_key", "_block"
    )


def join_as_of(
    rows: DataFrame, days: DataFrame, key: str, *, on: str, day: str, look_back: int
) -> DataFrame:
    """Join each row to its key's latest row in ``days`` at most ``look_back`` days before ``on``.

    ``days`` has one row per key and day. Each is forward-filled until the next one, which turns
    the search into an equi-join that distributes a hot key by date and never sorts ``rows``
    by key. Unmatched rows get nulls.
    """
    gap_days = datediff(lead(day).over(Window.partitionBy(key).orderBy(day)), day) - 1
    forward_filled = (
        days.withColumn("_reach", least(gap_days, lit(look_back)))
        .filter(col("_reach") >= 0)
        .withColumn("_age", explode(sequence(lit(0), "_reach")))
        .withColumn(on, date_add(day, "_age"))
        .drop("_reach", "_age")
    )
    return rows.join(force_shuffle_join(forward_filled), [key, on], "left")
