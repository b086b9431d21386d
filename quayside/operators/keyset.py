"""Semi joins and anti joins against a key set of any size."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.workspace import materialize

MAX_BROADCAST_BYTES = 8 * 2**20

# Broadcast size of one 64-bit bitmap word and its index.
_WORD_BYTES = 32


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows``, measured as serialized JSON, is small enough to broadcast."""
    total_bytes = F.zeroifnull(F.sum(F.octet_length(F.to_json(F.struct("*")))))
    return rows.agg(total_bytes).first()[0] <= MAX_BROADCAST_BYTES


def _has_null(names: list[str]) -> Column:
    return F.array_contains(F.array(*map(F.isnull, names)), True)


class KeySet:
    """An eagerly materialized set of distinct ``rows``, keyed by the ``on`` columns.

    The join strategy depends on the measured size of the keys. A small set is broadcast to avoid
    shuffling the table. A larger set is broadcast as a fixed-size bitmap, along with the table's
    false-positive keys. Bitmap matches are shuffled only if the false positives are too large to
    broadcast, in which case AQE splits skewed keys. The table may be scanned more than once, so it
    must be deterministic.
    """

    def __init__(self, rows: DataFrame, *on: str):
        self.on = list(on)
        self.rows = materialize(rows.distinct())
        key_bytes = F.octet_length(F.to_json(F.struct(*on)))
        self.count, self.null_count, total_bytes = self.rows.agg(
            F.count("*"), F.count_if(_has_null(self.on)), F.zeroifnull(F.sum(key_bytes))
        ).first()
        keys = self.rows.select(*on)
        can_broadcast = total_bytes <= MAX_BROADCAST_BYTES
        self._keys = F.broadcast(keys) if can_broadcast else keys
        self._words = 0 if can_broadcast else MAX_BROADCAST_BYTES // _WORD_BYTES

    def select_from(self, table: DataFrame, *on: str) -> DataFrame:
        """Return the rows of ``table`` whose key is in the set.

        Pass ``on`` if the key columns have different names in ``table``.
        """
        names = list(on) or self.on
        if self._words:
            return self._marked_rows(table, names, in_set=True)
        return table.join(self._keys.toDF(*names), names, "left_semi").select(
            table.columns
        )

    def remove_from(self, table: DataFrame) -> DataFrame:
        """Return the rows of ``table`` whose key is not in the set."""
        if self._words:
            unmatched = self._join_bitmap(table, self.on, "left_anti")
            return unmatched.union(self._marked_rows(table, self.on, in_set=False))
        return table.join(self._keys, self.on, "left_anti").select(table.columns)

    def _marked_rows(
        self, table: DataFrame, names: list[str], in_set: bool
    ) -> DataFrame:
        """Return the bitmap's true-positive rows if ``in_set``, otherwise its false positives."""
        matches = self._join_bitmap(table, names, "left_semi")
        keys = self._keys.toDF(*names)
        false_positives = materialize(
            matches.select(names).distinct().join(keys, names, "left_anti")
        )
        if fits_broadcast(false_positives):
            keys = F.broadcast(false_positives)
            in_set = not in_set
        how = "left_semi" if in_set else "left_anti"
        return matches.join(keys, names, how).select(table.columns)

    @cached_property
    def _bitmap(self) -> DataFrame:
        word, bit = self._word_and_bit(self.on)
        return materialize(
            self.rows.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
        )

    def _join_bitmap(self, table: DataFrame, names: list[str], how: str) -> DataFrame:
        word, bit = self._word_and_bit(names)
        is_bit_set = (word == F.col("_word")) & (F.col("_bits").bitwiseAND(bit) != 0)
        return table.join(
            F.broadcast(self._bitmap), is_bit_set & ~_has_null(names), how
        )

    def _word_and_bit(self, names: list[str]) -> tuple[Column, Column]:
        # Cast to the key types, since equal values of different types can hash differently.
        key_cols = (
            F.col(name).try_cast(key.dataType)
            for name, key in zip(names, self._keys.schema)
        )
        key_hash = F.xxhash64(*key_cols)
        bit_idx = F.shiftrightunsigned(key_hash, 58).cast("int")
        return F.pmod(key_hash, self._words), F.call_function(
            "shiftleft", F.expr("1L"), bit_idx
        )
