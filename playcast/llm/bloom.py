"""A pair of Bloom filters that track hashes seen once and hashes seen twice, stored as a table of 64-bit words.

Each hash sets four bits in a single word. Filter pairs merge word by word: a bit is marked as seen twice if either
pair saw it twice or both saw it once. The filters are sized from the input and are never collected on one machine.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcast.llm.corpus import materialize_for_join
from playcast.operators.grouping import join_skewed

_BITS_PER_KEY = 4
_WORDS_PER_TASK = 1 << 17


def _merge_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    table = pa.Table.from_batches(batches).sort_by("word")
    word, once, twice = (column.to_numpy() for column in table.columns)
    group_starts = np.flatnonzero(np.diff(word, prepend=-1))
    twice = np.bitwise_or.reduceat(twice, group_starts)
    for bit in range(64):
        twice |= (np.add.reduceat((once >> bit) & 1, group_starts) > 1).astype(
            np.int64
        ) << bit
    return pa.record_batch(
        [word[group_starts], np.bitwise_or.reduceat(once, group_starts), twice],
        schema=table.schema,
    )


def _merge_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition's ``word``, ``once`` and ``twice`` rows into one row per word."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows > 2 * max(buffer[0].num_rows, _WORDS_PER_TASK):
            buffer = [_merge_batches(buffer)]
            num_rows = buffer[0].num_rows
    if num_rows:
        yield _merge_batches(buffer)


@dataclass(frozen=True)
class BloomPair:
    """Two Bloom filters of ``words`` words each. At 16 bits per hash, about 1 in 200 unique hashes is a false positive."""

    words: int

    @classmethod
    def for_count(cls, num_hashes: int, bits_per_hash: float) -> "BloomPair":
        return cls(int(num_hashes * bits_per_hash) // 64 + 1)

    def _word(self) -> Column:
        return F.expr(f"shiftrightunsigned(hash, {4 * _BITS_PER_KEY}) % {self.words}L")

    @staticmethod
    def _mask() -> Column:
        """Return a mask with one bit set in each 16-bit quarter of the word, each selected by four bits of the hash."""
        bits = (
            f"shiftleft(1L, {16 * i} + int(shiftright(hash, {4 * i}) & 15))"
            for i in range(_BITS_PER_KEY)
        )
        return F.expr(" | ".join(bits))

    def seen_twice(self, hashes_df: DataFrame) -> DataFrame:
        """Insert each row's ``hash`` and return the words of the seen-twice filter with enough bits set to match a hash.

        Each task builds local filters and shuffles only their non-zero words, so a hot key is sent once per task.
        """
        schema = "word long, once long, twice long"
        entries_df = hashes_df.select(
            self._word(), self._mask(), F.lit(0).cast("long")
        ).toDF("word", "once", "twice")
        partial_df = entries_df.mapInArrow(_merge_filters, schema).repartition(
            self.words // _WORDS_PER_TASK + 1, "word"
        )
        return (
            partial_df.mapInArrow(_merge_filters, schema)
            .filter(f"bit_count(twice) >= {_BITS_PER_KEY}")
            .drop("once")
        )

    def suspects(self, df: DataFrame, seen_twice_df: DataFrame, path: str) -> DataFrame:
        """Return rows with a duplicate ``hash``, plus some false positives. The filter is materialized at ``path``."""
        joined_df = join_skewed(
            df.withColumn("word", self._word()),
            materialize_for_join(seen_twice_df, path),
            ["word"],
        )
        return joined_df.filter(
            F.col("twice").bitwiseAND(self._mask()) == self._mask()
        ).select(df.columns)
