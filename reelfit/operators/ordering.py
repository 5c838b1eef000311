"""Exact global ranking without shuffling all rows to a single partition."""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from reelfit.sources.scratch import checkpoint
from reelfit.sources.tables import create_local_df

# Row counts with at most this many distinct rows are collected and searched on the driver.
MAX_LOCAL_ROWS = 10_000


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add a global, 1-based row number in the given sort order.

    Rows are numbered within each range partition of a distributed sort. Only one summary row per
    partition is collected to compute the offsets that make those numbers global.
    """
    id_columns = {
        "_range": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    numbered = checkpoint(df.orderBy(*order_by).withColumns(id_columns))
    partitions = sorted(
        numbered.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    starts = accumulate((size for _, _, size in partitions), initial=1)
    offsets = [
        (index, start - first_id)
        for (index, first_id, _), start in zip(partitions, starts, strict=False)
    ]
    with_offsets = numbered.join(
        broadcast(
            create_local_df(df.sparkSession, offsets, "_range int, _shift bigint")
        ),
        "_range",
    )
    return with_offsets.select(
        *df.columns, (col("_serial") + col("_shift")).alias(output_column)
    )


class RankedRow(NamedTuple):
    """The row at a sort position. ``copy_no`` is the position's 1-based index among ``row.n_copies`` identical rows."""

    row: Row
    copy_no: int


class SortedRowCounts:
    """Counts of distinct rows, sorted by all columns, for looking up rows by position.

    Duplicate rows are aggregated into a single entry with a count. For pre-aggregated input,
    ``weight`` names the column that holds each row's count.
    """

    def __init__(
        self,
        rows: DataFrame,
        max_local_rows: int = MAX_LOCAL_ROWS,
        weight: str | None = None,
    ):
        self._order = [column for column in rows.columns if column != weight]
        counts = rows.groupBy(*self._order).agg(
            (F.sum(weight) if weight else count("*")).alias("n_copies")
        )
        self._entries = counts.orderBy(*self._order).limit(max_local_rows + 1).collect()
        self._ranged = None
        if len(self._entries) > max_local_rows:
            partitioned = counts.repartitionByRange(*self._order).withColumn(
                "_range", spark_partition_id()
            )
            self._ranged = checkpoint(partitioned)
            self._entries = sorted(
                self._ranged.groupBy("_range")
                .agg(F.sum("n_copies").alias("n_copies"))
                .collect()
            )
        self._ends = list(accumulate(entry.n_copies for entry in self._entries))

    def __len__(self) -> int:
        return self._ends[-1] if self._ends else 0

    def at(self, positions: Sequence[int]) -> list[RankedRow]:
        """Return the rows at the given 1-based positions."""
        matches = []
        for position in positions:
            index = bisect_left(self._ends, position)
            entry = self._entries[index]
            matches.append(
                RankedRow(entry, position - self._ends[index] + entry.n_copies)
            )
        return matches if self._ranged is None else self._within_ranges(matches)

    def _within_ranges(self, partition_matches: list[RankedRow]) -> list[RankedRow]:
        """Resolve partition-level matches to rows, searching only the partitions that hold a requested position."""
        offsets = [
            (index, entry["_range"], offset)
            for index, (entry, offset) in enumerate(partition_matches)
        ]
        targets = create_local_df(
            self._ranged.sparkSession,
            offsets,
            "_wanted int, _range int, _offset bigint",
        )
        running_total = F.sum("n_copies").over(
            Window.partitionBy("_wanted").orderBy(*self._order)
        )
        copy_no = col("_offset") - running_total + col("n_copies")
        candidates = self._ranged.join(broadcast(targets), "_range").withColumn(
            "_copy_no", copy_no
        )
        matches = candidates.filter(
            col("_copy_no").between(1, col("n_copies"))
        ).collect()
        return [
            RankedRow(row, row["_copy_no"])
            for row in sorted(matches, key=lambda row: row["_wanted"])
        ]


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, ranked in ``place``. Spark applies the group limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the last row per key by ``order_by``, with nulls first. Rows are partially aggregated before the shuffle."""
    other_columns = [
        column for column in df.columns if column not in (*keys, *order_by)
    ]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_columns)).alias("_winner")
    )
    return latest.select(*keys, "_winner.*").select(*df.columns)
