"""Many-to-one joins that choose a join strategy from the measured size of the lookup table.

Small tables are broadcast. Larger tables use a shuffle join with salted hot keys: a hot key's rows
are distributed across several tasks, and its lookup row is replicated to each of them.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    grouping,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, NumericType, StringType

from reelfit.session import get_broadcast_threshold
from reelfit.sources.scratch import checkpoint, observe_metrics

# Optional column holding the number of rating rows per key.
WEIGHT_COLUMN = "n_ratings"

# A key gets one salt per 1/4,096 of the total row count, so fewer than 4,096 keys have multiple salts.
N_SHARES = 4096

_HASHED_BYTES_PER_TASK = 64 * 2**20
_ROW_OVERHEAD_BYTES = 16


class TableStats(NamedTuple):
    """Size statistics for a table. ``n_ratings`` is the sum of the weight column, or 0 if there is none."""

    n_keys: int
    n_null_keys: int
    n_bytes: int
    n_ratings: int


@dataclass(frozen=True)
class Lookup:
    """A table with one row per key, and the statistics needed to choose a safe join strategy.

    ``n_tasks`` sets the join's partition count for input without hot keys. Co-partitioned input is not reshuffled.
    """

    frame: DataFrame
    keys: tuple[str, ...]
    size: TableStats
    hot_keys: DataFrame | None = None
    n_tasks: int | None = None

    @classmethod
    def store(cls, df: DataFrame, *keys: str) -> Self:
        """Checkpoint ``df`` and collect its statistics in the same pass."""
        df, observation = observe_metrics(df, **_size_aggregates(df, keys))
        return cls(checkpoint(df), keys, TableStats(**observation.get))

    @classmethod
    def measure(cls, df: DataFrame, *keys: str) -> Self:
        """Build a lookup from an already materialized table by computing its statistics."""
        stats = df.agg(
            *(column.alias(name) for name, column in _size_aggregates(df, keys).items())
        )
        return cls(df, keys, TableStats(**stats.first().asDict()))

    @property
    def broadcastable(self) -> bool:
        """Whether the table fits within the broadcast threshold."""
        return self.size.n_bytes <= get_broadcast_threshold(self.frame.sparkSession)

    def with_column(self, name: str, value: Column, n_numbers: int = 1) -> Self:
        """Add a derived column and increase the size estimate by ``n_numbers`` numeric values per row."""
        stats = self.size._replace(
            n_bytes=self.size.n_bytes + 8 * n_numbers * self.size.n_keys
        )
        return replace(self, frame=self.frame.withColumn(name, value), size=stats)

    def weighed_by(self, df: DataFrame) -> Self:
        """Detect hot keys in ``df``, including keys absent from this table. No-op for a broadcastable table."""
        if self.broadcastable:
            return self
        counts = Lookup.store(count_ratings(df, *self.keys), *self.keys)
        return replace(self, hot_keys=checkpoint(counts._heavy_keys()))

    def attach(self, df: DataFrame, *columns: Column | str) -> DataFrame:
        """Left join ``columns`` from this table onto ``df``, with nulls for unmatched keys.

        The join is null-safe, and ``df`` may be a streaming DataFrame. Unless ``weighed_by`` was
        called, hot keys are derived from the table's weight column or, if it has none, from ``df``.
        """
        if self.broadcastable:
            return self._join(df, broadcast(self._side(self.frame, *columns)))
        if self.n_tasks:
            df, lookup_df = (
                side.repartition(self.n_tasks, *self.keys) for side in (df, self.frame)
            )
            return self._join(df, self._side(lookup_df, *columns).hint("shuffle_hash"))
        hot_keys = self.hot_keys
        if hot_keys is None:
            hot_keys = (
                self._heavy_keys()
                if self.size.n_ratings or df.isStreaming
                else self.weighed_by(df).hot_keys
            )
        return self._attach_salted(df, columns, hot_keys)

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is in this table (a semi join)."""
        return (
            self.attach(df, lit(True).alias("_matched"))
            .filter("_matched")
            .drop("_matched")
        )

    def _heavy_keys(self) -> DataFrame:
        row_fraction = (
            col(WEIGHT_COLUMN) / self.size.n_ratings if self.size.n_ratings else lit(0)
        )
        return self.frame.select(
            *self.keys, ceil(row_fraction * N_SHARES).alias("_n_salts")
        ).filter("_n_salts > 1")

    def _attach_salted(
        self, df: DataFrame, columns: Sequence[Column | str], hot_keys: DataFrame
    ) -> DataFrame:
        """Join with salted hot keys. Both sides are plain shuffles, so AQE can split any remaining skew.

        A table too large for the session's shuffle partitions gets more partitions instead, with ``df`` as the streamed side.
        """
        salt_counts = broadcast(self._side(hot_keys, "_n_salts"))
        n_salts = coalesce("_n_salts", lit(1))
        # The ID columns spread a hot key's rows within an input partition; the partition ID spreads exact duplicates.
        row_hash = xxhash64(
            spark_partition_id(), *(name for name in df.columns if name.endswith("_id"))
        )
        salt = pmod(row_hash, n_salts)
        if not self.size.n_null_keys:
            salt = when(_has_null(self.keys), row_hash).otherwise(salt)
        salted = self._join(df, salt_counts).withColumn("_salt", salt).drop("_n_salts")
        replicated = self._join(self.frame, salt_counts).withColumn(
            "_copy", explode(sequence(lit(0), n_salts - 1))
        )

        right = self._side(replicated, *columns, "_copy")
        strategy = "shuffle_hash"

        # A shuffle hash join avoids sorting, but each partition of the lookup table must fit in memory.
        n_partitions = math.ceil(self.size.n_bytes / _HASHED_BYTES_PER_TASK)
        if n_partitions > int(
            self.frame.sparkSession.conf.get("spark.sql.shuffle.partitions")
        ):
            if (
                self.size.n_null_keys
                or df.select(*self.keys).dtypes != self.frame.select(*self.keys).dtypes
            ):
                # Null-safe or cast keys are joined on derived expressions, so Spark would reshuffle both sides anyway.
                strategy = "merge"
            else:
                salted = salted.repartition(n_partitions, *self.keys, "_salt")
                right = right.repartition(
                    n_partitions, *(f"_{key}" for key in self.keys), "_copy"
                )
        return self._join(
            salted, right.hint(strategy), col("_salt") == col("_copy")
        ).drop("_salt", "_copy")

    def _side(self, df: DataFrame, *columns: Column | str) -> DataFrame:
        return df.select(*(col(key).alias(f"_{key}") for key in self.keys), *columns)

    def _join(
        self, left: DataFrame, right: DataFrame, *conditions: Column
    ) -> DataFrame:
        equality_op = "<=>" if self.size.n_null_keys else "="
        key_condition = expr(
            " AND ".join(f"`{key}` {equality_op} `_{key}`" for key in self.keys)
        )
        return left.join(right, [key_condition, *conditions], "left").drop(
            *(f"_{key}" for key in self.keys)
        )


def count_ratings(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Count the rows per key as ``n_ratings``."""
    return df.groupBy(*keys).agg(count("*").alias(WEIGHT_COLUMN))


def build_count_lookups(df: DataFrame, keys: Sequence[str]) -> dict[str, Lookup]:
    """Build a lookup of row counts for each key column, computing all counts and statistics in one pass."""
    grouping_key = coalesce(*(when(grouping(key) == 0, key) for key in keys)).alias(
        "_counted_by"
    )
    counts = df.groupingSets([[key] for key in keys], *keys).agg(
        grouping_key, count("*").alias(WEIGHT_COLUMN)
    )
    filters = {key: col("_counted_by") == key for key in keys}
    stats = {
        key: array(
            *_size_aggregates(
                counts.select(key, WEIGHT_COLUMN), [key], filters[key]
            ).values()
        )
        for key in keys
    }
    counts, observation = observe_metrics(counts, **stats)
    stored = checkpoint(counts)
    return {
        key: Lookup(
            stored.filter(filters[key]).select(key, WEIGHT_COLUMN),
            (key,),
            TableStats(*observation.get[key]),
        )
        for key in keys
    }


def _has_null(keys: Sequence[str]) -> Column:
    return expr(" OR ".join(f"`{key}` IS NULL" for key in keys))


def _size_aggregates(
    df: DataFrame, keys: Sequence[str], condition: Column | None = None
) -> dict[str, Column]:
    """Return an aggregate for each ``TableStats`` field, optionally limited to rows matching ``condition``."""
    row_bytes = [f"{_ROW_OVERHEAD_BYTES + 8 * len(df.columns)}L"]
    for field in df.schema:
        data_type = field.dataType
        if isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            row_bytes.append(f"8 * coalesce(array_size(`{field.name}`), 0)")
        elif isinstance(data_type, ArrayType | StringType):
            row_bytes.append(f"coalesce(octet_length(string(`{field.name}`)), 0)")
    per_row = {
        "n_keys": lit(1),
        "n_null_keys": _has_null(keys).cast("int"),
        "n_bytes": expr(" + ".join(row_bytes)),
        "n_ratings": col(WEIGHT_COLUMN) if WEIGHT_COLUMN in df.columns else lit(0),
    }
    return {
        name: coalesce(
            F.sum(value if condition is None else when(condition, value)), lit(0)
        )
        for name, value in per_row.items()
    }
