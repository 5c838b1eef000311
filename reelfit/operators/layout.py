"""Bucketed storage that co-locates all rows with the same key value, usually a user.

Aggregations by that key, and joins on it between tables with the same layout, then need no shuffle.
A hot key would skew its bucket, so its rows are salted across several buckets.
"""

from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from reelfit.operators.lookup import N_SHARES, WEIGHT_COLUMN, count_ratings
from reelfit.session import compute_num_tasks
from reelfit.sources.bucketed import BucketSpec
from reelfit.sources.scratch import new_scratch_path

# The salt is 0 for non-hot keys and at least 1 for hot keys. A null key is treated as hot.
SALT = "salt"

ROWS_PER_BUCKET = 500_000

_SHARES_PER_BUCKET = 4
_SAMPLED_ROWS_PER_SHARE = 64


def is_hot_key() -> Column:
    """Whether a row's key is hot, meaning its rows may span several buckets."""
    return col(SALT) > 0


class BucketLayout(NamedTuple):
    """A scheme for bucketing approximately ``n_rows`` rows by ``key`` and salt."""

    key: str
    n_rows: int
    n_buckets: int

    @classmethod
    def for_rows(cls, spark: SparkSession, key: str, n_rows: int) -> Self:
        """Create a layout with buckets small enough to hash in memory, subject to the session's bucket limit."""
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        return cls(
            key,
            n_rows,
            min(compute_num_tasks(spark, n_rows, ROWS_PER_BUCKET), max_buckets),
        )

    @property
    def buckets(self) -> BucketSpec:
        """The bucket spec for writing and reading salted rows."""
        return BucketSpec((self.key, SALT), self.n_buckets)

    @property
    def has_small_buckets(self) -> bool:
        """Whether a task can hold a whole bucket in memory."""
        return self.n_rows <= ROWS_PER_BUCKET * min(self.n_buckets, N_SHARES)

    def bucket_no(self) -> Column:
        """Return the zero-based bucket ID of a salted row."""
        return pmod(F.hash(self.key, SALT), lit(self.n_buckets))

    def salted(self, df: DataFrame, like: DataFrame) -> DataFrame:
        """Add the salt column. ``like`` has the same key values as ``df``, and may be cheaper to scan.

        A key gets one salt per share (``1 / n_shares`` of all rows) that it accounts for, and a bucket holds
        several shares. Estimating the counts from a sample is safe, since salts only affect row placement.
        The number of hot keys is roughly bounded by the number of shares, so they can always be broadcast.
        """
        n_shares = min(_SHARES_PER_BUCKET * self.n_buckets, N_SHARES)
        fraction = min(_SAMPLED_ROWS_PER_SHARE * n_shares / max(self.n_rows, 1), 1.0)
        sample_df = like.select(col(self.key).alias("_hot_key")).sample(
            fraction=fraction, seed=1
        )
        key_counts = count_ratings(sample_df, "_hot_key")
        salt_counts = key_counts.select(
            "_hot_key",
            ceil(col(WEIGHT_COLUMN) / _SAMPLED_ROWS_PER_SHARE).alias("_n_salts"),
        )
        joined_df = df.join(
            broadcast(salt_counts.filter("_n_salts > 1")),
            expr(f"`{self.key}` <=> _hot_key"),
            "left",
        )
        # Hashing the columns spreads a key's rows within an input partition; the partition ID spreads exact duplicates.
        hot_salt = 1 + pmod(xxhash64(spark_partition_id(), *df.columns), "_n_salts")
        return joined_df.select(
            *df.columns,
            coalesce(hot_salt.cast("int"), isnull(self.key).cast("int")).alias(SALT),
        )

    def store(
        self, df: DataFrame, label: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Materialize salted rows as buckets in the shared scratch directory and read them back."""
        path = new_scratch_path(df.sparkSession, label)
        self.buckets.write(df, path, partition_by)
        return self.buckets.read(df.sparkSession, path, df.schema)

    def extended(
        self, left: DataFrame, right: DataFrame, are_narrow: bool
    ) -> DataFrame:
        """Left join bucket by bucket. If its rows are narrow, ``left`` is hashed so ``right`` can stream unsorted."""
        return left.hint(self._strategy if are_narrow else "merge").join(
            right, [self.key, SALT], "left"
        )

    def attached(self, df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Left join a table with one row per key and salt. As the smaller table, it is the hash join's build side."""
        return df.join(lookup_df.hint(self._strategy), [self.key, SALT], "left")

    def matching(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Return the rows of ``left`` whose key and salt occur in ``right`` (a left semi join)."""
        return left.join(right.hint(self._strategy), [self.key, SALT], "left_semi")

    @property
    def _strategy(self) -> str:
        return "shuffle_hash" if self.has_small_buckets else "merge"
