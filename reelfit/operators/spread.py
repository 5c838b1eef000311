"""Partition rows by user in a single shuffle, with enough partitions to keep each task small."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, expr

from reelfit.operators.lookup import WEIGHT_COLUMN, count_ratings
from reelfit.session import compute_num_tasks
from reelfit.sources.scratch import checkpoint

ROWS_PER_TASK = 250_000

_SAMPLED_ROWS_PER_TASK = 1024
_HOT_KEY_MIN_SAMPLED_ROWS = 64


@dataclass(frozen=True)
class PartitionPlan:
    """A partition count and the ``hot`` users, if any, whose rows would skew a partition.

    If ``n_tasks`` is None, the session's shuffle partition setting applies.
    """

    n_tasks: int | None = None
    hot: DataFrame | None = None

    @classmethod
    def of(cls, df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> Self:
        """Estimate the plan from a sample, which is sufficient because it only affects where rows are processed."""
        fraction = min(_SAMPLED_ROWS_PER_TASK / rows_per_task, 1.0)
        sample = df.select(col("user_id").alias("_hot_user")).sample(
            fraction=fraction, seed=1
        )
        counts = checkpoint(count_ratings(sample, "_hot_user"))
        is_hot = col(WEIGHT_COLUMN) >= min(_HOT_KEY_MIN_SAMPLED_ROWS, rows_per_task)
        n_sampled, n_hot = counts.agg(F.sum(WEIGHT_COLUMN), count_if(is_hot)).first()
        n_tasks = compute_num_tasks(
            df.sparkSession, round((n_sampled or 0) / fraction), rows_per_task
        )
        return cls(
            n_tasks, counts.filter(is_hot).select("_hot_user") if n_hot else None
        )

    def thinned(
        self, df: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Pre-aggregate the rows of hot users with ``aggregate``, which must return the same columns."""
        if self.hot is None:
            return df
        hot_users = broadcast(self.hot)
        condition = expr("user_id <=> _hot_user")
        return df.join(hot_users, condition, "left_anti").unionByName(
            aggregate(df.join(hot_users, condition, "left_semi"))
        )

    def gathered(self, df: DataFrame) -> DataFrame:
        """Repartition by user. Data that already has this partitioning isn't shuffled again."""
        return (
            df.repartition(self.n_tasks, "user_id")
            if self.n_tasks
            else df.repartition("user_id")
        )
