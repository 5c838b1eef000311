"""Poisson bootstrap confidence intervals for RMSE, computed by resampling the scored rows.

In each replicate, every row gets a Poisson(1) weight that approximates its count under sampling with
replacement (Hanley and MacGibbon, "Creating non-parametric bootstrap samples using Poisson frequencies",
2006). The weights are derived from row hashes, so all replicates are computed in one pass and are
unaffected by file layout or task retries.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from reelfit.functions.matrices import splitmix64
from reelfit.functions.ratings import RATING_COLUMNS
from reelfit.operators.sampling import number_duplicates
from reelfit.operators.task_sums import sum_over_partitions
from reelfit.session import register_pickle_by_value
from reelfit.sources.tables import create_local_df

register_pickle_by_value(__name__)

_ROWS_PER_MATMUL = 256


def bootstrap_comparison(
    scored_df: DataFrame,
    prediction_cols: Sequence[str],
    confidence: float = 0.95,
    n_replicates: int = 2000,
    seed: int = 1,
) -> DataFrame:
    """Return the RMSE of two prediction columns and their difference, ``gain``, with bootstrap confidence intervals.

    Both models are evaluated on the same resamples. Duplicate rows are resampled independently.
    """
    numbered_df = number_duplicates(scored_df.select(*RATING_COLUMNS, *prediction_cols))
    squared_errors = (
        F.pow(col("rating") - col(name), 2).alias(name) for name in prediction_cols
    )
    errors_df = numbered_df.select(
        xxhash64(lit(seed), *RATING_COLUMNS, "copy_no").alias("row_hash"),
        *squared_errors
    )

    def compute_weighted_sums(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        """Return the row count and both sums of squared errors, for the original sample and then each replicate."""
        totals = np.zeros((1 + n_replicates, 3))
        poisson_lookup = _poisson_quantiles()
        salts = splitmix64(
            np.arange(1, math.ceil(n_replicates / 4) + 1, dtype=np.uint64)
        )
        for batch in batches:
            for chunk in pa.table(batch).to_batches(_ROWS_PER_MATMUL):
                terms = np.column_stack(
                    [np.ones(len(chunk)), *(chunk[name] for name in prediction_cols)]
                )
                uniform = splitmix64(
                    chunk["row_hash"].to_numpy().view(np.uint64)[:, None] + salts
                ).view(np.uint16)
                totals[0] += terms.sum(axis=0)
                totals[1:] += poisson_lookup[uniform[:, :n_replicates]].T @ terms
        return totals

    totals = sum_over_partitions(
        errors_df, compute_weighted_sums, 3 * (1 + n_replicates)
    ).reshape(-1, 3)
    stats = [(None, None, None)] * 3
    if totals[0, 0]:
        totals = totals[totals[:, 0] > 0]
        rmse = np.sqrt(totals[:, 1:] / totals[:, :1])
        estimates, *replicates = np.column_stack([rmse, rmse[:, 0] - rmse[:, 1]])
        bounds = np.quantile(
            replicates, [(1 - confidence) / 2, (1 + confidence) / 2], axis=0
        )
        stats = np.vstack([estimates, bounds]).T.tolist()
    rows = [
        (metric, *values)
        for metric, values in zip([*prediction_cols, "gain"], stats, strict=True)
    ]
    return create_local_df(
        scored_df.sparkSession,
        rows,
        "measure string, estimate double, ci_low double, ci_high double",
    )


def _poisson_quantiles() -> np.ndarray:
    """Build an inverse-CDF lookup table that maps a uniform 16-bit integer to a Poisson(1) count."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
    return np.searchsorted(cdf, (np.arange(2**16) + 0.5) / 2**16).astype(np.float64)
