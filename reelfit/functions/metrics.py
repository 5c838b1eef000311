"""Error metrics and score rounding for stable ranking."""

from pyspark.sql import Column
from pyspark.sql.functions import avg, col, count, rint, sqrt, when

# Round scores to nine decimals before ranking so that floating-point summation order never breaks a tie.
SCORE_DECIMALS = 9


def rmse(predicted: Column | str = "prediction", actual: str = "rating") -> Column:
    """Return an aggregate expression for the root mean squared error.

    The result is null for empty input or if any row has no prediction. A plain ``avg`` would skip
    such rows and make a model look better for failing to score them.
    """
    error = col(actual) - (col(predicted) if isinstance(predicted, str) else predicted)
    return when(count(error) == count("*"), sqrt(avg(error * error))).alias("rmse")


def round_score(score: Column | str) -> Column:
    """Round ``score`` to ``SCORE_DECIMALS`` decimal places for ranking."""
    scale = 10.0**SCORE_DECIMALS
    return rint((col(score) if isinstance(score, str) else score) * scale) / scale
