"""Predicates for validating rating values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan, isnotnull, isnull

RATING_COLUMNS = ("user_id", "movie_id", "rating", "ts")

# Valid ratings: 0.5 to 5 stars in half-star increments.
STAR_SCALE = tuple(half_stars / 2 for half_stars in range(1, 11))

# Minimum rating for a movie to count as liked and worth recommending.
MIN_LIKED_RATING = 4.0


def is_missing(column: str = "rating") -> Column:
    """Check whether the rating is null or NaN."""
    return isnull(column) | isnan(column)


def is_finite(column: str = "rating") -> Column:
    """Check whether the rating is finite and so usable by models. Null, NaN and infinity yield false, never null."""
    # Spark sorts NaN above infinity, so one comparison rules out both.
    return isnotnull(column) & (F.abs(column) < float("inf"))


def is_off_scale(column: str = "rating") -> Column:
    """Check whether the rating is present but not in ``STAR_SCALE``."""
    return ~is_missing(column) & ~col(column).isin(*STAR_SCALE)
