"""Feature preparation: filter invalid ratings and add catalogue and calendar columns."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from reelfit.functions.calendar import utc_datetime, utc_month, utc_year
from reelfit.functions.genres import split_genres
from reelfit.functions.ratings import is_finite
from reelfit.operators.lookup import Lookup

CALENDAR_KEYS = {"rating_year": utc_year, "rating_month": utc_month}


def filter_finite_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows with a finite rating, without deduplicating."""
    return ratings.filter(is_finite())


def build_catalogue_lookup(movies: DataFrame) -> Lookup:
    """Build a lookup for joining to ratings from a table with one row per ``movie_id``."""
    return Lookup.measure(movies, "movie_id")


def join_catalogue(ratings: DataFrame, catalogue: Lookup) -> DataFrame:
    """Add ``title`` and ``genres``; both are null for movies missing from the catalogue."""
    return catalogue.attach(ratings, "title", "genres")


def with_calendar_columns(ratings: DataFrame) -> DataFrame:
    """Add ``rated_at``, ``rating_year`` and ``rating_month``, derived from the rating timestamp in UTC."""
    return with_key_columns(
        ratings.withColumn("rated_at", utc_datetime()), CALENDAR_KEYS
    )


def with_key_columns(
    df: DataFrame, keys: Iterable[str], catalogue: Lookup | None = None
) -> DataFrame:
    """Add any ``keys`` missing from ``df``, derived from ``ts`` or joined from the catalogue.

    Models call this just before they need a key, to keep rows narrow during shuffles.
    """
    for key in keys:
        if key in df.columns:
            continue
        if key in CALENDAR_KEYS:
            df = df.withColumn(key, CALENDAR_KEYS[key]())
        elif catalogue and key in catalogue.frame.columns:
            df = catalogue.attach(df, key)
        else:
            raise ValueError(
                f"{key!r} is neither a column of the rows nor of a given catalogue"
            )
    return df


def explode_genres(df: DataFrame, catalogue: Lookup) -> DataFrame:
    """Explode each row into one row per ``genre`` of its movie. Rows with no genres are dropped."""
    with_genres_df = catalogue.attach(df, split_genres().alias("genre"))
    return with_genres_df.withColumn("genre", explode("genre"))
