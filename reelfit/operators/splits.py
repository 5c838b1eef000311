"""Holdout splits that avoid cold starts: every held-out movie and user also appears in the training data."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from reelfit.functions.ratings import RATING_COLUMNS
from reelfit.operators.effects import MOVIE_AND_USER_KEYS
from reelfit.operators.lookup import build_count_lookups
from reelfit.operators.sampling import (
    draw,
    sample_by_hash_bucket,
    materialize_hash_buckets,
)
from reelfit.sources.scratch import materialize


class Holdout(NamedTuple):
    """The fraction of rows to hold out and the seed used to sample them."""

    share: float
    seed: int


# The seeds differ because two samples taken in the same hash order wouldn't be independent.
VALIDATION_HOLDOUT = Holdout(share=0.1, seed=1)
TEST_HOLDOUT = Holdout(share=0.2, seed=2)


def flag_known_keys(
    df: DataFrame, train: DataFrame, keys: Sequence[str] = MOVIE_AND_USER_KEYS
) -> DataFrame:
    """Add a ``<key>_known`` flag per key, true if the row's value occurs in ``train``. Keys are checked separately."""
    for key, lookup in build_count_lookups(train, keys).items():
        flag = f"{key}_known"
        df = lookup.attach(df, col("n_ratings").alias(flag)).withColumn(
            flag, isnotnull(flag)
        )
    return df


def filter_warm_rows(
    df: DataFrame, train: DataFrame, keys: Sequence[str] = MOVIE_AND_USER_KEYS
) -> DataFrame:
    """Return the rows whose key values all occur in ``train``, though not necessarily in the same row."""
    all_known = " AND ".join(f"`{key}_known`" for key in keys)
    return flag_known_keys(df, train, keys).filter(all_known).select(*df.columns)


def filter_cold_rows(df: DataFrame, train: DataFrame) -> DataFrame:
    """Return the rows that ``filter_warm_rows`` excludes, with ``unseen`` set to ``user``, ``movie`` or ``both``."""
    movie_known = col("movie_id_known")
    user_known = col("user_id_known")
    unseen = when(movie_known, "user").when(user_known, "movie").otherwise("both")
    return (
        flag_known_keys(df, train)
        .filter(~(movie_known & user_known))
        .select(*df.columns, unseen.alias("unseen"))
    )


def validation_split(
    ratings: DataFrame, holdout: Holdout = VALIDATION_HOLDOUT
) -> DataFrame:
    """Label each row's ``subset`` as ``validation`` or ``development``.

    Sampled rows with a cold-start movie or user are reassigned to development and flagged as
    ``moved_back``, so no rows are dropped.
    """
    labelled_df = _split_holdout(
        ratings, holdout, undrawn="development", warm="validation", cold="moved_back"
    )
    moved_back = col("subset") == "moved_back"
    subset = when(moved_back, "development").otherwise(col("subset"))
    return labelled_df.select(
        *RATING_COLUMNS, subset.alias("subset"), moved_back.alias("moved_back")
    )


def tuning_split(ratings: DataFrame, holdout: Holdout = TEST_HOLDOUT) -> DataFrame:
    """Label each row's ``subset`` as ``train``, ``test`` or, for sampled cold-start rows, ``dropped``."""
    return _split_holdout(
        ratings, holdout, undrawn="train", warm="test", cold="dropped"
    )


def nested_split(
    ratings: DataFrame,
    validation: Holdout = VALIDATION_HOLDOUT,
    test: Holdout = TEST_HOLDOUT,
) -> DataFrame:
    """Hold out ``validation`` rows, then split the remainder into ``train``, ``test`` and ``dropped``.

    Both samples read the same materialized ratings. Only the first sample is materialized again, with its labels.
    """
    bucketed_df = materialize_hash_buckets(
        ratings, {"lot": validation.seed, "test_lot": test.seed}
    )
    unsampled_df, sampled_df = _label_subsets(
        sample_by_hash_bucket(bucketed_df, *validation),
        "development",
        warm="validation",
        cold="development",
    )
    sampled_df = materialize(sampled_df, "drawn")
    is_validation = col("subset") == "validation"
    development_df = (
        unsampled_df.unionByName(sampled_df.filter(~is_validation))
        .drop("subset")
        .withColumnRenamed("test_lot", "lot")
    )
    train_df, test_sample_df = _label_subsets(
        sample_by_hash_bucket(development_df, *test),
        "train",
        warm="test",
        cold="dropped",
    )
    return train_df.unionByName(test_sample_df).unionByName(
        sampled_df.filter(is_validation).drop("test_lot")
    )


def _split_holdout(
    ratings: DataFrame, holdout: Holdout, undrawn: str, warm: str, cold: str
) -> DataFrame:
    """Sample a holdout set and label each row with the ``undrawn``, ``warm`` or ``cold`` subset name."""
    return DataFrame.unionByName(
        *_label_subsets(draw(ratings, holdout.share, holdout.seed), undrawn, warm, cold)
    )


def _label_subsets(
    flagged_df: DataFrame, undrawn: str, warm: str, cold: str
) -> tuple[DataFrame, DataFrame]:
    """Return the unsampled and sampled rows, each labelled with a ``subset``. Only the sampled rows need a join."""
    output_columns = [
        *RATING_COLUMNS,
        *flagged_df.drop(*RATING_COLUMNS, "stratum", "drawn").columns,
    ]
    unsampled_df = flagged_df.filter("NOT drawn").select(
        *output_columns, lit(undrawn).alias("subset")
    )
    sampled_df = flag_known_keys(flagged_df.filter("drawn"), unsampled_df)
    subset = when(col("movie_id_known") & col("user_id_known"), warm).otherwise(cold)
    return unsampled_df, sampled_df.select(*output_columns, subset.alias("subset"))
