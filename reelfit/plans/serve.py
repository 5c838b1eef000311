"""Jobs that serve and retrain a study's final model.

``model_dir`` is the path to a saved model, such as the ``model`` folder in a study's output. If it is given,
these jobs skip splitting and tuning, and reject a partially saved model. Otherwise, they first
run the study in ``output_dir``, or reuse the results already stored there.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelfit.functions.calendar import to_naive_utc
from reelfit.functions.ratings import RATING_COLUMNS
from reelfit.operators.features import filter_finite_ratings
from reelfit.operators.model_store import load_model, read_model_name
from reelfit.operators.promotion import ModelRegistry
from reelfit.operators.recommend import as_of, recommend
from reelfit.operators.study import Study
from reelfit.operators.upkeep import RATE, CurrentRatings, is_event_kind
from reelfit.plans.inputs import InputTables, resolve_output_folder
from reelfit.sources.scratch import materialize
from reelfit.sources.store import StoredTable

CUTOFF = datetime(2023, 3, 1)


def study_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    moment: datetime | None = None,
) -> DataFrame:
    """Write every user's recommendations from a saved model as of ``moment`` (default: the log's latest rating time)."""
    inputs = InputTables(spark, data_dir)
    output_folder = resolve_output_folder(spark, output_dir)
    model_dir = (
        model_dir or Study(inputs.ratings, inputs.catalogue, output_folder).model_dir()
    )
    model = load_model(spark, model_dir, inputs.catalogue)
    recommendations_df = recommend(
        as_of(model, inputs.ratings, moment), inputs.ratings, inputs.catalogue
    )
    model_name_col = (
        lit(read_model_name(spark, model_dir)).cast("string").alias("pred_index")
    )
    table = StoredTable(spark, f"{output_folder}/recommendations")
    return table.publish(
        recommendations_df.select(
            "user_id", "place", "movie_id", model_name_col, "prediction"
        )
    )


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Retrain a saved model on the ratings as of ``cutoff``, and serve whichever model has lower RMSE on later events.

    If ``model_dir`` is omitted, the incumbent is the active model from a previous run in ``output_dir``.
    """
    inputs = InputTables(spark, data_dir)
    output_folder = resolve_output_folder(spark, output_dir)
    registry = ModelRegistry(spark, f"{output_folder}/service")
    model_dir = (
        model_dir
        or registry.model_dir()
        or Study(inputs.ratings, inputs.catalogue, output_folder).model_dir()
    )
    events_df = inputs.table("rating_feed")
    is_before_cutoff = col("received_at") < lit(to_naive_utc(cutoff).isoformat()).cast(
        "timestamp_ntz"
    )
    train_df = materialize(
        CurrentRatings.standing(inputs.ratings, events_df.filter(is_before_cutoff)),
        "standing",
    )
    eval_df = filter_finite_ratings(
        events_df.filter(is_event_kind(RATE) & ~is_before_cutoff)
    ).select("event_id", *RATING_COLUMNS)
    return registry.challenge(
        model_dir, train_df, materialize(eval_df.distinct(), "judged"), inputs.catalogue
    )
