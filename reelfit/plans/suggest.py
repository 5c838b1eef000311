"""Jobs that generate and evaluate recommendations."""

from pyspark.sql import DataFrame, SparkSession

from reelfit.operators import recommend, recommend_quality
from reelfit.operators.effects import DEFAULT_PENALTY, EffectModel
from reelfit.operators.factors import fit_factors
from reelfit.operators.features import build_catalogue_lookup
from reelfit.operators.model_store import load_model
from reelfit.operators.refresh import RecommendationStore
from reelfit.operators.similarity import nearest_neighbours_for_model
from reelfit.plans.inputs import InputTables, resolve_output_folder
from reelfit.sources.store import StoredTable


def unrated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrated catalogue movies for each user who requested recommendations."""
    inputs = InputTables(spark, data_dir)
    return recommend.unrated(
        inputs.table("recommendation_requests"), inputs.catalogue, inputs.ratings
    )


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's three most-watched genres."""
    inputs = InputTables(spark, data_dir)
    return recommend.favourite_genres(inputs.ratings, inputs.catalogue)


def recommend_movies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write up to ten unrated movies per user, taken from their top genres, with a predicted rating of at least 4.

    Uses the model saved in ``model_dir`` if given; otherwise fits a new movie, user and genres model.
    """
    inputs = InputTables(spark, data_dir)
    model = (
        load_model(spark, model_dir, inputs.catalogue)
        if model_dir
        else inputs.model(3, penalty)
    )
    table = StoredTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/recommendations"
    )
    return table.publish(
        recommend.recommend(
            recommend.as_of(model, inputs.ratings), inputs.ratings, inputs.catalogue
        )
    )


def refresh_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Recompute stored recommendations only for users affected by the feed, and return those of all users.

    The first run in a folder initialises the store with the same model and recommendations as
    ``recommend_movies``. Later runs reuse that model and read neither the rating log nor ``model_dir``.
    """
    inputs = InputTables(spark, data_dir)

    def build_initial_model() -> EffectModel:
        model = (
            load_model(spark, model_dir, inputs.catalogue)
            if model_dir
            else inputs.model(3, penalty)
        )
        return recommend.as_of(model, inputs.ratings)

    store = RecommendationStore(
        resolve_output_folder(spark, output_dir),
        build_catalogue_lookup(inputs.table("movies")),
    )
    store.start_from(inputs.ratings, build_initial_model)
    store.apply(inputs.table("rating_feed"))
    return store.read()


def recommendation_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the recommendations against the held-out movies that users liked."""
    inputs = InputTables(spark, data_dir)
    return recommend_quality.compute_hit_rate(
        _build_recommendations(inputs), inputs.ratings, inputs.withheld
    )


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each catalogue movie is recommended, alongside its popularity."""
    inputs = InputTables(spark, data_dir)
    return recommend_quality.compute_exposure(
        _build_recommendations(inputs), inputs.ratings, inputs.table("movies")
    )


def factor_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten unrated movies according to the latent-factor model."""
    return _build_factor_recommendations(InputTables(spark, data_dir))


def factor_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the latent-factor recommendations against the same held-out likes as ``recommendation_hit_rate``."""
    inputs = InputTables(spark, data_dir)
    return recommend_quality.compute_hit_rate(
        _build_factor_recommendations(inputs), inputs.ratings, inputs.withheld
    )


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's ten nearest neighbours by cosine similarity of the movie and user model's residuals."""
    inputs = InputTables(spark, data_dir)
    return nearest_neighbours_for_model(inputs.model(n_effects=2), inputs.train)


def _build_recommendations(inputs: InputTables) -> DataFrame:
    return recommend.recommend(
        inputs.model(n_effects=3), inputs.ratings, inputs.catalogue
    )


def _build_factor_recommendations(inputs: InputTables) -> DataFrame:
    model = fit_factors(
        inputs.train, inputs.model(n_effects=1, penalty=DEFAULT_PENALTY[2])
    )
    return model.recommend(inputs.ratings, inputs.catalogue)
