"""Model diagnostics: prediction error breakdowns and movie rankings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, expr, lit

from reelfit.functions.metrics import round_score, rmse
from reelfit.functions.vectors import double
from reelfit.operators.effects import (
    MOVIE_AND_USER_KEYS,
    EffectModel,
    effect_column_name,
    fit_penalty_path,
    is_warm,
)
from reelfit.operators.lookup import Lookup
from reelfit.operators.ordering import top_n_per_group
from reelfit.operators.profile import ENTITY_KEYS
from reelfit.sources.tables import create_local_df


def errors_by_coverage(scored_df: DataFrame) -> DataFrame:
    """Compute RMSE over ``all`` rows (null if any ``prediction`` is missing) and over ``warm`` rows only."""
    totals_df = scored_df.selectExpr(
        "count(*) AS n_all",
        "count(prediction) AS n_warm",
        "sqrt(avg(pow(rating - prediction, 2))) AS warm_rmse",
    )
    return totals_df.selectExpr("""stack(2,
            'all', n_all, n_all - n_warm, if(n_all = n_warm, warm_rmse, NULL),
            'warm', n_warm, 0L, warm_rmse
        ) AS (population, n_rows, n_unscored, rmse)""")


def errors_by_group(scored_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``n_test``, ``mean_error`` (rating minus prediction) and ``rmse`` for each group."""
    return scored_df.groupBy(*group_cols).agg(
        count("*").alias("n_test"),
        avg(col("rating") - col("prediction")).alias("mean_error"),
        rmse(),
    )


def errors_by_stage(model: EffectModel, train: DataFrame, test: DataFrame) -> DataFrame:
    """Compute RMSE on training rows and warm test rows, for the mean baseline and after each added effect."""
    effect_counts = range(len(model.keys) + 1)
    combined_df = train.withColumn("is_test", lit(False)).unionByName(
        test.withColumn("is_test", lit(True))
    )
    by_split = model.attach(combined_df).filter(is_warm(model.keys)).groupBy("is_test")
    errors = dict(
        by_split.agg(
            array(*(rmse(model.prediction(n_effects)) for n_effects in effect_counts))
        ).collect()
    )
    null_errors = [None] * len(effect_counts)
    stages = zip(
        effect_counts,
        errors.get(False, null_errors),
        errors.get(True, null_errors),
        strict=True,
    )
    return create_local_df(
        train.sparkSession, stages, "n_effects int, train_rmse double, test_rmse double"
    )


def errors_by_support(train: DataFrame, test: DataFrame, penalty: float) -> DataFrame:
    """Compute the movie and user model's RMSE with and without regularization, binned by training rating count.

    Each ``band`` is a movie's or user's rating count rounded down to a power of ten.
    """
    path = fit_penalty_path(train, MOVIE_AND_USER_KEYS, [0.0, penalty])
    band = expr("bigint(rpad('1', length(string(n_ratings)), '0'))")
    for entity, key in reversed(ENTITY_KEYS.items()):
        test = path.tables[key].attach(
            test, col("effects").alias(effect_column_name(key)), band.alias(entity)
        )
    predictions = {
        "plain": expr(path.prediction_sql(0.0)),
        "regularized": expr(path.prediction_sql(penalty)),
    }
    scored_df = test.filter(is_warm()).withColumns(predictions)
    by_band = scored_df.unpivot(
        ["rating", *predictions], list(ENTITY_KEYS), "entity", "band"
    ).groupBy("entity", "band")
    return by_band.agg(
        count("*").alias("n_test"),
        *(rmse(name).alias(f"{name}_rmse") for name in predictions),
    )


def rank_top_and_bottom_movies(
    train: DataFrame, catalogue: Lookup, penalty: float, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` highest and lowest scoring movies, with and without regularization."""
    path = fit_penalty_path(train, ["movie_id"], [0.0, penalty])
    effects_df = path.tables["movie_id"].frame.selectExpr(
        "movie_id",
        "n_ratings",
        "stack(2, false, effects[0], true, effects[1]) AS (regularized, effect)",
    )
    candidates_df = effects_df.selectExpr(
        "*",
        f"{double(path.mu)} + effect AS score",
        "stack(2, 'best', -1, 'worst', 1) AS (side, direction)",
    )
    order_by = [round_score("score") * col("direction"), "movie_id"]
    ranked_df = catalogue.attach(
        top_n_per_group(candidates_df, ["regularized", "side"], order_by, top_n),
        "title",
    )
    return ranked_df.select(
        "regularized", "side", "place", "movie_id", "title", "n_ratings", "score"
    )
