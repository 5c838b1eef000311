"""Incrementally refresh stored recommendations from rating inserts, updates and deletes, using a frozen model."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    count,
    inline,
    lit,
    nullif,
    sort_array,
    struct,
)

from reelfit.functions.ratings import RATING_COLUMNS
from reelfit.operators.effects import EffectModel
from reelfit.operators.lookup import Lookup
from reelfit.operators.model_store import load_model, save_model
from reelfit.operators.recommend import recommend
from reelfit.operators.upkeep import CurrentRatings
from reelfit.operators.upserts import UpsertTable
from reelfit.sources.scratch import materialize, temporary_folders
from reelfit.sources.store import StoredTable


class RecommendationStore:
    """A frozen ``model``, the ``current_ratings`` and per-user recommendation lists, stored in one folder.

    Each user's list is one row of ``lists``, tagged with the table version it was built from (``edition``),
    so a refresh is atomic across its users. A batch writes and shuffles only the affected users' rows.
    """

    def __init__(self, folder: str, catalogue: Lookup):
        self._spark = catalogue.frame.sparkSession
        self._model_dir = f"{folder}/model"
        self._catalogue = catalogue
        self.current = CurrentRatings(self._spark, f"{folder}/current_ratings")
        self.lists = UpsertTable(
            StoredTable(self._spark, f"{folder}/lists"), ["user_id"], ["edition"]
        )

    def start_from(
        self, ratings: DataFrame, fit_model: Callable[[], EffectModel]
    ) -> None:
        """Initialize the model, current ratings and recommendation lists, skipping any that already exist."""
        if StoredTable(self._spark, self._model_dir).current() is None:
            save_model(fit_model(), self._model_dir)
        self.current.start_from(ratings, in_small_tasks=True)
        if self.lists.table.current() is None:
            lists = _collect_user_lists(
                recommend(self._model(), ratings, self._catalogue)
            )
            self._store(
                lists.withColumn("first_movies", col("picks.movie_id")), edition=0
            )

    def apply(self, events: DataFrame) -> None:
        """Merge change events and recompute the affected users' lists. After a failure, replay the same events."""
        changes = CurrentRatings.changes(events)
        affected_users = Lookup.store(changes.select("user_id").distinct(), "user_id")
        if not affected_users.size.n_keys:
            return
        self.current.apply(events)
        with temporary_folders(self._spark):
            ratings = materialize(
                self.current.read(among=affected_users).select(*RATING_COLUMNS),
                "own-ratings",
            )
            lists = _collect_user_lists(
                recommend(
                    refit_user_effects(self._model(), ratings), ratings, self._catalogue
                )
            )
            initial_lists = self.lists.read(among=affected_users).select(
                "user_id", "first_movies"
            )
            # Users with no recommendations still need a row to overwrite their previous list.
            updates = affected_users.frame.join(lists, "user_id", "left").join(
                initial_lists, "user_id", "left"
            )
            self._store(updates, edition=self.lists.table.require().number)

    def read(self) -> DataFrame:
        """Return each recommendation with its rank in the user's initial list (``old_place``) and a ``refreshed`` flag."""
        exploded = self.lists.read().select(
            "user_id", "edition", "first_movies", inline("picks")
        )
        old_place = nullif(
            array_position("first_movies", col("movie_id")), lit(0)
        ).cast("int")
        change_columns = {"old_place": old_place, "refreshed": col("edition") > 0}
        return exploded.withColumns(change_columns).select(
            "user_id", "place", "movie_id", "prediction", *change_columns
        )

    def _model(self) -> EffectModel:
        return load_model(self._spark, self._model_dir, self._catalogue)

    def _store(self, lists: DataFrame, edition: int) -> None:
        self.lists.merge(
            lists.select(
                "user_id", lit(edition).alias("edition"), "picks", "first_movies"
            )
        )


def refit_user_effects(model: EffectModel, ratings: DataFrame) -> EffectModel:
    """Refit the user effects on ``ratings`` only, using residuals from the available effects that precede them."""
    if "user_id" not in model.keys:
        return model
    base_model = replace(
        model,
        tables={
            key: model.tables[key] for key in model.keys[: model.keys.index("user_id")]
        },
    )
    effect = F.sum(col("rating") - base_model.fallback()) / (count("*") + model.penalty)
    by_user = base_model.weighed_by(ratings).attach(ratings).groupBy("user_id")
    user_effects = Lookup.store(
        by_user.agg(count("*").alias("n_ratings"), effect.alias("effect")), "user_id"
    )
    return replace(model, tables={**model.tables, "user_id": user_effects})


def _collect_user_lists(recommendations: DataFrame) -> DataFrame:
    ranked_movies = sort_array(collect_list(struct("place", "movie_id", "prediction")))
    return recommendations.groupBy("user_id").agg(ranked_movies.alias("picks"))
