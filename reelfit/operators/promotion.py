"""Champion/challenger evaluation that decides whether a retrained model is promoted to production."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from reelfit.functions.metrics import SCORE_DECIMALS, rmse
from reelfit.operators.effects import EffectModel, fit_effects
from reelfit.operators.lookup import Lookup
from reelfit.operators.model_store import load_model, read_model_name, save_model
from reelfit.sources.store import StoredTable
from reelfit.sources.tables import create_local_df

_TRIAL_SCHEMA = "role string, mu double, n_fit bigint, n_judged bigint, n_incomplete bigint, rmse double, in_service boolean"


class ModelRegistry:
    """A registry, stored in ``folder``, of model comparisons and the current production model."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._trials = StoredTable(spark, f"{folder}/trials")

    def model_dir(self) -> str | None:
        """Return the production model's folder, or None if no comparison has started yet."""
        version = self._trials.current()
        return version and version.notes["in_service"]

    def challenge(
        self,
        incumbent_dir: str,
        train: DataFrame,
        validation: DataFrame,
        catalogue: Lookup,
    ) -> DataFrame:
        """Retrain on ``train`` with the incumbent's keys and penalty, and promote if RMSE on ``validation`` improves.

        Both models fall back to their available effects for unseen keys. A tie keeps the incumbent.
        Each challenger is saved to its own folder and promoted only by the final commit, so an
        interrupted run leaves the incumbent in production.
        """
        incumbent = load_model(self._spark, incumbent_dir, catalogue)
        start_version = self._trials.draft(
            create_local_df(self._spark, [], _TRIAL_SCHEMA)
        ).commit(in_service=incumbent_dir)
        model_dirs = {
            "incumbent": incumbent_dir,
            "challenger": f"{self._folder}/challenger-{start_version.number}",
        }
        challenger = fit_effects(train, incumbent.keys, incumbent.penalty, catalogue)
        save_model(
            challenger,
            model_dirs["challenger"],
            read_model_name(self._spark, incumbent_dir),
        )

        results = {
            "incumbent": _evaluate_model(incumbent, validation),
            "challenger": _evaluate_model(challenger, validation),
        }
        old_rmse, new_rmse = (metrics[-1] for metrics in results.values())
        improves = None not in (old_rmse, new_rmse) and round(
            new_rmse, SCORE_DECIMALS
        ) < round(old_rmse, SCORE_DECIMALS)
        winner = "challenger" if improves else "incumbent"
        results_df = create_local_df(
            self._spark,
            [(role, *metrics, role == winner) for role, metrics in results.items()],
            _TRIAL_SCHEMA,
        )
        return self._trials.publish(
            results_df.coalesce(1), in_service=model_dirs[winner], **model_dirs
        )


def _evaluate_model(model: EffectModel, ratings: DataFrame) -> tuple:
    scored = model.weighed_by(ratings).attach(ratings)
    metrics = scored.agg(
        count("*"), count_if(model.n_unseen() > 0), rmse(model.fallback())
    ).first()
    return model.mu, model.n_ratings, *metrics
