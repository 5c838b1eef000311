"""Test that saved models are served without refitting and are replaced only by a better challenger."""

import shutil
from datetime import datetime, timedelta, timezone

import pytest

from reelfit.cli import main
from reelfit.operators.model_store import load_model, save_model
from reelfit.operators.promotion import ModelRegistry
from reelfit.plans import predict, serve, suggest, suggest_sql
from reelfit.plans.inputs import InputTables
from reelfit.sources.store import StoredTable
from reelfit.sources.tables import create_local_df
from tests.compare import assert_same_rows, run_sql
from tests.faults import fail_before_commit
from tests.samples import START_OF_2023, make_edge_case_tables, write_tables

TABLES = make_edge_case_tables()


def write_model(spark, data_dir, model_dir, n_effects):
    save_model(InputTables(spark, data_dir).model(n_effects), str(model_dir), "named")
    return str(model_dir)


@pytest.mark.concurrent
def test_saved_model_recommendations_match_newly_fitted_model(
    spark, awkward_dir, tmp_path
):
    actual_df = suggest.recommend_movies(
        spark, awkward_dir, model_dir=write_model(spark, awkward_dir, tmp_path, 3)
    )
    assert_same_rows(
        actual_df.toArrow(), run_sql(suggest_sql.RECOMMEND_MOVIES_SQL, awkward_dir)
    )


@pytest.mark.parametrize(
    ("n_effects", "moment"),
    [
        (1, datetime(2021, 5, 1, tzinfo=timezone.utc)),
        (5, datetime(2021, 1, 1, 1, tzinfo=timezone(timedelta(hours=2)))),
    ]
    + [(5, datetime(2030, 3, 1, tzinfo=timezone.utc))],
)
@pytest.mark.concurrent
def test_recommendations_use_effects_available_for_scoring_time(
    spark, awkward_dir, tmp_path, n_effects, moment
):
    model_dir = write_model(spark, awkward_dir, tmp_path / "model", n_effects)
    output_dir = tmp_path / "out"
    recommendations_df = serve.study_recommendations(
        spark, awkward_dir, str(output_dir), model_dir, moment
    )
    model = load_model(spark, model_dir, InputTables(spark, awkward_dir).catalogue)
    effects_df = model.attach(
        recommendations_df.selectExpr("*", f"{int(moment.timestamp())}L AS ts")
    )
    rows = effects_df.select("pred_index", "prediction", model.fallback()).collect()
    assert rows and all(
        name == "named" and actual == pytest.approx(expected)
        for name, actual, expected in rows
    )
    assert [path.name for path in output_dir.iterdir()] == ["recommendations"]


@pytest.mark.parametrize(
    "job", [serve.study_recommendations, serve.retrain_and_promote]
)
@pytest.mark.concurrent
def test_rejects_uncommitted_model(spark, awkward_dir, tmp_path, job):
    StoredTable(spark, str(tmp_path)).draft(
        create_local_df(spark, [(1,)], "effect int")
    )
    with pytest.raises(FileNotFoundError):
        job(spark, awkward_dir, model_dir=str(tmp_path))


def test_better_challenger_is_promoted_only_after_evaluation_commits(spark, tmp_path):
    cutoff = datetime(2023, 2, 1)
    arrival_times = [
        cutoff - timedelta(microseconds=1),
        cutoff,
        cutoff + timedelta(days=1),
    ]
    feed = [
        (i, "rate", 1, 1, 5.0 - i, START_OF_2023 + i, arrived_at)
        for i, arrived_at in enumerate(arrival_times)
    ]
    data_dir = write_tables(
        tmp_path / "in",
        ratings=[(1, 1, 1.0, 0)],
        movies=[],
        rating_feed=feed + feed[1:],
    )
    champion_dir = write_model(spark, data_dir, tmp_path / "model", 2)
    output_dir = tmp_path / "out"
    registry = ModelRegistry(spark, str(output_dir / "service"))

    with fail_before_commit(output_dir / "service/trials", number=2):
        serve.retrain_and_promote(
            spark, data_dir, str(output_dir), champion_dir, cutoff
        )
    assert registry.model_dir() == champion_dir

    evaluation_df = serve.retrain_and_promote(
        spark, data_dir, str(output_dir), cutoff=cutoff
    )
    challenger, champion = sorted(evaluation_df.collect())
    assert (challenger[1:], champion[1:]) == (
        (5, 1, 2, 0, 2.5**0.5, True),
        (1, 1, 2, 0, 6.5**0.5, False),
    )
    assert (
        load_model(spark, registry.model_dir()).mu,
        load_model(spark, champion_dir).mu,
    ) == (5, 1)

    promoted_dir = registry.model_dir()
    serve.retrain_and_promote(spark, data_dir, str(output_dir), cutoff=cutoff)
    assert registry.model_dir() == promoted_dir
