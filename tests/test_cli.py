"""Tests for the command-line interface."""

import pytest

from reelfit.cli import jobs, main
from reelfit.sources.store import StoredTable
from tests import brute_force


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(jobs()) <= set(capsys.readouterr().out.split())


def test_result_is_printed_and_stored(spark, awkward_dir, tmp_path, capsys):
    main(["volume_deviation", awkward_dir, "--output", str(tmp_path)])
    assert "sd_count" in capsys.readouterr().out
    assert StoredTable(spark, str(tmp_path / "volume_deviation")).read().count() == 2


@pytest.mark.parametrize(
    ("options", "penalty"), [([], 4.7), (["--penalty", "2.5"], 2.5)]
)
def test_prediction_job_reports_rmse(
    spark, awkward_dir, tmp_path, caplog, options, penalty
):
    main(["predict_reg_movie_user", awkward_dir, "--output", str(tmp_path), *options])
    train, test = brute_force.load_train_test(awkward_dir)
    metadata = StoredTable(spark, str(tmp_path / "predictions")).require().notes
    assert metadata == {
        "n_rows": len(test),
        "rmse": pytest.approx(brute_force.held_out_rmse(train, test, penalty)),
    }
    assert str(metadata["rmse"]) in caplog.text
