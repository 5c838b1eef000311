"""Tests for error curves and penalty selection. Each curve point must match the RMSE of a fit at that penalty."""

import pytest

from reelfit.operators.curves import Grid, select_best_penalty, refine_penalty
from reelfit.operators.grid_fit import PENALTIES_PER_BLOCK, PenaltyBlocks
from reelfit.operators.tuning import sweep_penalties
from reelfit.plans.inputs import InputTables
from tests import brute_force
from tests.samples import write_tables


def run_penalty_refinement(error_at):
    evaluated_penalties = []

    def evaluate(penalties):
        evaluated_penalties.extend(penalties)
        return list(map(error_at, penalties))

    penalty, error = refine_penalty(evaluate, Grid(10, 100))
    assert len(set(evaluated_penalties)) == len(evaluated_penalties) < 600
    assert penalty is None or (
        penalty in evaluated_penalties and error == error_at(penalty)
    )
    return penalty, error


@pytest.mark.concurrent
def test_models_with_different_grids_are_evaluated_on_same_rows(spark, small_dir):
    inputs, (train, test) = InputTables(spark, small_dir), brute_force.load_train_test(
        small_dir
    )
    points = sweep_penalties(
        inputs.train, inputs.withheld, {1: Grid(10_000, 30), 2: Grid(1, 2)}
    ).collect()
    assert len(points) == 34
    for n_effects, _, penalty, error in points:
        keys = brute_force.MOVIE_USER_KEYS[:n_effects]
        assert error == pytest.approx(
            brute_force.held_out_rmse(train, test, penalty, keys), abs=1e-13
        )


@pytest.mark.parametrize("n_penalties", [1, 16, 17, 24, 25, 101])
def test_blocks_cover_each_penalty_once(n_penalties):
    blocks = PenaltyBlocks(list(range(n_penalties)))
    flattened = sum(
        (blocks.filled[start : start + blocks.width] for start in blocks.starts), []
    )
    assert (
        flattened[:n_penalties] == list(range(n_penalties))
        and len(flattened) == len(blocks.starts) * blocks.width
    )
    assert len(flattened) - n_penalties < blocks.width <= PENALTIES_PER_BLOCK


@pytest.mark.parametrize(
    ("error_at", "lowest"),
    [
        (lambda penalty: 0.8 + (1 / (1 + penalty) - 0.21) ** 2, 0.8),
        (lambda penalty: abs(penalty - 2**0.5), 0),
        (lambda penalty: abs(penalty - 0.04), 0),
        (lambda penalty: 11 - penalty, 1),
        (
            lambda penalty: min(0.5 + (penalty - 2) ** 2, 0.49 + abs(penalty - 7.05)),
            0.49,
        ),
    ],
    ids=[
        "smooth",
        "pointed",
        "inside the first step",
        "at the end",
        "in the second-best dip",
    ],
)
def test_refinement_finds_global_minimum(error_at, lowest):
    assert run_penalty_refinement(error_at)[1] == pytest.approx(lowest, abs=1e-8)


def test_flat_curve_selects_zero_penalty():
    assert run_penalty_refinement(lambda penalty: 0.7) == (0, 0.7)


def test_selection_ignores_nulls_and_breaks_ties_by_smallest_penalty():
    assert select_best_penalty([(0, None), (2, 0.5), (1, 0.5)]) == (1, 0.5)
    assert (
        select_best_penalty([(0, None)])
        == run_penalty_refinement(lambda penalty: None)
        == (None, None)
    )


def test_grid_values_round_to_nearest_double():
    assert Grid(10, 100).penalties[17] == 1.7
    assert Grid(10, 40).penalties[-2:] == [9.75, 10]
