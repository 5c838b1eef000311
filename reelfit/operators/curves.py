"""Penalty grids and error curve minimization. Every error comes from an actual fit, not interpolation."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

# Errors within this tolerance are tied, so floating-point summation order never determines the selected penalty.
TIE_TOLERANCE = 1e-13

_STEPS_PER_BRACKET = 24
_MIN_BRACKET_WIDTH = 1e-12


@dataclass(frozen=True)
class Grid:
    """Evenly spaced penalties from 0 to ``highest``, inclusive."""

    highest: float
    n_steps: int

    def __post_init__(self):
        if not 0 < self.highest < math.inf or self.n_steps < 1:
            raise ValueError(
                f"a grid needs a positive, finite end and at least one step, unlike {self}"
            )

    @property
    def penalties(self) -> list[float]:
        """The penalties in ascending order. Dividing last gives 1.7 where 17 * 0.1 would give 1.7000000000000002."""
        return [
            index * self.highest / self.n_steps for index in range(self.n_steps + 1)
        ]


def select_best_penalty(
    points: Sequence[tuple[float, float | None]],
) -> tuple[float | None, float | None]:
    """Return the (penalty, error) pair with the lowest non-null, non-NaN error, breaking ties by smallest penalty."""
    valid_points = [
        (penalty, error)
        for penalty, error in points
        if error is not None and not math.isnan(error)
    ]
    if not valid_points:
        return None, None
    min_error = min(error for _, error in valid_points)
    return min(point for point in valid_points if point[1] <= min_error + TIE_TOLERANCE)


def refine_penalty(
    evaluate: Callable[[list[float]], Sequence[float | None]],
    grid: Grid,
    tolerance: float = 5e-9,
) -> tuple[float | None, float | None]:
    """Return the best real-valued penalty within the grid's range and its error from ``evaluate``.

    Evaluates the grid, then repeatedly subdivides the bracket around each local minimum while
    the neighbouring errors suggest it could improve on the current best by more than ``tolerance``.
    """
    error_by_penalty, candidates = {}, grid.penalties
    while candidates:
        error_by_penalty.update(zip(candidates, evaluate(candidates), strict=True))
        best = select_best_penalty(list(error_by_penalty.items()))
        if None in error_by_penalty.values():
            return best
        penalties, errors = zip(*sorted(error_by_penalty.items()), strict=True)
        refined_penalties = set()
        for index, error in enumerate(errors):
            left = max(index - 1, 0)
            right = min(index + 1, len(errors) - 1)
            # At a boundary of the range, both nearest neighbours are on the same side.
            local_errors = errors[max(min(left, len(errors) - 3), 0) :][:3]
            may_improve = error - (max(local_errors) - error) < best[1] - tolerance
            is_local_min = error <= min(errors[left], errors[right])
            if (
                is_local_min
                and may_improve
                and penalties[right] - penalties[left] > _MIN_BRACKET_WIDTH
            ):
                for neighbour in {left, right} - {index}:
                    refined_penalties.update(
                        np.linspace(
                            penalties[index],
                            penalties[neighbour],
                            _STEPS_PER_BRACKET // 2 + 1,
                        ).tolist()
                    )
        candidates = sorted(refined_penalties - error_by_penalty.keys())
    return best
