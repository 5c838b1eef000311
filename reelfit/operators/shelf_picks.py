"""Select each user's top unrated movies within their partition, using per-genre rankings sent to every task.

The rankings are concatenated, so a single index (the slot) identifies both a genre and a rank. Each task holds
only a few flat arrays the size of its partition, with no set per user and genre and no sorted copy of all candidates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelfit.functions.matrices import (
    MAX_ELEMENTS_PER_STEP,
    factorize,
    index_in,
    concat_task_batches,
)
from reelfit.functions.metrics import SCORE_DECIMALS
from reelfit.session import register_pickle_by_value

register_pickle_by_value(__name__)


def select_recommendations(
    user_history: DataFrame,
    genre_rankings: DataFrame,
    mu: float,
    top_n: int,
    depth: int,
    n_top_genres: int,
    min_prediction: float,
) -> DataFrame:
    """Build the output of ``recommend`` from the top ``depth`` unrated movies in each of a user's top genres.

    All of a user's ``user_history`` rows must be in the same partition. Each row holds either a ``movie_id``
    with its rating count ``n``, or the user's ``effect``.
    """
    rankings = genre_rankings.toArrow().sort_by(
        [("genre", "ascending"), ("rank", "ascending")]
    )
    movie_ids = rankings["movie_id"].combine_chunks()
    genre_codes = factorize(rankings["genre"].combine_chunks())[1]
    scores = mu + rankings["score"].to_numpy()
    id_ranks = np.asarray(pc.rank(movie_ids, tiebreaker="dense"), np.int64)
    id_ranks[np.asarray(movie_ids.is_null())] = 0
    genre_offsets = np.append(0, np.cumsum(np.bincount(genre_codes)))

    def recommend_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in concat_task_batches(batches):
            user_ids, user_codes = factorize(batch["user_id"])
            effects = np.bincount(
                user_codes, np.asarray(batch["effect"].fill_null(0.0))
            )
            row_indices, slots = _lookup_slots(batch, movie_ids)
            counts = np.asarray(batch["n"].fill_null(0))[row_indices]
            user_codes = user_codes[row_indices]
            rated_slots = _distinct_sorted(user_codes * len(scores) + slots)
            n_free_below = rated_slots - np.arange(len(rated_slots))
            users, genres = _top_genres(
                user_codes, genre_codes[slots], counts, n_top_genres
            )
            splits = np.searchsorted(
                users,
                np.arange(
                    0, len(user_ids), max(MAX_ELEMENTS_PER_STEP // max(depth, 1), 1)
                )[1:],
            )
            for users, genres in zip(
                np.split(users, splits), np.split(genres, splits), strict=True
            ):
                user_offsets = users * len(scores)
                free_slots = (
                    _first_free_slots(
                        rated_slots,
                        n_free_below,
                        user_offsets + genre_offsets[genres],
                        depth,
                    )
                    - user_offsets[:, np.newaxis]
                )
                in_genre = free_slots < genre_offsets[genres + 1, np.newaxis]
                users = np.repeat(users, in_genre.sum(axis=1))
                slots = free_slots[in_genre]
                predictions = scores[slots] + effects[users]
                selected, ranks = _rank_candidates(
                    users, id_ranks[slots], predictions, min_prediction, top_n
                )
                columns = [
                    user_ids.take(users[selected]),
                    ranks,
                    movie_ids.take(slots[selected]),
                    predictions[selected],
                ]
                yield pa.record_batch(
                    columns, ["user_id", "place", "movie_id", "prediction"]
                )

    user_type = dict(user_history.dtypes)["user_id"]
    movie_type = dict(genre_rankings.dtypes)["movie_id"]
    return user_history.mapInArrow(
        recommend_partition,
        f"user_id {user_type}, place int, movie_id {movie_type}, prediction double",
    )


def _lookup_slots(
    batch: pa.RecordBatch, movie_ids: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Join rated movies to the genre rankings, returning a row index and a slot for each match."""
    unique_ids, movie_codes = factorize(movie_ids)
    matches = index_in(batch["movie_id"], unique_ids)
    n_slots = np.bincount(movie_codes)
    indices = np.flatnonzero((matches >= 0) & np.asarray(batch["n"].is_valid()))
    indices = np.repeat(indices, n_slots[matches[indices]])
    return (
        indices,
        np.argsort(movie_codes)[
            (np.cumsum(n_slots) - n_slots)[matches[indices]]
            + _positions_in_runs(indices)
        ],
    )


def _top_genres(
    users: np.ndarray, genres: np.ndarray, counts: np.ndarray, top_n: int
) -> tuple[np.ndarray, ...]:
    """Return (user, genre) pairs for each user's most-rated genres, sorted by user. Ties are broken by genre."""
    n_genres = genres.max(initial=0) + 1
    pair_keys, inverse = np.unique(users * n_genres + genres, return_inverse=True)
    totals, (users, genres) = np.bincount(inverse, counts), np.divmod(
        pair_keys, n_genres
    )
    order = np.lexsort((-totals, users))
    order = order[(_positions_in_runs(users) < top_n) & (totals[order] > 0)]
    return users[order], genres[order]


def _first_free_slots(
    occupied: np.ndarray, n_free_below: np.ndarray, starts: np.ndarray, n_free: int
) -> np.ndarray:
    """Return one row per start, with the first ``n_free`` slots at or after it that aren't in the sorted ``occupied`` array."""
    ordinals = (starts - np.searchsorted(occupied, starts))[:, np.newaxis] + np.arange(
        n_free
    )
    return ordinals + np.searchsorted(n_free_below, ordinals, side="right")


def _rank_candidates(
    users: np.ndarray,
    movies: np.ndarray,
    predictions: np.ndarray,
    min_prediction: float,
    top_n: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and ranks of each user's top candidates, deduplicating movies listed in several genres."""
    scale = 10.0**SCORE_DECIMALS
    rounded = np.rint(predictions * scale) / scale
    order = np.flatnonzero(rounded >= min_prediction)
    order = order[np.lexsort((movies[order], -rounded[order], users[order]))]
    order = order[
        _is_run_start(users[order])
        | _is_run_start(movies[order])
        | _is_run_start(predictions[order])
    ]
    ranks = _positions_in_runs(users[order]).astype(np.int32) + 1
    return order[ranks <= top_n], ranks[ranks <= top_n]


def _is_run_start(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])[: len(values)]


def _distinct_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[_is_run_start(values)]


def _positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within its run of equal values."""
    indices = np.arange(len(values))
    return indices - np.maximum.accumulate(indices * _is_run_start(values))
