"""Shared DuckDB SQL fragments (CTEs, subqueries and expressions) used to build the jobs' reference queries."""

from collections.abc import Sequence

_KEYS = ("movie_id", "user_id", "genres", "rating_year", "rating_month")

RATED_AT_EXPR = "make_timestamp(ts * 1000000)"


def keyed_ratings_query(source: str) -> str:
    """Build a query for the rows of ``source`` that have a finite rating, with all five effect keys."""
    return f"""
    SELECT r.*, genres, year({RATED_AT_EXPR})::INT AS rating_year, month({RATED_AT_EXPR})::INT AS rating_month
    FROM {source} r LEFT JOIN movies USING (movie_id)
    WHERE isfinite(rating)"""


TRAIN_CTE = f"train AS ({keyed_ratings_query('ratings')})"

TRAIN_TEST_CTES = f"""{TRAIN_CTE},
withheld AS ({keyed_ratings_query("probe_ratings")}),
test AS (
    FROM withheld WHERE movie_id IN (SELECT movie_id FROM train) AND user_id IN (SELECT user_id FROM train)
)"""

MOVIE_GENRES_CTE = """
movie_genres AS (
    SELECT DISTINCT movie_id, genre FROM movies, unnest(string_split(genres, '|')) names(genre) WHERE genre <> ''
)"""

PARSED_RATING_LINES_CTES = r"""
fields AS (SELECT *, list_transform(string_split(raw_line, '::'), lambda f: trim(f, ' ')) AS f FROM rating_lines),
checked AS (
    SELECT *, CASE
        WHEN trim(raw_line, ' ') = '' THEN 'blank'
        WHEN len(f) <> 4 THEN 'field_count'
        WHEN NOT regexp_full_match(f[1], '[0-9]{1,18}') THEN 'user_id'
        WHEN NOT regexp_full_match(f[2], '[0-9]{1,18}') THEN 'movie_id'
        WHEN NOT (regexp_full_match(f[3], '[0-9]+(\.[0-9]+)?') OR f[3] IN ('', 'NA')) THEN 'rating'
        WHEN NOT regexp_full_match(f[4], '[0-9]{1,10}') THEN 'ts'
    END AS reason
    FROM fields
),
good_lines AS (
    SELECT file_name, line_no, try_cast(f[1] AS BIGINT) AS user_id, try_cast(f[2] AS BIGINT) AS movie_id,
        try_cast(f[3] AS DOUBLE) AS rating, try_cast(f[4] AS BIGINT) AS ts
    FROM checked WHERE reason IS NULL
)"""

PARSED_MOVIE_LINES_CTE = """
listings AS (
    SELECT line_no,
        if(regexp_full_match(trim(f[1], ' '), '[0-9]{1,18}'), try_cast(f[1] AS BIGINT), NULL) AS movie_id,
        coalesce(f[2], '') AS title,
        coalesce(array_to_string(f[3:], '::'), '') AS genres
    FROM (SELECT line_no, string_split(raw_line, '::') AS f FROM movie_lines)
)"""

EFFECTIVE_EVENTS_CTE = """
effective_events AS (
    SELECT DISTINCT * FROM rating_feed WHERE event_kind = 'retract' OR (event_kind = 'rate' AND isfinite(rating))
)"""


def current_ratings_query(condition: str = "true") -> str:
    """Build a query for the current ratings after applying the feed events that match ``condition`` to the log."""
    return f"""
    WITH {EFFECTIVE_EVENTS_CTE},
    winners AS (
        FROM (
            SELECT *, 'rate' AS event_kind, 'log' AS origin FROM ratings WHERE isfinite(rating)
            UNION ALL BY NAME
            SELECT *, 'feed' AS origin FROM effective_events WHERE {condition}
        )
        QUALIFY row_number() OVER (
            PARTITION BY user_id, movie_id ORDER BY ts DESC, event_id DESC NULLS LAST, rating DESC
        ) = 1
    )
    SELECT user_id, movie_id, rating, ts, origin FROM winners WHERE event_kind = 'rate'"""


def rmse(prediction: str) -> str:
    """Build an RMSE aggregate expression that is null if any prediction is null."""
    return f"if(count({prediction}) = count(*), sqrt(avg((rating - ({prediction})) ** 2)), NULL)"


def grid(n_effects: int) -> str:
    """Build a query for the penalty grid used to tune the model with ``n_effects`` effects."""
    steps_per_unit = 10 if n_effects <= 3 else 4
    return f"SELECT i::INT AS penalty_index, i / {steps_per_unit} AS penalty FROM range({10 * steps_per_unit + 1}) steps(i)"


def model(
    n_effects: int,
    penalties: float | str,
    score: str = "test",
    fit: str = "train",
    name: str = "fit",
    mean_of: str = "train",
    order: Sequence[str] = _KEYS,
) -> str:
    """Build CTEs that fit the first ``n_effects`` effects on ``fit`` for each penalty and predict the rows of ``score``.

    ``{name}_{key}`` is the effect table for each key. ``{name}`` holds the scored rows once per penalty, with
    their effects ``e1``, ``e2``, ... and predictions ``p0``, ``p1``, ..., where ``pN`` uses the first N effects.
    """
    penalties_query = (
        penalties
        if isinstance(penalties, str)
        else f"SELECT {penalties}::DOUBLE AS penalty"
    )
    ctes = []

    def build_prediction_query(source: str, keys: Sequence[str]) -> str:
        query = f"SELECT r.*, penalty, (SELECT avg(rating) FROM {mean_of}) AS p0 FROM {source} r, ({penalties_query})"
        for depth, key in enumerate(keys, start=1):
            query = f"""
            SELECT r.*, effect AS e{depth}, p{depth - 1} + effect AS p{depth}
            FROM ({query}) r
            LEFT JOIN {name}_{key} e ON r.penalty = e.penalty AND r.{key} IS NOT DISTINCT FROM e.{key}"""
        return query

    for depth, key in enumerate(order[:n_effects]):
        ctes.append(f"""
        {name}_{key} AS MATERIALIZED (
            SELECT penalty, {key}, count(*) AS n_ratings, sum(rating - p{depth}) / (count(*) + penalty) AS effect
            FROM ({build_prediction_query(fit, order[:depth])})
            GROUP BY penalty, {key}
        )""")
    return ",".join(
        [*ctes, f"\n{name} AS ({build_prediction_query(score, order[:n_effects])})"]
    )


def error_curve_query(
    n_effects: int, scored_table: str = "fit", penalties: str | None = None
) -> str:
    """Build a query for one model's RMSE at each penalty in ``penalties`` (default: the model's standard grid)."""
    return f"""
    SELECT penalty_index, penalty, rmse
    FROM ({penalties or grid(n_effects)})
    LEFT JOIN (SELECT penalty, {rmse(f"p{n_effects}")} AS rmse FROM {scored_table} GROUP BY penalty) USING (penalty)"""


def tuning_ctes(penalties: str | None = None) -> str:
    """Build the five models' error ``curves`` and ``best`` penalty CTEs, over ``penalties`` or their standard grids."""
    curves_query = " UNION ALL ".join(
        f"SELECT {n} AS n_effects, * FROM ({error_curve_query(n, 'fine' if n <= 3 else 'coarse', penalties)})"
        for n in range(1, 6)
    )
    return f"""
{model(3, penalties or grid(3), name="fine")},
{model(5, penalties or grid(5), name="coarse")},
curves AS MATERIALIZED ({curves_query}),
best AS MATERIALIZED (
    SELECT n_effects, if(rmse IS NULL, NULL, penalty) AS penalty, rmse
    FROM curves
    QUALIFY row_number() OVER (PARTITION BY n_effects ORDER BY round(rmse, 13) NULLS LAST, penalty_index) = 1
)"""


TUNING_CTES = tuning_ctes()


def members(movie_penalty: float | str, movie_user_penalty: float | str) -> str:
    """Build the CTEs for ``members``, which holds the test rows with the four ensemble members' predictions."""
    return f"""
{model(2, 0, name="plain")},
{model(1, movie_penalty, name="one")},
{model(2, movie_user_penalty, name="two")},
members AS (
    SELECT user_id, movie_id, rating, ts, p1 AS pred_1, p2 AS pred_2,
        p0 + one_movie_id.effect AS pred_3, p0 + two_movie_id.effect + two_user_id.effect AS pred_4
    FROM plain JOIN one_movie_id USING (movie_id) JOIN two_movie_id USING (movie_id) JOIN two_user_id USING (user_id)
)"""


def holdout_ctes(name: str, source: str, seed: int, one_in: int) -> str:
    """Build the CTEs for ``name``, a stratified holdout split of the finite ratings in ``source``.

    ``drawn`` flags the sampled rows; ``warm`` flags those whose user and movie also appear in the unsampled rows.
    """
    return f"""
{name}_input AS (SELECT user_id, movie_id, rating, ts FROM {source} WHERE isfinite(rating)),
{name}_strata AS (
    SELECT r.*, len(list_filter(edges, lambda edge: edge > lowest AND edge < rating)) AS stratum
    FROM {name}_input r, (
        SELECT list_distinct(quantile_cont(rating, [0.25, 0.5, 0.75])) AS edges, min(rating) AS lowest FROM {name}_input
    )
),
{name}_drawn AS MATERIALIZED (
    SELECT * EXCLUDE stratum,
        row_number() OVER (PARTITION BY stratum ORDER BY md5(concat_ws(':', {seed}, user_id, movie_id, ts)), rating)
            <= ceil(count(*) OVER (PARTITION BY stratum) / {one_in}) AS drawn
    FROM {name}_strata
),
{name} AS MATERIALIZED (
    SELECT *, drawn
        AND movie_id IN (SELECT movie_id FROM {name}_drawn WHERE NOT drawn)
        AND user_id IN (SELECT user_id FROM {name}_drawn WHERE NOT drawn) AS warm
    FROM {name}_drawn
)"""
