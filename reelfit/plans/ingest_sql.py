"""DuckDB SQL reference queries for the jobs in ``ingest``."""

from reelfit.plans.shared_sql import (
    PARSED_MOVIE_LINES_CTE,
    PARSED_RATING_LINES_CTES,
    RATED_AT_EXPR,
)

REJECT_RATING_LINES_SQL = f"""
WITH {PARSED_RATING_LINES_CTES}
SELECT file_name, line_no, raw_line, reason FROM checked WHERE reason IS NOT NULL
"""

READ_MOVIES_SQL = f"WITH {PARSED_MOVIE_LINES_CTE} FROM listings"

ENRICH_RATINGS_SQL = (
    "SELECT ratings.*, title, genres FROM ratings LEFT JOIN movies USING (movie_id)"
)

CALENDAR_FEATURES_SQL = f"""
SELECT *, {RATED_AT_EXPR} AS rated_at, year(rated_at)::INT AS rating_year, month(rated_at)::INT AS rating_month FROM ratings
"""
