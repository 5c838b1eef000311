"""Helpers for inspecting physical query plans."""

from pyspark.sql import DataFrame


def get_query_plan(df: DataFrame) -> str:
    """Return the physical plan that ``explain`` prints. Once ``df`` has been collected, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()
