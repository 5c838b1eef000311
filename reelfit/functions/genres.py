"""Parse the genre names of a catalogue entry."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    lit,
    split,
)


def split_genres(column: str = "genres") -> Column:
    """Split on ``|`` into distinct non-empty genre names, without normalizing them. Null yields an empty array."""
    genres = split(coalesce(col(column), lit("")), r"\|")
    return array_distinct(array_remove(genres, ""))
