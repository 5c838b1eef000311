"""Expressions that validate and parse ``::``-delimited rating and movie lines. They never raise on malformed input."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, replace, size, split, trim, when

DELIMITER = "::"

# An id has at most 18 digits, so it always fits in 64 bits.
ID_PATTERN = "[0-9]{1,18}"

# Schema of a rating line, in field order: (name, regex for the trimmed value, data type).
RATING_FIELDS = (
    ("user_id", ID_PATTERN, "bigint"),
    ("movie_id", ID_PATTERN, "bigint"),
    ("rating", r"[0-9]++(?:\.[0-9]++)?|NA|", "double"),
    ("ts", "[0-9]{1,10}", "bigint"),
)


def _matches_fields(text: Column, *patterns: str) -> Column:
    """Check that ``text`` has exactly one matching delimited field per pattern, allowing space padding."""
    return text.rlike(
        r"\A" + DELIMITER.join(f" *+(?:{pattern}) *+" for pattern in patterns) + r"\z"
    )


def is_rating_line(line: Column) -> Column:
    """Check whether the line is a valid rating record."""
    return _matches_fields(line, *(pattern for _, pattern, _ in RATING_FIELDS))


def rating_line_reject_reason(line: Column) -> Column:
    """Return the reject reason: ``blank``, ``field_count`` or the first invalid field's name. Null for a valid line."""
    fields = split(line, DELIMITER)
    reason = when(trim(line) == "", "blank").when(
        size(fields) != len(RATING_FIELDS), "field_count"
    )
    for index, (name, pattern, _) in enumerate(RATING_FIELDS):
        reason = reason.when(~_matches_fields(get(fields, index), pattern), name)
    return reason


def parse_rating_fields(line: Column) -> list[Column]:
    """Parse a valid rating line into four typed columns. An empty or ``NA`` rating becomes null."""
    # Valid lines contain no commas, and splitting on a single character avoids compiling a regex for every row.
    fields = split(replace(line, lit(DELIMITER), lit(",")), ",")
    return [
        trim(get(fields, index)).try_cast(data_type).alias(name)
        for index, (name, _, data_type) in enumerate(RATING_FIELDS)
    ]


def parse_movie_fields(line: Column) -> list[Column]:
    """Parse a catalogue line into ``movie_id``, ``title`` and ``genres``.

    Splits on the first two delimiters only and treats quotes as literal characters. Missing fields
    become empty strings, and an id that doesn't match ``ID_PATTERN`` becomes null.
    """
    fields = split(line, DELIMITER, 3)
    movie_id, title, genres = (
        coalesce(get(fields, index), lit("")) for index in range(3)
    )
    return [
        when(
            _matches_fields(movie_id, ID_PATTERN), trim(movie_id).try_cast("bigint")
        ).alias("movie_id"),
        title.alias("title"),
        genres.alias("genres"),
    ]
