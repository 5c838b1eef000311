"""Readers for headerless ``::``-delimited rating and catalogue files.

Files are read as text and parsed with the field definitions in ``functions.lines``. The CSV reader is
unsuitable: it treats quotes specially, drops extra fields and accepts numbers such as ``1e3``.
"""

import codecs
from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    length,
    lit,
    make_valid_utf8,
    split,
    substring,
    trim,
    when,
)

from reelfit.functions.lines import (
    is_rating_line,
    parse_movie_fields,
    parse_rating_fields,
    rating_line_reject_reason,
)
from reelfit.session import register_pickle_by_value
from reelfit.sources.folders import (
    CODECS,
    HIDDEN_FILE_PATTERN,
    WRITER_ARTIFACT_REASON,
    WRITER_ARTIFACT_PATTERN,
    Folder,
    FileOpener,
    open_decompressed,
    iter_line_blocks,
    iter_rows,
)
from reelfit.sources.scratch import checkpoint

register_pickle_by_value(__name__)

# Maximum number of files to exclude from Spark's reader by name. Above this, Python tasks read all files.
MAX_EXCLUDED_FILES = 10_000

_COMPRESSED_FILE_PATTERN = rf"\.({'|'.join(CODECS)})\z"
# Extensions that Hadoop interprets as its own formats, or can read only with native libraries.
_NON_NATIVE_CODEC_PATTERN = r"(?i)\.(zst|zstd|lz4|snappy|deflate|gzip)\z"
_MAX_IN_MEMORY_BYTES = 256 * 2**20
_BLOCKS_PER_BATCH = 64
_FILE_ISSUE_SCHEMA = "file_name string, reason string"


class LineReadResult(NamedTuple):
    """The ``lines`` read (``file_name``, ``raw_line``) and the ``unreadable`` files (``file_name``, ``reason``)."""

    lines: DataFrame
    unreadable: DataFrame


def read_line_files(
    spark: SparkSession, path: str, max_excluded_files: int = MAX_EXCLUDED_FILES
) -> LineReadResult:
    """Read the lines of all files at ``path``, except writer artifacts and corrupt compressed files.

    Lines end in LF or CRLF, and invalid UTF-8 bytes become U+FFFD. Spark's text reader handles most files.
    Python tasks first detect the few that it would skip, alter or fail on, and read those as a fallback.
    A byte order mark (BOM) is therefore preserved in the first line, as it is for archives.

    On storage that tasks can't open directly, inspecting a file loads all of it into memory. There, only compressed
    files of up to 256 MB are inspected: Spark strips the BOM from other files, and fails on a larger corrupt one.
    """
    folder, name = Folder(spark, path), col("name")
    is_artifact = name.rlike(WRITER_ARTIFACT_PATTERN)
    needs_fallback = name.rlike(HIDDEN_FILE_PATTERN) | name.rlike(
        _NON_NATIVE_CODEC_PATTERN
    )
    is_small_compressed = name.rlike(_COMPRESSED_FILE_PATTERN) & (
        col("size") <= _MAX_IN_MEMORY_BYTES
    )
    should_inspect = ~is_artifact & (
        lit(folder.is_direct) | needs_fallback | is_small_compressed
    )
    issues_df = checkpoint(
        folder.to_open(should_inspect)
        .withColumn("is_odd", needs_fallback)
        .mapInArrow(_inspect_files, _FILE_ISSUE_SCHEMA)
    )
    artifacts_df = folder.listing.files.filter(is_artifact & (col("size") > 0)).select(
        "name", lit(WRITER_ARTIFACT_REASON)
    )
    unreadable_df = issues_df.dropna().union(artifacts_df)

    excluded_files = dict(issues_df.limit(max_excluded_files + 1).collect())
    if len(excluded_files) > max_excluded_files:
        skipped_df = unreadable_df.select(col("file_name").alias("name"))
        readable_df = (
            folder.to_open(~is_artifact)
            .join(skipped_df, "name", "left_anti")
            .repartition(folder.listing.n_tasks)
        )
        return LineReadResult(_read_in_tasks(readable_df), unreadable_df)
    scanned_df = folder.scan(spark.read.format("text").option("lineSep", "\n"))
    included_df = (
        scanned_df.filter(~name.isin(list(excluded_files)))
        if excluded_files
        else scanned_df
    )
    lines_df = included_df.select(
        name.alias("file_name"),
        _strip_carriage_return(make_valid_utf8("value")).alias("raw_line"),
    )
    if fallback_files := [
        file_name for file_name, reason in excluded_files.items() if reason is None
    ]:
        lines_df = lines_df.union(
            _read_in_tasks(folder.to_open(name.isin(fallback_files)))
        )
    return LineReadResult(lines_df, unreadable_df)


def parse_ratings(lines_df: DataFrame) -> DataFrame:
    """Filter to valid rating lines and replace ``raw_line`` with its four typed fields."""
    line = col("raw_line")
    return (
        lines_df.filter(is_rating_line(line))
        .select("*", *parse_rating_fields(line))
        .drop("raw_line")
    )


def find_invalid_rating_lines(lines_df: DataFrame) -> DataFrame:
    """Return exactly the lines that ``parse_ratings`` rejects, each with a ``reason``."""
    line = col("raw_line")
    return lines_df.filter(~is_rating_line(line)).withColumn(
        "reason", rating_line_reject_reason(line)
    )


def parse_movies(lines_df: DataFrame) -> DataFrame:
    """Replace ``raw_line`` with ``movie_id``, ``title`` and ``genres`` in every row. Invalid IDs become null."""
    return lines_df.select("*", *parse_movie_fields(col("raw_line"))).drop("raw_line")


def find_invalid_movie_lines(lines_df: DataFrame) -> DataFrame:
    """Return the catalogue lines without a valid movie ID, each with a ``reason``."""
    movie_id, _, _ = parse_movie_fields(col("raw_line"))
    reason = when(trim("raw_line") == "", "blank").otherwise("movie_id")
    return lines_df.filter(movie_id.isNull()).withColumn("reason", reason)


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), substring(line, 1, length(line) - 1)).otherwise(
        line
    )


def _inspect_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the files to exclude from Spark's reader, with a ``reason`` for those that are unreadable."""
    opener = FileOpener()
    for name, folder, content, needs_fallback in iter_rows(batches):
        reason = None
        try:
            with opener.open(name, folder, content) as file:
                is_empty = not file.read(1)
                file.seek(0)
                stream = file if is_empty else open_decompressed(name, file)
                needs_fallback |= stream.read(len(codecs.BOM_UTF8)) == codecs.BOM_UTF8
                while stream is not file and stream.read(2**20):
                    pass
        except OSError as error:
            reason = str(error)
        if needs_fallback or reason:
            yield pa.record_batch(
                {"file_name": [name], "reason": pa.array([reason], pa.string())}
            )


def _read_in_tasks(files_df: DataFrame) -> DataFrame:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opener = FileOpener()
        for name, folder, content in iter_rows(batches):
            with opener.open(name, folder, content) as file:
                for chunk in batched(
                    iter_line_blocks(open_decompressed(name, file)), _BLOCKS_PER_BATCH
                ):
                    texts = [block.decode(errors="replace") for block in chunk]
                    yield pa.record_batch(
                        {"file_name": [name] * len(chunk), "text": texts}
                    )

    blocks_df = files_df.mapInArrow(read_partition, "file_name string, text string")
    return blocks_df.select("file_name", explode(split("text", "\n")).alias("raw_line"))
