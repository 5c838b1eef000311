"""Reader for zipped exports. Python tasks only decompress; Spark's built-in functions split and parse the lines."""

import hashlib
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, posexplode, split, when
from pyspark.sql.pandas.types import from_arrow_schema

from reelfit.session import register_pickle_by_value
from reelfit.sources.folders import (
    WRITER_ARTIFACT_REASON,
    WRITER_ARTIFACT_PATTERN,
    Folder,
    FileOpener,
    iter_line_blocks,
    iter_rows,
)

register_pickle_by_value(__name__)

RATINGS_MEMBER = "export/ratings.dat"
MOVIES_MEMBER = "export/movies.dat"

_BLOCKS_PER_BATCH = 256
_SOURCE_COLUMNS = ("archive_name", "folder", "zip_bytes", "problem")

_BLOCK_SCHEMA = pa.schema(
    {
        "archive_name": pa.string(),
        "checksum": pa.string(),
        "problem": pa.string(),
        "n_blocks": pa.int64(),
        "member_name": pa.string(),
        "first_line_no": pa.int64(),
        "n_lines": pa.int64(),
        "text": pa.string(),
    }
)

# Exceptions that zipfile and its codecs raise for truncated, corrupt, encrypted or unsupported content.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def read_zip_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return every file under ``folder`` as input for ``unpack``, with its relative path as ``archive_name``."""
    return as_archives(Folder(spark, folder).to_open(lit(True)))


def as_archives(files_df: DataFrame) -> DataFrame:
    """Rename file columns to those that ``unpack`` expects, and flag writer artifacts in ``problem``."""
    problem = when(col("name").rlike(WRITER_ARTIFACT_PATTERN), WRITER_ARTIFACT_REASON)
    return files_df.withColumn("problem", problem).withColumnsRenamed(
        {"name": "archive_name", "content": "zip_bytes"}
    )


def unpack(
    archives_df: DataFrame,
    members: Sequence[str] = (RATINGS_MEMBER, MOVIES_MEMBER),
    with_text: bool = True,
    with_checksum: bool = False,
) -> DataFrame:
    """Decompress the given members into blocks of whole lines. Input rows hold ``zip_bytes`` or refer to listed files.

    Each member found produces one or more blocks: ``text`` holds ``n_lines`` lines joined by LF, starting
    at ``first_line_no``. Each archive then produces one summary row with a null ``member_name``, whose
    ``problem`` is set if the archive is unreadable. Files are streamed and decompressed once, so corruption may
    be detected only after some blocks have been emitted; the summary's ``n_blocks`` gives their count. The
    ``checksum`` is the SHA-256 of the archive's bytes, repeated in each of its rows.
    """

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        opener = FileOpener()
        for name, folder, content, problem in iter_rows(batches):
            if problem or (folder is None and content is None):
                yield {"archive_name": name, "problem": problem or "no content"}
                continue
            with opener.open(name, folder, content) as file:
                checksum = (
                    hashlib.file_digest(file, "sha256").hexdigest()
                    if with_checksum
                    else None
                )
                for record in _iter_archive_records(file, members, with_text):
                    yield {"archive_name": name, "checksum": checksum, **record}

    def decompress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(iter_records(batches), _BLOCKS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), _BLOCK_SCHEMA)

    columns = (
        name if name in archives_df.columns else expr("string(NULL)").alias(name)
        for name in _SOURCE_COLUMNS
    )
    return archives_df.select(*columns).mapInArrow(
        decompress_partition, from_arrow_schema(_BLOCK_SCHEMA)
    )


def explode_block_lines(blocks_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode blocks into one row per line, numbered from 1 within each member, and keep ``extra_columns``."""
    lines_df = blocks_df.select(
        "*", posexplode(split("text", "\n")).alias("offset", "raw_line")
    )
    line_no = col("first_line_no") + col("offset")
    return lines_df.select(
        "archive_name",
        "member_name",
        line_no.alias("line_no"),
        "raw_line",
        *extra_columns
    )


def _iter_archive_records(
    file: BinaryIO, members: Sequence[str], with_text: bool
) -> Iterator[dict]:
    summary = {"n_blocks": 0}
    try:
        with zipfile.ZipFile(file) as archive:
            for name in dict.fromkeys(archive.namelist()):
                with archive.open(name) as member:
                    for block in (
                        _iter_member_blocks(member, with_text)
                        if name in members
                        else ()
                    ):
                        summary["n_blocks"] += 1
                        yield {"member_name": name, **block}
                    # Read unrequested members too, since a member's CRC is verified only at EOF.
                    while member.read(2**20):
                        pass
    except _CORRUPT_ARCHIVE_ERRORS as error:
        summary["problem"] = str(error) or type(error).__name__
    yield summary


def _iter_member_blocks(member: BinaryIO, with_text: bool) -> Iterator[dict]:
    line_no = 1
    for block in iter_line_blocks(member):
        n_lines = block.count(b"\n") + 1
        text = block.decode(errors="replace") if with_text else None
        yield {"first_line_no": line_no, "n_lines": n_lines, "text": text}
        line_no += n_lines
    if line_no == 1:
        yield {"first_line_no": 1, "n_lines": 0}
