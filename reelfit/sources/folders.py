"""Listing and reading of input files, including those that Spark's readers silently skip.

Spark's readers skip empty files and names that start with ``_`` or ``.``, and can't load a binary file larger
than 2 GB. On a shared mount or HDFS, tasks list and open such files directly. Other storage is accessed only
through Spark and Hadoop, so that the session's endpoints and credentials apply; files they can't read are
reported. ``spark.reelfit.directSchemes`` can list additional URI schemes for Arrow to access directly.
"""

import io
import re
from collections.abc import Iterator
from functools import cached_property, reduce
from itertools import batched
from typing import BinaryIO, NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnull,
    lit,
    regexp_replace,
    replace,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from reelfit.session import register_pickle_by_value, compute_num_tasks
from reelfit.sources import files
from reelfit.sources.scratch import checkpoint, observe_metrics
from reelfit.sources.tables import create_local_df

register_pickle_by_value(__name__)

DIRECT_SCHEMES_CONF_KEY = "spark.reelfit.directSchemes"

BLOCK_BYTES = 64 * 1024
BYTES_PER_TASK = 64 * 2**20

# Arrow compression codec for each file extension.
CODECS = {"gz": "gzip", "bz2": "bz2", "zst": "zstd", "lz4": "lz4"}

# Names that Spark's readers skip, or that Hadoop can't open.
HIDDEN_FILE_PATTERN = r"(\A|/)[_.]|:|\._COPYING_\z"
# Artifacts that Hadoop and Spark writers leave next to their output: incomplete attempts, checksums and markers.
WRITER_ARTIFACT_PATTERN = r"(\A|/)((_temporary|\.(spark|hive)-staging[^/]*)/|(\.[^/]+\.crc|_SUCCESS)\z)|\._COPYING_\z"
WRITER_ARTIFACT_REASON = "a writer's leftover"

_OPEN_COST_BYTES = 64 * 1024
_ENTRY_SCHEMA = "name string, size bigint"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_ENTRIES_PER_BATCH = 100_000


class StorageError(Exception):
    """A read failure unrelated to the file's content, for which the task should be retried."""


class FileListing(NamedTuple):
    """The ``name`` and ``size`` of each file, and the number of tasks to read them with."""

    files: DataFrame
    n_tasks: int


class Folder:
    """A single file, or a folder read recursively. Each file's ``name`` is its path relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        if not files.exists(spark, path):
            raise FileNotFoundError(path)
        self.spark = spark
        self._path = files.qualify_path(spark, path)
        self._uri = files.to_uri(spark, path)
        self._only = None
        if files.is_file(spark, path):
            self._uri, self._only = self._uri.rsplit("/", 1)
        self.is_direct = self._uri.partition(":")[0] in spark.conf.get(
            DIRECT_SCHEMES_CONF_KEY, "file,hdfs"
        ).split(",")
        self._direct_uri = (
            re.sub("^s3[an]:", "s3:", self._uri) if self.is_direct else None
        )

    @cached_property
    def listing(self) -> FileListing:
        """The listing of all files, including hidden and empty ones."""
        listing_dfs, n_bytes = zip(
            *(self._list_in_tasks() if self.is_direct else self._list_in_pages()),
            strict=True,
        )
        files_df = reduce(DataFrame.union, listing_dfs).dropna(subset="size")
        return FileListing(
            files_df, compute_num_tasks(self.spark, sum(n_bytes), BYTES_PER_TASK)
        )

    def scan(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        """Load the folder with a Spark reader, and add the ``name`` of each row's source file."""
        df = reader.option("recursiveFileLookup", True).load(
            re.sub(r"[][{}*?\\]", r"\\\g<0>", self._path)
        )
        root_depth = re.sub("^[^/]*(//[^/]*)?", "", self._uri).rstrip("/").count("/")
        encoded = regexp_replace(
            "_metadata.file_path",
            rf"\A[^/]*+(?://[^/]*+)?+(?:/[^/]++){{{root_depth}}}/",
            "",
        )
        decoded = url_decode(replace(encoded, lit("+"), lit("%2B")))
        return df.withColumn(
            "name",
            when(col("_metadata.file_path").contains("%"), decoded).otherwise(encoded),
        )

    def to_open(self, condition: Column) -> DataFrame:
        """Return the ``FileOpener.open`` arguments for each file whose ``name`` and ``size`` match ``condition``."""
        files_df = self.listing.files.filter(condition)
        if self.is_direct:
            return self._unloaded(files_df).repartition(self.listing.n_tasks)
        binary_df = self._binaries(self.spark.read).filter(condition)
        return self._loaded(binary_df.filter(self._loads)).union(
            self._unloaded(files_df.filter(~self._loads))
        )

    def watch(self, reader: DataStreamReader) -> DataFrame:
        """Stream new files with the same schema as ``to_open``. Files listed by ``passed_over`` are omitted."""
        binary_df = self._binaries(reader)
        return self._loaded(binary_df.filter(self._loads)).union(
            self._unloaded(binary_df.filter(~self._loads))
        )

    def passed_over(self) -> DataFrame:
        """Return ``name`` and ``reason`` for each file that a stream skips. Spark treats ``_a=b`` as a partition."""
        is_hidden = col("name").rlike(r"(\A|/)(\.|_[^/=]*+(/|\z))")
        reason = when(
            col("name").rlike(WRITER_ARTIFACT_PATTERN), WRITER_ARTIFACT_REASON
        ).when(is_hidden, "hidden name")
        return self.listing.files.select(
            "name", reason.when(col("size") == 0, "empty file").alias("reason")
        ).dropna()

    @property
    def _loads(self) -> Column:
        """Whether Spark should load a file into a row. Files that tasks can stream need not be held in memory."""
        max_bytes = int(self.spark.conf.get("spark.sql.sources.binaryFile.maxLength"))
        is_within_limit = col("size") <= (
            min(max_bytes, BYTES_PER_TASK) if self.is_direct else max_bytes
        )
        return (
            is_within_limit
            & ~col("name").rlike(HIDDEN_FILE_PATTERN)
            & (col("size") > 0)
        )

    def _binaries(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        return self.scan(
            reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        ).withColumnRenamed("length", "size")

    def _loaded(self, binary_df: DataFrame) -> DataFrame:
        return binary_df.select(
            "name", lit(None).cast("string").alias("folder"), "content"
        )

    def _unloaded(self, files_df: DataFrame) -> DataFrame:
        content = when(col("size") == 0, lit(b"")).alias("content")
        return files_df.select(
            "name", lit(self._direct_uri).cast("string").alias("folder"), content
        )

    def _list_in_tasks(self) -> Iterator[tuple[DataFrame, int]]:
        """List folders breadth-first, processing each level in parallel. Folder entries have a null size."""
        uri, single_file = self._direct_uri, self._only

        def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, root = fs.FileSystem.from_uri(uri)
            for folder in (
                name for batch in batches for name in batch["name"].to_pylist()
            ):
                selector = (
                    [f"{root}/{unquote(single_file)}"]
                    if single_file
                    else fs.FileSelector(f"{root}/{folder}")
                )
                for entries in batched(
                    filesystem.get_file_info(selector), _ENTRIES_PER_BATCH
                ):
                    names = [
                        f"{folder}/{entry.base_name}".removeprefix("/")
                        for entry in entries
                    ]
                    sizes = [
                        None if entry.type == fs.FileType.Directory else entry.size or 0
                        for entry in entries
                    ]
                    yield pa.record_batch(
                        {"name": names, "size": pa.array(sizes, pa.int64())}
                    )

        folders_df = create_local_df(self.spark, [("", None)], _ENTRY_SCHEMA)
        n_cores = self.spark.sparkContext.defaultParallelism
        while True:
            metrics = {
                "n_folders": count_if(isnull("size")),
                "n_bytes": F.sum(col("size") + _OPEN_COST_BYTES),
            }
            level_df, observation = observe_metrics(
                folders_df.mapInArrow(list_entries, _ENTRY_SCHEMA), **metrics
            )
            level_df = checkpoint(level_df)
            yield level_df, observation.get["n_bytes"] or 0
            if not (n_folders := observation.get["n_folders"]):
                return
            folders_df = level_df.filter(isnull("size")).repartition(
                min(n_folders, n_cores)
            )

    def _list_in_pages(self) -> Iterator[tuple[DataFrame, int]]:
        yield create_local_df(self.spark, [], _ENTRY_SCHEMA), 0
        for page in batched(files.walk(self.spark, self._path), _ENTRIES_PER_BATCH):
            n_bytes = sum(size + _OPEN_COST_BYTES for _, size in page)
            yield checkpoint(create_local_df(self.spark, page, _ENTRY_SCHEMA)), n_bytes


class FileOpener:
    """Opens files inside a task, caching file system connections."""

    def __init__(self):
        self._systems: dict[str, tuple[fs.FileSystem, str]] = {}

    def open(self, name: str, folder: str | None, content: bytes | None) -> BinaryIO:
        """Return a seekable stream over ``content`` if Spark loaded it, otherwise over the file in ``folder``."""
        if content is not None:
            return io.BytesIO(content)
        if folder is None:
            raise OSError("no content that Spark can load")
        if folder not in self._systems:
            self._systems[folder] = fs.FileSystem.from_uri(folder)
        filesystem, root = self._systems[folder]
        try:
            return io.BufferedReader(
                _StorageReader(filesystem.open_input_file(f"{root}/{name}")),
                BLOCK_BYTES,
            )
        except OSError as error:
            raise StorageError(str(error)) from error


def open_decompressed(name: str, stream: BinaryIO) -> BinaryIO:
    """Decompress ``stream`` with the codec for its file extension, if any. Reading corrupt data raises ``OSError``."""
    codec = CODECS.get(name.rpartition(".")[2]) if "." in name else None
    return (
        io.BufferedReader(pa.CompressedInputStream(stream, codec), 16 * BLOCK_BYTES)
        if codec
        else stream
    )


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Yield rows lazily, so that only one file's content is held as a Python object at a time."""
    return (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns, strict=True)
    )


def iter_line_blocks(stream: BinaryIO) -> Iterator[bytes]:
    """Yield blocks of whole lines joined by LF. Input lines may end in LF or CRLF."""
    while block := stream.read(BLOCK_BYTES - 1) + stream.readline():
        yield block.replace(b"\r\n", b"\n").removesuffix(b"\n")


class _StorageReader(io.RawIOBase):
    """A file wrapper that raises read errors as ``StorageError``, to distinguish them from corrupt-data errors."""

    def __init__(self, file: pa.NativeFile):
        self._file = file

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return self._file.seekable()

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def readinto(self, buffer: memoryview) -> int:
        try:
            return self._file.readinto(buffer)
        except OSError as error:
            raise StorageError(str(error)) from error

    def close(self) -> None:
        self._file.close()
        super().close()
