"""Versioned Parquet tables whose writes are safe to retry after an interruption.

Every write goes to a new ``version=N`` folder and is committed only once a small manifest has been
written next to its files. Nothing is overwritten or deleted, so an interrupted write leaves the previous
version readable and is never mistaken for a committed one.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from itertools import groupby
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelfit.sources import files
from reelfit.sources.bucketed import BucketSpec

MANIFEST_FILE = "_manifest.json"


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: the version folders that hold its rows (``parts``) and the writer's metadata (``notes``)."""

    table: "StoredTable"
    parts: tuple[int, ...]
    schema: StructType
    notes: dict = field(default_factory=dict)

    @property
    def number(self) -> int:
        """The version number of the write that created this snapshot."""
        return self.parts[-1]

    def read(self) -> DataFrame:
        """Read the rows of this version."""
        reader = self.table.spark.read.schema(self.schema).option(
            "basePath", self.table.path
        )
        return reader.parquet(*map(self.table.folder, self.parts)).select(
            self.schema.names
        )

    def noting(self, **notes) -> Self:
        """Return a copy of this version with additional metadata, which must be JSON-serializable."""
        return replace(self, notes={**self.notes, **notes})

    def commit(self, **notes) -> Self:
        """Commit this as the table's current version, merging ``notes`` into its stored metadata."""
        version = self.noting(**notes)
        manifest = {
            "parts": _encode_ranges(self.parts),
            "notes": version.notes,
            "schema": self.schema.jsonValue(),
        }
        files.write_json(
            self.table.spark,
            f"{self.table.folder(self.number)}/{MANIFEST_FILE}",
            manifest,
        )
        return version


@dataclass
class StoredTable:
    """A versioned table in a folder, supporting one writer at a time and any number of readers."""

    spark: SparkSession
    path: str
    partition_by: Sequence[str] = ()
    _highest_seen: int = field(default=0, init=False, repr=False, compare=False)

    def folder(self, version_number: int) -> str:
        """Return the path of the given version's folder."""
        return f"{self.path}/version={version_number}"

    def current(self) -> TableVersion | None:
        """Return the latest committed version, or ``None`` if there is none."""
        for version_number in range(self._highest_number(), 0, -1):
            manifest_path = f"{self.folder(version_number)}/{MANIFEST_FILE}"
            if files.exists(self.spark, manifest_path):
                manifest = files.read_json(self.spark, manifest_path)
                return TableVersion(
                    self,
                    _decode_ranges(manifest["parts"]),
                    StructType.fromJson(manifest["schema"]),
                    manifest["notes"],
                )
        return None

    def require(self) -> TableVersion:
        """Return the latest committed version, or raise ``FileNotFoundError`` if there is none."""
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"no finished table in {self.path}")
        return version

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        return self.require().read()

    def draft(
        self,
        rows: DataFrame,
        on_top_of: TableVersion | None = None,
        buckets: BucketSpec | None = None,
    ) -> TableVersion:
        """Stage ``rows`` as a new version, appended to ``on_top_of`` if given. Readers see it only after ``commit``."""
        version_number = self._highest_number() + 1
        if buckets:
            buckets.write(rows, self.folder(version_number), self.partition_by)
        else:
            rows.write.partitionBy(*self.partition_by).parquet(
                self.folder(version_number)
            )
        return TableVersion(
            self, (*(on_top_of.parts if on_top_of else ()), version_number), rows.schema
        )

    def publish(self, rows: DataFrame, **notes) -> DataFrame:
        """Replace the table's contents with ``rows`` and read back the committed version."""
        return self.draft(rows).commit(**notes).read()

    def _highest_number(self) -> int:
        """Return the highest version number. Lists once, then probes ahead, so streams stay fast as versions grow."""
        if not self._highest_seen:
            matches = (
                re.fullmatch(r"version=(\d+)", name)
                for name in files.list_names(self.spark, self.path)
            )
            self._highest_seen = max(
                (int(match[1]) for match in matches if match), default=0
            )
        while files.exists(self.spark, self.folder(self._highest_seen + 1)):
            self._highest_seen += 1
        return self._highest_seen


def _encode_ranges(parts: Sequence[int]) -> list[int | list[int]]:
    """Encode consecutive numbers as ``[first, last]`` ranges, so that the manifest doesn't grow with every append."""
    runs = (
        [part for _, part in run]
        for _, run in groupby(enumerate(parts), lambda entry: entry[1] - entry[0])
    )
    return [[run[0], run[-1]] if len(run) > 1 else run[0] for run in runs]


def _decode_ranges(runs: Sequence[int | list[int]]) -> tuple[int, ...]:
    return tuple(
        part
        for run in runs
        for part in ([run] if isinstance(run, int) else range(run[0], run[1] + 1))
    )
