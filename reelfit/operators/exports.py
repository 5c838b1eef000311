"""Incremental, idempotent ingestion of ratings and catalogue data from zipped exports that may be redelivered."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from reelfit.functions.ratings import RATING_COLUMNS
from reelfit.operators.features import join_catalogue
from reelfit.operators.loading import (
    EXPORT_MEMBERS,
    LISTING_SORT_COLUMNS,
    Members,
    UnpackedArchives,
    quarantine_rejects,
)
from reelfit.operators.lookup import Lookup
from reelfit.operators.upserts import UpsertTable
from reelfit.sources.scratch import temporary_folders
from reelfit.sources.store import StoredTable
from reelfit.sources.tables import RATING_SCHEMA, create_local_df

_LOADED_SCHEMA = (
    f"digest string, line_no bigint, {RATING_SCHEMA}, title string, genres string"
)
_REJECT_SCHEMA = "archive_name string, member_name string, line_no bigint, raw_line string, reason string"


class ExportStore:
    """Manages the ``ratings``, ``catalogue``, ``exports`` and ``quarantine`` tables under one folder.

    Each export is identified by the SHA-256 ``digest`` of its archive, and ``exports`` tracks those already loaded.
    Ratings are stored without title and genres, so late-arriving catalogue records don't require rewriting them.
    """

    def __init__(
        self, spark: SparkSession, folder: str, members: Members = EXPORT_MEMBERS
    ):
        self._spark = spark
        self._folder = folder
        self._members = members
        self.ratings = StoredTable(spark, f"{folder}/ratings")
        self.rejects = StoredTable(spark, f"{folder}/quarantine")
        self.catalogue = UpsertTable(
            StoredTable(spark, f"{folder}/catalogue"),
            ["movie_id"],
            LISTING_SORT_COLUMNS,
        )
        self.exports = UpsertTable(
            StoredTable(spark, f"{folder}/exports"), ["digest"], ["batch"]
        )

    def add(self, archives: DataFrame, batch_id: int) -> None:
        """Load exports not seen in earlier batches. Batch IDs must increase; the latest can be retried after a failure.

        A redelivered export adds no ratings or rejected lines, but its catalogue records are still upserted under its own name.
        """
        with temporary_folders(self._spark):
            unpacked = UnpackedArchives.of(archives, self._members, with_checksum=True)
            new_exports = Lookup.store(
                self._new_exports(unpacked, batch_id), "archive_name"
            )
            new_archives = unpacked._replace(
                blocks=new_exports.matching(unpacked.blocks)
            )
            self.catalogue.merge(unpacked.listings())
            if _get_last_batch_id(self.rejects) != batch_id:
                rejects_df = new_archives.bad_lines().unionByName(
                    unpacked.unreadable(), allowMissingColumns=True
                )
                quarantine_rejects(
                    rejects_df,
                    self._folder,
                    on_top_of=self.rejects.current(),
                    batch=batch_id,
                )
            if _get_last_batch_id(self.ratings) != batch_id:
                ratings_df = new_archives.ratings("checksum").selectExpr(
                    "checksum AS digest", "line_no", *RATING_COLUMNS
                )
                self.ratings.draft(ratings_df, on_top_of=self.ratings.current()).commit(
                    batch=batch_id
                )
            self.exports.merge(new_exports.frame)

    def report(self, skipped_df: DataFrame) -> None:
        """Quarantine files skipped before ``add``, given by ``name`` and ``reason``, unless already recorded."""
        rejects_df = skipped_df.withColumnRenamed("name", "archive_name")
        if current_version := self.rejects.current():
            rejects_df = rejects_df.join(
                current_version.read().filter(isnull("member_name")),
                rejects_df.columns,
                "left_anti",
            )
        if not rejects_df.isEmpty():
            rejects_df = create_local_df(self._spark, [], _REJECT_SCHEMA).unionByName(
                rejects_df, allowMissingColumns=True
            )
            quarantine_rejects(
                rejects_df,
                self._folder,
                on_top_of=current_version,
                batch=_get_last_batch_id(self.rejects),
            )

    def read(self) -> DataFrame:
        """Return all loaded ratings, keyed by ``digest`` and ``line_no``, with the catalogue's current title and genres."""
        if (ratings_version := self.ratings.current()) is None:
            return create_local_df(self._spark, [], _LOADED_SCHEMA)
        return join_catalogue(
            ratings_version.read(),
            Lookup.store(self.catalogue.read().drop(*LISTING_SORT_COLUMNS), "movie_id"),
        )

    def _new_exports(self, unpacked: UnpackedArchives, batch_id: int) -> DataFrame:
        """Return exports not seen in earlier batches, deduplicated by digest, keeping the smallest archive name."""
        readable_df = unpacked.blocks.filter(isnull("member_name") & isnull("problem"))
        exports_df = readable_df.groupBy(col("checksum").alias("digest")).agg(
            F.min("archive_name").alias("archive_name")
        )
        if self.exports.table.current():
            incoming = Lookup.store(exports_df, "digest")
            loaded_df = self.exports.read(among=incoming).filter(
                col("batch") < batch_id
            )
            exports_df = incoming.frame.join(loaded_df, "digest", "left_anti")
        return exports_df.withColumn("batch", lit(batch_id).cast("bigint"))


def _get_last_batch_id(table: StoredTable) -> int | None:
    return version.notes["batch"] if (version := table.current()) else None
