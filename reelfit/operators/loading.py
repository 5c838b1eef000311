"""Load raw input into stored tables. Invalid input is quarantined with a reason and never fails a load."""

import logging
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    nullif,
    when,
)

from reelfit.functions.ratings import RATING_COLUMNS
from reelfit.operators.features import join_catalogue
from reelfit.operators.lookup import Lookup
from reelfit.operators.ordering import latest_per_key
from reelfit.sources.archives import (
    MOVIES_MEMBER,
    RATINGS_MEMBER,
    explode_block_lines,
    unpack,
)
from reelfit.sources.delimited import (
    LineReadResult,
    find_invalid_movie_lines,
    find_invalid_rating_lines,
    parse_movies,
    parse_ratings,
)
from reelfit.sources.scratch import checkpoint, materialize, observe_metrics
from reelfit.sources.store import StoredTable, TableVersion

log = logging.getLogger(__name__)


class Members(NamedTuple):
    """Full names of the ratings and movies files within an archive."""

    ratings: str = RATINGS_MEMBER
    movies: str = MOVIES_MEMBER


EXPORT_MEMBERS = Members()

# Sort order for deduplicating movie listings. The last listing per movie is kept.
LISTING_SORT_COLUMNS = ("archive_name", "line_no")


class LoadResult(NamedTuple):
    """The stored ratings, enriched with title and genres, and the catalogue used to enrich them."""

    ratings: DataFrame
    catalogue: Lookup


class UnpackedArchives(NamedTuple):
    """Archives decompressed once into ``blocks`` that can be parsed in parallel."""

    blocks: DataFrame
    members: Members

    @classmethod
    def of(
        cls, archives: DataFrame, members: Members, with_checksum: bool = False
    ) -> Self:
        """Unpack archives into the shared folder, keeping only the summary row of a corrupt archive."""
        is_partially_read = isnotnull("problem") & (col("n_blocks") > 0)
        blocks = unpack(archives, list(members), with_checksum=with_checksum)
        blocks, observation = observe_metrics(
            blocks, n_broken_off=count_if(is_partially_read)
        )
        blocks = materialize(blocks, "blocks")
        if not observation.get["n_broken_off"]:
            return cls(blocks, members)
        corrupt_archives = Lookup.store(
            blocks.filter(is_partially_read).select("archive_name").distinct(),
            "archive_name",
        )
        flagged = corrupt_archives.attach(blocks, lit(True).alias("damaged"))
        return cls(
            flagged.filter(isnull("damaged") | isnull("member_name")).drop("damaged"),
            members,
        )

    def ratings(self, *extra_columns: str) -> DataFrame:
        """Parse the valid rating lines, keeping their archive, ``line_no`` and the blocks' ``extra_columns``."""
        return parse_ratings(self._lines(self.members.ratings, *extra_columns))

    def listings(self) -> DataFrame:
        """Parse the catalogue lines that have a valid movie ID, keeping their archive and ``line_no``."""
        return (
            parse_movies(self._lines(self.members.movies))
            .dropna(subset="movie_id")
            .drop("member_name")
        )

    def bad_lines(self) -> DataFrame:
        """Return the invalid rating and movie lines, each with a ``reason``."""
        rating_lines, movie_lines = map(self._lines, self.members)
        return find_invalid_rating_lines(rating_lines).unionByName(
            find_invalid_movie_lines(movie_lines)
        )

    def unreadable(self) -> DataFrame:
        """Return the ``archive_name`` and ``reason`` for each archive that could not be unpacked."""
        return self.blocks.filter(isnotnull("problem")).select(
            "archive_name", col("problem").alias("reason")
        )

    def _lines(self, member: str, *extra_columns: str) -> DataFrame:
        return explode_block_lines(
            self.blocks.filter(col("member_name") == member), *extra_columns
        )


def quarantine_rejects(
    rejects: DataFrame, folder: str, on_top_of: TableVersion | None = None, **metadata
) -> DataFrame:
    """Write rejected records to ``folder/quarantine``, log their count if there are any, and return the table."""
    rejects, observation = observe_metrics(rejects, n_rejected=count("*"))
    draft = StoredTable(rejects.sparkSession, f"{folder}/quarantine").draft(
        rejects, on_top_of
    )
    version = draft.commit(**observation.get, **metadata)
    if version.notes["n_rejected"]:
        log.warning(
            "%d rejected inputs are listed in %s",
            version.notes["n_rejected"],
            version.table.path,
        )
    return version.read()


def load_rating_lines(read_result: LineReadResult, folder: str) -> DataFrame:
    """Parse valid lines into ``folder/ratings`` and return them. Quarantine all other input."""
    lines, unreadable = read_result
    quarantine_rejects(
        find_invalid_rating_lines(lines).unionByName(
            unreadable, allowMissingColumns=True
        ),
        folder,
    )
    return StoredTable(lines.sparkSession, f"{folder}/ratings").publish(
        parse_ratings(lines)
    )


def extract_lines(
    archives: DataFrame, folder: str, members: Members = EXPORT_MEMBERS
) -> DataFrame:
    """Return the numbered lines of the archive members and quarantine unreadable archives."""
    unpacked = UnpackedArchives.of(archives, members)
    quarantine_rejects(unpacked.unreadable(), folder)
    return explode_block_lines(unpacked.blocks)


def load_exports(
    archives: DataFrame, folder: str, members: Members = EXPORT_MEMBERS
) -> LoadResult:
    """Write the archives' valid ratings to ``folder/ratings``, enriched with title and genres.

    Listings from all archives form one catalogue, deduplicated by keeping the greatest archive name
    and then the last line. The load is idempotent because each run overwrites the table.
    """
    unpacked = UnpackedArchives.of(archives, members)
    quarantine_rejects(
        unpacked.bad_lines().unionByName(
            unpacked.unreadable(), allowMissingColumns=True
        ),
        folder,
    )
    movies = latest_per_key(unpacked.listings(), ["movie_id"], LISTING_SORT_COLUMNS)
    catalogue = Lookup.store(movies.select("movie_id", "title", "genres"), "movie_id")
    ratings = join_catalogue(
        unpacked.ratings().select("archive_name", *RATING_COLUMNS), catalogue
    )
    return LoadResult(
        StoredTable(archives.sparkSession, f"{folder}/ratings").publish(ratings),
        catalogue,
    )


def inspect_exports(
    archives: DataFrame, members: Members = EXPORT_MEMBERS
) -> DataFrame:
    """Return each archive's ``status``, line counts and, for duplicates, the first identical archive (``copy_of``)."""

    def count_lines(member: str) -> Column:
        return when(
            count("problem") == 0,
            F.sum(when(col("member_name") == member, col("n_lines"))),
        )

    archive_stats = checkpoint(
        unpack(archives, list(members), with_text=False, with_checksum=True)
        .groupBy("archive_name")
        .agg(
            F.max("checksum").alias("checksum"),
            count("problem").alias("n_problems"),
            count_lines(members.ratings).alias("n_rating_lines"),
            count_lines(members.movies).alias("n_movie_lines"),
        )
    )
    status = (
        when(col("n_problems") > 0, "unreadable")
        .when(isnull("n_rating_lines"), "no_ratings")
        .when(isnull("n_movie_lines"), "no_movies")
        .otherwise("ok")
    )
    by_checksum = archive_stats.dropna(subset="checksum").groupBy("checksum")
    originals = Lookup.store(
        by_checksum.agg(F.min("archive_name").alias("original")), "checksum"
    )
    return originals.attach(archive_stats, "original").select(
        "archive_name",
        status.alias("status"),
        "n_rating_lines",
        "n_movie_lines",
        nullif(col("original"), col("archive_name")).alias("copy_of"),
    )
