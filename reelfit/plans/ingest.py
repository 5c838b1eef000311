"""Jobs that ingest raw files and enrich ratings."""

from pyspark.sql import DataFrame, SparkSession

from reelfit.operators import loading
from reelfit.operators.features import join_catalogue, with_calendar_columns
from reelfit.operators.loading import EXPORT_MEMBERS, Members
from reelfit.plans.inputs import InputTables, resolve_output_folder
from reelfit.sources.archives import read_zip_folder
from reelfit.sources.delimited import (
    find_invalid_rating_lines,
    parse_movies,
    read_line_files,
)
from reelfit.sources.tables import read_table


def read_ratings(
    spark: SparkSession, text_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a directory of delimited rating files into a stored, typed table, and quarantine invalid lines."""
    return loading.load_rating_lines(
        read_line_files(spark, text_dir), resolve_output_folder(spark, output_dir)
    )


def reject_rating_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every invalid rating line with its file name, line number and rejection reason."""
    rejects = find_invalid_rating_lines(read_table(spark, data_dir, "rating_lines"))
    return loading.quarantine_rejects(rejects, resolve_output_folder(spark, output_dir))


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw catalogue line into id, title and genres."""
    return parse_movies(read_table(spark, data_dir, "movie_lines"))


def read_archive_lines(
    spark: SparkSession,
    zip_dir: str,
    output_dir: str | None = None,
    members: Members = EXPORT_MEMBERS,
) -> DataFrame:
    """Extract rating and catalogue lines from a directory of zip files, and report unreadable archives."""
    return loading.extract_lines(
        read_zip_folder(spark, zip_dir),
        resolve_output_folder(spark, output_dir),
        members,
    )


def audit_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each downloaded archive is readable, contains both members and isn't a duplicate."""
    return loading.inspect_exports(read_table(spark, data_dir, "rating_archives"))


def load_archives(
    spark: SparkSession,
    zip_dir: str,
    output_dir: str | None = None,
    members: Members = EXPORT_MEMBERS,
) -> DataFrame:
    """Load a directory of zip files into one stored table of ratings with title and genres."""
    return loading.load_exports(
        read_zip_folder(spark, zip_dir),
        resolve_output_folder(spark, output_dir),
        members,
    ).ratings


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join ratings to the catalogue to add movie title and genres."""
    inputs = InputTables(spark, data_dir)
    return join_catalogue(inputs.ratings, inputs.catalogue)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add UTC timestamp, year and month columns to the ratings."""
    return with_calendar_columns(read_table(spark, data_dir, "ratings"))
