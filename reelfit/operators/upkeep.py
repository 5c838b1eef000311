"""Incrementally maintained tables that tolerate replayed batches and interrupted writes."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from reelfit.functions.ratings import RATING_COLUMNS, is_finite
from reelfit.operators.features import (
    CALENDAR_KEYS,
    filter_finite_ratings,
    with_key_columns,
)
from reelfit.operators.loading import quarantine_rejects
from reelfit.operators.lookup import Lookup
from reelfit.operators.ordering import latest_per_key
from reelfit.operators.spread import PartitionPlan
from reelfit.operators.upserts import UpsertTable
from reelfit.session import compute_num_tasks
from reelfit.sources.delimited import find_invalid_movie_lines, parse_movies
from reelfit.sources.scratch import observe_metrics
from reelfit.sources.store import StoredTable, TableVersion
from reelfit.sources.tables import create_local_df

RATE, RETRACT = "rate", "retract"

ROWS_PER_FILE = 10_000_000


def is_event_kind(event_kind: str) -> Column:
    """Return a predicate that matches feed events of the given kind."""
    return col("event_kind") == event_kind


def _with_null_event_id(ratings: DataFrame) -> DataFrame:
    return ratings.select(*RATING_COLUMNS, lit(None).cast("bigint").alias("event_id"))


class CurrentRatings:
    """The current rating for each (user, movie) pair.

    The row with the latest ``ts`` takes precedence. Ties are broken by preferring events to log
    rows, then by higher ``event_id``, then by higher rating. A retraction is stored as a tombstone
    (a row with a null rating), so a late-arriving older rating can't restore the pair.
    """

    KEYS, ORDER = ("user_id", "movie_id"), ("ts", "event_id", "rating")

    def __init__(self, spark: SparkSession, path: str):
        self.pairs = UpsertTable(StoredTable(spark, path), self.KEYS, self.ORDER)

    @classmethod
    def standing(cls, ratings: DataFrame, events: DataFrame) -> DataFrame:
        """Return the current ratings after applying ``events`` to a rating log, without writing a table."""
        combined_df = _with_null_event_id(filter_finite_ratings(ratings)).unionByName(
            cls.changes(events)
        )
        combined_df = cls._gathered(combined_df, PartitionPlan.of(combined_df))
        return (
            latest_per_key(combined_df, cls.KEYS, cls.ORDER)
            .dropna(subset="rating")
            .select(*RATING_COLUMNS)
        )

    @staticmethod
    def changes(events: DataFrame) -> DataFrame:
        """Convert retractions and finite ratings to this table's schema, dropping all other events."""
        valid_events = events.filter(
            is_event_kind(RETRACT) | (is_event_kind(RATE) & is_finite())
        )
        rating = when(is_event_kind(RATE), col("rating"))
        return valid_events.withColumn("rating", rating).select(
            *RATING_COLUMNS, "event_id"
        )

    @classmethod
    def _gathered(cls, df: DataFrame, plan: PartitionPlan) -> DataFrame:
        return plan.gathered(
            plan.thinned(
                df, lambda skewed_df: latest_per_key(skewed_df, cls.KEYS, cls.ORDER)
            )
        )

    def start_from(self, ratings: DataFrame, in_small_tasks: bool = False) -> None:
        """Initialize the table from a rating log if it doesn't exist. ``in_small_tasks`` costs extra scans."""
        if self.pairs.table.current() is None:
            initial_df = _with_null_event_id(filter_finite_ratings(ratings))
            self.pairs.merge(
                self._gathered(initial_df, PartitionPlan.of(ratings))
                if in_small_tasks
                else initial_df
            )

    def apply(self, events: DataFrame) -> None:
        """Upsert feed events. The operation is idempotent and independent of event order."""
        self.pairs.merge(self.changes(events))

    def read(self, among: Lookup | None = None) -> DataFrame:
        """Return the current ratings, optionally filtered by ``among``. ``event_id`` is null for rows from the log."""
        return self.pairs.read(among).dropna(subset="rating")

    def movie_changes(self, updates: Lookup) -> DataFrame:
        """Return per-pair deltas to each movie's ``n_ratings`` and ``rating_sum``, given one update per pair."""
        record = struct(*self.ORDER)
        existing = (
            self.pairs.read(among=updates)
            if self.pairs.table.current()
            else updates.frame.limit(0)
        )
        new = updates.frame.select(*self.KEYS, record.alias("new"))
        old = existing.select(*self.KEYS, record.alias("old"))
        changed_df = new.join(old, list(self.KEYS), "left").filter(
            "old IS NULL OR new > old"
        )
        return changed_df.selectExpr(
            "movie_id",
            "bigint(new.rating IS NOT NULL) - bigint(old.rating IS NOT NULL) AS n_ratings",
            "coalesce(new.rating, 0) - coalesce(old.rating, 0) AS rating_sum",
        )


@dataclass(frozen=True)
class MovieTotals:
    """Rating count and sum per movie, sufficient to compute its effect for any mean and penalty."""

    table: StoredTable

    def apply(self, batch_id: str, batch_df: DataFrame) -> bool:
        """Add a batch of ratings to the totals. Return True if applied, or False if it was already processed.

        Processed batch ids are tracked in a separate table. Each totals version references its own version of that table.
        """
        spark = self.table.spark
        previous = self.table.current()
        batch_log = StoredTable(spark, f"{self.table.path}_batches")
        ids_df = create_local_df(spark, [(batch_id,)], "id string")
        df = filter_finite_ratings(batch_df).selectExpr(
            "movie_id", "1L AS n_ratings", "1L AS n_added", "rating AS rating_sum"
        )
        if previous:
            processed_ids_df = TableVersion(
                batch_log, (previous.notes["batches"],), ids_df.schema
            ).read()
            if not processed_ids_df.filter(col("id") == batch_id).isEmpty():
                return False
            ids_df, df = processed_ids_df.union(ids_df), df.unionByName(
                previous.read().withColumn("n_added", lit(0))
            )
        totals = df.groupBy("movie_id").agg(
            *(F.sum(name).alias(name) for name in df.columns[1:])
        )
        self.table.draft(totals).commit(
            batches=batch_log.draft(ids_df.coalesce(1)).commit().number
        )
        return True

    def effects(self, penalty: float) -> DataFrame:
        """Return ``n_ratings``, ``n_added`` (ratings from the last batch) and ``effect`` for each movie."""
        return effects_from_totals(self.table.read(), penalty)


def effects_from_totals(totals: DataFrame, penalty: float) -> DataFrame:
    """Replace ``rating_sum`` with the ``effect`` relative to the global mean, dropping rows with no ratings."""
    rated_df = totals.filter("n_ratings > 0")
    mu = rated_df.agg(F.sum("rating_sum") / F.sum("n_ratings")).first()[0]
    effect = (col("rating_sum") - col("n_ratings") * lit(mu)) / (
        col("n_ratings") + penalty
    )
    return rated_df.withColumn("effect", effect).drop("rating_sum")


class PartitionedRatingLog:
    """A rating log partitioned by year and month. Appends only add files, and only to partitions with new rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path, partition_by=list(CALENDAR_KEYS))

    def start_from(self, ratings: DataFrame) -> None:
        """Write the initial log if the table doesn't exist. Rebalancing coalesces small months and splits large ones."""
        if self.table.current() is None:
            initial_df = with_key_columns(_with_null_event_id(ratings), CALENDAR_KEYS)
            self.table.draft(initial_df.hint("rebalance", *CALENDAR_KEYS)).commit()

    def append(self, events: DataFrame) -> None:
        """Append each ``rate`` event not yet stored to the partition for its ``ts``, however late it arrives."""
        rate_events = with_key_columns(
            events.filter(is_event_kind(RATE)).select(*RATING_COLUMNS, "event_id"),
            CALENDAR_KEYS,
        )
        previous = self.table.require()
        # Filter on the batch's months so Spark prunes partitions that can't already contain these events.
        month = expr("rating_year * 12 + rating_month")
        counts_by_month = dict(rate_events.groupBy(month).count().collect())
        existing_events = previous.read().filter(
            month.isin(list(counts_by_month)) & isnotnull("event_id")
        )
        new_events = (
            rate_events.distinct()
            .join(existing_events, "event_id", "left_anti")
            .select(*previous.schema.names)
        )
        n_tasks = compute_num_tasks(
            events.sparkSession, sum(counts_by_month.values()), ROWS_PER_FILE
        )
        self.table.draft(
            new_events.repartitionByRange(n_tasks, *CALENDAR_KEYS, "event_id"),
            on_top_of=previous,
        ).commit()

    def monthly_counts(self) -> DataFrame:
        """Return the initial, appended and total row counts for each month."""
        return (
            self.table.read()
            .groupBy(*CALENDAR_KEYS)
            .agg(
                count_if(isnull("event_id")).alias("n_before"),
                count("event_id").alias("n_added"),
                count("*").alias("n_after"),
            )
        )


class CatalogueStore:
    """The movie catalogue in ``base_dir/movies``, alongside the latest batch's ``changes`` and ``quarantine`` tables."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._folder = base_dir
        self._changes = StoredTable(spark, f"{base_dir}/changes")
        self.table = StoredTable(spark, f"{base_dir}/movies")

    def start_from(self, movies: DataFrame) -> None:
        """Write the initial catalogue if the table doesn't exist."""
        if self.table.current() is None:
            self.table.publish(movies)

    def merge(self, lines: DataFrame) -> DataFrame:
        """Upsert a catalogue file, keeping the last line per movie id, and return every movie with its ``outcome``."""
        quarantine_rejects(find_invalid_movie_lines(lines), self._folder)
        updates_df = latest_per_key(
            parse_movies(lines).dropna(subset="movie_id"), ["movie_id"], ["line_no"]
        )
        old, new = (
            movies.select("movie_id", struct("title", "genres").alias(name))
            for name, movies in (("old", self.table.read()), ("new", updates_df))
        )
        outcome = (
            when(isnull("old"), "inserted")
            .when(isnull("new"), "kept")
            .when(col("old") == col("new"), "unchanged")
            .otherwise("updated")
        )
        joined_df = old.join(new, "movie_id", "full").withColumn(
            "entry", coalesce("new", "old")
        )
        merged_df, observation = observe_metrics(
            joined_df.select("movie_id", "entry.*", outcome.alias("outcome")),
            n_changed=count_if(col("outcome").isin("inserted", "updated")),
        )
        changes_version = self._changes.draft(merged_df).commit(**observation.get)
        if changes_version.notes["n_changed"]:
            self.table.publish(changes_version.read().drop("outcome"))
        return changes_version.read()
