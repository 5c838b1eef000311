"""A merge-on-read table that supports batch upserts and resolves each key to its latest row."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, greatest, lit, struct

from reelfit.operators.lookup import Lookup
from reelfit.operators.ordering import latest_per_key
from reelfit.operators.spread import ROWS_PER_TASK
from reelfit.session import compute_num_tasks
from reelfit.sources.scratch import observe_metrics
from reelfit.sources.store import StoredTable, TableVersion

# Maximum number of first-key values to push down as equality predicates. More would touch most pages anyway.
_MAX_PUSHDOWN_VALUES = 128


@dataclass(frozen=True)
class UpsertTable:
    """Keeps the latest row per key by ``order``, so late or replayed batches are safe. Keys must not be null.

    Each merge writes only its own changes as a new part, and reads deduplicate across parts.
    Compaction is size-tiered: once more than ``max_parts`` parts of similar size accumulate, only
    those are compacted into one. A part is therefore rewritten only together with several times as
    many newer rows, so the part count and write amplification grow logarithmically with the batch count.
    """

    table: StoredTable
    keys: Sequence[str]
    order: Sequence[str]
    max_parts: int = 8
    rows_per_task: int = ROWS_PER_TASK

    def merge(self, changes: DataFrame) -> None:
        """Upsert rows atomically. An interrupted write leaves the table unchanged."""
        version = self._add_part(changes, self.table.current())
        sizes = version.notes["sizes"]
        compaction_starts = (
            i
            for i in range(len(sizes) - self.max_parts)
            if sizes[i] * self.max_parts <= sum(sizes[i:])
        )
        if (start := next(compaction_starts, None)) is not None:
            base_version = replace(version, parts=version.parts[:start]).noting(
                sizes=sizes[:start]
            )
            self._add_part(
                replace(version, parts=version.parts[start:]).read(), base_version
            )

    def read(self, among: Lookup | None = None) -> DataFrame:
        """Return the latest row per key. The large base part is scanned once and joined with the deduplicated deltas.

        ``among`` is a lookup on the leading key column(s). If given, only matching rows are deduplicated and returned.
        Large tables are joined in tasks of ``rows_per_task`` rows. Keys are unique within a part, so there is no skew.
        """
        version = self.table.require()
        n_rows = sum(version.notes.get("sizes", ()))
        n_tasks = (
            compute_num_tasks(self.table.spark, n_rows, self.rows_per_task)
            if n_rows > self.rows_per_task
            else None
        )
        if among:
            return self.latest(
                replace(among, n_tasks=n_tasks).matching(
                    version.read().filter(_pushdown_filter(among))
                )
            )
        base = replace(version, parts=version.parts[:1]).read()
        if len(version.parts) == 1:
            return base
        deltas = replace(version, parts=version.parts[1:]).read()
        if n_tasks:
            base, deltas = (
                df.repartition(n_tasks, *self.keys) for df in (base, deltas)
            )
        changes = self.latest(deltas)
        record = struct(
            *self.order,
            *(
                column
                for column in base.columns
                if column not in (*self.keys, *self.order)
            ),
        )
        old = base.select(*self.keys, record.alias("_old"))
        new = changes.select(*self.keys, record.alias("_new"))
        merged_df = old.join(new, list(self.keys), "full").select(
            *self.keys, greatest("_old", "_new").alias("_winner")
        )
        return merged_df.select(*self.keys, "_winner.*").select(*base.columns)

    def latest(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df``, keeping the latest row per key."""
        return latest_per_key(df, self.keys, self.order)

    def _add_part(
        self, df: DataFrame, base_version: TableVersion | None
    ) -> TableVersion:
        """Commit a new part and record its row count. An empty part counts as one row, since it must still be opened."""
        latest_df, observation = observe_metrics(
            self.latest(df).sortWithinPartitions(*self.keys), n_rows=count("*")
        )
        draft = self.table.draft(latest_df, on_top_of=base_version)
        base_sizes = (
            base_version.notes.get("sizes", [1] * len(base_version.parts))
            if base_version
            else []
        )
        return draft.commit(sizes=[*base_sizes, max(observation.get["n_rows"], 1)])


def _pushdown_filter(among: Lookup) -> Column:
    """Build a Parquet pushdown predicate. Parts are sorted by key, so a lookup of a few values skips all other pages."""
    key = col(among.keys[0])
    key_values = (
        among.frame.select(key).distinct().limit(_MAX_PUSHDOWN_VALUES + 1).collect()
    )
    if len(key_values) > _MAX_PUSHDOWN_VALUES:
        return lit(True)
    # Use OR-ed equality predicates because a long ``isin`` list is pushed down to Parquet only as a min/max range.
    return _any_of([key == value for (value,) in key_values] or [lit(False)])


def _any_of(conditions: Sequence[Column]) -> Column:
    mid = len(conditions) // 2
    return (
        _any_of(conditions[:mid]) | _any_of(conditions[mid:]) if mid else conditions[0]
    )
