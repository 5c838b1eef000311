"""Streaming readers for the input tables, and sinks that write each micro-batch exactly once across restarts."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from reelfit.operators.upserts import UpsertTable
from reelfit.session import apply_defaults, local_defaults
from reelfit.sources import files
from reelfit.sources.store import StoredTable, TableVersion
from reelfit.sources.tables import SCHEMAS, create_local_df, table_path

FILES_PER_BATCH = 10_000

# Deduplication state holds every event id and won't fit on the heap, so use RocksDB unless the session overrides it.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Transforms one micro-batch. It runs as a batch job, so it can compute statistics on the batch and handle key skew.
Step = Callable[[DataFrame], DataFrame]
# Writes one micro-batch, given its batch id.
Write = Callable[[DataFrame, int], object]


def read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a stream, with its declared schema. New files in its directory are picked up."""
    path = table_path(data_dir, name)
    if files.is_file(spark, path):
        # The file source only accepts a directory or a glob, so turn the file name into a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return file_source(spark, files_per_batch).schema(SCHEMAS[name]).parquet(path)


def file_source(
    spark: SparkSession, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Return a file stream reader that accepts old files. By default, Spark skips any a week older than the latest."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="365000d"
    )


def deduplicate_locally(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate on the non-null column ``key`` within each Arrow batch, without a shuffle.

    On a stream, Spark shuffles every row to the task that owns its key's state, with no map-side
    reduction. Deduplicating locally first keeps a hot key from overloading that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key], return_index=True)[1])

    return df.mapInArrow(deduplicate_batches, df.schema)


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate on ``event_id``. There is no watermark, because a duplicate can arrive arbitrarily late."""
    return deduplicate_locally(events, "event_id").dropDuplicates(["event_id"])


@dataclass(frozen=True)
class LiveTable:
    """A running query and its output. ``read`` returns the current result, which is empty before the first batch."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def shown_as(self, transform: Step) -> "LiveTable":
        """Return a view of the same query that applies ``transform`` on every read."""
        return LiveTable(self.query, lambda: transform(self.read()))

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its result."""
        self.query.awaitTermination()
        return self.read()


@dataclass(frozen=True)
class Sink:
    """The checkpoint and output location of a streaming job. A job restarted with the same ``folder`` resumes.

    With a trigger ``interval`` such as ``"1 minute"`` the job runs until it is stopped. Without one, it
    processes all available data and terminates.
    """

    folder: str
    interval: str | None = None

    def path(self, name: str) -> str:
        """Return the path of one of the job's tables."""
        return f"{self.folder}/{name}"

    def append(
        self,
        stream: DataFrame,
        name: str,
        transform: Step,
        partition_by: Sequence[str] = (),
    ) -> LiveTable:
        """Apply ``transform`` to each micro-batch and append the result."""
        table = StoredTable(stream.sparkSession, self.path(name), partition_by)
        write = _idempotent_batch_writer(
            table, lambda batch, base: table.draft(transform(batch), on_top_of=base)
        )
        return self._start(stream, "append", write, table, table.read, transform)

    def accumulate(
        self,
        stream: DataFrame,
        name: str,
        key: str,
        transform: Step = lambda batch: batch,
    ) -> LiveTable:
        """Maintain running sums per ``key`` of all other columns ``transform`` returns. For low-cardinality keys."""
        table = StoredTable(stream.sparkSession, self.path(name))

        def compute_totals(
            batch: DataFrame, base: TableVersion | None = None
        ) -> DataFrame:
            df = transform(batch).unionByName(base.read()) if base else transform(batch)
            return df.groupBy(key).agg(
                *(F.sum(column).alias(column) for column in df.columns if column != key)
            )

        write = _idempotent_batch_writer(
            table, lambda batch, base: table.draft(compute_totals(batch, base))
        )
        return self._start(stream, "append", write, table, table.read, compute_totals)

    def upsert(
        self, stream: DataFrame, table: UpsertTable, transform: Step
    ) -> LiveTable:
        """Apply ``transform`` to each batch of new or updated rows and upsert the result. Replays are idempotent."""
        return self._start(
            stream,
            "update",
            lambda batch, _: table.merge(transform(batch)),
            table.table,
            table.read,
            transform,
        )

    def replace(self, summary: DataFrame, name: str) -> LiveTable:
        """Overwrite the table with the complete result of a small aggregation after every micro-batch."""
        table = StoredTable(summary.sparkSession, self.path(name))
        return self._start(
            summary,
            "complete",
            lambda batch, _: table.draft(batch).commit(),
            table,
            table.read,
        )

    def follow(
        self, stream: DataFrame, write: Write, mode: str = "append"
    ) -> StreamingQuery:
        """Call ``write`` with every micro-batch and its id. The last batch may be replayed after a restart."""
        writer = stream.writeStream.outputMode(mode).foreachBatch(write)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with _use_state_defaults(stream.sparkSession):
            return (
                writer.option("checkpointLocation", self.path("progress"))
                .trigger(**trigger)
                .start()
            )

    def _start(
        self,
        stream: DataFrame,
        mode: str,
        write: Write,
        table: StoredTable,
        read: Callable[[], DataFrame],
        transform: Step = lambda batch: batch,
    ) -> LiveTable:
        empty_df = create_local_df(stream.sparkSession, [], stream.schema.toDDL())
        return LiveTable(
            self.follow(stream, write, mode),
            lambda: read() if table.current() else transform(empty_df),
        )


def _idempotent_batch_writer(
    table: StoredTable,
    stage_version: Callable[[DataFrame, TableVersion | None], TableVersion],
) -> Callable[[DataFrame, int], None]:
    """Return a writer that records the batch id in the commit metadata, so a replayed batch isn't written twice."""

    def write(batch: DataFrame, batch_id: int) -> None:
        current_version = table.current()
        if current_version and current_version.notes["batch"] == batch_id:
            # Spark commits the stream's state only if the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
            return
        try:
            stage_version(batch.persist(), current_version).commit(batch=batch_id)
        finally:
            batch.unpersist()

    return write


@contextmanager
def _use_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the streaming defaults. A query copies the session config at start, so they can be unset."""
    applied_keys = apply_defaults(spark, STATE_DEFAULTS | local_defaults(spark))
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
