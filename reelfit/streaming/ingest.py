"""Streaming ingestion of rating lines and zipped exports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from reelfit.functions.lines import (
    is_rating_line,
    parse_rating_fields,
    rating_line_reject_reason,
)
from reelfit.operators.exports import ExportStore
from reelfit.operators.features import join_catalogue
from reelfit.operators.lookup import Lookup
from reelfit.sources.archives import as_archives
from reelfit.sources.folders import Folder
from reelfit.streaming.runtime import FILES_PER_BATCH, LiveTable, Sink, file_source


def ingest_lines(lines_df: DataFrame, catalogue: Lookup, sink: Sink) -> LiveTable:
    """Append valid lines, parsed and enriched with title and genres, and quarantine invalid ones with a reason.

    Both are written to one table, in the partitions ``outcome=loaded`` and ``outcome=quarantined``, so that
    each micro-batch commits them atomically. The returned table exposes only the loaded rows.
    """
    line, is_valid = col("raw_line"), col("good")
    parsed_df = lines_df.withColumn("good", is_rating_line(line)).select(
        "*", *parse_rating_fields(when(is_valid, line))
    )
    validation_columns = {
        "reason": when(~is_valid, rating_line_reject_reason(line)),
        "raw_line": when(~is_valid, line),
        "outcome": when(is_valid, "loaded").otherwise("quarantined"),
    }

    def enrich_batch(batch_df: DataFrame) -> DataFrame:
        return (
            join_catalogue(batch_df, catalogue.weighed_by(batch_df))
            .withColumns(validation_columns)
            .drop("good")
        )

    table = sink.append(parsed_df, "lines", enrich_batch, partition_by=["outcome"])
    return table.shown_as(
        lambda df: df.filter("outcome = 'loaded'").drop(*validation_columns)
    )


def ingest_archives(
    folder: Folder,
    export_store: ExportStore,
    sink: Sink,
    files_per_batch: int = FILES_PER_BATCH,
) -> LiveTable:
    """Ingest each new zip file in ``folder`` into the export store. A file is read only once, when it first appears.

    To avoid partial reads, upload under a name that starts with ``.`` or ``_``, and rename the file once complete.
    """
    archives_df = as_archives(folder.watch(file_source(folder.spark, files_per_batch)))
    return LiveTable(sink.follow(archives_df, export_store.add), export_store.read)
