"""Store a corpus as a single stream of token ids in grammar-compressed shards with random access.

A store is a directory with two Parquet tables. ``shards`` has one row per shard: its Re-Pair grammar
(see ``Grammar.to_bytes``), its documents, and its offset within its partition. ``parts`` holds each
partition's offset in the stream. It is written last, so a store without it is incomplete.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, spark_partition_id, when, xxhash64

from reelfit.llm.encoding import Encoder, read_tokenizer
from reelfit.llm.grammar import Grammar
from reelfit.llm.ragged import lengths_to_offsets
from reelfit.llm.texts import blocks
from reelfit.operators.lookup import Lookup
from reelfit.session import compute_num_tasks
from reelfit.sources.tables import create_local_df

_SHARD_SCHEMA = "start_in_part bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, grammar binary"
_PART_SCHEMA = "part int, part_start bigint"

# Write each shard to its own row group so readers load one shard at a time and can skip the rest.
_ONE_SHARD_PER_ROW_GROUP = {
    "parquet.block.size": "1024",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class TokenStore:
    """A token store located at ``folder`` on any Spark-supported file system."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        end_id: int,
        tokenizer_path: str | None = None,
        shard_bytes: int = Encoder.BLOCK_BYTES,
        part_bytes: int = 64 * 2**20,
    ) -> Self:
        """Tokenize the documents into a new store in ascending id order, appending ``end_id`` to each.

        Null ids sort first, and rows with the same id are adjacent. Null text is treated as empty. A
        shard holds whole documents totalling at most ``shard_bytes`` of text, or one oversized document.
        Each task writes one partition. Partitions are balanced by row count and average ``part_bytes``
        of text. Empty input produces an empty store.
        """
        spark = docs.sparkSession
        build_shards = partial(
            _shards, read_tokenizer(tokenizer_path), end_id, shard_bytes
        )
        input_df = docs.select(col("doc_id").cast("bigint"), "text")
        n_bytes = input_df.agg(F.sum(octet_length("text"))).first()[0] or 0
        # The last key is only a salt, so range partitioning can spread any number of duplicate rows across tasks.
        keyed_df = input_df.withColumns(
            {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
        )
        partitioned_df = keyed_df.repartitionByRange(
            compute_num_tasks(spark, n_bytes, part_bytes),
            "doc_id",
            "text_hash",
            "origin",
        )
        sorted_df = partitioned_df.sortWithinPartitions(
            "doc_id", "text_hash"
        ).selectExpr("doc_id", "make_valid_utf8(text) text")
        shards_df = sorted_df.mapInArrow(build_shards, _SHARD_SCHEMA).withColumn(
            "part", spark_partition_id()
        )
        shards_df.write.options(**_ONE_SHARD_PER_ROW_GROUP).parquet(f"{folder}/shards")

        store = cls(spark, folder)
        part_sizes = sorted(
            store._stored_shards().groupBy("part").sum("n_tokens").collect()
        )
        part_offsets = zip(
            (part for part, _ in part_sizes),
            accumulate((size for _, size in part_sizes), initial=0),
            strict=False,
        )
        create_local_df(spark, part_offsets, _PART_SCHEMA).coalesce(1).write.parquet(
            f"{folder}/parts"
        )
        return store

    def documents(self, with_ids: bool = False) -> DataFrame:
        """Decode all documents, returning ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``ids_crc32``.

        The checksum is computed over the ids as little-endian uint32. ``with_ids`` adds an ``ids`` column.
        """
        schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
        schema += ", ids array<int>" if with_ids else ""
        return self._shards().mapInArrow(partial(_decode_documents, with_ids), schema)

    def read(self, start: int, stop: int) -> DataFrame:
        """Read the token range ``[start, stop)`` as one row of ``start`` and ``ids`` per overlapping shard."""
        parts_df = self._parts().filter(col("part_start") < stop)
        first_part_candidate = when(col("part_start") <= start, col("part"))
        first_part, last_part = parts_df.agg(
            F.max(first_part_candidate), F.max("part")
        ).first()
        candidates_df = self._shards().filter(
            col("part").between(first_part or 0, last_part or 0)
        )
        overlapping_df = candidates_df.filter(
            (col("start") < stop) & (col("start") + col("n_tokens") > start)
        )
        grammars_df = overlapping_df.select("start", "grammar")
        return grammars_df.mapInArrow(
            partial(_decode_slices, start, stop), "start bigint, ids array<int>"
        )

    def _stored_shards(self) -> DataFrame:
        return self.spark.read.schema(f"{_SHARD_SCHEMA}, part int").parquet(
            f"{self.folder}/shards"
        )

    def _parts(self) -> DataFrame:
        return self.spark.read.schema(_PART_SCHEMA).parquet(f"{self.folder}/parts")

    def _shards(self) -> DataFrame:
        shards_df = Lookup.measure(self._parts(), "part").attach(
            self._stored_shards(), "part_start"
        )
        return shards_df.withColumn("start", col("part_start") + col("start_in_part"))


def _shards(
    tokenizer: str, end_id: int, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder, start = None, 0
    for batch in batches:
        encoder = encoder or Encoder(tokenizer, end_id)
        row_offset = 0
        for texts in blocks(batch["text"], shard_bytes):
            ids, offsets = encoder.encode(texts)
            shard = {
                "start_in_part": [start],
                "n_tokens": [len(ids)],
                "doc_ids": _to_single_list_array(
                    batch["doc_id"].slice(row_offset, len(texts))
                ),
                "lengths": _to_single_list_array(np.diff(offsets)),
                "grammar": [Grammar.compress(ids).to_bytes()],
            }
            yield pa.record_batch(shard)
            start = start + len(ids)
            row_offset = row_offset + len(texts)


def _decode_documents(
    with_ids: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in _iter_rows(batches):
        ids = (
            Grammar.from_bytes(shard["grammar"].as_buffer())
            .expand()
            .astype("<u4", copy=False)
        )
        offsets = lengths_to_offsets(shard["lengths"].values.to_numpy())
        columns = {
            "doc_id": shard["doc_ids"].values,
            "start": shard["start"].as_py() + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids_crc32": np.fromiter(
                map(zlib.crc32, np.split(ids, offsets[1:-1])), np.int64
            ),
        }
        if with_ids:
            columns["ids"] = pa.ListArray.from_arrays(offsets, ids.astype(np.int32))
        yield pa.record_batch(columns)


def _decode_slices(
    start: int, stop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in _iter_rows(batches):
        shard_start = shard["start"].as_py()
        ids = Grammar.from_bytes(shard["grammar"].as_buffer()).expand(
            start - shard_start, stop - shard_start
        )
        yield pa.record_batch(
            {
                "start": [max(start, shard_start)],
                "ids": _to_single_list_array(ids.astype(np.int32)),
            }
        )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    for batch in batches:
        yield from batch.to_struct_array()


def _to_single_list_array(values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)
