"""Bucketed Parquet folders, which Spark can group and join on the bucket keys without a shuffle.

Spark reads bucketing metadata only from its catalog, so a folder is registered as an external table just
long enough to write it or to plan its scan. Dropping an external table does not delete its files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelfit.sources import files
from reelfit.sources.scratch import ROW_GROUP_BYTES

DATABASE_CONF_KEY = "spark.reelfit.scratchDatabase"


class BucketSpec(NamedTuple):
    """A layout that hashes rows on ``keys`` into ``n_buckets`` buckets."""

    keys: Sequence[str]
    n_buckets: int

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        """Write one file per bucket in each partition. Input already bucketed this way is not shuffled again."""
        writer = df.repartition(self.n_buckets, *self.keys).write.bucketBy(
            self.n_buckets, *self.keys
        )
        options = {
            "path": files.qualify_path(df.sparkSession, path),
            "parquet.block.size": ROW_GROUP_BYTES,
        }
        with _temporary_table(df.sparkSession) as table_name:
            writer.partitionBy(*partition_by).options(**options).saveAsTable(
                table_name, format="parquet"
            )

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a folder created by ``write``. Partitions are discovered from folder names, not from the catalog."""
        location = (
            files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
        )
        quoted_keys = ", ".join(f"`{key}`" for key in self.keys)
        with _temporary_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
                f"CLUSTERED BY ({quoted_keys}) INTO {self.n_buckets} BUCKETS LOCATION '{location}'"
            )
            return spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.`{spark.conf.get(DATABASE_CONF_KEY, 'default')}`.reelfit_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
