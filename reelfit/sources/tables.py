"""Input table schemas, and readers for a data folder that stores each table as ``NAME.parquet``."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

RATING_SCHEMA = "user_id bigint, movie_id bigint, rating double, ts bigint"

SCHEMAS = {
    "ratings": RATING_SCHEMA,
    "probe_ratings": RATING_SCHEMA,
    "movies": "movie_id bigint, title string, genres string",
    "rating_lines": "file_name string, line_no bigint, raw_line string",
    "movie_lines": "line_no bigint, raw_line string",
    "rating_archives": "archive_name string, zip_bytes binary",
    "rating_feed": f"event_id bigint, event_kind string, {RATING_SCHEMA}, received_at timestamp_ntz",
    "recommendation_requests": "request_id bigint, user_id bigint, requested_at timestamp_ntz",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows via Arrow, so Spark reads it without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
