"""Deterministic, exact-size sampling, stratified by rating.

Strata are the intervals between the rating quartiles. Within each stratum, rows are ordered by a
seeded hash and the first ``ceil(rows * share)`` are sampled, so the result is independent of input
order and file layout. Ranking every row would send a whole stratum to a single task. Instead, we
find each stratum's cutoff (its last sampled row) and compare all other rows against it.
"""

import math
from collections.abc import Mapping, Sequence
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    conv,
    count,
    element_at,
    explode,
    least,
    lit,
    md5,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from reelfit.functions.ratings import RATING_COLUMNS
from reelfit.functions.vectors import double, array_of_exprs
from reelfit.operators.ordering import RankedRow, SortedRowCounts
from reelfit.sources.scratch import checkpoint, materialize

# Columns that make up the row hash, appended to the seed.
IDENTITY_COLUMNS = ("user_id", "movie_id", "ts")

# Number of leading hex digits of the row hash that determine its hash bucket (the ``lot`` column).
HASH_BUCKET_DIGITS = 3

# Duplicates of a row are numbered in chunks of at most this size, which are distributed across tasks.
COPIES_PER_CHUNK = 10_000


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[Fraction],
    weight: str | None = None,
) -> list[float]:
    """Return exact, linearly interpolated quantiles, or an empty list if there are no rows.

    If given, ``weight`` names a column of row frequencies.
    """
    row_counts = SortedRowCounts(
        df.select(column, *filter(None, [weight])), weight=weight
    )
    if not row_counts:
        return []
    ranks = [1 + (len(row_counts) - 1) * probability for probability in probabilities]
    values = [
        ranked.row[column]
        for ranked in row_counts.at([*map(math.floor, ranks), *map(math.ceil, ranks)])
    ]
    bounds = zip(ranks, values[: len(ranks)], values[len(ranks) :], strict=True)
    return [lower + float(rank % 1) * (upper - lower) for rank, lower, upper in bounds]


def draw(
    df: DataFrame, share: float, seed: int, id_columns: Sequence[str] = IDENTITY_COLUMNS
) -> DataFrame:
    """Flag a stratified sample, returning every row's ``id_columns``, finite ``rating``, ``stratum`` and ``drawn``.

    Rows with equal ``id_columns`` have the same hash and are sampled together, unless the stratum's
    cutoff falls among them. This keeps duplicates from leaking across the two sides of a split.
    """
    return sample_by_hash_bucket(
        materialize_hash_buckets(df, {"lot": seed}, id_columns), share, seed, id_columns
    )


def materialize_hash_buckets(
    df: DataFrame,
    seeds: Mapping[str, int],
    id_columns: Sequence[str] = IDENTITY_COLUMNS,
) -> DataFrame:
    """Materialize the rows for reuse across samples, adding a hash bucket column for each name in ``seeds``."""
    prefixes = {
        name: substring(_row_hash(seed, id_columns), 1, HASH_BUCKET_DIGITS)
        for name, seed in seeds.items()
    }
    bucket_columns = (
        conv(prefix, 16, 10).cast("int").alias(name)
        for name, prefix in prefixes.items()
    )
    return materialize(df.select(*id_columns, "rating", *bucket_columns), "lots")


def sample_by_hash_bucket(
    df: DataFrame, share: float, seed: int, id_columns: Sequence[str] = IDENTITY_COLUMNS
) -> DataFrame:
    """Flag a stratified sample of the output of ``materialize_hash_buckets``, as ``draw`` does.

    The ``lot`` column must hold the hash buckets for ``seed``. Any other bucket columns are preserved.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1, not {share}")
    digest = _row_hash(seed, id_columns)
    passthrough_columns = [
        column for column in df.columns if column not in ("rating", "lot")
    ]

    counts = checkpoint(df.groupBy("rating", "lot").count())
    edges = sorted(
        set(
            exact_quantiles(
                counts,
                "rating",
                [Fraction(quartile, 4) for quartile in range(5)],
                weight="count",
            )
        )
    )
    stratum = sum(((col("rating") > edge).cast("int") for edge in edges[1:-1]), lit(1))
    df = df.withColumn("stratum", stratum)

    bucket_counts = counts.groupBy(stratum.alias("stratum"), "lot").agg(
        F.sum("count").alias("count")
    )
    cutoffs = _find_stratum_cutoffs(
        df, bucket_counts, share, digest, passthrough_columns
    )
    flagged_df = df.select(
        *passthrough_columns,
        "rating",
        "stratum",
        _is_within_cutoff(cutoffs, digest).alias("drawn"),
    )
    for cutoff in cutoffs:
        if cutoff.copy_no < cutoff.row.n_copies:
            flagged_df = _split_cutoff_duplicates(flagged_df, cutoff)
    return flagged_df


def sample_rows(ratings: DataFrame, share: float, seed: int) -> DataFrame:
    """Flag a stratified sample like ``draw``, but sample each row individually, even among exact duplicates."""
    numbered_df = number_duplicates(ratings.select(*RATING_COLUMNS))
    salted_df = numbered_df.withColumn("variant", xxhash64("rating", "copy_no"))
    return draw(salted_df, share, seed, (*IDENTITY_COLUMNS, "variant")).select(
        *RATING_COLUMNS, "stratum", "drawn"
    )


def number_duplicates(df: DataFrame, run_length: int = COPIES_PER_CHUNK) -> DataFrame:
    """Add ``copy_no``, a 1-based index within each group of identical rows. Scales to groups of any size."""
    counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    first_chunks = counts.withColumn("_start", lit(1).cast("bigint"))
    extra_starts = explode(sequence(lit(run_length + 1), "_copies", lit(run_length)))
    extra_chunks = counts.filter(col("_copies") > run_length).withColumn(
        "_start", extra_starts
    )
    n_tasks = df.sparkSession.sparkContext.defaultParallelism
    chunks = first_chunks.unionByName(
        extra_chunks.repartition(n_tasks, *df.columns, "_start")
    )
    copy_no = explode(
        sequence("_start", least(col("_start") + run_length - 1, "_copies"))
    )
    return chunks.select(*df.columns, copy_no.alias("copy_no"))


def _row_hash(seed: int, id_columns: Sequence[str]) -> Column:
    return md5(
        concat_ws(
            ":", lit(str(seed)), *(col(column).cast("string") for column in id_columns)
        )
    )


def _find_stratum_cutoffs(
    df: DataFrame,
    bucket_counts: DataFrame,
    share: float,
    digest: Column,
    id_columns: Sequence[str],
) -> list[RankedRow]:
    """Return each stratum's last sampled row, using the bucket counts to sort only the buckets that contain a cutoff."""
    window = Window.partitionBy("stratum")
    sample_size = ceil(F.sum("count").over(window) * lit(Decimal(str(share)))).cast(
        "bigint"
    )
    surplus = F.sum("count").over(window.orderBy("lot")) - sample_size
    cutoff_buckets = sorted(
        bucket_counts.withColumn("surplus", surplus)
        .filter("surplus >= 0 AND surplus < count")
        .collect()
    )

    in_cutoff_bucket = (
        " OR ".join(
            f"lot = {bucket.lot} AND stratum = {bucket.stratum}"
            for bucket in cutoff_buckets
        )
        or "false"
    )
    candidates = df.filter(in_cutoff_bucket).select(
        "stratum", digest.alias("digest"), "rating", *id_columns, "lot"
    )
    end_ranks = accumulate(bucket["count"] for bucket in cutoff_buckets)
    return SortedRowCounts(candidates).at(
        [
            end - bucket.surplus
            for end, bucket in zip(end_ranks, cutoff_buckets, strict=True)
        ]
    )


def _is_within_cutoff(cutoffs: list[RankedRow], digest: Column) -> Column:
    """Check whether a row sorts at or before its stratum's cutoff. Only rows in the cutoff's bucket are rehashed."""
    if not cutoffs:
        return lit(False)
    by_stratum = {row.stratum: row for row, _ in cutoffs}
    # Empty strata have no cutoff, so they get a placeholder that is never read.
    rows = [
        by_stratum.get(stratum, cutoffs[0].row)
        for stratum in range(1, max(by_stratum) + 1)
    ]
    cutoff_bucket = element_at(
        array_of_exprs(str(row.lot) for row in rows), col("stratum")
    )
    cutoff_key = element_at(
        array_of_exprs(f"struct('{row.digest}', {double(row.rating)})" for row in rows),
        col("stratum"),
    )
    return when(
        col("lot") == cutoff_bucket, struct(digest, "rating") <= cutoff_key
    ).otherwise(col("lot") < cutoff_bucket)


def _split_cutoff_duplicates(flagged_df: DataFrame, cutoff: RankedRow) -> DataFrame:
    """Regenerate the cutoff row's duplicates and flag them by index, since no comparison can distinguish them."""
    schema = flagged_df.drop("drawn").schema
    values = [
        lit(cutoff.row[field.name]).cast(field.dataType).alias(field.name)
        for field in schema
    ]
    duplicates = flagged_df.sparkSession.range(cutoff.row.n_copies).select(
        *values, (col("id") < cutoff.copy_no).alias("drawn")
    )
    return flagged_df.filter(struct(*schema.names) != struct(*values)).unionByName(
        duplicates
    )
