"""Jobs that sample and split the rating log, and classify held-out rows as warm (scorable) or cold-start."""

from pyspark.sql import DataFrame, SparkSession

from reelfit.operators import splits
from reelfit.operators.sampling import sample_rows
from reelfit.plans.inputs import InputTables


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a reproducible 10% random sample of each rating stratum as ``sampled``."""
    return sample_rows(
        InputTables(spark, data_dir).train, share=0.1, seed=1
    ).withColumnRenamed("drawn", "sampled")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 10% of the ratings for validation, moving rows with an unseen user or movie back to development."""
    return splits.validation_split(InputTables(spark, data_dir).train)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the ratings 80/20 into train and test, dropping test rows with an unseen user or movie."""
    return splits.tuning_split(InputTables(spark, data_dir).train).filter(
        "subset != 'dropped'"
    )


def warm_probe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the held-out rows whose user and movie both have a finite rating in the log."""
    inputs = InputTables(spark, data_dir)
    return splits.filter_warm_rows(inputs.table("probe_ratings"), inputs.train)


def cold_probe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the held-out rows that no model can score, labelled by whether the user, the movie or both are unseen."""
    inputs = InputTables(spark, data_dir)
    return splits.filter_cold_rows(inputs.table("probe_ratings"), inputs.train)
