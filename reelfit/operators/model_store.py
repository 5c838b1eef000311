"""Save a fitted model and load it without access to the training data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelfit.operators.effects import KEYS, EffectModel
from reelfit.operators.lookup import Lookup, TableStats
from reelfit.sources.store import StoredTable
from reelfit.sources.tables import create_local_df

# Factor names for the standard keys in a saved model. Other keys use their column name.
FACTOR_NAMES = dict(
    zip(KEYS, ("movie", "user", "genres", "year", "month"), strict=True)
)

MODEL_SCHEMA = "factor string, factor_value string, n_ratings bigint, effect double"


def resolve_factor_keys(factors: str) -> tuple[str, ...]:
    """Map comma-separated factor names, such as ``user,movie,year``, to their key columns."""
    keys_by_name = {name: key for key, name in FACTOR_NAMES.items()}
    return tuple(
        keys_by_name.get(name, name) for name in map(str.strip, factors.split(","))
    )


def save_model(model: EffectModel, folder: str, name: str | None = None) -> DataFrame:
    """Write all effects and the global mean to one table and return it.

    Using a single table makes replacing a model atomic. The model name, the penalty and each
    effect's order, key type and statistics are stored in the version metadata (``notes``).
    """
    spark = model.tables[model.keys[0]].frame.sparkSession
    dfs = [
        create_local_df(spark, [("mu", "all", model.n_ratings, model.mu)], MODEL_SCHEMA)
    ]
    factors = []
    for key, lookup in model.tables.items():
        factor = FACTOR_NAMES.get(key, key)
        dfs.append(
            lookup.frame.select(
                lit(factor), col(key).cast("string"), "n_ratings", "effect"
            )
        )
        key_type = lookup.frame.schema[key].dataType.simpleString()
        factors.append(
            {
                "name": factor,
                "key": key,
                "type": key_type,
                "size": lookup.size._asdict(),
            }
        )
    model_table = StoredTable(spark, folder, partition_by=["factor"])
    metadata = {
        "name": name,
        "mu": model.mu,
        "penalty": model.penalty,
        "factors": factors,
    }
    return model_table.publish(reduce(DataFrame.union, dfs), **metadata)


def read_model_name(spark: SparkSession, folder: str) -> str | None:
    """Return the name of the model saved in ``folder``, or None if it is unnamed."""
    return StoredTable(spark, folder).require().notes.get("name")


def load_model(
    spark: SparkSession, folder: str, catalogue: Lookup | None = None
) -> EffectModel:
    """Load the latest model saved in ``folder``. Pass ``catalogue`` if the rows to score have no ``genres`` column."""
    version = StoredTable(spark, folder).require()
    effects = version.read()
    tables = {}
    for factor in version.notes["factors"]:
        key = factor["key"]
        factor_df = effects.filter(col("factor") == factor["name"])
        typed_df = factor_df.select(
            col("factor_value").try_cast(factor["type"]).alias(key),
            "n_ratings",
            "effect",
        )
        tables[key] = Lookup(typed_df, (key,), TableStats(**factor["size"]))
    return EffectModel(version.notes["mu"], version.notes["penalty"], tables, catalogue)
