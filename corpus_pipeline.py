"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory, from
which it reads only labels or the benchmark. The four filter stages return retained rows unchanged.
Every stage handles null ids and texts, duplicate rows, extra columns and empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelfit.llm.decontamination import decontaminate
from reelfit.llm.frames import in_fold
from reelfit.llm.jobs import (
    LANGUAGE_FOLD,
    QUALITY_THRESHOLD,
    read_corpus_table,
    train_language_models,
    train_quality_model,
)
from reelfit.llm.language_id import fit_cost_limits
from reelfit.llm.packing import pack_documents
from reelfit.llm.simhash import drop_near_duplicates
from reelfit.sources.scratch import materialize

MIN_LANGUAGE_SCORE = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality classifier. Null texts and texts without words are dropped."""
    return docs.filter(
        train_quality_model(docs, sf_dir).score("text") >= QUALITY_THRESHOLD
    )


def keep_identified_language(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that are more likely than not to be in one of the trained languages.

    Drops null texts, texts without letters, and texts that the best-matching language model compresses
    far worse than its training documents. If no model can be trained, keeps every text containing a letter.
    """
    models = train_language_models(docs)
    if not models.trees:
        return docs.filter(col("text").rlike(r"\p{L}"))
    cost_limits = fit_cost_limits(models, docs.filter(~in_fold(*LANGUAGE_FOLD)))
    return models.recognized(docs, MIN_LANGUAGE_SCORE, cost_limits)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack the chunks, with their token ids, into 2,048-token sequences."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_identified_language),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
