"""Predefined corpus jobs that run on a directory of tables.

``documents`` has ``doc_id``, ``text`` and ``lang``; ``labels`` has ``doc_id`` and the 0/1 columns
``quality`` and ``toxic``; ``benchmark`` has ``item_id`` and ``text``; ``embeddings`` has ``vec_id`` and
``embedding``. Jobs that train a model exclude one fold of ids and flag it as ``held_out`` for
evaluation. Rows with a null id belong to no fold and are never used for training.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit

from reelfit.llm.decontamination import detect_contamination
from reelfit.llm.frames import filter_by_ids, in_fold
from reelfit.llm.language_id import LanguageModels, fit_language_models
from reelfit.llm.lm_scoring import score_documents
from reelfit.llm.packing import pack_documents
from reelfit.llm.quality_model import QualityModel, fit_quality_model
from reelfit.llm.quality_rules import apply_rules, fit_log_ratios
from reelfit.llm.runs import find_runs
from reelfit.llm.sharding import assign_shards
from reelfit.llm.simhash import find_near_duplicates
from reelfit.llm.token_counts import count_tokens
from reelfit.llm.token_store import TokenStore
from reelfit.llm.toxicity import fit_toxicity_model
from reelfit.llm.whitening import whiten_embeddings
from reelfit.sources.scratch import new_scratch_path
from reelfit.sources.tables import table_path

# (number of folds, held-out fold) for each model.
TOXICITY_FOLD = (5, 0)
LM_FOLD = (7, 2)
QUALITY_FOLD = (4, 2)
LANGUAGE_FOLD = (4, 2)
TOXICITY_THRESHOLD, QUALITY_THRESHOLD = 0.5, 0.7


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir`` with all of its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled ``docs`` outside the held-out fold."""
    return fit_quality_model(
        docs,
        _load_training_labels(docs.sparkSession, data_dir, "quality", QUALITY_FOLD),
    )


def train_language_models(docs: DataFrame) -> LanguageModels:
    """Train the language identification models on the ``docs`` outside the held-out fold."""
    return fit_language_models(docs.filter(~in_fold(*LANGUAGE_FOLD)))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain an exact or near-exact copy of a benchmark item."""
    return detect_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity after normalizing leetspeak, spacing and repetition."""
    docs = read_corpus_table(spark, data_dir)
    model = fit_toxicity_model(
        docs, _load_training_labels(spark, data_dir, "toxic", TOXICITY_FOLD)
    )
    return _classify_docs(docs, model.score("text"), TOXICITY_FOLD, TOXICITY_THRESHOLD)


def token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as grammar-compressed token ids and return the documents read back from the files."""
    store_dir = output_dir or new_scratch_path(spark, "tokens")
    return TokenStore.write(
        read_corpus_table(spark, data_dir), store_dir, end_id=2
    ).documents()


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a recurrent language model and a unigram baseline."""
    scores = score_documents(read_corpus_table(spark, data_dir), ~in_fold(*LM_FOLD))
    return scores.withColumn("learn", ~col("learn")).withColumnRenamed(
        "learn", "held_out"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(read_corpus_table(spark, data_dir))
    return groups.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each document based on length, repetition and similarity to trusted documents.

    The trusted set is every document labelled good. The corpus is reweighted to match its language distribution
    before the two are compared. A ``lang`` whose labelled documents are all bad counts only as raw text.
    """
    docs = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels").select("doc_id", "quality")
    trusted = filter_by_ids(docs, labels.filter("quality = 1"))
    distrusted = docs.join(labels.filter("quality = 0"), "doc_id", "left_semi")
    return apply_rules(
        docs, fit_log_ratios(trusted, docs, balance_by="lang", distrusted=distrusted)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is of good quality from its text statistics."""
    docs = read_corpus_table(spark, data_dir)
    return _classify_docs(
        docs,
        train_quality_model(docs, data_dir).score("text"),
        QUALITY_FOLD,
        QUALITY_THRESHOLD,
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language as the one whose model compresses it best."""
    docs = read_corpus_table(spark, data_dir)
    predictions = (
        train_language_models(docs).labelled(docs).select("row.doc_id", "found")
    )
    held_out = in_fold(*LANGUAGE_FOLD).alias("held_out")
    return predictions.select("doc_id", held_out, "found.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def shard_assignment(
    spark: SparkSession, data_dir: str, n_shards: int = 16
) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, keeping identical texts in the same shard."""
    shards = assign_shards(read_corpus_table(spark, data_dir), n_shards=n_shards)
    law_col = lit("bytes").alias("law")
    grown_shard_col = lit(None).cast("int").alias("grown_shard")
    return shards.select(
        "doc_id", "size", "text_crc32", law_col, "shard", "slot", grown_shard_col
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the tokenized documents into as few 2,048-token sequences as possible and return the packed pieces."""
    return pack_documents(read_corpus_table(spark, data_dir))


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periodic runs in each document and return them along with the text with repeats removed."""
    return find_runs(read_corpus_table(spark, data_dir))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each embedding's whitened coordinates along the top four principal components."""
    return whiten_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def token_counts(
    spark: SparkSession, data_dir: str, max_tokens: int = 4096
) -> DataFrame:
    """Compute exact token counts for documents of any length and flag those over the ``max_tokens`` context limit."""
    counts = count_tokens(read_corpus_table(spark, data_dir))
    over_limit = (col("n_tokens") > max_tokens).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


DOCUMENT_JOBS = (
    quality_verdicts,
    quality_scores,
    languages,
    toxicity_scores,
    lm_scores,
    simhash_groups,
    benchmark_contamination,
    shard_assignment,
    packed_pieces,
    token_files,
    periodic_runs,
    token_counts,
)
JOBS = (*DOCUMENT_JOBS, whitened_embeddings)


def _load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out_fold: tuple[int, int]
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", col(label_col).alias("label")
    )
    return labels.filter(~in_fold(*held_out_fold))


def _classify_docs(
    docs: DataFrame, score: Column, held_out_fold: tuple[int, int], threshold: float
) -> DataFrame:
    scored = docs.select(
        "doc_id", in_fold(*held_out_fold).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
