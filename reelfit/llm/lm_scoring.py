"""Document scoring with a recurrent language model trained on the corpus.

Texts are split on ASCII whitespace, lowercased (A to Z only) and terminated with an end token. Each
of the most frequent words has its own network symbol. All other words are hashed by spelling into
shared symbols, whose probability is split in proportion to the words' add-one smoothed counts. This
gives every word a probability while the full vocabulary remains a distributed table.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode_outer,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    when,
    xxhash64,
)

from reelfit.llm.gru import END_SYMBOL, Network, NetworkShape, Trainer
from reelfit.llm.ragged import lengths_to_offsets, sums
from reelfit.llm.texts import WordSpans, blocks, flat_bytes, from_bytes
from reelfit.operators.lookup import N_SHARES
from reelfit.operators.task_sums import sum_over_partitions
from reelfit.sources.scratch import checkpoint, materialize, observe_metrics

_BLOCK_BYTES = 8 * 2**20
_MAX_COMMON_WORD_BYTES = 64
_SHARES_PER_TASK = 4
_SAMPLED_USES_PER_SHARE = 64
_ENCODED_SCHEMA = (
    "doc_id bigint, learn boolean, symbols binary, "
    "n_tokens bigint, n_known bigint, log_counts double, rare array<string>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters.

    Training runs for one epoch, split into ``stages``: pairs of (cumulative fraction of documents,
    learning rate). In each stage, every task trains on its own partition and the resulting parameters
    are averaged. Backpropagation is truncated to ``window`` steps. Counts for the top ``n_common``
    words, of up to 64 bytes each, are shipped with the tasks; the rest are looked up with a join.
    """

    shape: NetworkShape = NetworkShape()
    n_spellings: int = 256
    window: int = 16
    stages: tuple[tuple[float, float], ...] = (
        (1 / 32, 0.03),
        (1 / 8, 0.02),
        (1 / 2, 0.01),
        (1, 0.005),
    )
    n_common: int = 2**18
    seed: int = 1


@dataclass(frozen=True)
class _Lexicon:
    """Common words in descending order of frequency, with their counts and the training corpus totals."""

    words: pa.Array
    counts: np.ndarray
    n_documents: int
    n_tokens: int
    n_distinct: int
    n_spellings: int
    masses: np.ndarray

    @property
    def first_spelling(self) -> int:
        return len(self.masses) - self.n_spellings


def score_documents(
    docs: DataFrame, train_filter: Column, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on the rows matching ``train_filter``, then score every row.

    Output columns are ``doc_id``, ``learn`` (the value of ``train_filter``), ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability under an add-one
    smoothed unigram model) and ``score`` (log10 probability under the network).

    A null or empty text consists of just the end token. Rows are not deduplicated. If there are no training
    rows, the untrained network is used. Partitions are trained in parallel and averaged, so ``score``
    varies by about 1% with the partition count; no other column is affected.
    """
    text = make_valid_utf8("text").alias("text")
    texts_df = docs.select(
        col("doc_id").cast("bigint"), train_filter.alias("learn"), text
    )
    partial_counts_df = (
        texts_df.filter("learn")
        .select("text")
        .mapInArrow(_count_words, "word string, spelling int, n bigint")
    )
    # Counts are already pre-aggregated, so repartition first to skip Spark's map-side aggregation.
    by_word = partial_counts_df.repartition("word").groupBy("word", "spelling")
    vocab_df = materialize(by_word.agg(F.sum("n").alias("n")), "vocabulary")
    lexicon = _build_lexicon(vocab_df, config)

    indexed_df = texts_df.mapInArrow(partial(_encode, lexicon), _ENCODED_SCHEMA)
    indexed_df = indexed_df.withColumn("row", monotonically_increasing_id())
    indexed_df, observation = observe_metrics(indexed_df, n_rare=F.sum(size("rare")))
    encoded_df = materialize(indexed_df, "symbols")
    network = _train(
        encoded_df.filter("learn"),
        Network.initial(config.shape, lexicon.masses, config.seed),
        config,
    )

    @arrow_udf("double")
    def compute_network_score(symbols: pa.Array) -> pa.Array:
        """Score documents using P(word | symbol) = add-one count / symbol mass. The log counts are added later."""
        symbols, offsets = _unpack_symbols(symbols)
        log_masses = sums(np.log(lexicon.masses)[symbols], offsets)
        return pa.array(
            (network.log_likelihoods(symbols, offsets) - log_masses) / np.log(10)
        )

    occurrences_df = encoded_df.select("row", posexplode("rare").alias("place", "word"))
    rare_counts_df = join_word_counts(
        occurrences_df, observation.get["n_rare"] or 0, vocab_df
    )
    rare_totals_df = rare_counts_df.groupBy("row").agg(
        count("*").alias("n_rare"), expr("sum(log10(n + 1)) AS log_rare")
    )
    scored_df = encoded_df.withColumn("network", compute_network_score("symbols")).drop(
        "symbols", "rare"
    )
    log_counts = col("log_counts") + coalesce("log_rare", lit(0))
    return scored_df.join(rare_totals_df, "row", "left").select(
        "doc_id",
        "learn",
        "n_tokens",
        (col("n_known") + coalesce("n_rare", lit(0))).alias("n_known"),
        lit(lexicon.n_tokens).cast("bigint").alias("train_tokens"),
        (
            log_counts
            - col("n_tokens") * math.log10(lexicon.n_tokens + lexicon.n_distinct + 1)
        ).alias("base_score"),
        (log_counts + col("network")).alias("score"),
    )


def join_word_counts(
    occurrences_df: DataFrame, n_occurrences: int, vocab_df: DataFrame
) -> DataFrame:
    """Inner-join word occurrences to the vocabulary, returning ``row`` and the word count ``n``.

    ``occurrences_df`` has about ``n_occurrences`` rows of ``row``, ``place`` and ``word``.

    Common words never reach this join, but a very long word, or one that is frequent only outside the
    training set, can still cause skew. Each hot key gets one salt per shard's worth of occurrences. A sampled
    estimate is enough, since salting only affects partitioning. At most about one hash per shard is broadcast.
    """
    n_shards = min(
        _SHARES_PER_TASK
        * int(occurrences_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        N_SHARES,
    )
    sample_df = occurrences_df.sample(
        fraction=min(_SAMPLED_USES_PER_SHARE * n_shards / max(n_occurrences, 1), 1.0),
        seed=1,
    )
    n_salts = ceil(count("*") / _SAMPLED_USES_PER_SHARE).alias("n_salts")
    hot_keys_df = checkpoint(
        sample_df.groupBy(xxhash64("word").alias("hot_hash"))
        .agg(n_salts)
        .filter("n_salts > 1")
    )

    def add_salted_key(df: DataFrame, salt: Column, value_col: str) -> DataFrame:
        """Append the salt to hot keys only. Words never contain a space, so it is a safe separator."""
        joined_df = df.join(
            broadcast(hot_keys_df), xxhash64("word") == col("hot_hash"), "left"
        )
        return joined_df.withColumn("salt", salt).select(
            concat_ws(" ", "word", "salt").alias("key"), value_col
        )

    salted_df = add_salted_key(
        occurrences_df, pmod(xxhash64("row", "place"), "n_salts"), "row"
    )
    replicated_vocab_df = add_salted_key(
        vocab_df, explode_outer(sequence(lit(0), col("n_salts") - 1)), "n"
    )
    return salted_df.join(replicated_vocab_df, "key").drop("key")


def _build_lexicon(vocab_df: DataFrame, config: TrainingConfig) -> _Lexicon:
    """Collect the common words and compute each symbol's mass, the sum of its words' add-one counts.

    The end token is counted as the empty string.
    """
    is_end = col("word") == ""
    spelling_bucket = when(is_end, -1).otherwise(col("spelling") % config.n_spellings)
    totals = dict(
        vocab_df.groupBy(spelling_bucket).agg(array(F.sum("n"), count("*"))).collect()
    )
    n_tokens, n_distinct = (sum(total[i] for total in totals.values()) for i in (0, 1))
    n_documents = totals.pop(-1, (0, 0))[0]

    # At most 32 * ``n_common`` words can reach this frequency, which bounds the input to the top-k sort.
    frequent_df = vocab_df.filter(col("n") >= n_tokens / (32 * config.n_common))
    candidates_df = frequent_df.filter(
        ~is_end & (octet_length("word") <= _MAX_COMMON_WORD_BYTES)
    )
    top_words = (
        candidates_df.orderBy(desc("n"), "word").limit(config.n_common).toArrow()
    )
    counts = top_words["n"].to_numpy()

    first_spelling = config.shape.n_symbols - config.n_spellings
    # Each spelling bucket gets one extra count for out-of-vocabulary words. Unused symbols get a negligible mass.
    masses = np.concatenate(
        [np.full(first_spelling, 1e-9), np.ones(config.n_spellings)]
    )
    for bucket, total in totals.items():
        masses[first_spelling + bucket] += sum(total)
    word_masses = counts[: first_spelling - 1] + 1
    masses[END_SYMBOL], masses[1 : 1 + len(word_masses)] = n_documents + 1, word_masses
    np.subtract.at(
        masses,
        first_spelling
        + top_words["spelling"].to_numpy()[: len(word_masses)] % config.n_spellings,
        word_masses,
    )
    words = top_words["word"].cast(pa.large_string()).combine_chunks()
    return _Lexicon(
        words, counts, n_documents, n_tokens, n_distinct, config.n_spellings, masses
    )


def _train(encoded_df: DataFrame, network: Network, config: TrainingConfig) -> Network:
    hash_fraction = pmod(xxhash64("doc_id", "n_tokens"), lit(2**20)) / 2**20
    stage_start = 0
    for stage_end, learning_rate in config.stages:
        stage_df = encoded_df.filter(
            (hash_fraction >= stage_start) & (hash_fraction < stage_end)
        ).select("symbols")
        train_fn = partial(_train_partition, network, learning_rate, config.window)
        weighted_sum = sum_over_partitions(
            stage_df, train_fn, config.shape.n_parameters + 1
        )
        if weighted_sum[-1]:
            network = Network(
                config.shape, (weighted_sum[:-1] / weighted_sum[-1]).astype(np.float32)
            )
        stage_start = stage_end
    return network


def _train_partition(
    network: Network,
    learning_rate: float,
    window: int,
    batches: Iterator[pa.RecordBatch],
) -> np.ndarray:
    """Train on one partition and return the parameters weighted by token count, followed by that count."""
    trainer = Trainer(network, learning_rate, window)
    n_tokens = 0
    for batch in batches:
        symbols, _ = _unpack_symbols(batch["symbols"])
        trainer.learn(symbols)
        n_tokens += len(symbols)
    return n_tokens * np.append(trainer.network.parameters.astype(np.float64), 1)


def _hash_spelling_features(words: pa.Array) -> np.ndarray:
    """Hash each word's first two bytes and trailing punctuation, which hint at its language and sentence position."""
    data, offsets = flat_bytes(words)
    starts, ends = offsets[:-1], offsets[1:] - 1
    first, second, last = (
        data[indices].astype(np.int32)
        for indices in (starts, np.minimum(starts + 1, ends), ends)
    )
    return first * 1201 + second * 37 + np.where(last < ord("0"), last * 101, 0)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block_spans = (
            WordSpans.of(pc.ascii_lower(texts))
            for texts in blocks(batch["text"], _BLOCK_BYTES)
        )
        words, counts = pc.value_counts(
            pa.chunked_array([spans.strings() for spans in block_spans])
        ).flatten()
        yield pa.record_batch(
            {
                "word": words.cast(pa.string()),
                "spelling": _hash_spelling_features(words),
                "n": counts,
            }
        )
        yield pa.record_batch(
            {"word": [""], "spelling": np.zeros(1, np.int32), "n": [batch.num_rows]}
        )


def _encode(
    lexicon: _Lexicon, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each document as uint16 symbols, totals over its common words and end token, and its rare words."""
    log_counts = np.append(np.log10(lexicon.counts + 1), 0)
    for batch in batches:
        first_row = 0
        for texts in blocks(batch["text"], _BLOCK_BYTES):
            spans = WordSpans.of(pc.ascii_lower(texts))
            words, offsets = spans.strings(), spans.offsets
            rank = pc.index_in(words, lexicon.words).fill_null(-1).to_numpy()
            spelling_symbols = (
                lexicon.first_spelling
                + _hash_spelling_features(words) % lexicon.n_spellings
            )
            symbols = np.where(
                (rank >= 0) & (rank + 1 < lexicon.first_spelling),
                rank + 1,
                spelling_symbols,
            )
            n_tokens = np.diff(offsets) + 1
            rare_offsets = lengths_to_offsets(rank < 0)[offsets]
            symbols_with_end = np.insert(symbols.astype("<u2"), offsets[1:], END_SYMBOL)
            columns = {
                **{
                    name: batch[name].slice(first_row, len(texts))
                    for name in ("doc_id", "learn")
                },
                "symbols": from_bytes(
                    symbols_with_end,
                    2 * lengths_to_offsets(n_tokens),
                    pa.large_binary(),
                ).cast(pa.binary()),
                "n_tokens": n_tokens,
                "n_known": n_tokens
                - np.diff(rare_offsets)
                - (lexicon.n_documents == 0),
                "log_counts": sums(log_counts[rank], offsets)
                + np.log10(lexicon.n_documents + 1),
                "rare": pa.ListArray.from_arrays(
                    rare_offsets, words.filter(rank < 0).cast(pa.string())
                ),
            }
            yield pa.record_batch(columns)
            first_row += len(texts)


def _unpack_symbols(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flat_bytes(column.cast(pa.large_binary()))
    return data.view("<u2"), offsets // 2
