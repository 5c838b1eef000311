"""Fit the additive model of ``operators.effects`` over a grid of penalties with a single shuffle of the rows.

Everything that doesn't depend on the penalty is computed once:

- The first key's effect is ``sum / (count + penalty)``, so the sum and count are joined onto each row.
- The rows are bucketed by the second key. Its effects are computed and consumed within each bucket's
  task, so they are neither shuffled nor materialized.
- A later key's effect only needs the earlier effects summed over its rows, which is each effect times
  the co-occurrence count of the two values. Later keys are therefore never joined back to the rows.

The number of passes is independent of the grid size. The rows of a non-hot key value are collected into one list,
which ``grid_sums`` processes for all penalties. Hot-key rows are replicated, within their task, per penalty block.
This works best with a high-cardinality second key, such as the user, and low-cardinality later keys. Other key
orders are still correct, but shuffle more. A grid is only evaluated in chunks if its later effects are too large
to broadcast at once.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, reduce
from itertools import batched, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    grouping_id,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    when,
    zip_with,
)

from reelfit.functions.vectors import double, array_of_exprs
from reelfit.operators import effects, grid_sums
from reelfit.operators.effects import (
    MOVIE_AND_USER_KEYS,
    EffectModel,
    PenaltyPath,
    effect_column_name,
)
from reelfit.operators.features import CALENDAR_KEYS, with_key_columns
from reelfit.operators.layout import SALT, BucketLayout, is_hot_key
from reelfit.operators.lookup import Lookup, count_ratings
from reelfit.session import run_concurrently
from reelfit.sources.scratch import checkpoint, observe_metrics

# Keeps the aggregates of five models under Spark's 100-column limit for whole-stage code generation.
PENALTIES_PER_BLOCK = 16


class PenaltyBlocks:
    """Penalties split into equal-width blocks. A ``block`` is identified by its start index; the last is padded."""

    def __init__(self, penalties: Sequence[float]):
        n_blocks = math.ceil(len(penalties) / PENALTIES_PER_BLOCK)
        self.width = math.ceil(len(penalties) / n_blocks)
        self.starts = range(0, len(penalties), self.width)
        self.filled = [*penalties, *penalties[-1:] * (-len(penalties) % self.width)]

    def repeat(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per ``block``, adding that block's ``penalties``."""
        blocks = (
            f"struct({start} AS block, {self._literal(start, self.width)} AS penalties)"
            for start in self.starts
        )
        return df.select("*", inline(array_of_exprs(blocks)))

    def complete(self, df: DataFrame) -> DataFrame:
        """Like ``repeat``, but treat rows with a non-null ``block`` as already replicated."""
        block_ids = when(
            isnull("block"), array_of_exprs(map(str, self.starts))
        ).otherwise(array("block"))
        return self.with_penalties(df.withColumn("block", explode(block_ids)))

    def with_penalties(self, df: DataFrame) -> DataFrame:
        """Add the ``penalties`` of each row's block."""
        return df.withColumn(
            "penalties", self.part_of(self._literal(0, len(self.filled)))
        )

    def each(self, template: str) -> Column:
        """Build an array with one SQL expression per penalty in a block, substituting its index for ``{slot}``."""
        return array_of_exprs(template.format(slot=slot) for slot in range(self.width))

    def part_of(self, array_expr: str) -> Column:
        """Slice the row's block out of an array that has one element per penalty."""
        return expr(f"slice({array_expr}, block + 1, {self.width})")

    def _literal(self, start: int, length: int) -> str:
        return f"array({', '.join(map(double, self.filled[start : start + length]))})"


class GridFitter:
    """Fits ``keys`` on ``train`` at any penalties, for scoring ``test``. Keys and ``mu`` are as in ``fit_effects``.

    If both tables are already bucketed by the same ``layout``, it is reused where possible to avoid a shuffle.
    """

    def __init__(
        self,
        train: DataFrame,
        test: DataFrame,
        keys: Sequence[str],
        catalogue: Lookup | None = None,
        mu: float | None = None,
        layout: BucketLayout | None = None,
    ):
        effects.validate_keys(keys)
        self.keys = tuple(keys)
        self._catalogue = catalogue
        self._fits = []
        self.layout = layout if layout and layout.key in keys[1:2] else None
        self.mu, self.first_sums = effects.aggregate_first_key(
            with_key_columns(train, keys[:1], catalogue), keys[0], mu
        )
        skip_shuffle = len(keys) == 1 or (self.layout and self._prepares_in_place)
        if not skip_shuffle:
            self.layout, train, test = self._laid_out(train, test)
        self.train, self.test = self._stored = train, test
        if skip_shuffle or self._prepares_in_place:
            self.train, self.test = self._prepared(train), self._prepared(test)

    def fit(self, penalties: Sequence[float]) -> "GridFit":
        """Fit all keys at each penalty, reusing the effects of a cached fit that covers all of the penalties."""
        effects.validate_penalties(penalties)
        if cached_fit := self.fitted(penalties):
            return cached_fit
        fit = GridFit(self, tuple(penalties))
        if self.keys[2:] and penalties[1:]:
            fit = replace(fit, later=self._later_from_counts(fit))
        elif self.keys[2:]:
            # For a single penalty, computing co-occurrence counts would cost more than it saves.
            fit = fit.with_second_stored()
            fit = replace(fit, later=self._later_from_rows(fit))
        self._fits.append(fit)
        return fit

    def fitted(self, penalties: Sequence[float]) -> "GridFit | None":
        """Return a cached fit restricted to these penalties, or None if no fit covers them all."""
        return next(
            (
                fit.only(penalties)
                for fit in self._fits
                if set(penalties) <= set(fit.penalties)
            ),
            None,
        )

    @cached_property
    def has_hot_values(self) -> bool:
        """Whether any value of the second key is salted across buckets. The effects of such values are broadcast."""
        salts = DataFrame.union(*(df.select(SALT) for df in self._stored))
        hot_df, observation = observe_metrics(
            salts.filter(is_hot_key()), n_rows=count("*")
        )
        hot_df.write.format("noop").mode("append").save()
        return observation.get["n_rows"] > 0

    @cached_property
    def train_lists(self) -> DataFrame:
        """The ``train`` rows of each non-hot value. Materialized if there are later keys, as they are read twice."""
        lists_df = self.as_lists(self.train, "train")
        return self.layout.store(lists_df, "lists") if self.keys[2:] else lists_df

    def as_lists(self, df: DataFrame, output_col: str) -> DataFrame:
        """Collect one list of rows per non-hot second-key value. Each is at most a small fraction of a bucket."""
        row = struct(
            expr("rating - mu AS resid"), "first_sum", "first_n", *self.keys[2:]
        )
        return (
            df.filter(~is_hot_key())
            .groupBy(self.keys[1], SALT)
            .agg(collect_list(row).alias(output_col))
        )

    def _prepared(self, df: DataFrame) -> DataFrame:
        """Add the keys, first-key sums and mean. With the mean and penalties as data, all fits share generated code."""
        first_exprs = (
            f"{double(self.mu)} AS mu",
            "resid_sum AS first_sum",
            "double(n_ratings) AS first_n",
        )
        return self.first_sums.attach(
            with_key_columns(df, self.keys, self._catalogue), *map(expr, first_exprs)
        )

    def _laid_out(
        self, train: DataFrame, test: DataFrame
    ) -> tuple[BucketLayout, DataFrame, DataFrame]:
        """Bucket both tables in one shuffle. Test rows keep all columns; training rows only those the fit reads."""
        tagged_dfs = train.withColumn("side", lit("train")), test.withColumn(
            "side", lit("test")
        )
        combined_df = DataFrame.unionByName(*tagged_dfs, allowMissingColumns=True)
        # Columns that a broadcast join can add afterwards are neither shuffled nor stored.
        layout, df = self.layout, (
            combined_df if self._prepares_in_place else self._prepared(combined_df)
        )
        if layout is None:
            layout = BucketLayout.for_rows(
                train.sparkSession,
                self.keys[1],
                self.first_sums.size.n_ratings + test.count(),
            )
            df, keys_df = (
                with_key_columns(source, self.keys[1:2], self._catalogue)
                for source in (df.drop(SALT), combined_df)
            )
            df = layout.salted(df, keys_df)
        is_test = col("side") == "test"
        required_cols = ["side", SALT, "rating", *self._sources(df)]
        test_only_cols = (
            when(is_test, col(name)).alias(name)
            for name in test.columns
            if name not in required_cols
        )
        bucketed_df = layout.store(
            df.select(*required_cols, *test_only_cols),
            "laid-out",
            partition_by=["side"],
        )
        return layout, bucketed_df.filter(~is_test), bucketed_df.filter(is_test)

    @property
    def _prepares_in_place(self) -> bool:
        return all(
            table.broadcastable for table in (self.first_sums, self._catalogue) if table
        )

    def _sources(self, df: DataFrame) -> list[str]:
        """Return the columns needed to derive the first key's sums and the other keys."""
        if not self._prepares_in_place:
            return ["mu", "first_sum", "first_n", *self.keys[1:]]
        source_cols = set(self.keys)
        for key in source_cols - set(df.columns):
            source_cols.update(["ts"] if key in CALENDAR_KEYS else self._catalogue.keys)
        return [name for name in df.columns if name in source_cols]

    def _later_from_rows(self, fit: "GridFit") -> dict[str, Lookup]:
        df = fit.blocks.with_penalties(fit.with_second_effects(self.train, self.train))
        return effects.fit_residuals(
            df, [f"rating - {fit.slot_prediction(0, 2)}"], self.keys[2:], fit.penalties
        )

    def _later_from_counts(self, fit: "GridFit") -> dict[str, Lookup]:
        """Fit each later key's table by subtracting ``weight * earlier`` terms from each value's residual sum."""
        (lists_df, pair_counts), blocks, tables = self._counts, fit.blocks, {}
        partial_sums = grid_sums.compute_effect_sums(
            lists_df,
            self.train.select(*self.keys[2:]).schema,
            blocks.filled,
            blocks.width,
        )
        if self.has_hot_values:
            weighted_effects = blocks.each(
                f"n_ratings * `{effect_column_name(self.keys[1])}`[{{slot}}]"
            )
            hot_sums = fit.with_hot_effects(self._count_hot_values()).withColumn(
                "earlier", weighted_effects
            )
            partial_sums = partial_sums.union(hot_sums.select(*partial_sums.columns))
        by_grain = partial_sums.groupBy("grain", *self.keys[2:], "block")
        effect_sums = blocks.each("sum(earlier[{slot}])")
        second_terms = checkpoint(
            by_grain.agg(lit(1.0).alias("weight"), effect_sums.alias("earlier"))
        )
        resid_sums = blocks.each("sum(resid_sum) - sum(weight * earlier[{slot}])")
        for grain, key in enumerate(self.keys[2:]):
            first_terms = blocks.repeat(
                pair_counts["first_n", key].withColumnRenamed("first_sum", "weight")
            )
            first_terms = first_terms.withColumn(
                "earlier", blocks.each("1 / (first_n + penalties[{slot}])")
            )
            other_terms = [second_terms.filter(col("grain") == grain)]
            for prev_key, table in tables.items():
                pairs_df = table.attach(
                    pair_counts[prev_key, key].withColumnRenamed("n_shared", "weight"),
                    "effects",
                )
                other_terms.append(
                    blocks.repeat(pairs_df).withColumn(
                        "earlier", blocks.part_of("effects")
                    )
                )
            terms = [
                first_terms,
                *(
                    df.withColumns({"n_shared": lit(0), "resid_sum": lit(0)})
                    for df in other_terms
                ),
            ]
            terms = [
                df.select(key, "block", "weight", "earlier", "n_shared", "resid_sum")
                for df in terms
            ]
            grouped = reduce(DataFrame.union, terms).groupBy(key, "block")
            sums_df = grouped.agg(
                F.sum("n_shared").alias("n_ratings"), resid_sums.alias("sums")
            )
            tables[key] = Lookup.store(
                _block_sums_to_effects(sums_df, key, blocks.filled), key
            )
        return tables

    @cached_property
    def _counts(self) -> list:
        jobs = (lambda: self.train_lists), self._count_pairs
        return run_concurrently(self.train.sparkSession, lambda job: job(), jobs)

    def _count_hot_values(self) -> DataFrame:
        """Count rows per hot second-key value and value of the later key at index ``grain``; the others are null."""
        hot_df = self.train.filter(is_hot_key()).withColumn(
            "grain", explode(array_of_exprs(map(str, range(len(self.keys[2:])))))
        )
        masked_keys = {
            key: when(col("grain") == grain, col(key))
            for grain, key in enumerate(self.keys[2:])
        }
        return count_ratings(
            hot_df.withColumns(masked_keys), self.keys[1], SALT, "grain", *masked_keys
        )

    def _count_pairs(self) -> dict[tuple[str, str], DataFrame]:
        """Count co-occurrences of each later key with the first key and with each preceding later key.

        First-key values with the same row count share a denominator, so they are grouped together.
        """
        columns = ("first_n", *self.keys[2:])
        pairs = list(combinations(columns, 2))
        counts_df = checkpoint(
            self.train.groupingSets(pairs, *columns).agg(
                grouping_id().alias("pair"),
                count("*").alias("n_shared"),
                expr("sum(rating - mu)").alias("resid_sum"),
                F.sum("first_sum").alias("first_sum"),
            )
        )
        bits = {
            column: 2**position for position, column in enumerate(reversed(columns))
        }
        grouping_ids = {
            pair: sum(bit for column, bit in bits.items() if column not in pair)
            for pair in pairs
        }
        return {
            pair: counts_df.filter(col("pair") == grouping_ids[pair]) for pair in pairs
        }


@dataclass(frozen=True)
class GridFit:
    """Effects fitted at several penalties. Each ``later`` key has a lookup table with an ``effects`` array column.

    The second key's effects are computed on demand, unless ``second`` holds them for its non-hot values.
    """

    fitter: GridFitter
    penalties: tuple[float, ...]
    later: Mapping[str, Lookup] = field(default_factory=dict)
    second: DataFrame | None = None

    @cached_property
    def blocks(self) -> PenaltyBlocks:
        """The penalties split into blocks."""
        return PenaltyBlocks(self.penalties)

    def errors(
        self, depths: Iterable[int]
    ) -> tuple[int, dict[tuple[int, float], float | None]]:
        """Return the number of test rows evaluated and each model's RMSE, keyed by number of effects and penalty."""
        fitter, depths, slots = self.fitter, list(depths), range(self.blocks.width)
        if fitter.keys[1:] and self._broadcastable:
            block_errors = self._errors_of_lists(depths)
        elif (
            self.later
            and self.only(self.penalties[:PENALTIES_PER_BLOCK])._broadcastable
        ):
            # An extra pass is far cheaper than shuffling every test row with its effects at all penalties.
            halves = batched(self.penalties, math.ceil(len(self.penalties) / 2))
            (n_test, left_errors), (_, right_errors) = (
                self.only(half).errors(depths) for half in halves
            )
            return n_test, left_errors | right_errors
        else:
            block_errors = self._errors_of_rows(self._attached(), depths)
        n_test = 0
        errors = {
            (depth, penalty): None for depth in depths for penalty in self.penalties
        }
        for block, n_test, counts, totals in block_errors.collect():
            for depth, n_scored, depth_totals in zip(
                depths, counts, batched(totals, len(slots)), strict=True
            ):
                for penalty, total in zip(
                    self.penalties[block:], depth_totals, strict=False
                ):
                    errors[depth, penalty] = (
                        math.sqrt(total / n_test) if n_scored == n_test else None
                    )
        return n_test, errors

    def predict(self, **models: tuple[int, float]) -> DataFrame:
        """Add a prediction column to the test rows for each of a few models, given as (number of effects, penalty)."""
        fit = self.only(sorted({penalty for _, penalty in models.values()}))
        if fit.blocks.starts[1:]:
            raise ValueError(
                f"rows can be scored at up to {PENALTIES_PER_BLOCK} penalties at once"
            )
        slots = {
            name: (fit.penalties.index(penalty), depth)
            for name, (depth, penalty) in models.items()
        }
        return fit._attached().withColumns(
            {name: expr(fit.slot_prediction(*slot)) for name, slot in slots.items()}
        )

    def only(self, penalties: Sequence[float]) -> "GridFit":
        """Return this fit restricted to a subset of its penalties."""
        if tuple(penalties) == self.penalties:
            return self
        effect_exprs = [
            f"effects[{self.penalties.index(penalty)}]"
            for penalty in PenaltyBlocks(penalties).filled
        ]
        width_delta = len(effect_exprs) - len(self.blocks.filled)
        later = {
            key: table.with_column("effects", array_of_exprs(effect_exprs), width_delta)
            for key, table in self.later.items()
        }
        return GridFit(self.fitter, tuple(penalties), later)

    def at(self, penalty: float) -> EffectModel:
        """Return the model for one of the penalties, with a lookup table for every key."""
        fitter, fit = self.fitter, self.only([penalty])
        first_effects = array_of_exprs([f"resid_sum / (n_ratings + {double(penalty)})"])
        tables = {
            fitter.keys[0]: fitter.first_sums.with_column("effects", first_effects)
        }
        for key in fitter.keys[1:2]:
            second_df = fit._ordinary_effects(fitter.train).drop(SALT)
            tables[key] = Lookup.store(
                (
                    second_df.union(fit._hot_effects())
                    if fitter.has_hot_values
                    else second_df
                ),
                key,
            )
        return PenaltyPath(fitter.mu, fit.penalties, tables | fit.later).at(penalty)

    def with_second_stored(self) -> "GridFit":
        """Return this fit with the second key's non-hot effects materialized, so later uses don't recompute them."""
        return replace(
            self,
            second=self.fitter.layout.store(
                self._ordinary_effects(self.fitter.train), "effects"
            ),
        )

    def slot_prediction(self, slot: int, n_effects: int) -> str:
        """Build the SQL prediction for the penalty at ``slot`` in a row's block. Effects must already be joined."""
        keys = self.fitter.keys[:n_effects]
        second_terms = (f"`{effect_column_name(key)}`[{slot}]" for key in keys[1:2])
        later_terms = (
            f"`{effect_column_name(key)}`[block + {slot}]" for key in keys[2:]
        )
        return f"({' + '.join(['mu', f'first_sum / (first_n + penalties[{slot}])', *second_terms, *later_terms])})"

    def with_second_effects(
        self, df: DataFrame, train: DataFrame, are_narrow: bool = True
    ) -> DataFrame:
        """Join the second key's effects, one output row per ``block``. ``train`` must cover that key's values."""
        layout = self.fitter.layout
        effect_cols = (
            "block",
            col("effects").alias(effect_column_name(self.fitter.keys[1])),
        )
        non_hot_effects = self._ordinary_effects(train).select(
            layout.key, SALT, *effect_cols
        )
        if self.blocks.starts[1:]:
            joined_df = layout.extended(
                df.filter(~is_hot_key()), non_hot_effects, are_narrow
            )
        else:
            joined_df = layout.attached(df.filter(~is_hot_key()), non_hot_effects)
        if not self.fitter.has_hot_values:
            return joined_df
        return joined_df.unionByName(self.with_hot_effects(df))

    def with_hot_effects(self, df: DataFrame) -> DataFrame:
        """Filter to hot-key rows and broadcast-join the second key's effects, one output row per ``block``."""
        key = self.fitter.keys[1]
        hot_effects = self._hot_effects().select(
            col(key).alias("_key"),
            "block",
            col("effects").alias(effect_column_name(key)),
        )
        return (
            df.filter(is_hot_key())
            .join(broadcast(hot_effects), expr(f"`{key}` <=> _key"), "left")
            .drop("_key")
        )

    @property
    def _broadcastable(self) -> bool:
        return all(table.broadcastable for table in self.later.values())

    def _errors_of_rows(self, joined_df: DataFrame, depths: Sequence[int]) -> DataFrame:
        """Aggregate squared errors per block, in the column order of ``grid_sums.compute_error_sums``."""
        keys = self.fitter.keys
        slots = range(self.blocks.width)
        is_known = [
            "first_n IS NOT NULL",
            *(f"`{effect_column_name(key)}` IS NOT NULL" for key in keys[1:]),
        ]
        is_warm = " AND ".join(
            condition
            for key, condition in zip(keys, is_known, strict=True)
            if key in MOVIE_AND_USER_KEYS
        )
        n_scored = array_of_exprs(
            f"count(rating - {self.slot_prediction(0, depth)})" for depth in depths
        )
        predictions = (
            self.slot_prediction(slot, depth) for depth in depths for slot in slots
        )
        sums = array_of_exprs(
            f"sum(pow(rating - {prediction}, 2))" for prediction in predictions
        )
        return (
            joined_df.filter(is_warm or "true")
            .groupBy("block")
            .agg(count("*"), n_scored, sums)
        )

    def _errors_of_lists(self, depths: Sequence[int]) -> DataFrame:
        """Like ``_errors_of_rows``, without replicating non-hot rows. The later keys' tables must be broadcastable."""
        fitter, blocks = self.fitter, self.blocks
        lists_df = fitter.layout.extended(
            fitter.as_lists(fitter.test, "test"), fitter.train_lists, are_narrow=True
        )
        later_tables = {
            key: table.frame.select(key, "effects").toArrow()
            for key, table in self.later.items()
        }
        is_required = [key in MOVIE_AND_USER_KEYS for key in fitter.keys]
        partial_sums = grid_sums.compute_error_sums(
            lists_df.select("train", "test"),
            later_tables,
            is_required,
            depths,
            blocks.filled,
            blocks.width,
        )
        if fitter.has_hot_values:
            hot_df = reduce(
                self._with_later,
                self.later,
                blocks.complete(self.with_hot_effects(fitter.test)),
            )
            partial_sums = partial_sums.union(self._errors_of_rows(hot_df, depths))
        n_scored = array_of_exprs(
            f"sum(n_scored[{index}])" for index in range(len(depths))
        )
        sums = array_of_exprs(
            f"sum(sums[{index}])" for index in range(len(depths) * blocks.width)
        )
        return partial_sums.groupBy("block").agg(F.sum("n_test"), n_scored, sums)

    def _with_later(self, df: DataFrame, key: str) -> DataFrame:
        return self.later[key].attach(df, col("effects").alias(effect_column_name(key)))

    def _attached(self) -> DataFrame:
        """Join all effects to the test rows, replicated per block. Shuffle joins run before the replication."""
        fitter = self.fitter
        if not fitter.keys[1:]:
            return self.blocks.repeat(fitter.test)
        broadcast_keys = {
            key for key, table in self.later.items() if table.broadcastable
        }
        df = reduce(
            self._with_later,
            (key for key in self.later if key not in broadcast_keys),
            fitter.test,
        )
        matched_train = fitter.layout.matching(
            fitter.train, fitter.test.filter(~is_hot_key())
        )
        df = self.with_second_effects(
            df, matched_train, are_narrow=len(broadcast_keys) == len(self.later)
        )
        return reduce(
            self._with_later, sorted(broadcast_keys), self.blocks.complete(df)
        )

    def _ordinary_effects(self, train: DataFrame) -> DataFrame:
        return (
            self._second_effects(train.filter(~is_hot_key()), SALT)
            if self.second is None
            else self.second
        )

    def _hot_effects(self) -> DataFrame:
        return self._second_effects(self.fitter.train.filter(is_hot_key()))

    def _second_effects(self, train: DataFrame, *salt_cols: str) -> DataFrame:
        grouped = self.blocks.repeat(train).groupBy(
            self.fitter.keys[1], *salt_cols, "block"
        )
        resid_template = (
            "sum(rating - mu) - sum(first_sum / (first_n + penalties[{slot}]))"
        )
        sums_df = grouped.agg(
            count("*").alias("n_ratings"),
            self.blocks.each(resid_template).alias("sums"),
        )
        regularized = self.blocks.each("sums[{slot}] / (n_ratings + penalties[{slot}])")
        return (
            self.blocks.with_penalties(sums_df)
            .withColumn("effects", regularized)
            .drop("sums", "penalties")
        )


def _block_sums_to_effects(
    sums_df: DataFrame, key: str, penalties: Sequence[float]
) -> DataFrame:
    """Concatenate each value's residual sums in block order and divide each by ``n_ratings`` plus its penalty."""
    ordered_sums = flatten(sort_array(collect_list(struct("block", "sums")))["sums"])
    penalty_grid = array_of_exprs(map(double, penalties))
    regularized = zip_with(
        ordered_sums,
        penalty_grid,
        lambda total, penalty: total / (col("n_ratings") + penalty),
    )
    return sums_df.groupBy(key, "n_ratings").agg(regularized.alias("effects"))
