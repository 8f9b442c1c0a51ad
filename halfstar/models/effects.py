"""Additive rating model: the global mean plus one regularized effect per factor."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    grouping,
    isnull,
    lit,
    when,
)

from halfstar.models.factors import STANDARD_FACTORS, Factor
from halfstar.operators.frames import create_small_df, union_all
from halfstar.operators.joins import (
    FactTable,
    LookupTable,
    get_broadcast_threshold,
    with_hot_key_salt,
)
from halfstar.operators.totals import deviation_sum, pooled_mean, aggregate_totals
from halfstar.storage.scratch import materialize, materialize_with_metrics
from halfstar.storage.tables import get_current_version, write_table

DEFAULT_LAMBDA = 5.0
MEAN = "mean"
EFFECT_BYTES = 8
# A difference below this fraction of the original value has lost too many digits to cancellation.
CANCELLATION_THRESHOLD = 1e-2


@dataclass(frozen=True)
class EffectModel:
    """A fitted additive model; ``mu`` is None if the training data was empty.

    ``effects`` maps each factor, in fitting order, to a table with the factor's column,
    ``n_ratings`` and ``effect``.
    """

    mu: float | None
    n_ratings: int
    lambdas: Mapping[Factor, float]
    effects: Mapping[Factor, DataFrame]

    @property
    def lam(self) -> float | None:
        """The lambda shared by all factors, or None if they differ."""
        lam, *others = set(self.lambdas.values())
        return None if others else lam

    @property
    def mean(self) -> Column:
        """The global mean ``mu`` as a literal column."""
        return lit(self.mu).cast("double")

    def sides(self, prefix: str = "") -> list[LookupTable]:
        """Return lookups that add ``<factor>_effect`` and ``<factor>_support``, null if unseen."""
        return _build_join_sides(self.effects, prefix)

    def attach(self, df: DataFrame, attributes: DataFrame | None = None) -> DataFrame:
        """Join the lookup tables from :meth:`sides` to ``df``.

        Effects for columns in ``attributes`` (see :func:`fit_model`) are added in the same join as
        the first effect, so they are null wherever the first effect is null.
        """
        if attributes is None:
            return FactTable(df).join(*self.sides())
        first, *others = self.sides()
        attribute_sides = [
            side for side in others if side.keys[0] in attributes.columns
        ]
        enriched_df = FactTable(
            first.table.join(attributes, list(first.keys), "left")
        ).join(*attribute_sides)
        sides = [side for side in others if side.keys[0] not in attributes.columns]
        sides.append(replace(first, table=materialize(enriched_df)))
        # Join the widest ID table after the other ID tables so that its columns are not shuffled.
        return FactTable(df).join(*sorted(sides, key=lambda side: side.few_keys))

    def stages(self, prefix: str = "") -> list[Column]:
        """Return cumulative predictions over :meth:`attach` output: ``mu``, then each added effect.

        A missing effect makes its stage and all later stages null.
        """
        effects = [col(f"{prefix}{factor.name}_effect") for factor in self.effects]
        return list(accumulate(effects, operator.add, initial=self.mean))

    def predict(self, df: DataFrame, attributes: DataFrame | None = None) -> DataFrame:
        """Join the effects and add an unclipped ``prediction``.

        If any factor value was unseen in training, all effects are ignored: the prediction falls
        back to ``mu`` and ``fell_back`` is true.
        """
        prediction = self.stages()[-1]
        return self.attach(df, attributes).withColumns(
            {
                "prediction": coalesce(prediction, self.mean),
                "fell_back": prediction.isNull(),
            }
        )

    def score(self, df: DataFrame, attributes: DataFrame | None = None) -> DataFrame:
        """Predict rated rows and add ``error``, the rating minus the prediction."""
        error = col("rating") - col("prediction")
        return self.predict(df, attributes).withColumn("error", error)

    def fitted_squares(
        self, df: DataFrame, attributes: DataFrame | None = None
    ) -> list[float]:
        """Return the sum of squared errors (SSE) of each of :meth:`stages` on training data ``df``.

        A factor value's residuals sum to ``effect * (n + lam)``, so its effect reduces the SSE by
        ``effect ** 2 * (n + 2 * lam)``. Rows are scored directly only for a near-perfect fit, where
        this subtraction loses precision.
        """
        deltas = [df.select(F.pow(col("rating") - self.mean, 2))] + [
            table.select(
                -F.pow("effect", 2) * (col("n_ratings") + 2 * self.lambdas[factor])
            )
            for factor, table in self.effects.items()
        ]
        stage_dfs = (
            delta.toDF("change").withColumn("at", lit(i))
            for i, delta in enumerate(deltas)
        )
        delta_by_stage = dict(
            union_all(stage_dfs).groupBy("at").sum("change").collect()
        )
        sse = list(
            accumulate(delta_by_stage.get(stage, 0.0) for stage in range(len(deltas)))
        )
        if sse[-1] >= CANCELLATION_THRESHOLD * sse[0]:
            return sse
        sse_aggs = [
            F.sum(F.pow(col("rating") - prediction, 2)) for prediction in self.stages()
        ]
        return list(self.attach(df, attributes).agg(*sse_aggs).first())

    def as_table(self) -> DataFrame:
        """Return effects as ``factor, factor_value, n_ratings, effect``; ``mu`` is factor 'mean'."""
        tables = [
            table.select(
                lit(factor.name).alias("factor"),
                col(factor.column).cast("string").alias("factor_value"),
                "n_ratings",
                "effect",
            )
            for factor, table in self.effects.items()
        ]
        return union_all(
            [*tables, self._header().drop("factors").filter("n_ratings > 0")]
        )

    def save(self, path: str) -> EffectModel:
        """Write the model as a table partitioned by factor and return the reloaded model.

        This is a single write, so a model at ``path`` is replaced only once the new one is complete.
        """
        header = self._header()
        tables = [
            table.withColumn("factor", lit(factor.name))
            for factor, table in self.effects.items()
        ]
        write_table(union_all([header, *tables]), path, partition_by=["factor"])
        return load_model(header.sparkSession, path)

    def _header(self) -> DataFrame:
        factors = [
            (*astuple(factor), float(lam)) for factor, lam in self.lambdas.items()
        ]
        return create_small_df(
            next(iter(self.effects.values())).sparkSession,
            [(MEAN, self.n_ratings, self.mu, factors)],
            "factor STRING, n_ratings BIGINT, effect DOUBLE, "
            "factors ARRAY<STRUCT<name: STRING, column: STRING, is_id: BOOLEAN, lam: DOUBLE>>",
        )


def load_model(spark: SparkSession, path: str) -> EffectModel:
    """Load the latest model saved at ``path``."""
    version_path = get_current_version(spark, path)
    header_df = spark.read.parquet(f"{version_path}/factor={MEAN}")
    header = header_df.first()

    def read_effect_table(factor: Factor) -> DataFrame:
        template_df = header_df.select(factor.column, "n_ratings", "effect")
        if not header.n_ratings:
            return template_df.limit(0)
        # Read with an explicit schema. The other columns are null and take no space, so pruning them
        # after the read would make Spark underestimate the size and broadcast an oversized table.
        return spark.read.schema(template_df.schema).parquet(
            f"{version_path}/factor={factor.name}"
        )

    lambdas = {Factor(*fields): lam for *fields, lam in header.factors}
    effects = {factor: read_effect_table(factor) for factor in lambdas}
    return EffectModel(header.effect, header.n_ratings, lambdas, effects)


def fit_model(
    df: DataFrame,
    lam: float = DEFAULT_LAMBDA,
    factors: Sequence[Factor] = STANDARD_FACTORS,
    attributes: DataFrame | None = None,
) -> EffectModel:
    """Fit each factor once, in order, on the ``rating`` residuals of the preceding factors.

    A factor value's effect is the sum of its residuals divided by (row count + ``lam``).

    ``attributes`` optionally provides columns keyed by the first factor, such as a movie's genres.
    They are joined together with the first effect, which avoids a separate join with the ratings.
    """
    return fit_with_lambdas(df, dict.fromkeys(factors, float(lam)), attributes)


def fit_with_lambdas(
    df: DataFrame, lambdas: Mapping[Factor, float], attributes: DataFrame | None = None
) -> EffectModel:
    """Fit a model like :func:`fit_model`, with a separate lambda for each factor.

    Once only coarse (non-ID) factors remain, the data is rolled up to one row per combination of
    their values. The standard model therefore scans the ratings three times: by movie, by user, and
    for the rollup. If one effect per rating would exceed the broadcast threshold, the last two
    share one scan and one shuffle.
    """
    if min(lambdas.values()) < 0:
        raise ValueError("lambda must not be negative")
    first, *remaining = lambdas
    totals = aggregate_totals(df, first.column)
    if attributes is not None:
        totals = totals.join(attributes, first.column, "left")
    totals, metrics = materialize_with_metrics(totals, n=F.sum("n"), mu=pooled_mean())
    mu = metrics["mu"]
    first_effects = _compute_shrunk_effects(
        totals.withColumn("residual", deviation_sum(mu)), lambdas[first]
    )
    effects = {first: first_effects.select(first.column, "n_ratings", "effect")}

    is_large = (metrics["n"] or 0) * EFFECT_BYTES > get_broadcast_threshold(
        df.sparkSession
    )
    if is_large and _is_id_then_coarse(remaining) and remaining[0].column in df.columns:
        id_factor = remaining.pop(0)
        joined = FactTable(with_hot_key_salt(df, [id_factor.column])).join(
            first.side(first_effects)
        )
        joined = joined.withColumn("residual", col("rating") - lit(mu) - col("effect"))
        effects[id_factor], rollup_df = _fit_and_roll_up(
            joined, id_factor, lambdas[id_factor], remaining
        )
        row_residuals = None
        residuals = FactTable(rollup_df)
    else:
        row_residuals = residuals = FactTable(
            _compute_first_residuals(df, mu, first.side(first_effects), remaining)
        )
    pending = {}
    while remaining:
        if (
            residuals is row_residuals
            and len(remaining) > 1
            and not any(f.is_id for f in remaining)
        ):
            residuals = FactTable(
                materialize(_aggregate_residuals(residuals, pending, remaining))
            )
            pending = {}
        factor = remaining.pop(0)
        effect_df = _compute_shrunk_effects(
            _aggregate_residuals(residuals, pending, [factor]), lambdas[factor]
        )
        effects[factor] = pending[factor] = materialize(effect_df)
    return EffectModel(mu, metrics["n"] or 0, lambdas, effects)


def _is_id_then_coarse(factors: Sequence[Factor]) -> bool:
    return (
        len(factors) > 1 and factors[0].is_id and not any(f.is_id for f in factors[1:])
    )


def _fit_and_roll_up(
    df: DataFrame, factor: Factor, lam: float, coarse_factors: Sequence[Factor]
) -> tuple[DataFrame, DataFrame]:
    """Return an ID factor's effects and the remaining residuals summed by ``coarse_factors``.

    All rows of an unsalted ID are in one partition, so a window computes its effect locally. A hot
    ID is salted across partitions, so it stays in the grouping key and its effect is subtracted
    after aggregation.
    """
    key = factor.column
    coarse_cols = [f.column for f in coarse_factors]
    window = Window.partitionBy(key, "_share")
    is_unsalted = isnull("_share")
    effect = F.sum("residual").over(window) / (count("*").over(window) + lam)
    tagged_df = df.select(
        key,
        *coarse_cols,
        "residual",
        when(is_unsalted, effect).alias("_explained"),
        when(~is_unsalted, col(key)).alias("_frequent"),
    )
    sums = tagged_df.groupingSets(
        [[key], ["_frequent", *coarse_cols]], key, "_frequent", *coarse_cols
    ).agg(
        grouping(key).alias("_is_cell"),
        count("*").alias("n"),
        *[F.sum(name).alias(name) for name in ("residual", "_explained")],
    )
    sums = materialize(sums)
    effect_df = _compute_shrunk_effects(
        sums.filter("_is_cell = 0").select(key, "n", "residual"), lam
    )

    hot_keys = sums.dropna(subset="_frequent").groupBy("_frequent")
    hot_keys = hot_keys.agg((F.sum("residual") / (F.sum("n") + lam)).alias("effect"))
    residual = col("residual") - coalesce("_explained", col("n") * col("effect"))
    rollup_df = sums.filter("_is_cell = 1").join(
        broadcast(hot_keys), "_frequent", "left"
    )
    rollup_df = rollup_df.groupBy(*coarse_cols).agg(
        F.sum("n").alias("n"), F.sum(residual).alias("residual")
    )
    return materialize(effect_df), materialize(rollup_df)


def _compute_first_residuals(
    df: DataFrame,
    mu: float | None,
    first_lookup: LookupTable,
    remaining: Sequence[Factor],
) -> DataFrame:
    """Subtract the mean and the first effect, materializing if that avoids a second shuffle."""
    residual = col("rating") - lit(mu) - col("effect")
    residuals = (
        FactTable(df)
        .join(first_lookup)
        .select(
            *[factor.column for factor in remaining],
            lit(1).alias("n"),
            residual.alias("residual"),
        )
    )
    return (
        residuals
        if first_lookup.is_small() or len(remaining) < 2
        else materialize(residuals)
    )


def _aggregate_residuals(
    residuals: FactTable,
    effects: Mapping[Factor, DataFrame],
    group_by: Sequence[Factor],
) -> DataFrame:
    """Subtract ``effects`` from rows that represent ``n`` ratings each, and sum by ``group_by``."""
    total_effect = sum((col(f"{factor.name}_effect") for factor in effects), lit(0.0))
    residual = col("residual") - col("n") * total_effect
    grouped = residuals.join(*_build_join_sides(effects)).groupBy(
        *[factor.column for factor in group_by]
    )
    return grouped.agg(F.sum("n").alias("n"), F.sum(residual).alias("residual"))


def _compute_shrunk_effects(sums: DataFrame, lam: float) -> DataFrame:
    effect = col("residual") / (col("n") + lam)
    return (
        sums.withColumn("effect", effect)
        .withColumnRenamed("n", "n_ratings")
        .drop("residual")
    )


def _build_join_sides(
    effects: Mapping[Factor, DataFrame], prefix: str = ""
) -> list[LookupTable]:
    sides = []
    for factor, table in effects.items():
        name = prefix + factor.name
        renames = {"effect": f"{name}_effect", "n_ratings": f"{name}_support"}
        sides.append(factor.side(table.withColumnsRenamed(renames)))
    return sides
