"""An additive model that is updated incrementally from each batch of ratings, without refitting.

The user and movie effect tables grow with the history, so a batch must not scan them in full. They
are kept in Spark's state store by a streaming aggregation with two inputs: the effects written by
earlier batches, and null placeholder rows for the IDs in new messages. The aggregation emits the
current effect for only the IDs in its input, and partial aggregation makes it robust to hot keys.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from halfstar.models.effects import EffectModel
from halfstar.models.factors import Factor
from halfstar.operators.frames import union_all
from halfstar.operators.joins import FactTable
from halfstar.streaming.sinks import ChangeLog, KeyedTable


class OnlineModel:
    """A fitted model plus the persisted per-batch updates to its effects.

    The residual sum can be recovered from an effect and its count, so a batch can add to it without
    rereading earlier ratings. The global mean stays fixed; the rating-year effect absorbs drift.
    """

    def __init__(self, start: EffectModel, folder: str):
        self._start = start
        self._tables = {
            factor: _open_effect_table(factor, effects, f"{folder}/{factor.name}")
            for factor, effects in start.effects.items()
        }

    def read(self) -> EffectModel:
        """Return the current model with all of its effects."""
        effects = {factor: table.read() for factor, table in self._tables.items()}
        return replace(self._start, effects=effects)

    def id_effects(self, ratings: DataFrame) -> DataFrame:
        """Return a stream of ``factor, id, n_ratings, effect`` covering each batch's known IDs.

        It reads the output of :meth:`learn`, so it must be run with ``feeds_itself=True``.
        """
        factor_streams = []
        for factor in filter(lambda factor: factor.is_id, self._tables):
            rows = union_all(
                [self._tables[factor].stream(), ratings.select(factor.column)]
            )
            key_cols = lit(factor.name).alias("factor"), col(factor.column).alias("id")
            factor_streams.append(
                rows.select(*key_cols, struct("n_ratings", "effect").alias("value"))
            )
        # Counts increase monotonically, so the max struct is the latest value.
        latest = (
            union_all(factor_streams)
            .groupBy("factor", "id")
            .agg(F.max("value").alias("value"))
        )
        return latest.select("factor", "id", "value.*").dropna(subset="n_ratings")

    def before(self, id_effects: DataFrame, batch_id: int) -> EffectModel:
        """Return the model prior to ``batch_id``, for the IDs in its :meth:`id_effects` rows."""

        def get_effects(factor: Factor) -> DataFrame:
            if not factor.is_id:
                return self._tables[factor].read(before=batch_id)
            factor_effects = id_effects.filter(col("factor") == factor.name)
            return factor_effects.select(
                col("id").alias(factor.column), "n_ratings", "effect"
            )

        return replace(
            self._start,
            effects={factor: get_effects(factor) for factor in self._tables},
        )

    def learn(self, ratings_with_effects: DataFrame, batch_id: int) -> None:
        """Update the effects from ratings already joined to the effects from :meth:`before`.

        Factors are updated in fitting order, each using the new effects of the preceding factors.
        """
        fact_table = FactTable(ratings_with_effects)
        updated_effects = {}
        for factor, table in self._tables.items():
            lam = self._start.lambdas[factor]
            partial_model = replace(self._start, effects=dict(updated_effects))
            residual = col("rating") - partial_model.stages("new_")[-1]
            old_count = coalesce(F.max(f"{factor.name}_support"), lit(0))
            old_sum = coalesce(F.max(f"{factor.name}_effect"), lit(0.0)) * (
                old_count + lam
            )
            new_count = old_count + count("*")
            effect = (old_sum + F.sum(residual)) / (new_count + lam)
            grouped = fact_table.join(*partial_model.sides("new_")).groupBy(
                factor.column
            )
            changes = grouped.agg(new_count.alias("n_ratings"), effect.alias("effect"))
            updated_effects[factor] = table.upsert(changes, batch_id)


def _open_effect_table(
    factor: Factor, start: DataFrame, path: str
) -> ChangeLog | KeyedTable:
    table_args = (
        start.sparkSession,
        path,
        start.schema.toNullable().toDDL(),
        [factor.column],
    )
    if factor.is_id:
        return ChangeLog(*table_args).starting_with(start)
    return KeyedTable(*table_args, initial=start, bucket_by=lit(0))
