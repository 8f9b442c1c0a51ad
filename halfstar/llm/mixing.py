"""Sample sources to match target mixture weights, with exact word budgets.

Each source's budget is split into full epochs and a remainder. To fill the remainder, documents are
ordered by hash and selected until their cumulative word count reaches it. Only keys and sizes go
through the range-partitioned sort, so a large source is spread across many tasks and the text is
never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    split,
    struct,
    when,
    xxhash64,
)

from halfstar.llm.texts import WORD_PATTERN
from halfstar.operators.joins import lookup
from halfstar.operators.ordering import add_running_total, top_k
from halfstar.storage.scratch import materialize, tidies_up

WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign a ``weight`` to each ``source`` round-robin, in code point order with nulls last."""
    sources_df = materialize(docs.select("source").distinct())
    numbered_df, _ = add_running_total(
        sources_df, [asc_nulls_last("source")], lit(1), "number"
    )
    weight_index = ((col("number") - 1) % len(weight_cycle)).cast("int")
    return numbered_df.select(
        "source", lit([float(w) for w in weight_cycle])[weight_index].alias("weight")
    )


@tidies_up
def plan_mix(
    docs: DataFrame, weights: DataFrame, scale: float, max_epochs: float, seed: int = 0
) -> DataFrame:
    """Compute how many words to sample from each ``doc_id, source, text`` row.

    The total budget, ``scale`` times the corpus word count, is allocated to sources by ``weight``.
    Each source is capped at ``max_epochs`` times its own word count, and the excess is
    redistributed to the others by weight. Returns ``doc_id, source, size, source_size``, the
    source's ``target`` and the word count ``taken``, which is ``epochs * size + extra``. The row's
    sampling ``key`` determines ``extra``. Per source, ``taken`` sums to the rounded target.

    A null source is treated like any other. Sources without a positive weight contribute nothing,
    and multiple weights for a source are summed. Null text has zero words. Duplicate rows are
    counted separately, null IDs are kept and other columns are ignored. The result is independent
    of row order and partitioning. Empty input returns no rows.
    """
    doc_sizes_df = docs.select(
        "doc_id",
        "source",
        _word_count("text").alias("size"),
        _sampling_key(seed).alias("key"),
        monotonically_increasing_id().alias("number"),
    )
    doc_sizes_df = materialize(doc_sizes_df)
    budgets_df = materialize(
        _compute_source_budgets(doc_sizes_df, weights, scale, max_epochs)
    )
    # "number" is only a tiebreaker, so that duplicate rows can span multiple range partitions.
    cumulative_df, _ = add_running_total(
        doc_sizes_df, ["source", "key", "number"], col("size"), "through"
    )
    preceding_words = col("through") - col("size") - col("source_start")
    extra_words = greatest(least(col("remainder") - preceding_words, "size"), lit(0))
    plan_df = _join_on_source(cumulative_df, budgets_df).withColumn(
        "extra", extra_words
    )
    sampled_words = expr("epochs * size + extra AS taken")
    return plan_df.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        sampled_words,
        "epochs",
        "extra",
        "key",
    )


def apply_mix(docs: DataFrame, plan_df: DataFrame, seed: int = 0) -> DataFrame:
    """Build the mixed corpus by repeating each row of ``docs`` as planned, keeping all columns.

    ``plan_df`` must come from :func:`plan_mix` with the same rows and seed. The document that
    exhausts a source's budget is truncated after its last sampled word. Documents with no words
    are dropped.
    """
    has_extra = col("extra") > 0
    cutoffs_df = plan_df.groupBy("source").agg(
        F.max("epochs").alias("epochs"),
        F.max(when(has_extra, col("key"))).alias("last_key"),
    )
    non_empty_df = docs.filter(col("text").rlike(WORD_PATTERN))
    keyed_df = non_empty_df.select(
        struct("*").alias("row"), "source", _sampling_key(seed).alias("key")
    )
    keyed_df = _join_on_source(keyed_df, materialize(cutoffs_df))
    n_copies = expr("epochs + if(key < last_key, 1, 0)").cast("int")
    full_docs_df = keyed_df.select(explode(array_repeat("row", n_copies)).alias("row"))

    # Duplicate rows share the cutoff key, so use the plan to get the word count for each copy.
    cutoff_docs_df = materialize(
        top_k(keyed_df.filter("key = last_key"), ["source"], ["key"], 1)
    )
    partial_docs_df = _join_on_source(
        plan_df.filter(has_extra).select("source", "key", "extra"),
        cutoff_docs_df,
        "key",
    )
    words = F.slice(split("row.text", WORD_END_PATTERN), 1, col("extra").cast("int"))
    is_truncated = col("extra") < _word_count("row.text")
    text = when(is_truncated, array_join(words, "")).otherwise(col("row.text"))
    return full_docs_df.union(
        partial_docs_df.select(col("row").withField("text", text))
    ).select("row.*")


def _word_count(text_col: str) -> Column:
    return coalesce(regexp_count(text_col, lit(WORD_PATTERN)), lit(0)).cast("long")


def _sampling_key(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "text")


def _join_on_source(df: DataFrame, table: DataFrame, *extra_keys: str) -> DataFrame:
    return lookup(df, table, ["source", *extra_keys], "inner", nullable=["source"])


def _compute_source_budgets(
    doc_sizes_df: DataFrame, weights: DataFrame, scale: float, max_epochs: float
) -> DataFrame:
    """Return each source's target as ``epochs`` and a ``remainder``, and its start word offset."""
    combined_df = doc_sizes_df.unionByName(
        weights.select("source", "weight"), allowMissingColumns=True
    )
    sources_df = combined_df.groupBy("source").agg(
        coalesce(F.sum("size"), lit(0)).alias("source_size"),
        greatest(F.sum("weight"), lit(0.0)).alias("weight"),
    )
    size = col("source_size")
    sources_df, total_words = add_running_total(
        materialize(sources_df), ["source"], size, "through"
    )
    cap = size * float(max_epochs)
    target = least(
        cap,
        col("weight") * _solve_words_per_weight(sources_df, cap, scale * total_words),
    )
    budget = least(F.round(target).cast("long"), floor(cap))
    divisor = greatest(size, lit(1))
    return sources_df.select(
        "source",
        "source_size",
        target.alias("target"),
        call_function("div", budget, divisor).alias("epochs"),
        (budget % divisor).alias("remainder"),
        (col("through") - size).alias("source_start"),
    )


def _solve_words_per_weight(
    sources_df: DataFrame, cap: Column, total_budget: float
) -> float:
    """Solve for the words per unit of weight by water-filling.

    Redistributes ``total_budget`` among uncapped sources until no more of them reach their cap.
    """
    rate = 0.0
    weighted_df = sources_df.filter(col("weight") > 0)
    while True:
        is_capped = cap <= col("weight") * rate
        capped_words, uncapped_weight = weighted_df.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, col("weight")))
        ).first()
        next_rate = (
            (total_budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            return rate
        rate = next_rate
