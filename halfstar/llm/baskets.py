"""Compress labelled token baskets of any size into short item baskets that yield the same rules.

Three steps shorten a basket without losing any rule that improves on its shorter sub-rules:

- Tokens that always co-occur are merged into one item, since a rule needs only one of them.
- A pure item (seen with only one label) gets its own basket, since no extension can improve on it.
- Where long baskets are still frequent, they are split into conditional baskets as in FP-growth:
  each item becomes the prefix (the ``stem`` column) of a basket of the more frequent items. Given
  a prefix, more tokens always co-occur or are pure, so the first two steps apply again.

Items are unique to their prefix, so a single FP-growth run can mine all baskets together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    bit_xor,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_if,
    explode,
    flatten,
    lit,
    md5,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from halfstar.operators.frames import union_all
from halfstar.operators.joins import lookup
from halfstar.storage.scratch import materialize, materialize_with_metrics

# Maximum items per frequent itemset, which bounds its number of subsets at 2 ** MAX_ITEMSET_SIZE.
MAX_ITEMSET_SIZE = 14
BASKET_COLUMNS = ("number", "label", "count")


def build_item_baskets(
    token_baskets: DataFrame, min_support: int
) -> tuple[DataFrame, DataFrame]:
    """Convert token baskets to item baskets with ``items`` and ``count`` columns.

    The input has distinct tokens in ``held``, plus ``label`` and ``count``. The label is appended
    as the last item of each output basket. A second DataFrame maps each ``item`` to its prefix
    items (``stem``) and its equivalent tokens (``choices``). Tokens that occur in fewer than
    ``min_support`` rows are dropped.
    """
    indexed = materialize(
        token_baskets.withColumn("number", monotonically_increasing_id())
    )
    postings = indexed.selectExpr(
        *BASKET_COLUMNS,
        "cast(array() AS array<string>) AS stem",
        "bigint(NULL) AS stem_total",
        "explode(held) AS token",
    )
    baskets, token_maps = [], []
    while True:
        token_maps.append(materialize(_merge_equivalent_tokens(postings, min_support)))
        basket_items = materialize(_collect_basket_items(postings, token_maps[-1]))
        oversized = basket_items.filter(size("mixed") > MAX_ITEMSET_SIZE).groupBy(
            "stem"
        )
        split_flags = oversized.agg((F.sum("count") >= min_support).alias("is_divided"))
        split_flags, metrics = materialize_with_metrics(
            split_flags, stems=count_if("is_divided")
        )
        basket_items = lookup(basket_items, split_flags, ["stem"])
        baskets.append(_to_baskets(basket_items))
        if not metrics["stems"]:
            break
        postings = materialize(
            _project_onto_longer_prefixes(
                basket_items.filter("is_divided"), token_maps[-1]
            )
        )
    items = (
        union_all(token_maps)
        .groupBy("item", "stem")
        .agg(collect_list("token").alias("choices"))
    )
    basket_counts = (
        union_all(baskets).groupBy("items").agg(F.sum("count").alias("count"))
    )
    return basket_counts, materialize(items)


def expand_rule_tokens(rules: DataFrame, items: DataFrame) -> DataFrame:
    """Expand rules with ``items`` and ``verdict`` columns into rules over ``tokens``.

    Returns one row for each way of choosing one token per item, including the prefix items.
    """

    def extend_combinations(acc: Column, choices: Column) -> Column:
        def append_token(token: Column) -> Column:
            return transform(acc, lambda tokens: array_append(tokens, token))

        return flatten(transform(choices, append_token))

    with_prefix = lookup(
        rules.withColumn("item", col("items")[0]), items.drop("choices"), ["item"]
    )
    rule_items = with_prefix.select(
        "items", "verdict", explode(concat("stem", "items")).alias("item")
    )
    by_rule = lookup(rule_items, items.drop("stem"), ["item"]).groupBy(
        "items", "verdict"
    )
    initial = array(array()).cast("array<array<string>>")
    token_sets = by_rule.agg(
        aggregate(collect_list("choices"), initial, extend_combinations).alias("sets")
    )
    token_rules = token_sets.select(explode("sets").alias("tokens"), "verdict")
    return token_rules.withColumn("tokens", sort_array("tokens"))


def _merge_equivalent_tokens(postings: DataFrame, min_support: int) -> DataFrame:
    """Map each frequent token to an ``item`` id hashed from its prefix and the baskets it is in.

    Tokens with the same support as their prefix add no information and are dropped.
    """
    token_stats = postings.groupBy("stem", "stem_total", "token").agg(
        F.sum("count").alias("total"),
        (F.min(xxhash64("label")) != F.max(xxhash64("label"))).alias("is_mixed"),
        *(
            bit_xor(xxhash64(lit(salt), "number")).alias(salt)
            for salt in ("left", "right")
        ),
    )
    item = md5(concat_ws(" ", "stem", F.hex("left"), F.hex("right"))).alias("item")
    informative = token_stats.filter(col("total") >= min_support).filter(
        "NOT total <=> stem_total"
    )
    return informative.select("stem", "token", item, "total", "is_mixed")


def _collect_basket_items(postings: DataFrame, token_map: DataFrame) -> DataFrame:
    """Collect the ``mixed`` items (by ascending support) and ``pure`` items per basket and prefix."""
    mixed = collect_set(when(col("is_mixed"), struct("total", "item")))
    pure = collect_set(when(~col("is_mixed"), col("item")))
    by_basket = lookup(postings, token_map, ["stem", "token"], "inner").groupBy(
        *BASKET_COLUMNS, "stem"
    )
    return by_basket.agg(sort_array(mixed).alias("mixed"), pure.alias("pure"))


def _to_baskets(basket_items: DataFrame) -> DataFrame:
    """Build labelled baskets. Split baskets emit only singletons; longer prefixes cover the rest."""

    def to_singletons(items_col: str) -> Column:
        return transform(items_col, lambda item: array(item))

    mixed = when(col("is_divided"), to_singletons("mixed.item")).otherwise(
        array("mixed.item")
    )
    baskets = basket_items.withColumn(
        "items", explode(concat(mixed, to_singletons("pure")))
    )
    labelled = array_append("items", col("label")).alias("items")
    return baskets.filter(size("items") > 0).select(labelled, "count")


def _project_onto_longer_prefixes(
    basket_items: DataFrame, token_map: DataFrame
) -> DataFrame:
    """Extend each basket's prefix by each item and emit the tokens of the more frequent items."""
    exploded = basket_items.select("*", posexplode("mixed").alias("place", "chosen"))
    projected = exploded.selectExpr(
        *BASKET_COLUMNS,
        "array_append(stem, chosen.item) AS stem",
        "chosen.total AS stem_total",
        "explode(slice(mixed.item, place + 2, size(mixed))) AS item",
    )
    return lookup(projected, token_map.select("item", "token"), ["item"], "inner").drop(
        "item"
    )
