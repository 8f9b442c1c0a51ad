"""Deduplicate to the latest record per key, and upsert changes using the same rule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc_nulls_last

from halfstar.operators.joins import can_broadcast
from halfstar.operators.ordering import top_k


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_cols`` values for each key; nulls rank lowest."""
    order = [desc_nulls_last(column) for column in order_cols]
    return top_k(df, keys, order, 1, "_place").drop("_place")


def upsert(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Merge ``changes`` into ``target``, which has one row per key. The merge is idempotent.

    If the changed keys are small enough to broadcast, unaffected target rows are not shuffled.
    """
    changed_keys = changes.select(*keys)
    if not can_broadcast(changed_keys):
        return get_latest_records(target.unionByName(changes), keys, order_cols)
    unchanged = target.join(broadcast(changed_keys), list(keys), "left_anti")
    matched = target.join(broadcast(changed_keys), list(keys), "left_semi")
    return unchanged.unionByName(
        get_latest_records(matched.unionByName(changes), keys, order_cols)
    )
