"""Running totals, global row numbers and top-k per group without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id

from halfstar.operators.frames import create_small_df
from halfstar.storage.scratch import materialize


def add_running_total(
    frame: DataFrame, order: Sequence[Column | str], weight: Column, name: str
) -> tuple[DataFrame, int]:
    """Add the inclusive running sum of the integer ``weight``, and also return the grand total.

    Rows are range-partitioned and summed within each partition. Only one total per partition is
    collected to the driver, to compute the offsets of later partitions.
    """
    partitioned = frame.repartitionByRange(*order).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned)
    totals = sorted(partitioned.groupBy("_range").agg(F.sum(weight)).collect())
    offsets = [0, *accumulate(total for _, total in totals)]
    offsets_df = create_small_df(
        frame.sparkSession,
        zip([range_id for range_id, _ in totals], offsets),
        "_range INT, _offset BIGINT",
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Hash partitioning on the range ID would give some tasks several ranges and others none.
    repartitioned = partitioned.repartitionById(max(len(totals), 1), "_range")
    with_totals = repartitioned.join(broadcast(offsets_df), "_range").withColumn(
        name, col("_offset") + F.sum(weight).over(window)
    )
    return with_totals.drop("_range", "_offset"), offsets[-1]


def top_k(
    frame: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    name: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in column ``name``.

    Spark applies the limit in each map task before the shuffle, so even very large groups are cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return frame.withColumn(name, row_number).filter(col(name) <= k)
