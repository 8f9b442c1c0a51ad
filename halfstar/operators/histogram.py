"""Compute multiple equal-width histograms at once, including empty bins."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    sequence,
)

from halfstar.operators.frames import create_small_df, union_all
from halfstar.storage.scratch import materialize

# The bin width used when all values are equal, and the floating-point tolerance that keeps a
# value on a bin's upper edge inside that bin.
ZERO_RANGE_BIN_WIDTH = 0.1
EDGE_TOLERANCE = 1e-8


@dataclass(frozen=True)
class HistogramSpec:
    """A histogram of the numeric expression ``x`` over ``rows``, with an optional ``weight``."""

    name: str
    rows: DataFrame
    x: Column
    bins: int
    weight: str | None = None

    def __post_init__(self):
        if self.bins < 2:
            raise ValueError("a histogram needs at least two bins")

    def frequencies(self) -> DataFrame:
        """Return each distinct non-null ``x`` with its total weight ``n``."""
        total_weight = F.sum(self.weight) if self.weight else count("*")
        totals = self.rows.groupBy(self.x.cast("double").alias("x")).agg(
            total_weight.alias("n")
        )
        return totals.dropna().withColumn("chart", lit(self.name))


def compute_histograms(
    specs: Sequence[HistogramSpec], mean: str | None = None
) -> DataFrame:
    """Return one row per chart and bin: ``chart, bin, lower_edge, upper_edge, n``.

    Bins are closed on the right and centred on multiples of the width, which is the range
    divided by ``bins - 1``. A chart without values produces no rows. If given, ``mean`` names an
    additional column holding the mean of each chart's values.
    """
    frequencies = materialize(union_all(spec.frequencies() for spec in specs))
    num_bins = {spec.name: spec.bins for spec in specs}
    agg_exprs = (F.min("x"), F.max("x"), expr("sum(x * n) / sum(n)"))
    stats = frequencies.groupBy("chart").agg(*agg_exprs).collect()
    bin_layouts = create_small_df(
        frequencies.sparkSession,
        [
            (name, *_compute_bin_layout(low, high, num_bins[name]), high, avg)
            for name, low, high, avg in stats
        ],
        "chart STRING, origin DOUBLE, width DOUBLE, x DOUBLE, mean DOUBLE",
    )

    origin, width = col("origin"), col("width")
    bin_index = greatest(
        ceil((col("x") - origin) / width - EDGE_TOLERANCE) - 1, lit(0)
    ).cast("int")
    binned = frequencies.join(broadcast(bin_layouts.drop("x")), "chart").withColumn(
        "bin", bin_index
    )
    all_bins = bin_layouts.withColumn("bin", explode(sequence(lit(0), bin_index)))
    lower_edge = origin + col("bin") * width
    return (
        binned.unionByName(all_bins.withColumn("n", lit(0)))
        .groupBy(
            "chart",
            "bin",
            lower_edge.alias("lower_edge"),
            (lower_edge + width).alias("upper_edge"),
        )
        .agg(F.sum("n").alias("n"), *([F.max("mean").alias(mean)] if mean else []))
    )


def _compute_bin_layout(low: float, high: float, num_bins: int) -> tuple[float, float]:
    width = (high - low) / (num_bins - 1) if high > low else ZERO_RANGE_BIN_WIDTH
    return width / 2 + math.floor((low - width / 2) / width) * width, width
