"""Deterministic stratified holdout splits and cross-validation folds of exact size.

Rows are stratified by quantiles of a numeric label and ordered within each stratum by a hash
(``ticket``): the MD5 of the seed, a salt and the row's identity columns. The order therefore depends
only on the data, never on partitioning. The hashes are uniform, so their leading digits split a
stratum into evenly sized buckets. Bucket counts give each bucket's offset, so ranking only needs to
sort within buckets. A holdout split sorts only the bucket that contains the stratum's cutoff.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    isnull,
    lit,
    md5,
    row_number,
    struct,
    substring,
    unhex,
    when,
)

from halfstar.functions.integers import ceil_div
from halfstar.operators.frames import repeat_rows, create_small_df, spread
from halfstar.operators.joins import FactTable, LookupTable
from halfstar.operators.ordering import add_running_total
from halfstar.operators.quantiles import Distribution
from halfstar.session import map_concurrently
from halfstar.storage.scratch import materialize, materialize_with_metrics

MAX_QUANTILE_BREAKS = 5
ROWS_PER_BUCKET = 100_000
MIN_BUCKET_DIGITS = 2
# Up to this many rows, there are few enough buckets to sum their counts on the driver.
MAX_ROWS_FOR_LOCAL_SUMS = 400_000_000
# Only duplicate rows can make a bucket this many times larger than its target size.
SKEW_FACTOR = 4


@dataclass(frozen=True)
class SamplingSpec:
    """Parameters of a deterministic random order. Different salts give independent samples.

    The label must be a finite number. Rows with the same label and ``identity`` values are treated
    as duplicates. ``label_bounds`` is an optional hint of the label's range that saves a scan.
    """

    label: str
    identity: Sequence[str]
    salt: str
    seed: int = 1
    label_bounds: tuple[float, float] | None = None

    @property
    def ticket(self) -> Column:
        """The hexadecimal MD5 of ``seed|salt|identity...``, with nulls as empty strings."""
        fields = [coalesce(col(name).cast("string"), lit("")) for name in self.identity]
        return md5(concat_ws("|", lit(f"{self.seed}|{self.salt}"), *fields))

    @property
    def bucket_column(self) -> str:
        """The column in which an earlier split may have precomputed this spec's buckets."""
        return f"_{self.salt}_bucket_{self.seed}"


def rank_in_strata(rows: DataFrame, spec: SamplingSpec) -> DataFrame:
    """Add ``stratum``, ``stratum_size`` and ``draw_rank``, the 1-based rank within the stratum."""
    bucketed, size = _with_buckets(rows, spec)
    return _add_draw_rank(bucketed, spec, _compute_bucket_offsets(bucketed, size))


def holdout_size(stratum_size: Column, fraction: Fraction) -> Column:
    """Return ``stratum_size * fraction``, rounded up using exact integer arithmetic."""
    return ceil_div(stratum_size * fraction.numerator, fraction.denominator)


def flag_holdout(
    rows: DataFrame,
    spec: SamplingSpec,
    fraction: Fraction,
    later: Sequence[SamplingSpec] = (),
) -> DataFrame:
    """Add ``held_out``, true for the first ``fraction`` of each stratum, rounded up.

    The rows are materialized with their buckets, and the flag is a predicate on that table. The
    columns needed by the specs in ``later`` are precomputed in the same table and included in the
    result, so those splits don't have to materialize their own copy.
    """
    if not 0 < fraction <= 1:
        raise ValueError("the held-out share must lie above 0 and at most at 1")
    bucketed, size = _with_buckets(rows, spec, later)
    if spec.bucket_column not in rows.columns:
        position = struct("_metadata.file_name", "_metadata.row_index")
        bucketed = materialize(bucketed).withColumn("_position", position)
    rows_needed = holdout_size(col("stratum_size"), fraction) - col("_rows_before")
    offsets = _compute_bucket_offsets(bucketed, size).withColumn(
        "_missing", rows_needed
    )
    boundaries = offsets.filter("_missing BETWEEN 1 AND _size").collect()
    bucket = col("_bucket")
    boundary = _lookup_by_stratum(boundaries, lambda row: lit(row["_bucket"]))

    boundary_df = bucketed.filter(bucket == boundary)
    limit = _lookup_by_stratum(boundaries, lambda row: lit(row["_missing"]))
    is_selected = _is_in_first_n(boundary_df, spec, limit)
    is_held_out = when(bucket == boundary, is_selected).otherwise(bucket < boundary)
    split_df = bucketed.withColumn("held_out", is_held_out).drop("stratum", "_bucket")
    return split_df if later else split_df.drop("_position")


def _is_in_first_n(boundary_df: DataFrame, spec: SamplingSpec, limit: Column) -> Column:
    """Return a predicate for the first ``limit`` rows of each stratum's boundary bucket.

    ``boundary_df`` holds one bucket per stratum. If the cutoff row has duplicates, the stored
    ``_position`` breaks the tie. Every downstream scan re-evaluates this predicate, so it is kept
    to one comparison and one hash.
    """
    fields = [
        spec.ticket.alias("ticket"),
        col(spec.label).cast("double").alias("label"),
    ]
    sort_key = struct(*fields)
    key_counts = boundary_df.groupBy("stratum", sort_key.alias("key")).agg(
        count("*").alias("n")
    )
    excess = F.sum("n").over(Window.partitionBy("stratum").orderBy("key")) - limit
    cutoffs = (
        key_counts.withColumn("spare", excess)
        .filter("spare BETWEEN 0 AND n - 1")
        .collect()
    )
    if not any(cutoff.spare for cutoff in cutoffs):
        return sort_key <= _lookup_by_stratum(
            cutoffs, lambda cutoff: _struct_literal(cutoff.key)
        )

    def add_tiebreaker(cutoff: Row) -> Column:
        positions = boundary_df.filter(sort_key == _struct_literal(cutoff.key)).select(
            "_position"
        )
        if cutoff.spare:
            numbered, _ = add_running_total(
                materialize(positions), ["_position"], lit(1), "copy"
            )
            positions = numbered.filter(col("copy") == cutoff.n - cutoff.spare)
        last_position = _struct_literal(positions.agg(F.max("_position")).first()[0])
        return _struct_literal(cutoff.key).withField("_position", last_position)

    return struct(*fields, "_position") <= _lookup_by_stratum(cutoffs, add_tiebreaker)


def _lookup_by_stratum(
    rows: Sequence[Row], value_fn: Callable[[Row], Column]
) -> Column:
    """Return an expression that looks up a per-stratum constant in a single literal array."""
    values = {row.stratum: value_fn(row) for row in rows}
    return array(*[values.get(i, lit(None)) for i in range(MAX_QUANTILE_BREAKS)])[
        col("stratum")
    ]


def _struct_literal(row: Row) -> Column:
    return struct(*[lit(value).alias(name) for name, value in row.asDict().items()])


def assign_folds(rows: DataFrame, spec: SamplingSpec, folds: int) -> DataFrame:
    """Add ``stratum`` and ``fold``, assigning each stratum's rows to folds round-robin.

    Fewer strata are used if the table is too small to give every fold a row from every stratum.
    """
    if folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    bucketed, size = _with_buckets(rows, spec, rows_per_break=folds)
    fold = ((col("draw_rank") - 1) % folds + 1).cast("int")
    has_stored_buckets = spec.bucket_column in rows.columns
    ranked = _add_draw_rank(
        bucketed, spec, _compute_bucket_offsets(bucketed, size), has_stored_buckets
    )
    return ranked.select(*bucketed.drop("_bucket").columns, fold.alias("fold"))


def flag_cold_start(split_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``cold``, true for held-out rows with a key value that appears in no training row."""

    def build_cold_key_lookup(key: str) -> LookupTable:
        flags = split_df.groupBy(key).agg(bool_and("held_out").alias(f"_cold_{key}"))
        cold_keys, metrics = materialize_with_metrics(
            flags.filter(f"_cold_{key}"), null=bool_or(isnull(key))
        )
        # Every downstream scan repeats this join, so use the slower null-safe join only if needed.
        return LookupTable(cold_keys, [key], nullable=[key] if metrics["null"] else [])

    lookups = map_concurrently(split_df.sparkSession, build_cold_key_lookup, keys)
    is_cold = reduce(operator.or_, [col(f"_cold_{key}").isNotNull() for key in keys])
    if all(table.is_small() for table in lookups.values()):
        return (
            FactTable(split_df)
            .join(*lookups.values())
            .select(*split_df.columns, is_cold.alias("cold"))
        )
    # Only held-out rows can be cold, so avoid shuffling the training rows.
    holdout_df = FactTable(split_df.filter("held_out")).join(*lookups.values())
    train_df = split_df.filter(~col("held_out")).withColumn("cold", lit(False))
    return train_df.union(
        materialize(holdout_df.select(*split_df.columns, is_cold.alias("cold")))
    )


def _with_buckets(
    rows: DataFrame,
    spec: SamplingSpec,
    later: Sequence[SamplingSpec] = (),
    rows_per_break: int | None = None,
) -> tuple[DataFrame, int]:
    """Add ``stratum``, ``_bucket`` and the ``later`` specs' buckets; also return the row count."""
    distribution = Distribution.of(rows, spec.label, spec.label_bounds)
    num_breaks = MAX_QUANTILE_BREAKS
    if rows_per_break is not None:
        num_breaks = min(
            max(distribution.size // rows_per_break, 2), MAX_QUANTILE_BREAKS
        )
    breaks = sorted(
        set(
            distribution.quantiles(
                [Fraction(i, num_breaks - 1) for i in range(num_breaks)]
            )
        )
    )
    stratum = sum(
        ((col(spec.label) > edge).cast("int") for edge in breaks[1:-1]), lit(1)
    )

    num_digits = MIN_BUCKET_DIGITS
    while distribution.size > ROWS_PER_BUCKET * 16**num_digits:
        num_digits += 1
    missing_cols = {
        s.bucket_column: conv(substring(s.ticket, 1, num_digits), 16, 10).cast("long")
        for s in (*later, spec)
        if s.bucket_column not in rows.columns
    }
    hashed = spread(rows).withColumns(missing_cols) if missing_cols else rows
    bucketed = hashed.withColumnRenamed(spec.bucket_column, "_bucket")
    return bucketed.withColumn("stratum", stratum), distribution.size


def _compute_bucket_offsets(bucketed: DataFrame, size: int) -> DataFrame:
    """Return one row per bucket: ``stratum, _bucket, _size, _rows_before, stratum_size``.

    ``_rows_before`` is the bucket's offset within its stratum.
    """
    counts = bucketed.groupBy("stratum", "_bucket").agg(count("*").alias("_size"))
    if size <= MAX_ROWS_FOR_LOCAL_SUMS:
        count_rows = sorted(counts.collect())
        rows = [
            (*row, total)
            for row, total in zip(count_rows, accumulate(row[-1] for row in count_rows))
        ]
        schema = "stratum INT, _bucket BIGINT, _size BIGINT, _through BIGINT"
        running_totals = create_small_df(bucketed.sparkSession, rows, schema)
    else:
        order = ["stratum", "_bucket"]
        counts = materialize(counts)
        count_rows = counts.groupBy("stratum").sum("_size").collect()
        running_totals = materialize(
            add_running_total(counts, order, col("_size"), "_through")[0]
        )
    stratum_sizes = [
        sum(row[-1] for row in count_rows if row.stratum == i)
        for i in range(MAX_QUANTILE_BREAKS)
    ]
    stratum_offset = lit([0, *accumulate(stratum_sizes)]).cast("array<long>")[
        col("stratum")
    ]
    return running_totals.select(
        *counts.columns,
        (col("_through") - col("_size") - stratum_offset).alias("_rows_before"),
        lit(stratum_sizes)[col("stratum")].cast("long").alias("stratum_size"),
    )


def _add_draw_rank(
    bucketed: DataFrame,
    spec: SamplingSpec,
    offsets: DataFrame,
    has_stored_buckets: bool = False,
) -> DataFrame:
    hash_col = {"_ticket": unhex(spec.ticket)}
    keys = ["_bucket", "stratum"]
    window = Window.partitionBy(*keys).orderBy("_ticket", spec.label)
    if offsets.filter(col("_size") > SKEW_FACTOR * ROWS_PER_BUCKET).isEmpty():
        # With stored buckets the hash is only needed for sorting, so add it after the shuffle.
        partitioned = bucketed.repartition(*keys) if has_stored_buckets else bucketed
        numbered = partitioned.withColumns(hash_col).withColumn(
            "_place", row_number().over(window)
        )
    else:
        numbered = _row_number_by_counts(bucketed.withColumns(hash_col), window)
    offsets = (
        broadcast(offsets)
        if LookupTable(offsets, keys, few_keys=True).is_small()
        else offsets
    )
    return (
        numbered.join(offsets, keys, "left")
        .withColumn("draw_rank", col("_rows_before") + col("_place"))
        .drop("_ticket", "_bucket", "_place", "_size", "_rows_before")
    )


def _row_number_by_counts(bucketed: DataFrame, window: WindowSpec) -> DataFrame:
    """Compute ``row_number``, collapsing duplicates into one row with a count for the window."""
    num_copies = col("_copies")
    running_count = F.sum(num_copies).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    deduplicated = bucketed.groupBy(*bucketed.columns).agg(count("*").alias("_copies"))
    expanded = repeat_rows(
        deduplicated.withColumn("_ahead", running_count - num_copies),
        num_copies,
        "_copy",
    )
    return expanded.select(
        *bucketed.columns, (col("_ahead") + col("_copy")).alias("_place")
    )
