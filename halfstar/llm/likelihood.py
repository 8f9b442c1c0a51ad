"""Score full texts with models that assign a probability to each text unit, such as a word.

A model is a Spark table with one row per distinct unit in the corpus, so it grows with the corpus
and is never collected. A bounded number of frequent units is broadcast and summed during the scan.
All other units are counted per text and joined to the table, so the broadcast cutoff affects
performance but not the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    inline,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema

from halfstar.llm.rows import unpack_row
from halfstar.llm.texts import (
    WHITESPACE_BYTES,
    is_oversized_text,
    lengths_to_offsets,
    sanitised_text,
    split_into_chunks,
    slices,
    split_words,
)
from halfstar.operators.joins import lookup
from halfstar.storage.scratch import materialize, materialize_with_metrics

COUNT_COLUMNS = ["unit", "n_all", "n_learned"]
TOTAL_COLUMNS = ("n_units", "n_known", "log10_p")
TALLY_UNITS, SCORING_BYTES = 800_000, 1_500_000
BINS_PER_DOUBLING = 4
MAX_BROADCAST_UNIT_BYTES = 64

# Yields the flattened units of a slice of texts (at least one per text) and each text's offset into
# them. A long text is yielded one chunk at a time.
Splitter = Callable[[pa.Array], Iterator[tuple[pa.Array, np.ndarray]]]


@dataclass(frozen=True)
class UnitModel:
    """A fitted probability model over text units.

    ``table`` has the columns ``unit, n_all, n_learned, log10_p``. The ``n_learned`` field is the
    sum of that column, i.e. the total number of units in the training texts.
    """

    split: Splitter
    table: DataFrame
    n_learned: int


def count_units(
    docs: DataFrame, is_train: Column, splitter: Splitter, unit_type: str
) -> DataFrame:
    """Count each ``unit`` across all texts and across those where ``is_train`` is true."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, train_flags in (batch.columns for batch in batches):
            for in_train in (True, False):
                mask = pc.equal(train_flags, in_train)
                subset = texts if mask.true_count == len(texts) else texts.filter(mask)
                for units, counts in _iter_unit_counts(subset, splitter):
                    yield pa.record_batch(
                        [units, counts, counts * in_train], COUNT_COLUMNS
                    )

    texts = docs.select(
        sanitised_text().alias("text"), is_train.eqNullSafe(True).alias("learn")
    )
    partial_counts = texts.mapInArrow(
        count_partition, f"unit {unit_type}, n_all long, n_learned long"
    )
    return partial_counts.groupBy("unit").sum("n_all", "n_learned").toDF(*COUNT_COLUMNS)


def _iter_unit_counts(
    texts: pa.Array, splitter: Splitter
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield distinct units and their counts, for one bounded batch of the texts at a time."""
    partial_counts = []
    for units, _ in (
        chunk for text_slice in slices(texts) for chunk in splitter(text_slice)
    ):
        if pa.types.is_integer(units.type):
            distinct, counts = np.unique(units.to_numpy(), return_counts=True)
        else:
            distinct, counts = pc.value_counts(units).flatten()
        partial_counts.append(pa.table({"unit": distinct, "n": counts}))
        if sum(map(len, partial_counts)) >= TALLY_UNITS:
            yield _merge_counts(partial_counts)
            partial_counts = []
    if partial_counts:
        yield _merge_counts(partial_counts)


def _merge_counts(partial_counts: list[pa.Table]) -> tuple[pa.Array, np.ndarray]:
    merged = pa.concat_tables(partial_counts)
    if len(partial_counts) > 1:
        merged = merged.group_by("unit", use_threads=False).aggregate([("n", "sum")])
    return merged["unit"].combine_chunks(), merged.drop_columns("unit")[0].to_numpy()


def fit_unigrams(docs: DataFrame, is_train: Column) -> UnitModel:
    """Fit a word unigram model, with A-Z lowercased and one end-of-sequence (EOS) token per text.

    With additive smoothing, a token seen c times among N training tokens, V of them distinct, has
    probability (c + 0.5) / (N + 0.5 * (V + 1)).
    """
    count = col("n_learned")
    counts, metrics = materialize_with_metrics(
        count_units(docs, is_train, _split_words_with_eos, "string"),
        n=F.sum(count),
        v=count_if(count > 0),
    )
    n_learned = metrics["n"] or 0
    log10_p = log10((count + 0.5) / (n_learned + 0.5 * (metrics["v"] + 1)))
    return UnitModel(
        _split_words_with_eos, counts.withColumn("log10_p", log10_p), n_learned
    )


def _split_words_with_eos(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Split texts into words. The EOS token is the empty string produced by appending a space."""
    if is_oversized_text(texts):
        chunks = map(
            split_words, split_into_chunks(texts, WHITESPACE_BYTES, bytes.lower)
        )
        yield from (
            (words, np.array([0, len(words)])) for words, _ in chunks if len(words)
        )
        texts = pa.array([""])
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), "", " "
    )
    word_lists = pc.ascii_split_whitespace(padded)
    offsets = word_lists.offsets.to_numpy()
    keep_mask = pc.binary_length(word_lists.values).to_numpy() > 0
    keep_mask[offsets[1:] - 1] = True
    yield word_lists.values.filter(keep_mask), lengths_to_offsets(keep_mask)[offsets]


def score_texts(
    docs: DataFrame, models: Mapping[str, UnitModel], max_broadcast_units: int = 300_000
) -> DataFrame:
    """Replace ``text`` with one ``n_units, n_known, log10_p`` struct per model, named after it.

    The models must have been fitted on ``docs``; to score texts without training on them, fit with
    ``is_train`` false for those rows. Known units are those that occur in a training text. A null
    text is treated as empty. Each row is scored independently, so duplicate rows are preserved.
    Other columns are kept unless they share a model's name. An empty input returns no rows. Long
    texts are scored in chunks that Spark aggregates, so a task needs little memory beyond the text
    itself.
    """
    sc = docs.sparkSession.sparkContext
    scorers = {
        f"{name}_part": (
            model.split,
            sc.broadcast(_collect_frequent_units(model.table, max_broadcast_units)),
        )
        for name, model in models.items()
    }
    row = struct("*").withField("text", lit("")).alias("row")
    indexed = docs.select(
        monotonically_increasing_id().alias("number"), row, sanitised_text()
    )
    null_scores = {
        column: _null_partial_score(model)
        for column, model in zip(scorers, models.values())
    }
    schema = (
        indexed.select("number", "row").withColumns(null_scores).schema.toNullable()
    )
    arrow_schema = to_arrow_schema(schema)

    def build_batch(row_ids: pa.Array, column: str, values: pa.Array) -> pa.RecordBatch:
        nulls = {
            field.name: pa.nulls(len(row_ids), field.type) for field in arrow_schema
        }
        return pa.record_batch({**nulls, "number": row_ids, column: values}).cast(
            arrow_schema
        )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row_ids, rows, texts in (batch.columns for batch in batches):
            yield build_batch(row_ids, "row", rows)
            for text_slice in slices(texts, SCORING_BYTES):
                slice_ids = row_ids[: len(text_slice)]
                row_ids = row_ids[len(text_slice) :]
                for column, (splitter, frequent) in scorers.items():
                    for units, offsets in splitter(text_slice):
                        yield build_batch(
                            slice_ids,
                            column,
                            _compute_partial_scores(units, offsets, frequent.value),
                        )

    staged = materialize(indexed.mapInArrow(score_partition, schema))
    scored = staged.where(col("row").isNotNull()).select("number", "row")
    for column, model in zip(scorers, models.values()):
        partials = staged.select("number", f"{column}.*").dropna(subset="n_units")
        scored = scored.join(
            _aggregate_scores(partials, model).withColumnRenamed("totals", column),
            "number",
        )
    return unpack_row(scored, **dict(zip(models, map(col, scorers)))).drop("text")


def _null_partial_score(model: UnitModel) -> Column:
    """Return a null literal with the struct type produced by :func:`_compute_partial_scores`."""
    rare_type = f"array<struct<unit: {dict(model.table.dtypes)['unit']}, times: long>>"
    return lit(None).cast(
        f"struct<n_units: long, n_known: long, log10_p: double, rare: {rare_type}>"
    )


def _compute_partial_scores(
    units: pa.Array, offsets: np.ndarray, frequent: pa.Table
) -> pa.StructArray:
    """For each text or chunk, sum over the frequent units and count each distinct ``rare`` unit."""
    lookup_indices = (
        pc.index_in(units, frequent["unit"].combine_chunks()).fill_null(-1).to_numpy()
    )

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(np.append(values, 0)[lookup_indices], offsets[:-1])

    rare_positions = np.flatnonzero(lookup_indices < 0)
    rare_units = units.take(rare_positions)
    text_indices = offsets.searchsorted(rare_positions, "right") - 1
    keys = text_indices << 32 | pc.rank(rare_units, tiebreaker="dense").to_numpy().view(
        np.int64
    )
    _, first_indices, counts = np.unique(keys, return_index=True, return_counts=True)
    rare_counts = pa.record_batch(
        {"unit": rare_units.take(first_indices), "times": counts}
    ).to_struct_array()
    fields = {
        "n_units": np.diff(offsets),
        "n_known": sum_per_text(frequent["n_learned"].to_numpy() > 0),
        "log10_p": sum_per_text(frequent["log10_p"].to_numpy()),
        "rare": pa.ListArray.from_arrays(
            text_indices[first_indices].searchsorted(range(len(offsets))), rare_counts
        ),
    }
    return pa.record_batch(fields).to_struct_array()


def _aggregate_scores(partials: DataFrame, model: UnitModel) -> DataFrame:
    """Sum the partial scores and rare-unit scores into ``totals`` for each row id (``number``)."""
    rare_units = partials.select("number", inline("rare"))
    rare_scores = lookup(
        rare_units, model.table.drop("n_all"), ["unit"], "inner"
    ).selectExpr("number", "0L", "if(n_learned > 0, times, 0)", "times * log10_p")
    totals = struct(*(F.sum(name).alias(name) for name in TOTAL_COLUMNS)).alias(
        "totals"
    )
    return (
        partials.select("number", *TOTAL_COLUMNS)
        .union(rare_scores)
        .groupBy("number")
        .agg(totals)
    )


def _collect_frequent_units(table: DataFrame, limit: int) -> pa.Table:
    """Collect at most ``limit`` short, frequent units, using a histogram to avoid a sort."""
    short_units = table.where(
        octet_length(col("unit").cast("string")) <= MAX_BROADCAST_UNIT_BYTES
    )
    frequency_bin = floor(log2("n_all") * BINS_PER_DOUBLING)
    histogram = sorted(
        short_units.groupBy(frequency_bin).count().collect(), reverse=True
    )
    cumulative = np.cumsum([size for _, size in histogram])
    cutoff_bin = max(
        (bin_id for (bin_id, _), n in zip(histogram, cumulative) if n > limit),
        default=-1,
    )
    return short_units.where(frequency_bin > cutoff_bin).drop("n_all").toArrow()
