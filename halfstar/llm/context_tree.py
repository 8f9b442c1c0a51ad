"""A byte-level context-tree weighting model, fitted level by level with Spark aggregations.

Based on Willems, Shtarkov and Tjalkens, "The Context-Tree Weighting Method: Basic Properties"
(1995). Each byte is modelled as eight binary decisions. A node is a context of preceding bytes plus
the bits of the current byte seen so far. It averages its own Krichevsky-Trofimov (KT) estimate with
the product over its children, whose contexts are one byte longer. The weights depend only on
counts, so the order of the texts does not matter. A node has at most 256 children, so there are no
hot grouping or join keys even when the corpus is skewed.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    explode,
    expr,
    greatest,
    lit,
    log,
    log1p,
    sequence,
)

from halfstar.llm.likelihood import UnitModel, count_units
from halfstar.llm.texts import (
    from_bytes,
    is_oversized_text,
    iter_chunk_bounds,
    to_bytes,
)
from halfstar.storage.scratch import materialize, materialize_with_metrics, tidies_up

# Never occurs in valid UTF-8. Used to left-pad contexts and as the end-of-text marker.
BOUNDARY_BYTE = 0xFF
MAX_DEPTH = 6
STIRLING_SHIFT = 8


def fit_context_tree(docs: DataFrame, is_train: Column, depth: int = 4) -> UnitModel:
    """Fit the model on all bytes of the texts where ``is_train`` is true, lowercasing A-Z.

    A unit is a byte or end-of-text marker together with the preceding ``depth`` bytes. Its
    probability mixes the estimates at all depths from 0 up, with the counts held fixed. Null text
    is treated as empty, and duplicate rows count separately. With no training data, every byte
    costs eight bits.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from 0 to {MAX_DEPTH}")
    tokenize = partial(_iter_units_by_chunk, depth=depth)
    counts, totals = materialize_with_metrics(
        count_units(docs, is_train, tokenize, "long"), n=F.sum("n_learned")
    )
    return UnitModel(tokenize, _with_probabilities(counts, depth), totals["n"] or 0)


def bits_per_byte(score: Column) -> Column:
    """Convert a text's score under this model to bits per byte, counting the end-of-text marker."""
    return -score["log10_p"] * math.log2(10) / score["n_units"]


def _iter_units_by_chunk(
    texts: pa.Array, depth: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield encoded units and their offsets, splitting oversized text into chunks.

    Each chunk uses the preceding bytes as context. Only the last includes the end-of-text marker.
    """
    if not is_oversized_text(texts):
        yield _encode_byte_contexts(texts, depth)
        return
    data, _ = to_bytes(texts)
    for start, end in iter_chunk_bounds(data):
        overlap = min(start, depth)
        chunk = data[start - overlap : end]
        units, _ = _encode_byte_contexts(
            from_bytes(chunk, np.array([0, len(chunk)])), depth
        )
        chunk_units = units[overlap : len(chunk) + (end == len(data))]
        yield chunk_units, np.array([0, len(chunk_units)])


def _encode_byte_contexts(texts: pa.Array, depth: int) -> tuple[pa.Array, np.ndarray]:
    """Pack each unit into an integer, with the most recent byte as the least significant."""
    data, offsets = to_bytes(pc.ascii_lower(texts))
    stream = np.insert(
        data, np.concatenate([np.zeros(7, int), offsets[1:]]), BOUNDARY_BYTE
    )
    offsets = offsets + np.arange(len(offsets))
    units = np.ndarray(offsets[-1], ">i8", stream, strides=1) & _context_mask(depth)
    for position in range(depth):
        indices_to_pad = (offsets[:-1] + position)[np.diff(offsets) > position]
        units[indices_to_pad] |= _context_mask(depth) ^ _context_mask(position)
    return pa.array(units), offsets


def _context_mask(depth: int) -> int:
    """Return a bit mask for the lowest byte of a unit or node plus ``depth`` context bytes."""
    return (1 << 8 * (depth + 1)) - 1


@tidies_up
def _with_probabilities(counts: DataFrame, depth: int) -> DataFrame:
    # A node's lowest byte is a sentinel 1 bit followed by the current byte's bits seen so far.
    bit_positions = counts.withColumn("place", explode(sequence(lit(0), lit(7))))
    decisions = bit_positions.selectExpr(
        *counts.columns,
        "(unit & ~255) | shiftright(256 + (unit & 255), place + 1) AS node",
        "getbit(unit, place) = 1 AS is_one",
    )
    leaves = decisions.groupBy("node").agg(
        expr("sum(if(is_one, 0, n_learned)) AS zeros"),
        expr("sum(if(is_one, n_learned, 0)) AS ones"),
    )
    bit_probs = _mix_path_probabilities(_compute_node_weights(leaves, depth))
    log10_p = expr("sum(log10(if(is_one, p_one, p_zero))) AS log10_p")
    return materialize(
        decisions.join(bit_probs, "node").groupBy(*counts.columns).agg(log10_p)
    )


def _compute_node_weights(leaves: DataFrame, depth: int) -> list[DataFrame]:
    """Return the nodes at each depth from 0, with their KT estimate's mixture weight in ``own``."""
    weighted = leaves.withColumns({"log_weighted": _log_kt_estimate(), "own": lit(1.0)})
    levels = [materialize(weighted)]
    log_estimate = col("log_estimate")
    log_split = col("log_split")
    log_sum = greatest(log_estimate, log_split) + log1p(
        exp(-F.abs(log_estimate - log_split))
    )
    for level in reversed(range(depth)):
        by_parent = levels[0].groupBy(
            col("node").bitwiseAND(_context_mask(level)).alias("node")
        )
        parents = by_parent.agg(
            F.sum("zeros").alias("zeros"),
            F.sum("ones").alias("ones"),
            F.sum("log_weighted").alias("log_split"),
        )
        weighted = parents.withColumn("log_estimate", _log_kt_estimate()).withColumns(
            {
                "log_weighted": log_sum - math.log(2),
                "own": 1 / (1 + exp(log_split - log_estimate)),
            }
        )
        levels.insert(0, materialize(weighted.drop("log_estimate", "log_split")))
    return levels


def _mix_path_probabilities(levels: list[DataFrame]) -> DataFrame:
    """Compute each leaf's bit probabilities by mixing the estimates along its path from the root.

    Each node contributes the fraction ``own`` of the remaining mixture weight, ``rest``.
    """

    def mix_level(nodes: DataFrame) -> DataFrame:
        return nodes.selectExpr(
            "node",
            "p_zero + rest * own * (zeros + 0.5D) / (zeros + ones + 1) AS p_zero",
            "p_one + rest * own * (ones + 0.5D) / (zeros + ones + 1) AS p_one",
            "rest * (1 - own) AS rest",
        )

    bit_probs = mix_level(
        levels[0].selectExpr("*", "0D AS p_zero", "0D AS p_one", "1D AS rest")
    )
    for level, children in enumerate(levels[1:]):
        children = children.withColumn(
            "parent", col("node").bitwiseAND(_context_mask(level))
        )
        bit_probs = mix_level(
            children.join(bit_probs.withColumnRenamed("node", "parent"), "parent")
        )
    return bit_probs


def _log_kt_estimate() -> Column:
    """Return the log Krichevsky-Trofimov probability of a node's ``zeros`` and ``ones`` counts."""
    zeros, ones = col("zeros"), col("ones")
    log_numerator = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
    return log_numerator - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma with Stirling's series, accurate to ten decimals for x >= 0.5.

    The series is evaluated at a shifted argument, then corrected with the gamma recurrence.
    """
    z = x + STIRLING_SHIFT
    z_squared = z * z
    series = (
        1 / 12 - (1 / 360 - (1 / 1260 - 1 / 1680 / z_squared) / z_squared) / z_squared
    ) / z
    rising_factorial = reduce(operator.mul, (x + i for i in range(STIRLING_SHIFT)))
    return (
        (z - 0.5) * log(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - log(rising_factorial)
    )
