"""Stateful streaming operators that keep per-key state in the state store and emit only changes.

A batch reads state only for the keys it touches, so its cost is independent of the size of the
history. Messages are pre-aggregated within each task, so a hot user or user-movie pair does not
overload the task that owns its state.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import MapState

from halfstar.operators.frames import union_all

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# When a user rates a movie more than once, the rating that sorts highest on these fields is used.
RATING_PRECEDENCE = ("rated_at", "message_id", "rating")
# The contribution of a user's ``n`` messages to a movie's totals; null-user rows hold the totals.
RATING_COUNTS_SCHEMA = (
    "user_id BIGINT, movie_id BIGINT, n BIGINT, n_users BIGINT, stars DOUBLE"
)
SESSIONS_SCHEMA = (
    "user_id BIGINT, first_rated_at BIGINT, last_rated_at BIGINT, "
    "n_ratings BIGINT, n_movies BIGINT, mean_rating DOUBLE"
)
SLOT_TOTALS_SCHEMA = "first BIGINT, last BIGINT, n BIGINT, stars DOUBLE"


def track_rating_changes(messages: DataFrame, previous_counts: DataFrame) -> DataFrame:
    """Emit ``n``, ``rating`` and ``old`` counts per user-movie pair and movie with new messages.

    A user's current rating is the latest by ``rated_at`` (nulls are oldest), with ties broken by
    the highest ``message_id``. A streaming aggregation emits only new values, so the output of
    :func:`compute_updated_counts` for earlier batches is fed back in as the ``previous_counts``
    stream. The query must be run with ``feeds_itself=True``.
    """
    user_id_and_null = explode(array("user_id", lit(None))).alias("user_id")
    new = messages.select(
        user_id_and_null, "movie_id", struct(*RATING_PRECEDENCE).alias("message")
    )
    old = previous_counts.select(
        "user_id", "movie_id", struct("n", "n_users", "stars").alias("old")
    )
    # Counts increase monotonically, so the max ``old`` struct is the latest one.
    states = (
        union_all([new, old])
        .groupBy("user_id", "movie_id")
        .agg(
            count("message").alias("n"),
            F.max("message")["rating"].alias("rating"),
            F.max("old").alias("old"),
        )
    )
    return states.filter(col("n") > zeroifnull("old.n"))


def compute_updated_counts(changes: DataFrame) -> DataFrame:
    """Compute the ``RATING_COUNTS_SCHEMA`` rows for one batch of :func:`track_rating_changes`."""
    is_pair = isnotnull("user_id")

    def apply_deltas(name: str, current: Column) -> Column:
        old = zeroifnull(f"old.{name}")
        return F.sum(when(is_pair, current - old).otherwise(old)).alias(name)

    movie_totals = changes.groupBy("movie_id").agg(
        F.max("n").alias("n"),
        apply_deltas("n_users", lit(1)),
        apply_deltas("stars", col("rating")),
    )
    pair_exprs = "user_id", "movie_id", "n", "1L AS n_users", "rating AS stars"
    return union_all([changes.filter(is_pair).selectExpr(*pair_exprs), movie_totals])


def sessionize_ratings(messages: DataFrame, gap_seconds: int) -> DataFrame:
    """Sessionize each user's timestamped ratings and emit each batch's new or updated sessions.

    A gap longer than ``gap_seconds`` starts a new session. Sessions are keyed by ``user_id`` and
    ``first_rated_at``. If a session's start moves earlier or it is merged into another, its old key
    is retracted with a tombstone row whose other columns are null.
    """

    def preaggregate_slots(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        aggregations = [
            ("rated_at", "min"),
            ("rated_at", "max"),
            ([], "count_all"),
            ("rating", "sum"),
        ]
        for batch in batches:
            slots = pa.table(batch).group_by(["user_id", "slot"], use_threads=False)
            slots = slots.aggregate([*aggregations, ("movie_id", "distinct")])
            yield from slots.rename_columns(
                ["user_id", "slot", *_TimeSlot._fields[1:]]
            ).to_batches()

    slot = expr(
        f"rated_at div {gap_seconds} - int(rated_at % {gap_seconds} < 0) AS slot"
    )
    preaggregated = messages.select(
        "user_id", slot, "rated_at", "rating", "movie_id"
    ).mapInArrow(
        preaggregate_slots,
        f"user_id BIGINT, slot BIGINT, {SLOT_TOTALS_SCHEMA}, movies ARRAY<BIGINT>",
    )
    by_user = preaggregated.groupBy("user_id")
    return by_user.transformWithState(
        _SessionProcessor(gap_seconds), SESSIONS_SCHEMA, "Update", "None"
    )


class _TimeSlot(NamedTuple):
    """A time window as long as the session gap, so all of its ratings belong to the same session.

    A session's slots form a union-find tree linked by ``parent``. The root has no parent and holds
    the session's totals.
    """

    parent: int | None
    first: int = 0
    last: int = 0
    n: int = 0
    stars: float = 0.0
    movies: bytes = b""


class _SessionProcessor(StatefulProcessor):
    def __init__(self, gap_seconds: int):
        self.gap_seconds = gap_seconds

    def init(self, handle: StatefulProcessorHandle) -> None:
        value_schema = f"parent BIGINT, {SLOT_TOTALS_SCHEMA}, movies BINARY"
        self.state = handle.getMapState("slots", "slot BIGINT", value_schema)

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues
    ) -> Iterator[Row]:
        cache = _UserSlotCache(self.state)
        for _, slot_id, *totals, movies in rows:
            cache.add(
                slot_id,
                _TimeSlot(None, *totals, np.int64(movies).tobytes()),
                self.gap_seconds,
            )
        old_sessions, new_sessions = cache.save()
        for first in {old.first for old in old_sessions} - {
            new.first for new in new_sessions
        }:
            yield _to_session_row(key[0], first, None, None, None, None)
        for _, first, last, n, rating_sum, movies in new_sessions:
            yield _to_session_row(
                key[0], first, last, n, len(_ids(movies)), rating_sum / n
            )


class _UserSlotCache:
    """A write-back cache of one user's slots, each loaded lazily and written at most once."""

    def __init__(self, state: MapState):
        self.state, self.has_any = state, state.exists()
        self.stored: dict[int, _TimeSlot | None] = {}
        self.changed: dict[int, _TimeSlot] = {}

    def add(self, slot_id: int, new_slot: _TimeSlot, gap_seconds: int) -> None:
        """Merge new ratings with sessions within the gap, keeping the largest session's root."""
        neighbors = dict(
            filter(None, map(self._root, (slot_id - 1, slot_id, slot_id + 1)))
        )
        to_merge = {
            root: slot
            for root, slot in neighbors.items()
            if max(slot.first - new_slot.last, new_slot.first - slot.last)
            <= gap_seconds
        }
        root = max(to_merge, key=lambda root: to_merge[root].n, default=slot_id)
        _, starts, ends, counts, rating_sums, movies = zip(new_slot, *to_merge.values())
        distinct_movies = np.unique(_ids(b"".join(movies))).tobytes()
        self.changed |= dict.fromkeys([slot_id, *to_merge], _TimeSlot(root))
        self.changed[root] = _TimeSlot(
            None, min(starts), max(ends), sum(counts), sum(rating_sums), distinct_movies
        )

    def save(self) -> list[list[_TimeSlot]]:
        """Flush changes to the state store and return the affected sessions before and after."""
        for slot_id, slot in self.changed.items():
            self.state.updateValue((slot_id,), tuple(slot))
        versions = (map(self.stored.get, self.changed), self.changed.values())
        return [
            [slot for slot in slots if slot and slot.parent is None]
            for slots in versions
        ]

    def _root(self, slot_id: int) -> tuple[int, _TimeSlot] | None:
        if slot_id not in self.stored:
            exists = self.has_any and self.state.containsKey((slot_id,))
            self.stored[slot_id] = (
                _TimeSlot(*self.state.getValue((slot_id,))) if exists else None
            )
        slot = self.changed.get(slot_id) or self.stored[slot_id]
        return slot and (
            (slot_id, slot) if slot.parent is None else self._root(slot.parent)
        )


def _ids(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.int64)


def _to_session_row(*values: float | None) -> Row:
    return Row(*(column.split()[0] for column in SESSIONS_SCHEMA.split(",")))(*values)
