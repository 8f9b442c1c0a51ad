"""Filter and deduplicate a wide table with minimal shuffling, using a Bloom filter cascade.

The first filter holds the keys with rows to delete, so most rows miss it and are kept immediately.
The second holds the few retained keys that match the first, so most remaining rows miss it and are
dropped. Only rows that match both filters need an exact join. Based on Larisch et al., "CRLite"
(2017), with blocked filters (one word per key) as in Putze, Sanders and Singler, "Cache-, Hash- and
Space-Efficient Bloom Filters" (2007).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from halfstar.llm.rows import unpack_row, pack_row
from halfstar.operators.ordering import top_k
from halfstar.storage.scratch import materialize

KEYS_PER_WORD, BITS_PER_KEY = 5, 5
# Caps the broadcast size. An overfull filter sends more false positives to the exact join.
MAX_WORDS = 1 << 22


@dataclass(frozen=True)
class BloomFilter:
    """Blocked Bloom filter stored as up to ``size`` rows of a ``word`` index and its 64 ``bits``."""

    words: DataFrame
    size: int

    @classmethod
    def of(cls, keys: DataFrame) -> BloomFilter:
        """Build a filter from the ``key`` column."""
        size = min(keys.count() // KEYS_PER_WORD + 1, MAX_WORDS)
        words = keys.groupBy(_word_index(size).alias("word")).agg(
            bit_or(_bit_mask()).alias("bits")
        )
        return cls(materialize(words), size)

    def divide(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into those whose ``key`` might be in the filter and those definitely not."""
        probed = rows.withColumn("word", _word_index(self.size))
        probed = probed.join(broadcast(self.words), "word", "left")
        might_contain = coalesce("bits", lit(0)).bitwiseAND(_bit_mask()) == _bit_mask()
        return tuple(
            probed.filter(cond).select(*rows.columns)
            for cond in (might_contain, ~might_contain)
        )


def filter_and_deduplicate(
    rows: DataFrame, key: Column, key_decisions: DataFrame
) -> DataFrame:
    """Keep one arbitrary row, with all its columns, for each non-null ``key`` marked ``is_kept``.

    ``key_decisions`` must contain each key in ``rows`` exactly once, with its ``is_kept`` flag and
    its row count in ``copies``.
    """
    delete_filter = BloomFilter.of(key_decisions.filter("NOT is_kept OR copies > 1"))
    exception_keys = materialize(
        delete_filter.divide(key_decisions.filter("is_kept").select("key"))[0]
    )
    matched, unmatched = delete_filter.divide(rows.select(key.alias("key"), pack_row()))
    candidates, _ = BloomFilter.of(exception_keys).divide(matched)
    deduplicated = top_k(candidates, ["key"], ["key"], 1).join(exception_keys, "key")
    return unpack_row(unmatched.select("row").union(deduplicated.select("row")))


def _word_index(size: int) -> Column:
    return pmod(shiftright(xxhash64("key"), 6 * BITS_PER_KEY), lit(size))


def _bit_mask() -> Column:
    bit_positions = [
        f"int(shiftright(xxhash64(key), {6 * n}) & 63)" for n in range(BITS_PER_KEY)
    ]
    return expr(" | ".join(f"shiftleft(1L, {position})" for position in bit_positions))
