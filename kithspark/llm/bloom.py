"""Bloom filter cascade: exact membership testing over a known universe of keys, as a single expression.

The first level contains the listed keys. The second contains the false positives of the first (unlisted
keys), the third those of the second (listed keys), and so on until a level has no false positives. A
key is listed if the first level that rejects it is even-numbered, counting from one. The cascade uses about
ten bits per listed key, regardless of key length, and is built and probed with built-in expressions only.
"""

import json
import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithspark.llm.storage import settle
from kithspark.plans.scratch import save_with_metrics

# Each level has a false positive rate of about 1 in 2 ** NUM_HASHES, so few levels are needed.
NUM_HASHES = 6
BITS_PER_KEY = NUM_HASHES / math.log(2)


def _required_cell_count(n_keys: int) -> int:
    return math.ceil(n_keys * BITS_PER_KEY / 64)


def _bit_positions(key: Column, level: int, n_cells: int) -> Column:
    seeds = range(level * NUM_HASHES, (level + 1) * NUM_HASHES)
    return F.array(
        *(F.pmod(F.xxhash64(F.lit(seed), key), F.lit(64 * n_cells)) for seed in seeds)
    )


def _might_contain(key: Column, level: int, bit_array: list[int]) -> Column:
    # The JSON is parsed once, during plan optimization; ``lit`` on the list would make a JVM call per element.
    bits = F.from_json(F.lit(json.dumps(bit_array)), "array<bigint>")

    def is_set(position: Column) -> Column:
        return (
            F.getbit(
                F.get(bits, F.shiftright(position, 6).cast("int")),
                (position % 64).cast("int"),
            )
            == 1
        )

    return F.forall(_bit_positions(key, level, len(bit_array)), is_set)


def _build_bit_array(keys: DataFrame, level: int, n_cells: int) -> list[int]:
    positions = keys.select(
        F.explode(_bit_positions(F.col("key"), level, n_cells)).alias("place")
    )
    nonzero_cells = positions.groupBy(F.expr("place div 64")).agg(
        F.expr("bit_or(shiftleft(1L, int(place % 64)))")
    )
    bit_array = [0] * n_cells
    for index, bits in nonzero_cells.collect():
        bit_array[index] = bits
    return bit_array


def bloom_filter(keys: DataFrame, n_keys: int, key: Column) -> Column:
    """Test ``key`` against a Bloom filter of the ``n_keys`` values in ``keys.key``. False positives are possible."""
    return _might_contain(
        key, 0, _build_bit_array(keys, 0, _required_cell_count(n_keys))
    )


@dataclass(frozen=True)
class BloomFilterCascade:
    """A cascade of Bloom filters, with each level's bit array stored as a list of 64-bit cells."""

    levels: list[list[int]]

    def contains(self, key: Column) -> Column:
        """Return whether ``key`` is listed. The result is exact for keys in the cascade's universe."""
        return reduce(
            lambda acc, level: _might_contain(key, level, self.levels[level]) & ~acc,
            reversed(range(len(self.levels))),
            F.lit(False),
        )


def build_cascade(universe: DataFrame, max_bytes: int) -> BloomFilterCascade | None:
    """Build a cascade from a universe of distinct, non-null ``key`` values, each with an ``is_listed`` flag.

    Returns None if the cascade would exceed ``max_bytes``. The size is checked before each level is collected.
    """
    universe, metrics = save_with_metrics(settle, universe, n=F.count_if("is_listed"))
    included = universe.filter("is_listed")
    excluded = universe.filter("NOT is_listed")
    levels = []
    while metrics["n"]:
        level = len(levels)
        n_cells = _required_cell_count(metrics["n"])
        if 8 * (sum(map(len, levels)) + n_cells) > max_bytes:
            return None
        levels.append(_build_bit_array(included, level, n_cells))
        false_positives = excluded.filter(
            _might_contain(F.col("key"), level, levels[-1])
        )
        false_positives, metrics = save_with_metrics(
            settle, false_positives, n=F.count("*")
        )
        included, excluded = false_positives, included
    return BloomFilterCascade(levels)
