"""Bloom filter for pruning rows before a shuffle when the key set is too large to broadcast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithspark.plans.scratch import materialize

# This many keys per 64-bit cell gives a false positive rate of about 1%.
KEYS_PER_CELL = 4
BITS_PER_KEY = 3
# Caps the broadcast size. Exceeding capacity adds false positives but never causes false negatives.
MAX_CELLS = 1 << 21

_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))" for n in range(BITS_PER_KEY)
)


class BloomFilter:
    """A blocked Bloom filter over about ``n_keys`` values of one column, stored as a broadcast table."""

    def __init__(self, keys_df: DataFrame, n_keys: int):
        self._cell = f"pmod(shiftright(_hash, 32), {min(n_keys // KEYS_PER_CELL + 1, MAX_CELLS)})"
        hashes_by_cell = keys_df.select(F.xxhash64(keys_df[0]).alias("_hash")).groupBy(
            F.expr(f"{self._cell} AS _cell")
        )
        self._cells = materialize(
            hashes_by_cell.agg(F.expr(f"bit_or({_MASK}) AS _bits"))
        )

    def sift(self, df: DataFrame, key: Column) -> DataFrame:
        """Return rows whose key is in the filter, plus a few false positives. The key types must match."""
        might_contain = F.expr(f"_cell = {self._cell} AND ({_MASK}) & ~_bits = 0")
        hashed_df = df.withColumn("_hash", F.xxhash64(key))
        return hashed_df.join(F.broadcast(self._cells), might_contain).drop(
            "_hash", "_cell", "_bits"
        )
