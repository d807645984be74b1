"""A packed shuffle that co-locates equal hashes, for workloads with one hash per word of a corpus.

One Spark row per hash would cost several times the size of the hash itself. Instead, each row stores
everything that one chunk of text sends to one *shard* of the hashes, as packed arrays.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from kithspark.llm.words import counts_to_offsets, mix64, concat_ranges, run_start_mask

# Each shard is processed in memory, so the shard count scales with the corpus.
HASHES_PER_SHARD = 1_000_000
# Larger than the usual chunk size, to pack more hashes into each row.
SENDER_BYTES = 6 << 20
# Above this shard count each row would hold too few hashes, so a two-stage shuffle is used.
MAX_DIRECT_SHARDS = 100_000


def shard_count(n_hashes: float, min_shards: int) -> int:
    """Return the number of shards needed for ``n_hashes`` hashes, at least ``min_shards``."""
    return max(min_shards, int(n_hashes // HASHES_PER_SHARD) + 1)


class Exchange:
    """Shuffle hashes to ``n_shards`` shards, each hash with one 64-bit integer per named column.

    Map tasks call :meth:`scatter` to pack their hashes into rows of ``schema``, :meth:`deliver` groups
    the rows by shard in Spark, and each shard's task unpacks them with :meth:`gather`.
    """

    def __init__(self, n_shards: int, *columns: str):
        self.n_shards, self._columns = n_shards, columns
        # The first stage routes to a range of this many shards, and the second to offset ``place`` within it.
        self._range = math.isqrt(n_shards) if n_shards > MAX_DIRECT_SHARDS else None
        self.schema = _schema(*columns, "place") if self._range else _schema(*columns)

    def scatter(
        self, hashes: np.ndarray, *values: np.ndarray, by: np.ndarray | None = None
    ) -> pa.RecordBatch:
        """Pack the input into one row per non-empty shard, partitioning on ``by`` if given, else on the hash."""
        shard_ids = (
            (hashes if by is None else by.view(np.uint64)) % np.uint64(self.n_shards)
        ).view(np.int64)
        columns = dict(zip(self._columns, values, strict=True))
        if not self._range:
            return _pack(shard_ids, hashes, columns)
        # Salt senders across as many relays as the range has shards, so a relay holds one shard's worth of data.
        shard_offsets = shard_ids % self._range
        salt = int(mix64(hashes).sum()) % self._range
        return _pack(
            shard_ids - shard_offsets + salt, hashes, columns | {"place": shard_offsets}
        )

    def deliver(self, packed_df: DataFrame) -> GroupedData:
        """Group the rows produced by :meth:`scatter` by their destination ``shard``."""
        if self._range:
            packed_df = packed_df.groupBy("shard").applyInArrow(
                lambda held: self._relay(held), _schema(*self._columns)
            )
        return packed_df.groupBy("shard")

    def gather(self, shard: pa.Table) -> list[np.ndarray]:
        """Unpack a shard's rows into an array of hashes, followed by one array per column."""
        return _unpack(shard, *self._columns)

    def _relay(self, held: pa.Table) -> pa.Table:
        hashes, shard_offsets, *values = _unpack(held, "place", *self._columns)
        range_start = held["shard"][0].as_py() // self._range * self._range
        return pa.table(
            _pack(range_start + shard_offsets, hashes, dict(zip(self._columns, values)))
        )


def _schema(*columns: str) -> str:
    return ", ".join(
        [
            "shard int, hashes binary",
            *(f"{name}_base long, {name} binary" for name in columns),
        ]
    )


def _pack(
    shard_ids: np.ndarray, hashes: np.ndarray, columns: dict[str, np.ndarray]
) -> pa.RecordBatch:
    """Pack one row per shard, storing each column as deltas from its minimum in the smallest type that fits."""
    shard_ids = shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0)))
    order = np.argsort(shard_ids, kind="stable")
    starts = np.flatnonzero(run_start_mask(shard_ids[order]))

    def pack_column(values: np.ndarray) -> pa.Array:
        offsets = pa.py_buffer(np.append(starts, len(order)) * values.itemsize)
        buffers = [None, offsets, pa.py_buffer(values[order])]
        return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
            pa.binary()
        )

    packed_columns = {
        "shard": shard_ids[order[starts]].astype(np.int32),
        "hashes": pack_column(hashes),
    }
    for name, values in columns.items():
        base = values.min() if len(values) else 0
        deltas = (values - base).view(np.uint64)
        packed_columns[f"{name}_base"] = np.full(len(starts), base, np.int64)
        packed_columns[name] = pack_column(
            deltas.astype(np.min_scalar_type(deltas.max(initial=0)))
        )
    return pa.record_batch(packed_columns)


def _unpack(table: pa.Table, *columns: str) -> list[np.ndarray]:
    def concat_bytes(name: str, padding: bytes = b"") -> bytes:
        return b"".join([*table[name].to_numpy(), padding])

    counts = pc.binary_length(table["hashes"]).to_numpy().astype(np.int64) // 8
    row_indices = np.repeat(np.arange(len(counts)), counts)
    positions = concat_ranges(0, counts)
    result = [np.frombuffer(concat_bytes("hashes"), np.uint64)]
    for name in columns:
        sizes = pc.binary_length(table[name]).to_numpy()
        widths = sizes // counts
        data = concat_bytes(name, bytes(8))
        uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        masks = ~np.uint64(0) >> (64 - 8 * widths).view(np.uint64)
        deltas = (
            uint64_view[
                counts_to_offsets(sizes)[row_indices] + positions * widths[row_indices]
            ]
            & masks[row_indices]
        )
        result.append(
            deltas.view(np.int64) + table[f"{name}_base"].to_numpy()[row_indices]
        )
    return result


def find_duplicate_hashes(
    hashes: np.ndarray, *sort_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of duplicate hashes and, for each, the index of its first occurrence.

    Occurrences are ordered by ``sort_keys``, then by position. Most hashes are unique, so a fast sort
    on their high bits selects the few candidates that need the slower exact sort.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    indexed_hashes = np.sort(
        hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    )
    is_unique = run_start_mask(indexed_hashes | index_mask)
    is_unique[:-1] &= is_unique[1:].copy()
    candidates = (indexed_hashes[~is_unique] & index_mask).view(np.int64)
    candidates = candidates[
        np.lexsort([column[candidates] for column in (*reversed(sort_keys), hashes)])
    ]
    is_first = run_start_mask(hashes[candidates])
    return (
        candidates[~is_first],
        candidates[is_first][np.cumsum(is_first) - 1][~is_first],
    )
