"""Pack tokenized pieces into training sequences using Karmarkar-Karp multiway differencing.

Pieces are hash-partitioned into batches of a few thousand, so each batch has the corpus's length
distribution and batch size is independent of corpus size. Each batch is split into windows (bins) of
nearly equal load. Windows that fit are closed, and the rest are split into more windows until all fit.

Some lengths, such as those just over half the capacity, cannot fill a window in any combination. Only
then are pieces split: the least loaded windows are removed and their tokens fill the gaps in the others.
"""

import heapq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kithspark.llm.storage import settle
from kithspark.llm.tokens import ID_BYTES
from kithspark.llm.words import counts_to_offsets, run_start_mask
from kithspark.plans.parallel import repartition_by_keys
from kithspark.plans.scratch import save_with_metrics

# A sequence id is the batch number shifted left by this many bits, plus the sequence's index in the batch.
BATCH_SHIFT = 24
# Close windows only when at least this fraction of them fit, to limit the number of passes per batch.
MIN_FITTING_SHARE = 0.2


def partition_by_differencing(
    lengths: list[int], n_windows: int
) -> tuple[np.ndarray, int]:
    """Balance lengths across ``n_windows``; return each length's window index and the maximum load.

    Each length starts as its own partial partition. The two most imbalanced partitions are merged,
    pairing the lightest windows of one with the heaviest of the other, until one remains. Only non-empty
    windows are stored, in a heap, so the cost of a merge scales with the smaller partition.
    """
    parents = list(range(len(lengths)))
    partitions = [
        (-length, piece, length, [(length, piece)])
        for piece, length in enumerate(lengths)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        (_, partition_id, load_a, a), (_, _, load_b, b) = heapq.heappop(
            partitions
        ), heapq.heappop(partitions)
        smaller, larger = sorted((a, b), key=len)
        max_load = max(load_a, load_b)
        # Each side's empty windows pair with the other's heaviest, so only the remaining ones need merging.
        overlap = range(len(smaller) + len(larger) - n_windows)
        from_smaller = [heapq.heappop(smaller) for _ in overlap]
        from_larger = [heapq.heappop(larger) for _ in overlap]
        for (load, piece), (other_load, other_piece) in zip(
            from_smaller, reversed(from_larger)
        ):
            parents[piece] = other_piece
            smaller.append((load + other_load, other_piece))
            max_load = max(max_load, load + other_load)
        for window in smaller:
            heapq.heappush(larger, window)
        min_load = larger[0][0] if len(larger) == n_windows else 0
        heapq.heappush(
            partitions, (min_load - max_load, partition_id, max_load, larger)
        )
    roots = np.array(parents)
    while (roots != roots[roots]).any():
        roots = roots[roots]
    return np.unique(roots, return_inverse=True)[1], partitions[0][2]


def pack_windows(lengths: list[int], capacity: int) -> np.ndarray:
    """Assign each length to a window so that no window exceeds ``capacity``.

    :func:`partition_by_differencing` splits the lengths into the fewest windows that could hold them.
    Windows that fit are closed. Overfull ones are split again into as many windows as their load
    requires, plus an extra count that doubles while too few fit.
    """
    sizes = np.array(lengths)
    remaining = np.arange(len(lengths))
    assignments = np.empty_like(remaining)
    n_closed = 0
    n_extra = 0
    while len(remaining):
        min_windows = max(
            -(-sizes[remaining].sum() // capacity),
            np.count_nonzero(2 * sizes[remaining] > capacity),
        )
        windows, _ = partition_by_differencing(
            sizes[remaining].tolist(), min(int(min_windows) + n_extra, len(remaining))
        )
        loads = np.bincount(windows, sizes[remaining])
        fits = loads <= capacity
        if fits.mean() < MIN_FITTING_SHARE:
            n_extra = 2 * n_extra + 1
            continue
        is_assigned = fits[windows]
        assignments[remaining[is_assigned]] = (
            n_closed + np.cumsum(fits)[windows[is_assigned]] - 1
        )
        remaining = remaining[~is_assigned]
        n_closed = n_closed + fits.sum()
        n_extra = n_extra // 2
    return assignments


class PackedSegments(NamedTuple):
    """Segment ``i`` is ``lengths[i]`` tokens of ``pieces[i]`` from offset ``skips[i]``, placed in ``windows[i]``."""

    pieces: np.ndarray
    skips: np.ndarray
    lengths: np.ndarray
    windows: np.ndarray


def fill_gaps(
    lengths: np.ndarray, windows: np.ndarray, capacity: int, max_padding: float
) -> PackedSegments:
    """Remove the lightest windows until padding is at most ``max_padding`` or the window count is minimal.

    The evicted pieces are concatenated and split across the gaps in the remaining windows, largest gap
    first to limit the number of splits. Segments are sorted by window, and windows are renumbered from 0.
    """
    loads = np.bincount(windows, lengths).astype(np.int64)
    total_tokens = int(lengths.sum())
    n_kept = max(
        -(-total_tokens // capacity), int(total_tokens / (capacity * (1 - max_padding)))
    )
    kept_windows = np.argsort(loads, kind="stable")[-n_kept:]
    new_ids = np.full(len(loads), -1)
    new_ids[kept_windows] = np.arange(len(kept_windows))
    retained = np.flatnonzero(new_ids[windows] >= 0)
    evicted = np.flatnonzero(new_ids[windows] < 0)

    piece_bounds = counts_to_offsets(lengths[evicted])
    gap_bounds = counts_to_offsets(capacity - loads[kept_windows])
    splits = np.union1d(piece_bounds, gap_bounds[gap_bounds < piece_bounds[-1]])
    piece_idx, gap_idx = (
        np.searchsorted(bounds, splits[:-1], "right") - 1
        for bounds in (piece_bounds, gap_bounds)
    )
    unmoved = PackedSegments(
        retained, np.zeros_like(retained), lengths[retained], new_ids[windows[retained]]
    )
    moved = PackedSegments(
        evicted[piece_idx],
        splits[:-1] - piece_bounds[piece_idx],
        np.diff(splits),
        gap_idx,
    )
    order = np.argsort(np.append(unmoved.windows, moved.windows), kind="stable")
    return PackedSegments(
        *(np.concatenate(arrays)[order] for arrays in zip(unmoved, moved))
    )


def _pack_batch(table: pa.Table, capacity: int, max_padding: float) -> pa.Table:
    pieces = pa.Table.from_struct_array(table["piece"])
    flattened = pieces.flatten()
    candidate_keys = ("doc_id", "start", "length", "doc_key.digest")
    sort_keys = [name for name in candidate_keys if name in flattened.column_names]
    order = pc.sort_indices(
        flattened, [(name, "ascending") for name in sort_keys]
    ).to_numpy()
    lengths = pieces["length"].to_numpy()[order].astype(np.int64)
    segments = fill_gaps(
        lengths, pack_windows(lengths.tolist(), capacity), capacity, max_padding
    )

    columns = dict(
        zip(pieces.column_names, pieces.take(order[segments.pieces]).columns)
    )
    columns["start"] = pc.add(columns["start"], segments.skips).cast(
        columns["start"].type
    )
    columns["length"] = pa.array(segments.lengths, columns["length"].type)
    if "ids" in columns and len(segments.pieces) > len(pieces):
        spans = zip(
            columns["ids"],
            ID_BYTES * segments.skips,
            ID_BYTES * (segments.skips + segments.lengths),
        )
        columns["ids"] = pa.array(
            [ids.as_py()[start:end] for ids, start, end in spans], columns["ids"].type
        )
    batch_offsets = counts_to_offsets(segments.lengths)[:-1]
    columns["sequence_id"] = segments.windows + (
        table["batch"][0].as_py() << BATCH_SHIFT
    )
    columns["offset"] = (
        batch_offsets
        - batch_offsets[run_start_mask(segments.windows)][segments.windows]
    )
    columns["is_cut"] = segments.lengths < lengths[segments.pieces]
    return pa.table(columns)


def pack(
    pieces: DataFrame,
    capacity: int,
    pieces_per_batch: int = 4096,
    max_padding: float = 0.01,
) -> DataFrame:
    """Assign each piece (``doc_id``, ``start``, ``length``) a ``sequence_id`` and a contiguous ``offset``.

    Pieces are split only if padding would exceed ``max_padding`` of their batch. A split piece is flagged
    ``is_cut`` and yields one row per segment, with its own ``start``, ``length`` and, if present, ``ids``.
    Other columns pass through, but the three output columns are overwritten. All rows are packed, including
    duplicates, and the result is independent of input partitioning. A length that is null or outside 1 to
    ``capacity`` raises ``ValueError``. Length ties are broken by id and start; empty input gives empty output.
    """
    if not 0 <= max_padding < 1:
        raise ValueError(
            f"max_padding must be at least 0 and below 1, not {max_padding}"
        )
    placement_schema = StructType.fromDDL(
        "sequence_id long, offset long, is_cut boolean"
    )
    pieces, metrics = save_with_metrics(
        settle,
        pieces.drop(*placement_schema.names),
        n=F.count("*"),
        n_fitting=F.count_if(F.col("length").between(1, capacity)),
    )
    if metrics["n_fitting"] < metrics["n"]:
        raise ValueError(
            f"{metrics['n'] - metrics['n_fitting']} pieces have no length from 1 to {capacity}"
        )
    batch_col = F.expr(
        f"pmod(xxhash64(doc_id, start, length), {metrics['n'] // pieces_per_batch + 1}) AS batch"
    )
    schema = StructType([*pieces.schema, *placement_schema])
    batches = repartition_by_keys(
        pieces.select(F.struct("*").alias("piece"), batch_col), "batch"
    ).groupBy("batch")
    return batches.applyInArrow(
        lambda table: _pack_batch(table, capacity, max_padding), schema
    )


def assemble_sequences(
    packed: DataFrame, capacity: int, pad_id: int = 0, pad_all: bool = False
) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into sequences padded to ``capacity``.

    A sequence whose length is a power of two can be batched with others of that length, so it is padded
    only if ``pad_all`` is set. Output columns: ``sequence_id``, ``n_tokens`` (excluding padding),
    ``offsets`` (the start of each piece, for building an attention mask) and ``ids``.
    """
    padded_length = (
        capacity
        if pad_all
        else f"if(bit_count(n_tokens) = 1, int(n_tokens), {capacity})"
    )
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "pieces.offset AS offsets",
            "rpad(aggregate(pieces.ids, X'', (head, ids) -> concat(head, ids)), "
            f"{ID_BYTES} * {padded_length}, X'{pad_id.to_bytes(ID_BYTES, 'little').hex()}') AS ids",
        )
    )
