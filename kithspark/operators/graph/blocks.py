"""Block-partitioned message passing over all edges, without shuffling a row per edge or user.

Users are hash-partitioned into blocks. Each block's outgoing edges are serialized once, and its vertex state
stays serialized between supersteps. Each task pre-aggregates its block's messages by receiver and sends one
binary value per target block, so a high-degree user receives messages per block rather than per follower.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithspark.plans.parallel import group_by_partition_id
from kithspark.plans.scratch import materialize, save_with_metrics
from kithspark.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

ColumnArrays = dict[str, np.ndarray]
# Takes a block's senders and each edge's sender and receiver index, with edges sorted by receiver.
# Returns the messages as ascending receiver indices and payload columns.
CombineFn = Callable[
    [pa.Table, np.ndarray, np.ndarray], tuple[np.ndarray, ColumnArrays]
]
# Takes a block's users, each message's receiver index into those users, and the payload columns.
FinishFn = Callable[[pa.Table, np.ndarray, ColumnArrays], pa.Table]

# (target block, part id, table). The part id is the source block or one of the negative constants below.
_BlockPart = tuple[int, int, pa.Table]
_USERS, _EDGES, _SENDERS, _CUTS = range(-4, 0)
_BLOCK_PART_SCHEMA = "block int, part int, data binary"


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest dtype that holds them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _serialize_parts(parts: Iterable[_BlockPart]) -> pa.Table:
    rows = []
    for block, part, table in parts:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as stream:
            stream.write_table(table)
        rows.append(
            {"block": block, "part": part, "data": sink.getvalue().to_pybytes()}
        )
    return pa.Table.from_pylist(
        rows, pa.schema({"block": "int32", "part": "int32", "data": "binary"})
    )


def _deserialize_parts(rows: pa.Table) -> dict[int, pa.Table]:
    parts = sorted(zip(rows["part"].to_pylist(), rows["data"].to_pylist()))
    return {part: pa.ipc.open_stream(data).read_all() for part, data in parts}


def _build_block_layout(edges: pa.Table, n_blocks: int) -> Iterator[_BlockPart]:
    """Yield a block's dictionary-encoded edges, plus a routing table of receiver ids for each target block."""
    block, edges = edges["block"][0].as_py(), edges.sort_by("target")
    senders, receivers = (
        edges[name].combine_chunks().dictionary_encode()
        for name in ("user_id", "neighbour")
    )
    encoded_edges = pa.table({"start": senders.indices, "end": receivers.indices})
    edge_offsets = np.searchsorted(edges["target"].to_numpy(), np.arange(n_blocks + 1))
    offsets = np.append(receivers.indices, len(receivers.dictionary))[edge_offsets]
    yield block, _EDGES, encoded_edges.take(np.argsort(receivers.indices.to_numpy()))
    yield block, _SENDERS, pa.table({"user_id": senders.dictionary})
    yield block, _CUTS, pa.table({"cut": offsets})
    for target in np.flatnonzero(np.diff(offsets)).tolist():
        yield target, block, pa.table(
            {"user_id": receivers.dictionary[offsets[target] : offsets[target + 1]]}
        )


def _stored(
    users: pa.Table, block: int, n_blocks: int, list_size: int
) -> Iterator[_BlockPart]:
    """Yield a block's users, and replicate its hubs to the subsequent blocks that hold some of their edges."""
    yield block, _USERS, users
    for offset in range(1, n_blocks):
        users = users.filter(pc.greater(users["followees"], offset * list_size))
        if not len(users):
            break
        yield (block + offset) % n_blocks, block, users


def _send_block_messages(
    state: pa.Table, layout: pa.Table, combine: CombineFn
) -> Iterator[_BlockPart]:
    block, state, layout = (
        state["block"][0].as_py(),
        _deserialize_parts(state),
        _deserialize_parts(layout),
    )
    if _USERS in state:
        yield block, _USERS, state[_USERS]
    if layout:
        users = pa.concat_tables(state.values())
        offsets = layout[_CUTS]["cut"].to_numpy()
        senders = users.take(pc.index_in(layout[_SENDERS]["user_id"], users["user_id"]))
        receiver_idx, columns = combine(
            senders, *(column.to_numpy() for column in layout[_EDGES].columns)
        )
        for target, (start, stop) in enumerate(
            pairwise(np.searchsorted(receiver_idx, offsets))
        ):
            if start < stop:
                deltas = downcast_unsigned(
                    np.diff(receiver_idx[start:stop], prepend=offsets[target])
                )
                payload = {name: column[start:stop] for name, column in columns.items()}
                yield target, block, pa.table({"gap": deltas, **payload})


def _receive_block_messages(
    parts: pa.Table, layout: pa.Table, finish: FinishFn
) -> pa.Table:
    parts, layout = _deserialize_parts(parts), _deserialize_parts(layout)
    users = parts.pop(_USERS)
    columns = defaultdict(lambda: np.zeros(0, int))
    if not parts:
        return finish(users, np.zeros(0, int), columns)
    receivers = pa.concat_tables(layout[source] for source in parts)
    offsets = np.cumsum([0, *(len(layout[source]) for source in parts)])
    indices = [
        offset + part["gap"].to_numpy().cumsum(dtype=int)
        for offset, part in zip(offsets, parts.values())
    ]
    receiver_idx = pc.index_in(receivers["user_id"], users["user_id"]).to_numpy()[
        np.concatenate(indices)
    ]
    for name in parts[min(parts)].column_names[1:]:
        columns[name] = np.concatenate(
            [part[name].to_numpy() for part in parts.values()]
        )
    return finish(users, receiver_idx, columns)


def _unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for data in batch["data"]:
            yield from pa.ipc.open_stream(data.as_py())


class PackedVertices(NamedTuple):
    """Vertex state serialized by block, with one row of ``schema`` per user."""

    parts: DataFrame
    schema: str

    def rows(self) -> DataFrame:
        """Deserialize the blocks into a DataFrame with one row per user."""
        return self.parts.filter(F.col("part") == _USERS).mapInArrow(
            _unpack_batches, self.schema
        )


class EdgeBlocks:
    """Edges from ``user_id`` to ``neighbour``, partitioned into blocks and cached.

    Each user's edges are split into chunks of ``list_size``, indexed by ``_list``. An edge is stored in its
    sender's block offset by that index, which spreads a hub's edges across blocks to limit skew.
    """

    def __init__(self, edges: DataFrame, n_blocks: int, list_size: int):
        self._n_blocks = n_blocks
        self._list_size = list_size
        self.id_type = dict(edges.dtypes)["user_id"]
        block_cols = self._block("user_id", "_list").alias("block"), self._block(
            "neighbour"
        ).alias("target")
        self.rows = (
            group_by_partition_id(
                edges.select("user_id", "neighbour", *block_cols), "block", n_blocks
            )
            .applyInArrow(
                lambda group: _serialize_parts(_build_block_layout(group, n_blocks)),
                _BLOCK_PART_SCHEMA,
            )
            .repartitionById(n_blocks, "block")
            .sortWithinPartitions("block")
            .persist()
        )
        # Populate the cache eagerly: Spark only uses its partitioning once it is materialized.
        self.rows.write.format("noop").mode("append").save()

    def pack(self, users: DataFrame) -> PackedVertices:
        """Serialize vertex state by block. Expects one row per user, with ``user_id`` and ``followees``."""
        sizes = self._n_blocks, self._list_size
        blocks = group_by_partition_id(
            users.withColumn("block", self._block("user_id")), "block", self._n_blocks
        )
        parts = blocks.applyInArrow(
            lambda group: _serialize_parts(
                _stored(group.drop_columns("block"), group["block"][0].as_py(), *sizes)
            ),
            _BLOCK_PART_SCHEMA,
        )
        return PackedVertices(parts, ", ".join(map(" ".join, users.dtypes)))

    def exchange(
        self, users: PackedVertices, combine: CombineFn, finish: FinishFn, schema: str
    ) -> DataFrame:
        """Exchange messages and apply ``finish`` to each block's users and incoming messages."""
        groups = self._delivered(users, combine)
        return groups.applyInArrow(
            lambda parts, layout: _receive_block_messages(parts, layout, finish), schema
        )

    def step(
        self,
        users: PackedVertices,
        combine: CombineFn,
        update: FinishFn,
        columns: str,
        **metric_exprs: Column,
    ) -> tuple[PackedVertices, dict[str, Any]]:
        """Run one superstep and materialize the ``columns`` from ``update``. Metrics must ignore nulls."""
        sizes = self._n_blocks, self._list_size
        schema = f"user_id {self.id_type}, followees bigint, {columns}"

        def update_state(block_users: pa.Table, *messages) -> pa.Table:
            updated = update(block_users, *messages)
            base_columns = {
                name: block_users[name] for name in ("user_id", "followees")
            }
            return pa.table(
                base_columns | dict(zip(updated.column_names, updated.columns))
            )

        def update_and_pack(parts: pa.Table, layout: pa.Table) -> pa.Table:
            state = _receive_block_messages(parts, layout, update_state)
            packed = _serialize_parts(_stored(state, parts["block"][0].as_py(), *sizes))
            return pa.concat_tables([state, packed], promote_options="default")

        def save_packed(rows: DataFrame) -> DataFrame:
            return materialize(
                rows.filter("data IS NOT NULL").select("block", "part", "data")
            )

        # Unpacked rows are emitted only to compute the metrics; only packed rows are written.
        rows = self._delivered(users, combine).applyInArrow(
            update_and_pack, f"{schema}, {_BLOCK_PART_SCHEMA}"
        )
        parts, metrics = save_with_metrics(save_packed, rows, **metric_exprs)
        return PackedVertices(parts, schema), metrics

    def _block(self, id_col: str, offset: str = "0") -> Column:
        return F.expr(
            f"int((pmod(xxhash64({id_col}), {self._n_blocks}) + {offset}) % {self._n_blocks})"
        )

    def _delivered(self, users: PackedVertices, combine: CombineFn):
        outgoing, incoming = (
            self.rows.filter(condition).groupBy("block")
            for condition in ("part < 0", "part >= 0")
        )
        senders = group_by_partition_id(users.parts, "block", self._n_blocks).cogroup(
            outgoing
        )
        parts = senders.applyInArrow(
            lambda state, layout: _serialize_parts(
                _send_block_messages(state, layout, combine)
            ),
            _BLOCK_PART_SCHEMA,
        )
        return group_by_partition_id(parts, "block", self._n_blocks).cogroup(incoming)
