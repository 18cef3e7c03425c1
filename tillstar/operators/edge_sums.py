"""Repeated sums along the edges between two kinds of nodes, such as items and baskets.

The nodes of each side are hashed into parts, and a part's edges stay in one partition as index arrays.
An edge is a row of its `part`, the `peer` part on the other side, a slot (`is_pool` and `slot`) and its
`node`. Two peers name the same slots, so a message between them is just an array with a sum per slot.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

_SLOT_COLUMNS = ["peer", "is_pool", "slot"]
EDGE_COLUMNS = ["part", *_SLOT_COLUMNS, "node"]

# A message is for a `part` and from a `peer`. One without a peer is a part's note to itself.
MESSAGE_SCHEMA = "part int, peer int, sums array<double>"


def _wrap_as_list_array(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


class GraphPartition:
    """One part within a task: its arrays by name, the messages for it, and the `note` that came with them."""

    def __init__(self, row: pa.Table, messages: pa.Table):
        self._row = row
        self._notes = messages.filter(pc.is_null(messages["peer"]))
        self._messages = messages.filter(pc.is_valid(messages["peer"]))
        self.note = _flatten_to_numpy(self._notes["sums"]) if len(self._notes) else None

    def __getitem__(self, name: str) -> np.ndarray:
        return _flatten_to_numpy(self._row[name])

    def received(self) -> np.ndarray:
        """For each node, the sum of what came for its slots."""
        return np.bincount(
            self["nodes"],
            _flatten_to_numpy(self._messages.sort_by("peer")["sums"])[self["slots"]],
        )

    def send(self, values: np.ndarray, note: np.ndarray | None) -> pa.Table:
        """The messages that carry a value per node along all edges, and a `note` that returns with the answer."""
        own = self._row["part"][0]
        sums = pa.ListArray.from_arrays(
            self["offsets"], np.bincount(self["slots"], values[self["nodes"]])
        )
        messages = pa.table(
            {"part": self["peers"], "peer": pa.repeat(own, len(sums)), "sums": sums}
        )
        if note is None:
            return messages
        return pa.concat_tables(
            [
                messages,
                pa.table(
                    [[own], [None], _wrap_as_list_array(note)], schema=messages.schema
                ),
            ]
        )

    def answer(self) -> pa.Table:
        """The messages that carry each node's total back. A part without nodes only returns the note."""
        return self.send(self.received(), self.note) if len(self._row) else self._notes


@dataclass(frozen=True)
class PartitionedNodes:
    """The nodes of one kind, as a row per part."""

    rows: DataFrame
    parts: int

    def step(
        self,
        messages: DataFrame,
        compute: Callable[[GraphPartition], pa.Table],
        schema: str = MESSAGE_SCHEMA,
    ) -> DataFrame:
        """What `compute` makes of each part and its `messages`. Only those are shuffled."""
        delivered = messages.repartitionById(self.parts, "part").groupBy("part")
        paired = self.rows.toDF(*self.rows.columns).groupBy("part").cogroup(delivered)
        return paired.applyInArrow(
            lambda row, inbox: compute(GraphPartition(row, inbox)), schema
        )


def _pack_edges(edges: pa.Table) -> pa.Table:
    """One row with the number of each edge's slot and node, and the `offsets` of each peer's slots."""
    edges = edges.sort_by([(name, "ascending") for name in _SLOT_COLUMNS])
    opens_slot = np.r_[
        True,
        np.any(
            [np.diff(edges[name].to_numpy()) != 0 for name in _SLOT_COLUMNS], axis=0
        ),
    ]
    peers, sizes = np.unique(edges["peer"].to_numpy()[opens_slot], return_counts=True)
    ids, nodes = np.unique(edges["node"].to_numpy(), return_inverse=True)
    indexes = {
        "peers": peers,
        "offsets": np.r_[0, sizes.cumsum()],
        "slots": opens_slot.cumsum() - 1,
        "nodes": nodes,
    }
    arrays = {name: values.astype(np.int32) for name, values in indexes.items()}
    if figures := edges.column_names[len(EDGE_COLUMNS) :]:
        arrays |= {"ids": ids} | {
            name: np.bincount(nodes, edges[name].to_numpy()) for name in figures
        }
    return pa.table(
        {"part": edges["part"][:1]}
        | {name: _wrap_as_list_array(values) for name, values in arrays.items()}
    )


@contextmanager
def packed(edges: DataFrame, parts: int) -> Iterator[PartitionedNodes]:
    """Keep `edges` as a side for the length of the block.

    Columns after those of `EDGE` are summed per node, and the parts then also hold the `ids` of their nodes.
    """
    fields = [
        "part int",
        *(f"{name} array<int>" for name in ("peers", "offsets", "slots", "nodes")),
    ]
    if figures := edges.columns[len(EDGE_COLUMNS) :]:
        fields += ["ids array<bigint>", *(f"{name} array<double>" for name in figures)]
    rows = (
        edges.repartitionById(parts, "part")
        .groupBy("part")
        .applyInArrow(_pack_edges, ", ".join(fields))
    )
    kept = rows.repartitionById(parts, "part").persist()
    try:
        kept.count()
        yield PartitionedNodes(kept, parts)
    finally:
        kept.unpersist()
