"""Shard rows by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on a ring of 64-bit hashes. A row is assigned to the first node clockwise from
its key hash, and overflows to subsequent nodes while their shards are full. Rows on the same arc (between two
adjacent nodes) probe the same nodes, so overflow is planned from per-arc counts and the plan size scales with the
ring rather than the data. All row-level processing uses built-in Spark expressions.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate, count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodymart.llm.corpus import literal_table, pack_row, unpack_with_results
from custodymart.operators.ordered import SUM, earlier, scan_table
from custodymart.session import checkpointed

VIRTUAL_NODES = 256
# Caps the ring size, and therefore the size of the two broadcast tables.
MAX_RING_NODES = 2**20
LOWEST_HASH, HIGHEST_HASH = -(2**63), 2**63 - 1


class RingNode(NamedTuple):
    point: int
    shard: int


class Route(NamedTuple):
    """Maps an arc's rows with clockwise ranks in ``[first_rank, end_rank)`` to consecutive slots of a shard."""

    arc: int
    first_rank: int
    end_rank: int
    shard: int
    first_slot: int
    hops: int


def build_hash_ring(
    num_shards: int, virtual_nodes: int = VIRTUAL_NODES
) -> list[RingNode]:
    """Return the ring nodes in clockwise order. A shard's positions are independent of the shard count."""
    if num_shards < 1 or not 1 <= num_shards * virtual_nodes <= MAX_RING_NODES:
        raise ValueError(f"A ring has from 1 to {MAX_RING_NODES} nodes")

    def hash_node(shard: int, replica: int) -> int:
        return int.from_bytes(
            hashlib.blake2b(f"{shard}/{replica}".encode(), digest_size=8).digest(),
            signed=True,
        )

    return sorted(
        RingNode(hash_node(shard, replica), shard)
        for shard in range(num_shards)
        for replica in range(virtual_nodes)
    )


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Add ``shard``, ``slot`` (contiguous and zero-based per shard) and ``hops`` (the number of full nodes skipped).

    Total capacity is ``1 + slack`` times the row count, split evenly across shards. With no slack, shard sizes
    differ by at most one; with more slack, fewer rows are reassigned when shards or rows are added.

    Every row gets a unique slot, regardless of its other columns. Null is treated as a regular key. Rows with
    the same key are ordered by content hash, and hot keys overflow like any other rows. Empty input produces
    empty output. Input columns are preserved unless their names collide with an output column.
    """
    if slack < 0:
        raise ValueError("slack must not be negative")
    ring = build_hash_ring(num_shards, virtual_nodes)
    hashed_df = df.select(F.xxhash64(key).alias("point"), pack_row())
    tiebreakers = {
        "content": F.xxhash64(F.col("row").cast("string")),
        "copy": F.monotonically_increasing_id(),
    }
    with_arc_df = checkpointed(_with_arc(hashed_df, ring).withColumns(tiebreakers))

    arc_counts = dict(with_arc_df.groupBy("arc").count().collect())
    base_capacity, remainder = divmod(
        math.ceil(sum(arc_counts.values()) * (1 + slack)), num_shards
    )
    routes_df = literal_table(
        df.sparkSession,
        _plan_routes(
            arc_counts,
            ring,
            [base_capacity + (shard < remainder) for shard in range(num_shards)],
        ),
        "arc int, first_rank long, end_rank long, shard int, first_slot long, hops int",
    )

    ranked_df = scan_table(
        with_arc_df,
        ["arc", "point", "content", "copy"],
        {"rank": earlier(SUM, F.lit(1))},
    )
    rank = F.coalesce("rank", F.lit(0))
    routed_df = ranked_df.join(F.broadcast(routes_df), "arc").filter(
        (rank >= F.col("first_rank")) & (rank < F.col("end_rank"))
    )
    slot = F.col("first_slot") + rank - F.col("first_rank")
    return unpack_with_results(
        routed_df, {"shard": F.col("shard"), "slot": slot, "hops": F.col("hops")}
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write new Parquet output partitioned by shard and sorted by slot. Large shards are written by multiple tasks."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _with_arc(hashed_df: DataFrame, ring: Sequence[RingNode]) -> DataFrame:
    """Add ``arc``, the index of the first node at or after ``point``, using an equi-join on the hash prefix."""
    ends = [node.point for node in ring] + [HIGHEST_HASH]
    starts = [LOWEST_HASH] + [end + 1 for end in ends[:-1]]
    hash_ranges = [
        (index % len(ring), start, end)
        for index, (start, end) in enumerate(zip(starts, ends))
    ]
    shift = 64 - len(ring).bit_length()
    arcs_df = literal_table(
        hashed_df.sparkSession, hash_ranges, "arc int, start long, end long"
    )
    arcs_df = arcs_df.withColumn(
        "cell",
        F.explode(F.sequence(F.shiftright("start", shift), F.shiftright("end", shift))),
    )
    candidates_df = hashed_df.withColumn("cell", F.shiftright("point", shift)).join(
        F.broadcast(arcs_df), "cell"
    )
    return candidates_df.filter(
        F.col("point").between(F.col("start"), F.col("end"))
    ).select(*hashed_df.columns, "arc")


def _plan_routes(
    arc_counts: Mapping[int, int], ring: Sequence[RingNode], capacity: Sequence[int]
) -> Iterator[Route]:
    """Assign each arc's rows to its own node, overflowing to successive nodes clockwise when a shard is full."""
    pending = dict(sorted(arc_counts.items()))
    end_rank = dict(zip(pending, accumulate(pending.values())))
    load = [0] * len(capacity)
    for hops in count():
        if not pending:
            return
        for arc, remaining in pending.items():
            shard = ring[(arc + hops) % len(ring)].shard
            if assigned := min(remaining, capacity[shard] - load[shard]):
                first_rank = end_rank[arc] - remaining
                yield Route(
                    arc, first_rank, first_rank + assigned, shard, load[shard], hops
                )
                load[shard] += assigned
                pending[arc] -= assigned
        pending = {arc: remaining for arc, remaining in pending.items() if remaining}
