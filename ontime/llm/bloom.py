"""Blocked Bloom filters of bounded size, filled by Spark and sent to every task.

A filter only spares work: what it lets through by mistake is sorted out by an exact join or count
later, so a filter that is full costs time and never a result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BLOCKS = 1 << 22  # 32 MB for all shards together
PIECE_BLOCKS = 1 << 16
MARKS = 5


def _marks(hashes: np.ndarray) -> np.ndarray:
    """The bits of a hash within its block."""
    marks = np.zeros(len(hashes), np.uint64)
    for k in range(MARKS):
        marks |= np.uint64(1) << ((hashes >> np.uint64(6 * k)) & np.uint64(63))
    return marks


class Filter:
    """Which 64-bit hashes may belong to a set: one 64-bit block is read for each question."""

    def __init__(self, blocks: np.ndarray):
        self.blocks = blocks

    def has(self, hashes: np.ndarray) -> np.ndarray:
        marks = _marks(hashes)
        return self.blocks[(hashes >> np.uint64(32)) * np.uint64(len(self.blocks)) >> np.uint64(32)] & marks == marks


def pieces(hashes: DataFrame, sizes: dict[int, int]) -> DataFrame:
    """The blocks of each ``shard``, of which it has as many as ``sizes`` says, in ``piece`` rows of bounded length.

    ``blocks`` holds the 64-bit blocks of a piece up to its last one in use.
    """
    size = F.element_at(F.create_map(*(F.lit(x) for pair in sizes.items() for x in pair)), F.col("shard")).cast("long")
    value, mark = F.col("hash"), F.lit(0).cast("long")
    for k in range(MARKS):
        place = F.shiftrightunsigned(value, 6 * k).bitwiseAND(F.lit(63)).cast("int")
        mark = mark.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    block = F.shiftrightunsigned(F.shiftrightunsigned(value, 32) * size, 32)
    marked = hashes.select(F.col("shard").cast("long").alias("shard"), block.alias("block"), mark.alias("mark")).groupBy(
        "shard", "block").agg(F.bit_or("mark").alias("mark"))

    def put_together(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        shard, piece = (x.as_py() for x in key)
        place = rows["block"].to_numpy() - piece * PIECE_BLOCKS
        blocks = np.zeros(place.max() + 1, np.int64)
        blocks[place] = rows["mark"].to_numpy()
        return pa.table({"shard": [shard], "piece": [piece], "blocks": [blocks.tobytes()]})

    return (marked.withColumn("piece", F.floor(F.col("block") / PIECE_BLOCKS)).groupBy("shard", "piece")
            .applyInArrow(put_together, "shard long, piece long, blocks binary"))


def filters(hashes: DataFrame) -> dict[int, Filter]:
    """A filter for each ``shard`` of the ``hash`` column.

    There is a block for each hash, up to ``MAX_BLOCKS``, which shards share in proportion to their
    sizes.  Tasks put the blocks together; the Spark driver receives them as bytes and never as rows.
    """
    counts = {row["shard"]: row["count"] for row in hashes.groupBy("shard").count().collect()}
    if not counts:
        return {}
    room = min(1.0, MAX_BLOCKS / sum(counts.values()))
    tables = {shard: np.zeros(max(1, int(n * room)), np.uint64) for shard, n in counts.items()}
    for row in pieces(hashes, {shard: len(blocks) for shard, blocks in tables.items()}).collect():
        start, blocks = row["piece"] * PIECE_BLOCKS, np.frombuffer(row["blocks"], np.uint64)
        tables[row["shard"]][start:start + len(blocks)] = blocks
    return {shard: Filter(blocks) for shard, blocks in tables.items()}
