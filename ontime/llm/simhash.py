"""Near-duplicate documents by SimHash: fingerprints, exact search for close ones, and groups."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from itertools import chain, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontime.llm.components import components
from ontime.llm.tables import stored
from ontime.llm.words import filled, slices

HASH_SEED = 42
SEGMENTS = 32
EVEN_BITS = 0x5555555555555555
CELL_LIMIT = 50_000
PAIRWISE_LIMIT = 16


def fingerprint(text: str, shingle_words: int) -> int:
    """The bits set in over half the XXH64 hashes of the text's shingles; 0 for a text without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles: Iterable = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    count = max(1, len(words) - shingle_words + 1)
    ones, step = np.zeros(64, np.int64), 1 << 16
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    for start in range(0, count, step):
        part = np.fromiter(hashes, np.dtype("<u8"), min(step, count - start))
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and the 64-bit SimHash ``fingerprint`` of each text, as a signed integer."""
    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [fingerprint(text, shingle_words) for text in filled(part["text"]).to_pylist()]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(found, pa.int64())],
                                             names=["doc_id", "fingerprint"])

    return documents.select("doc_id", "text").mapInArrow(measure, "doc_id long, fingerprint long")


def segment_counts(value: Column) -> Column:
    """The set bits in each two-bit segment of a fingerprint, as 32 two-bit numbers in one integer."""
    even = F.lit(EVEN_BITS)
    first, second = value.bitwiseAND(even), F.shiftrightunsigned(value, 1).bitwiseAND(even)
    return first.bitwiseXOR(second).bitwiseOR(F.shiftleft(first.bitwiseAND(second), 1))


def projections(count: int, max_bits: int) -> list[int]:
    """Bit masks over the segment counts; any two fingerprints in reach agree under at least one.

    Segments are dealt into blocks.  Counts that differ by at most ``max_bits`` in sum differ in
    at most that many blocks, so one choice of the other blocks agrees in full.  With more
    fingerprints more blocks are used, which keeps the cells of the grid small.
    """
    blocks = max_bits + 1
    while blocks < SEGMENTS and count * (3 / 8) ** (SEGMENTS * (blocks - max_bits) / blocks) > PAIRWISE_LIMIT:
        blocks += 1
    of_block = [sum(3 << (2 * s) for s in range(SEGMENTS) if s * blocks // SEGMENTS == b) for b in range(blocks)]
    return [functools.reduce(int.__or__, chosen) for chosen in combinations(of_block, blocks - max_bits)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _close(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    """Which pairs are in reach: by the distance of their segment counts first, then by all bits."""
    even = np.uint64(EVEN_BITS)
    near = np.zeros(np.broadcast(a, b).shape, bool)
    counts_a, counts_b = ((x & even) + ((x >> np.uint64(1)) & even) for x in (a, b))
    # Two-bit numbers from 0 to 2: a differing low bit is a distance of 1, a high bit alone one of 2.
    differ = counts_a ^ counts_b
    low, high = differ & even, (differ >> np.uint64(1)) & even
    bound = np.bitwise_count(low).astype(np.int64) + 2 * np.bitwise_count(high & ~low)
    may = np.flatnonzero(bound <= max_bits)
    a, b = np.broadcast_arrays(a, b)
    near[may] = np.bitwise_count(a[may] ^ b[may]) <= max_bits
    return near


def linked(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, int]]:
    """Links that connect all fingerprints in reach of each other: found positions and where each was found from.

    Every fingerprint is compared once with those not reached yet, so a dense group of near
    copies gives one link for each member and not one for each pair.
    """
    rest = np.arange(len(prints))
    while len(rest):
        queue, rest = [int(rest[0])], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            hit = _close(prints[rest], prints[at], max_bits)
            if hit.any():
                found = rest[hit]
                yield found, at
                queue.extend(found.tolist())
                rest = rest[~hit]


def cell_links(cells: np.ndarray, prints: np.ndarray, docs: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Linked documents among rows sorted by cell."""
    edges = np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1], [True])))
    sizes = np.diff(edges)
    left, right = [], []
    size_of = np.repeat(sizes, sizes)
    for gap in range(1, min(PAIRWISE_LIMIT, len(cells))):
        at = np.flatnonzero((cells[gap:] == cells[:-gap]) & (size_of[gap:] <= PAIRWISE_LIMIT))
        if not len(at):
            break
        at = at[_close(prints[at], prints[at + gap], max_bits)]
        left.append(docs[at])
        right.append(docs[at + gap])
    for group in np.flatnonzero(sizes > PAIRWISE_LIMIT):
        start, stop = edges[group], edges[group + 1]
        for found, at in linked(prints[start:stop], max_bits):
            left.append(docs[start + found])
            right.append(np.full(len(found), docs[start + at]))
    a, b = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (left, right))
    return np.maximum(a, b), np.minimum(a, b)


def close_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``high``, ``low`` between first documents that join all distinct fingerprints in reach.

    ``prints`` has one row for each distinct ``fingerprint`` with its ``first_doc``.  Cells of
    more than ``CELL_LIMIT`` fingerprints are cut into parts, and each pair of parts is compared
    on its own, so no task needs a whole cell.
    """
    masks = projections(prints.count(), max_bits)
    counts = segment_counts(F.col("fingerprint"))
    placed = (
        prints.select("fingerprint", "first_doc", F.posexplode(F.array(
            *(F.lit(_signed(mask)) for mask in masks))).alias("grid", "mask"))
        .select("fingerprint", "first_doc", F.xxhash64("grid", counts.bitwiseAND(F.col("mask"))).alias("cell"))
    )
    large = (placed.groupBy("cell").count().where(F.col("count") > CELL_LIMIT)
             .select("cell", F.ceil(F.col("count") / CELL_LIMIT).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    pairs = F.when(F.col("parts").isNull(), F.array(F.col("cell"))).otherwise(F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.xxhash64("cell", F.least(part, other), F.greatest(part, other))))
    grouped = (placed.join(large, "cell", "left")
               .select(F.explode(pairs).alias("cell"), "fingerprint", "first_doc")
               .repartition("cell").sortWithinPartitions("cell"))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = [np.zeros(0, np.int64)] * 3
        for batch in chain(batches, [None]):
            if batch is not None:
                held = [np.concatenate((old, batch[name].to_numpy())) for old, name in
                        zip(held, ("cell", "fingerprint", "first_doc"), strict=True)]
            # The last cell may go on in the next batch.
            ready = len(held[0]) if batch is None else int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
            if ready:
                cells, prints_, docs = (x[:ready] for x in held)
                high, low = cell_links(cells, prints_.view(np.uint64), docs, max_bits)
                held = [x[ready:] for x in held]
                yield pa.RecordBatch.from_arrays([pa.array(high), pa.array(low)], names=["high", "low"])

    return grouped.mapInArrow(search, "high long, low long").where("high > low").distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    Words are lower-cased in A-Z.  Documents whose fingerprints differ in at most ``max_bits``
    bits are linked; ``component_id`` is the smallest ``doc_id`` reachable over such links.
    Every link counts: the search compares all fingerprints whose segment counts come close.

    NULL and empty texts, and texts of blanks, have fingerprint 0 and are linked like any other.
    Texts with fewer words than a shingle hash as a whole.  Repeated rows keep their own result
    rows.  Rows without a ``doc_id`` are left out, since nothing can refer to them.  Other
    columns are not read.  An empty table gives an empty one.
    """
    prints = stored(fingerprints(documents.where("doc_id IS NOT NULL"), shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "distinct-fingerprints")
    found = components(close_links(distinct, max_bits))
    groups = distinct.join(found, distinct["first_doc"] == found["node"], "left").select(
        "fingerprint", F.coalesce("component", "first_doc").alias("component_id"))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row of each group of near-duplicates, with all its columns: that with the smallest ``doc_id``.

    Rows count one by one, so of rows that repeat a ``doc_id`` and text one stays.  Rows without a
    ``doc_id`` take part as well, and stay where no row of their group has one.
    """
    rows = stored(documents.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), shingle_words, max_bits)
    ids = rows.select("_row", F.col("doc_id").alias("_id"))
    first = (groups.join(ids, groups["doc_id"] == ids["_row"]).groupBy("component_id")
             .agg(F.min(F.struct(F.col("_id").isNull(), "_id", "_row")).alias("first")).select("first._row"))
    return rows.join(first, "_row", "left_semi").select(documents.columns)
