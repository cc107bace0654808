"""Packing documents into training sequences of fixed length, with as little room left as possible."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontime.llm.tables import stored
from ontime.llm.token_counts import default_vocabulary, total_counter_of
from ontime.llm.words import filled, slices

SHARD_DOCUMENTS = 5_000
SLICE_BYTES = 12 << 20  # the more text at once, the fewer words are counted again
PACKED_COLUMNS = "bin long, offset int, doc_id {doc_id}, start long, length int"


def best_fit(lengths: list[int], sources: list, clusters: list, capacity: int, per_source: int) -> list[tuple[int, int]]:
    """The bin and offset of each piece.

    Pieces go in from the longest to the shortest.  Open bins are ordered by the room they have
    left; from the tightest that is large enough, the search goes on to the next until it finds
    one that holds no member of the piece's duplicate cluster and fewer than ``per_source``
    pieces of its source.  Each bin keeps both facts as bitmaps.  None stands for no conflict.
    """
    bits: dict = {}
    placed, room, seen = [(0, 0)] * len(lengths), [], []
    for piece in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        need = lengths[piece]
        marks = [0 if value is None else 1 << bits.setdefault((kind, value), len(bits))
                 for kind, value in (("cluster", clusters[piece]), ("source", sources[piece]))]
        at = bisect_left(room, (need, -1))
        while at < len(room) and (seen[room[at][1]][0] & marks[0] or seen[room[at][1]][per_source] & marks[1]):
            at += 1
        left, chosen = room.pop(at) if at < len(room) else (capacity, len(seen))
        if chosen == len(seen):
            seen.append([0] * (per_source + 1))
        placed[piece] = (chosen, capacity - left)
        held = seen[chosen]
        held[0] |= marks[0]
        for times in range(per_source, 1, -1):
            held[times] |= held[times - 1] & marks[1]
        held[1] |= marks[1]
        if left > need:
            insort(room, (left - need, chosen))
    return placed


def packed(pieces: DataFrame, capacity: int = 2048, per_source: int = 2) -> DataFrame:
    """Assign each piece of text to a bin: ``bin``, ``offset`` in it, ``doc_id``, ``start`` and ``length``.

    ``pieces`` has ``doc_id``, ``length`` in whichever unit ``capacity`` has, ``source`` and
    ``cluster``.  A bin holds at most one member of a duplicate cluster and ``per_source`` pieces
    of a source; NULL never conflicts.  Documents longer than a bin fill whole bins first, and
    only their rest (``start`` above 0) is packed with others.

    Documents are dealt at random into shards of about ``SHARD_DOCUMENTS``, each packed by one
    task; copies, repeated rows and sources spread evenly over them.  An empty table gives an empty one.
    """
    doc_type = pieces.schema["doc_id"].dataType.simpleString()
    pieces = stored(pieces.select("doc_id", "length", F.col("source").cast("string").alias("source"), "cluster",
                                  F.monotonically_increasing_id().alias("row")), "pieces")
    shards = max(1, -(-pieces.count() // SHARD_DOCUMENTS))
    shard = F.pmod(F.xxhash64("row"), F.lit(shards))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending")])
        lengths = table["length"].to_numpy()
        full, rest = lengths // capacity, lengths % capacity
        partial = np.flatnonzero(rest)
        tail = table.take(pa.array(partial))
        places = best_fit(rest[partial].tolist(), tail["source"].to_pylist(), tail["cluster"].to_pylist(),
                          capacity, per_source)
        bins, offsets = np.array(places, np.int64).reshape(-1, 2).T
        whole = np.repeat(np.arange(len(lengths)), full)
        nth = np.arange(len(whole)) - np.repeat(np.cumsum(full) - full, full)
        used = int(bins.max()) + 1 if len(bins) else 0
        first = table["shard"][0].as_py() << 32
        return pa.table({
            "bin": first + np.concatenate((bins, used + np.arange(len(whole)))),
            "offset": pa.array(np.concatenate((offsets, np.zeros(len(whole), np.int64))), pa.int32()),
            "doc_id": table["doc_id"].take(pa.array(np.concatenate((partial, whole)))),
            "start": np.concatenate((full[partial], nth)) * capacity,
            "length": pa.array(np.concatenate((rest[partial], np.full(len(whole), capacity))), pa.int32()),
        })

    return (pieces.withColumn("shard", shard).groupBy("shard")
            .applyInArrow(pack, PACKED_COLUMNS.format(doc_id=doc_type)))


def token_pieces(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Each document with its length in tokens plus one for the end mark, and its exact copies as cluster.

    ``vocabulary`` is a file as ``token_counts`` takes it.  Copies are texts with the same words
    when A-Z is lower-cased.  A text without words has no cluster, and a NULL or empty one length 1.
    """
    spec = documents.sparkSession.sparkContext.broadcast(Path(vocabulary or default_vocabulary()).read_text("utf-8"))

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = total_counter_of(spec.value)
        for part in slices(batches, max_bytes=SLICE_BYTES):
            texts = filled(part["text"])
            words = [text.encode().split() for text in pc.ascii_lower(texts).to_pylist()]
            clusters = [xxhash.xxh64_intdigest(b" ".join(found)) >> 1 if found else None for found in words]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["source"], pa.array(counter.totals(texts) + 1), pa.array(clusters, pa.int64())],
                names=["doc_id", "source", "length", "cluster"])

    types = documents.schema
    return documents.select("doc_id", "source", "text").mapInArrow(
        measure, f"doc_id {types['doc_id'].dataType.simpleString()}, source {types['source'].dataType.simpleString()}, "
                 "length long, cluster long")
