"""Near-duplicate documents by word shingles: SetSketch registers find candidates, full sets confirm links.

A register holds the exponentially spaced level of the smallest hash among a document's shingles.
Documents that agree in all registers of one band become candidates; their likeness is first
estimated from all registers and then computed from their shingles.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontime.llm.components import components
from ontime.llm.language_model import hashed
from ontime.llm.tables import stored
from ontime.llm.words import filled, mixed, owners, slices, split_words, sums, word_codes

BANDS = 44
BAND_SIZE = 8  # registers of one byte, so that a band is one 64-bit integer
BASE = 1.1
RATE = 20.0
FACTORS = mixed(np.arange(1, BANDS * BAND_SIZE + 1)) | np.uint64(1)
ESTIMATE_MARGIN = 0.15  # about eight standard deviations of the estimate
BLOCK_DOCS = 8_192
BLOCK_SHINGLES = 8_000_000


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes, and where each text's begin.

    A text with fewer words than ``size`` has its whole sequence as the only shingle; without words, none.
    """
    word_starts, words = split_words(filled(texts), lower=True)
    codes, distinct = word_codes(words)
    hashes = hashed(distinct)[codes]
    n_words = np.diff(word_starts)
    width = np.minimum(n_words, size)
    starts = np.concatenate(([0], np.cumsum(np.maximum(n_words - size + 1, n_words > 0))))
    owner = owners(starts)
    first = word_starts[owner] + np.arange(len(owner)) - starts[owner]
    shingles = width[owner].astype(np.uint64)
    for place in range(size):
        inside = place < width[owner]
        at = np.where(inside, first + place, 0)
        shingles = np.where(inside, mixed(shingles) + hashes[at], shingles) if len(at) else shingles
    shingles = mixed(shingles)
    for start, stop in zip(starts[:-1], starts[1:], strict=True):
        shingles[start:stop].sort()
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], np.concatenate(([0], np.cumsum(new)))[starts]


def registers(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of registers for each set; those of a union are the larger ones of both sets."""
    result = np.zeros((len(starts) - 1, len(FACTORS)), np.uint8)
    filled_ = np.flatnonzero(np.diff(starts))
    if len(filled_):
        product = np.empty_like(shingles)
        for register, factor in enumerate(FACTORS):
            np.multiply(shingles, factor, out=product)
            least = np.minimum.reduceat(product, starts[filled_]).astype(np.float64)
            level = 1 - np.log(-np.log1p(-(least + 1) / 2.0**64.001) / RATE) / np.log(BASE)
            result[filled_, register] = np.clip(np.floor(level), 0, 255)
    return result


def may_reach(one: np.ndarray, n_one: int, others: np.ndarray, n_others: np.ndarray, likeness: float) -> np.ndarray:
    """Whether the most likely Jaccard similarity of a set to each of the others is ``likeness`` or more.

    The likelihood of how many registers are larger in one set, larger in the other, or equal is
    concave in the similarity, so its slope at ``likeness`` tells on which side the maximum lies.
    """
    more, less = (one > others).sum(axis=1), (one < others).sum(axis=1)
    share = n_one / (n_one + n_others)
    scale = (BASE - 1) / BASE

    def chance(only: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        only = np.clip(only, 1e-9, 1)
        return -np.log1p(-only * scale) / np.log(BASE), scale / (1 - only * scale) / np.log(BASE)

    (p_more, d_more), (p_less, d_less) = chance(share - (1 - share) * likeness), chance(1 - share - share * likeness)
    d_more, d_less = d_more * (1 - share), d_less * share
    equal = others.shape[1] - more - less
    return equal * (d_more + d_less) / (1 - p_more - p_less) >= more * d_more / p_more + less * d_less / p_less


def block_links(docs: np.ndarray, shingles: np.ndarray, starts: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join all documents of a block with at least ``percent`` percent of shingles in common.

    Each document is compared once with those not reached yet, so a dense group gives one link
    for each member and not one for each pair.
    """
    levels, n = registers(shingles, starts), np.diff(starts)
    distinct, codes = np.unique(shingles, return_inverse=True)
    here = np.zeros(len(distinct), bool)
    links, rest = [], np.arange(len(docs))
    while len(rest):
        queue, rest = [int(rest[0])], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            maybe = np.flatnonzero(100 * np.minimum(n[rest], n[at]) >= percent * np.maximum(n[rest], n[at]))
            maybe = maybe[may_reach(levels[at], n[at], levels[rest[maybe]], n[rest[maybe]], percent / 100 - ESTIMATE_MARGIN)]
            if not len(maybe):
                continue
            others = rest[maybe]
            ends = np.concatenate(([0], np.cumsum(n[others])))
            places = np.arange(ends[-1]) + np.repeat(starts[others] - ends[:-1], n[others])
            own = codes[starts[at]:starts[at + 1]]
            here[own] = True
            common = sums(here[codes[places]].astype(np.int64), ends)
            here[own] = False
            hit = 100 * common >= percent * (n[others] + n[at] - common)
            if hit.any():
                found = others[hit]
                links += [(int(docs[x]), int(docs[at])) for x in found]
                queue.extend(found.tolist())
                rest = np.delete(rest, maybe[hit])
    return [(max(link), min(link)) for link in links if link[0] != link[1]]


def sketches(documents: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, two checksums of the set of shingles, and the registers as ``bands``."""
    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            shingles, starts = shingle_sets(part["text"], size)
            bands = registers(shingles, starts).view(np.int64)
            checks = (sums(x, starts).view(np.int64) for x in (shingles, mixed(shingles)))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(np.diff(starts)), *map(pa.array, checks),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(bands) + 1, dtype=np.int32) * BANDS), pa.array(bands.ravel()))],
                names=["doc_id", "n_shingles", "check1", "check2", "bands"])

    return documents.select("doc_id", "text").mapInArrow(
        measure, "doc_id long, n_shingles long, check1 long, check2 long, bands array<long>")


def candidate_groups(distinct: DataFrame) -> DataFrame:
    """``node`` and ``component`` of the sets that share a band with another, directly or over others.

    Each set is tied to the first one with the same band, which a combined minimum finds, so a
    band that very many sets share needs no task of its own.
    """
    placed = distinct.select("first_doc", F.posexplode("bands").alias("band", "value"))
    shared = (placed.groupBy("band", "value").agg(F.min("first_doc").alias("low"), F.max("first_doc").alias("last"))
              .where("low < last").drop("last"))
    ties = (placed.join(shared, ["band", "value"]).where("first_doc > low")
            .select(F.col("first_doc").alias("high"), "low").distinct())
    found = stored(components(ties), "candidate-groups")
    roots = found.select(F.col("component").alias("node"), "component").distinct()
    return found.select("node", "component").unionByName(roots)


def blocks(groups: DataFrame, distinct: DataFrame) -> DataFrame:
    """``node`` and the ``block`` or blocks in which it meets the other members of its candidate group.

    Groups beyond ``BLOCK_DOCS`` sets or ``BLOCK_SHINGLES`` shingles are cut into parts; each pair of
    parts meets in a block of its own, so no task needs a whole group.
    """
    sized = groups.join(distinct.select(F.col("first_doc").alias("node"), "n_shingles"), "node")
    large = (sized.groupBy("component").agg(F.greatest(F.count("*") / BLOCK_DOCS, F.sum("n_shingles") / BLOCK_SHINGLES).alias("size"))
             .where("size > 1").select("component", F.ceil("size").cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    pairs = F.when(F.col("parts").isNull(), F.array(F.xxhash64("component"))).otherwise(F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.xxhash64("component", F.least(part, other), F.greatest(part, other))))
    return groups.join(large, "component", "left").select("node", pairs.alias("blocks"))


def confirmed_links(documents: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``high``, ``low`` between the members of each block, by their full sets of shingles."""
    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            shingles, starts = shingle_sets(part["text"], size)
            values = pa.LargeListArray.from_arrays(pa.array(starts), pa.array(shingles.view(np.int64)))
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["blocks"], values.cast(pa.list_(pa.int64()))],
                                             names=["doc_id", "blocks", "shingles"])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, shingles, starts in whole_blocks(batches):
            links = block_links(docs, shingles, starts, percent)
            if links:
                high, low = zip(*links, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(high, pa.int64()), pa.array(low, pa.int64())], names=["high", "low"])

    texts = documents.select("doc_id", "text").join(members, documents["doc_id"] == members["node"]).drop("node")
    return (texts.mapInArrow(sets, "doc_id long, blocks array<long>, shingles array<long>")
            .select(F.explode("blocks").alias("block"), "doc_id", "shingles")
            .repartition("block").sortWithinPartitions("block")
            .mapInArrow(search, "high long, low long").distinct())


def whole_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Documents, shingles and starts of each block among rows sorted by block."""
    held: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        if batch is not None and not batch.num_rows:
            continue
        if held and (batch is None or batch["block"][0] != held[-1]["block"][0]):
            yield _block(held)
            held = []
        if batch is None:
            return
        of = batch["block"].to_numpy()
        edges = np.concatenate(([0], np.flatnonzero(of[1:] != of[:-1]) + 1, [len(of)]))
        for start, stop in zip(edges[:-2], edges[1:-1], strict=True):
            yield _block([*held, batch.slice(start, stop - start)])
            held = []
        held.append(batch.slice(edges[-2]))


def _block(parts: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    docs = np.concatenate([part["doc_id"].to_numpy() for part in parts])
    sizes = np.concatenate([part["shingles"].value_lengths().to_numpy() for part in parts])
    shingles = np.concatenate([part["shingles"].flatten().to_numpy() for part in parts]).view(np.uint64)
    return docs, shingles, np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def alike_documents(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Words are lower-cased in A-Z.  Documents are linked if they have at least ``percent`` percent
    of their distinct shingles in common; ``component_id`` is the smallest ``doc_id`` reachable over
    links, and ``kept`` marks the document with that id.  At 80 percent or more, a link is missed as
    a candidate with a chance below one in a thousand, at 85 percent below one in a million.

    A text with fewer words than a shingle is one shingle.  NULL and empty texts and texts of blanks
    have none and are linked with nothing, as are rows without a ``doc_id``, whose ``component_id`` is
    NULL and which are kept.  Rows that repeat a ``doc_id`` are one document with several texts, each
    of which can link it.  Other columns are not read.  An empty table gives an empty one.
    """
    found = stored(sketches(documents, shingle_words), "sketches")
    checks = ["check1", "check2"]
    distinct = stored(found.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*checks).agg(
        F.min("doc_id").alias("first_doc"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")), "distinct-sets")
    members = blocks(candidate_groups(distinct), distinct)
    linked = components(confirmed_links(documents, members, shingle_words, percent))
    groups = distinct.join(linked, distinct["first_doc"] == linked["node"], "left").select(
        *checks, F.coalesce("component", "first_doc").alias("component"))
    own = F.col("doc_id").isNull() | (F.col("n_shingles") == 0)
    component = F.when(own, F.col("doc_id")).otherwise(F.col("component"))
    return found.drop("bands").join(groups, checks, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
