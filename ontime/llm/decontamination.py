"""Benchmark passages inside training documents, found by spaced-seed hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from ontime.llm.words import filled, find, mixed, owners, slices, split_words, word_codes

SPAN = 12
CLASSES = (0, 1, 2, 3, 4, 0, 1, 2, 3, 4, 4, 0)
SHORTEST = 6
BLOCK_WORDS = 200_000
TABLE_BITS = 22
ITEM_START, TEXT_START = np.uint64(1), np.uint64(2)  # in place of a seed before the first word
FACTORS = (np.arange(1, SPAN + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word."""
    codes, distinct = word_codes(words)
    return np.fromiter(map(xxhash.xxh64_intdigest, distinct.cast(pa.binary()).to_pylist()), np.uint64, len(distinct))[codes]


def seeds(hashes: np.ndarray, length: int = SPAN) -> list[np.ndarray]:
    """Hashes of each window of ``length`` words under each mask.

    The positions in a window fall into classes.  A mask reads two classes and ignores the others,
    so replaced words leave one mask that still matches unless they touch all classes but one.
    Every overlap of ``SPAN`` words or more with four of five words equal has a window with at most
    three replaced words, or is 20 words with the middle four replaced, which ``CLASSES`` covers by
    giving two neighbours the same class.  Shorter windows have two classes more than words that
    may differ.
    """
    classes = CLASSES if length == SPAN else [j % (length // 5 + 2) for j in range(length)]
    n = max(0, len(hashes) - length + 1)
    read = [sum((hashes[j:n + j] * FACTORS[j] for j in range(length) if classes[j] == c), np.full(n, length, np.uint64))
            for c in range(max(classes) + 1)]
    return [(a ^ (b >> np.uint64(7))) * FACTORS[k] for k, (a, b) in enumerate(combinations(read, 2))]


def earlier(found: np.ndarray, owner: np.ndarray, start: np.uint64) -> np.ndarray:
    """The seed one word before each seed, or ``start`` at the first word of a text."""
    same = np.append(False, owner[1:len(found)] == owner[:max(0, len(found) - 1)])[:len(found)]
    return np.where(same, np.append(start, found[:-1])[:len(found)], start)


@dataclass
class Passages:
    """A block of benchmark items: their words, and where each seed hash occurs in them.

    ``groups`` are the places whose seed and the seed one word before are equal, as a hash of both,
    with each group's first row and the one past its last.
    """

    ids: list
    starts: np.ndarray
    hashes: np.ndarray
    keys: np.ndarray
    places: np.ndarray
    groups: tuple[np.ndarray, np.ndarray, np.ndarray]
    short: list[int]

    @classmethod
    def of(cls, ids: list, texts: list[str]) -> Passages:
        starts, words = split_words(pa.array(texts, pa.string()), lower=True)
        hashes, owner = word_hashes(words), owners(starts)
        lengths = np.diff(starts)
        keys, places, before = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for found in seeds(hashes):
            at = np.flatnonzero(owner[:len(found)] == owner[SPAN - 1:])
            keys.append(found[at])
            places.append(at)
            before.append(earlier(found, owner, ITEM_START)[at])
        short = sorted({int(n) for n in lengths if SHORTEST <= n < SPAN})
        for length in short:
            at = starts[:-1][lengths == length]
            for found in seeds(hashes, length):
                keys.append(found[at])
                places.append(at)
                before.append(np.full(len(at), ITEM_START))
        all_keys, all_places, all_before = np.concatenate(keys), np.concatenate(places), np.concatenate(before)
        order = np.lexsort((all_before, all_keys))
        pairs = mixed(all_keys[order]) + all_before[order]
        first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[:len(pairs)])
        last = np.append(first[1:], len(pairs))
        by_pair = np.argsort(pairs[first])
        groups = pairs[first][by_pair], first[by_pair], last[:len(first)][by_pair]
        return cls(ids, starts, hashes, all_keys[order], all_places[order], groups, short)


def longest_overlap(equal: np.ndarray, least: int) -> tuple[int, int] | None:
    """Start and end of the run with the most equal words, among those of ``least`` words or more
    in which at least four of five are equal.  Replaced words at its ends are left out as far as
    ``least`` allows."""
    total = np.concatenate(([0], np.cumsum(np.where(equal, 1, -4))))
    same = np.concatenate(([0], np.cumsum(equal)))
    highest = np.maximum.accumulate(total[::-1])  # of what follows each place, from the last place on
    ends = len(equal) - np.searchsorted(highest, total, "left")
    starts = np.flatnonzero(ends - np.arange(len(total)) >= least)
    if not len(starts):
        return None
    left = int(starts[np.argmax(same[ends[starts]] - same[starts])])
    right = int(ends[left])
    places = left + np.flatnonzero(equal[left:right])
    left = min(int(places[0]), right - least)
    return left, max(int(places[-1]) + 1, left + least)


def overlaps(texts: pa.Array, passages: Passages, table: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """For each text and item that overlap: text, item, first word in the text, words, and equal words."""
    starts, words = split_words(texts, lower=True)
    hashes, owner = word_hashes(words), owners(starts)
    diagonals = []
    for found in [*seeds(hashes), *(found for n in passages.short for found in seeds(hashes, n))]:
        at = np.flatnonzero(table[found >> np.uint64(64 - TABLE_BITS)])
        first = np.searchsorted(passages.keys, found[at], "left")
        last = np.searchsorted(passages.keys, found[at], "right")
        # Where the seeds one word before match as well, the alignment is already known.
        pairs, group_first, group_last = passages.groups
        group, known = find(pairs, mixed(found[at]) + earlier(found, owner, TEXT_START)[at])
        stop = np.where(known, group_first[group], last) if len(pairs) else last
        resume = np.where(known, group_last[group], last) if len(pairs) else last
        at, first = np.concatenate((at, at)), np.concatenate((first, resume))
        count = np.concatenate((stop, last)) - first
        at = np.repeat(at, count)
        steps = np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count)
        diagonals.append(np.stack((at, passages.places[np.repeat(first, count) + steps])))
    at, place = np.concatenate(diagonals, axis=1)
    item = np.searchsorted(passages.starts, place, "right") - 1
    lines = np.unique(np.stack((owner[at], item, at - place), axis=1), axis=0) if len(at) else np.zeros((0, 3), int)
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    compared = set()  # repetitive texts hold the same words at many places
    for text, which, shift in lines.tolist():
        begin, stop = int(passages.starts[which]), int(passages.starts[which + 1])
        low, high = max(begin, int(starts[text]) - shift), min(stop, int(starts[text + 1]) - shift)
        equal = passages.hashes[low:high] == hashes[low + shift:high + shift]
        case = text, which, low, equal.tobytes()
        if case in compared:
            continue
        compared.add(case)
        run = longest_overlap(equal, min(SPAN, stop - begin))
        if run is None:
            continue
        left, right = run
        same = int(equal[left:right].sum())
        if same > best.get((text, which), (0, 0, 0))[2]:
            best[text, which] = (low + left + shift - int(starts[text]), right - left, same)
    return [(*key, *value) for key, value in sorted(best.items())]


def blocks(benchmark: DataFrame) -> Iterator[Passages]:
    """The benchmark items, read one partition at a time, in blocks of a bounded number of words."""
    ids, texts, size = [], [], 0
    for item_id, text in benchmark.select("item_id", "text").where("text IS NOT NULL").toLocalIterator():
        ids.append(item_id)
        texts.append(text)
        size += len(text.split())
        if size >= BLOCK_WORDS:
            yield Passages.of(ids, texts)
            ids, texts, size = [], [], 0
    if texts:
        yield Passages.of(ids, texts)


def _table(passages: Passages) -> np.ndarray:
    """Which leading bits of a hash occur among the seeds; spares most windows the exact lookup."""
    table = np.zeros(1 << TABLE_BITS, bool)
    table[passages.keys >> np.uint64(64 - TABLE_BITS)] = True
    return table


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a passage of a benchmark item, one row for each document and item.

    ``start`` is the passage's first word in the document, ``n_words`` its length and ``n_equal``
    how many of its words equal the item's.  A passage counts from 12 words on when at least four
    of five words are equal in place; words are lower-cased in A-Z.  Items of 6 to 11 words must
    occur over their whole length, and shorter ones are too common to tell anything.

    The benchmark is a set of queries: it goes to the tasks in blocks of bounded size, and each
    block reads the documents once, without a shuffle.  NULL and empty texts match nothing,
    repeated rows each give their own result, and either table may be empty.
    """
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, " \
             f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, start long, n_words long, n_equal long"

    def search(passages: Passages):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = _table(passages)
            for part in slices(batches):
                found = overlaps(filled(part["text"]), passages, table)
                text, item, *measures = zip(*found, strict=True) if found else [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(text, pa.int64())), pa.array([passages.ids[i] for i in item]),
                     *(pa.array(m, pa.int64()) for m in measures)],
                    names=["doc_id", "item_id", "start", "n_words", "n_equal"]) if found else _nothing(part)
        return run

    def _nothing(part: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([part["doc_id"].slice(0, 0), *(pa.array([], pa.int64()) for _ in range(4))],
                                          names=["doc_id", "item_id", "start", "n_words", "n_equal"])

    texts = documents.select("doc_id", "text")
    result = documents.sparkSession.createDataFrame([], schema)
    for passages in blocks(benchmark):
        result = result.unionByName(texts.mapInArrow(search(passages), schema))
    return result


def without_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage as ``benchmark_overlaps`` finds them."""
    def keep(passages: Passages):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = _table(passages)
            for part in slices(batches):
                clean = np.ones(part.num_rows, bool)
                clean[[found[0] for found in overlaps(filled(part["text"]), passages, table)]] = False
                yield part.filter(pa.array(clean))
        return run

    for passages in blocks(benchmark):
        documents = documents.mapInArrow(keep(passages), documents.schema)
    return documents
