"""Spelling variants of words: rare words one edit away from a much more frequent one.

Edits of each word are generated as hashes and looked up in Bloom filters of the vocabulary, one
filter for each word length.  Only those found there become rows and meet the vocabulary itself.
"""

from __future__ import annotations

import re
import string
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontime.llm import bloom
from ontime.llm.tables import stored
from ontime.llm.words import filled, mixed

LETTERS = string.ascii_lowercase + "".join(map(chr, range(0xC0, 0x100)))
LONGEST_SHARD = 40
COUNTED_WORDS = 500_000
PROBES = 2_000_000
FACTOR = 0x9E3779B97F4A7C15
INVERSE = np.uint64(pow(FACTOR, -1, 1 << 64))
CODES = np.sort(np.frombuffer(LETTERS.encode("utf-32-le"), np.uint32))


def word_counts(documents: DataFrame, least_letters: int, typo_every: int | None = None) -> DataFrame:
    """``word`` and ``n`` of all runs of letters that have ``least_letters`` code points or more.

    A-Z is lower-cased.  With ``typo_every``, one in so many occurrences loses a letter, chosen by the
    checksum of document and word, which plants misspellings to measure a grouping with.
    """
    runs = re.compile(f"[A-Za-zÀ-ÿ]{{{max(1, least_letters)},}}")

    def mistyped(found: Counter, doc_id: int) -> Iterator[tuple[str, int]]:
        checks = map(zlib.crc32, map(str.encode, found), repeat(zlib.crc32(f"{doc_id}:".encode())))
        for (word, n), check in zip(found.items(), checks, strict=True):
            if check % typo_every == 0:
                at = check % len(word)
                word = word[:at] + word[at + 1:]
            yield word, n

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            texts = pc.ascii_lower(filled(batch["text"])).to_pylist()
            for doc_id, text in zip(batch["doc_id"].to_pylist(), texts, strict=True):
                found = Counter(runs.findall(text))
                if typo_every:
                    for word, n in mistyped(found, doc_id):
                        counts[word] += n
                else:
                    counts.update(found)
                if len(counts) > COUNTED_WORDS:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    return (documents.select("doc_id", "text").mapInArrow(count, "word string, n long")
            .where(F.char_length("word") >= least_letters).groupBy("word").agg(F.sum("n").alias("n")))


def same_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the words of each length, and their code points as a matrix."""
    lengths = pc.utf8_length(words).to_numpy()
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        text = "".join(words.take(pa.array(at)).to_pylist())
        yield at, np.frombuffer(text.encode("utf-32-le"), np.uint32).reshape(len(at), length)


def powers(length: int) -> np.ndarray:
    factors = np.full(length, FACTOR, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


def shard(length: int) -> int:
    return min(length, LONGEST_SHARD)


def word_hashes(words: DataFrame) -> DataFrame:
    """``shard`` and ``hash`` of each word: a polynomial of its code points, so that edits are cheap to follow."""
    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, codes in same_length(batch["word"]):
                length = codes.shape[1]
                hashes = mixed((mixed(codes) * powers(length)).sum(axis=1, dtype=np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(codes), shard(length))), pa.array(hashes.view(np.int64))],
                                                 names=["shard", "hash"])

    return words.select("word").mapInArrow(measure, "shard long, hash long")


def edits(codes: np.ndarray, known: dict[int, bloom.Filter]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Edits of words of one length that pass the filters: the word's row, the place, and the new code point.

    Code point 0 deletes.  Replacements go to larger code points only, and there are no insertions,
    since the other word of each pair finds those.
    """
    length = codes.shape[1]
    values, power = mixed(codes), powers(length)
    terms = values * power
    total = terms.sum(axis=1, dtype=np.uint64)[:, None]
    if shard(length - 1) in known:
        behind = np.cumsum(terms[:, ::-1], axis=1, dtype=np.uint64)[:, ::-1] - terms
        shorter = mixed(total - terms - behind + behind * INVERSE)
        last_of_run = np.ones(codes.shape, bool)  # deleting any letter of a run gives the same word
        last_of_run[:, :-1] = codes[:, 1:] != codes[:, :-1]
        row, place = np.nonzero(last_of_run & known[shard(length - 1)].has(shorter.ravel()).reshape(codes.shape))
        yield row, place, np.zeros(len(row), np.uint32)
    if shard(length) in known:
        for code, value in zip(CODES, mixed(CODES), strict=True):
            row, place = np.nonzero(codes < code)
            other = mixed(total[row, 0] + (value - values[row, place]) * power[place])
            hit = known[shard(length)].has(other)
            yield row[hit], place[hit], np.full(hit.sum(), code, np.uint32)


def near_words(words: DataFrame) -> DataFrame:
    """Each pair of words one edit apart, once: ``word``, ``n``, ``near`` and ``near_n``."""
    known = words.sparkSession.sparkContext.broadcast(bloom.filters(word_hashes(words)))

    def probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, codes in same_length(batch["word"]):
                step = max(1, PROBES // codes.shape[1])
                for start in range(0, len(at), step):
                    for row, place, code in edits(codes[start:start + step], known.value):
                        rows = batch.take(pa.array(at[start + row]))
                        near = [word[:i] + (chr(c) if c else "") + word[i + 1:] for word, i, c in
                                zip(rows["word"].to_pylist(), place.tolist(), code.tolist(), strict=True)]
                        yield pa.RecordBatch.from_arrays([rows["word"], rows["n"], pa.array(near, pa.string())], names=["word", "n", "near"])

    found = words.select("word", "n").mapInArrow(probe, "word string, n long, near string")
    return found.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")


def with_roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from ``word`` to the last one, as ``root``.

    Every form is more frequent than its word, so there are no cycles.  Each step skips twice as far.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                 F.col("next").isNotNull().alias("moved")), "roots")
        if moved.where("moved").isEmpty():
            return moved.drop("moved")
        roots = moved.drop("moved")


def spelling_variants(counts: DataFrame, least_count: int = 2, times: int = 10) -> DataFrame:
    """Group the words of a table of ``word`` and ``n`` with their more frequent spellings.

    Two words are near if they differ by exactly one inserted, deleted or replaced code point.  A
    word's ``form`` is its most frequent near word (ties: the smallest), if that one is at least
    ``times`` as frequent; its ``root`` is where following forms ends, or the word itself.  ``n_near``
    counts near words and ``form_n`` is the form's count.

    Words below ``least_count`` and NULL words are left out.  Words must not repeat.  Replacements are
    tried with the letters a to z and those from U+00C0 to U+00FF.  Other columns are not read, and
    an empty table gives an empty one.
    """
    words = stored(counts.where((F.col("n") >= least_count) & F.col("word").isNotNull()).select("word", "n"), "vocabulary")
    pairs = near_words(words)
    both = pairs.select(F.inline(F.array(
        F.struct("word", "n", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best"))
    is_form = -F.col("best.minus_n") >= times * F.col("n")
    grouped = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.minus_n")).alias("form_n")), "near-words")
    roots = with_roots(grouped.where("form IS NOT NULL"))
    return grouped.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
