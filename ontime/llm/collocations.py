"""Collocations: phrases of two or three words that occur together more often than their parts explain.

Each prefix keys a counter of the words that follow it, a stripe.  Tasks fill stripes from their
texts and merge those of equal prefixes entry by entry.  Phrases grow by one word at a time: only
a phrase whose two shorter parts are frequent can be frequent, and a Bloom filter of bounded size
tells most others apart before they are counted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ontime.llm import bloom
from ontime.llm.tables import stored
from ontime.llm.words import filled, mixed, owners, slices, split_words, utf8, word_codes

BREAKS = b".,;:!?\n\v\f\r"
PLAIN = bytes(32 if c in BREAKS else c + 32 if 65 <= c <= 90 else c for c in range(256))
IS_BREAK = np.isin(np.arange(256), list(BREAKS))
HASH_SEED = 42
SLICE_BYTES = 12 << 20
ROW_ENTRIES = 1_024
HOT_SHARE = 1 / 1_024
UNKNOWN_LANG = "und"


@dataclass
class Words:
    """The words of some texts in one language: places in ``distinct``, and whether the next one is in the same piece."""

    codes: np.ndarray
    distinct: pa.Array
    goes_on: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        data, starts = utf8(texts)
        plain = data.tobytes().translate(PLAIN)
        offsets = pa.py_buffer(starts.astype(np.int32))
        word_starts, words = split_words(pa.StringArray.from_buffers(len(texts), offsets, pa.py_buffer(plain)))
        blank = np.frombuffer(plain, np.uint8)
        blank = (blank == 32) | (blank == 9)
        first = ~blank
        first[1:] &= blank[:-1]
        begins = starts[:-1][np.diff(starts) > 0]
        first[begins] = ~blank[begins]
        piece = np.cumsum(IS_BREAK[data], dtype=np.int32)[first]
        owner = owners(word_starts)
        goes_on = np.zeros(len(words), bool)
        goes_on[:-1] = (piece[1:] == piece[:-1]) & (owner[1:] == owner[:-1])
        return cls(*word_codes(words), goes_on)

    def keys(self, lang: str) -> np.ndarray:
        """A hash of each distinct word with its language, as Spark's ``xxhash64(lang, word)`` gives it."""
        seed = xxhash.xxh64_intdigest(lang.encode(), HASH_SEED)
        words = self.distinct.cast(pa.binary()).to_pylist()
        return np.fromiter((xxhash.xxh64_intdigest(word, seed) for word in words), np.uint64, len(words))


def words_by_lang(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    for part in slices(batches, max_bytes=SLICE_BYTES):
        langs = pc.fill_null(part["lang"], UNKNOWN_LANG)
        for lang in pc.unique(langs).to_pylist():
            yield lang, Words.of(filled(part["text"].filter(pc.equal(langs, lang))))


def phrase_keys(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hash of a phrase from that of all but its last word and that of the last."""
    return mixed(mixed(prefix) + word)


def merged(prefix: np.ndarray, word: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Add up the entries of equal prefix and next word; the result is in order of prefixes."""
    if not len(prefix):
        return prefix, word, n
    order = np.argsort(phrase_keys(prefix, word))
    prefix, word = prefix[order], word[order]
    first = np.flatnonzero(np.concatenate(([True], (prefix[1:] != prefix[:-1]) | (word[1:] != word[:-1]))))
    prefix, word, n = prefix[first], word[first], np.add.reduceat(n[order], first)
    order = np.argsort(prefix)
    return prefix[order], word[order], n[order]


def stripe_rows(prefix: np.ndarray, word: np.ndarray, n: np.ndarray, hot: np.ndarray, parts: int) -> pa.RecordBatch:
    """Entries as rows of one prefix each, of bounded length; stripes of hot prefixes are dealt over parts by next word."""
    part = np.where(np.isin(prefix, hot), word % np.uint64(parts), np.uint64(0))
    order = np.lexsort((part, prefix))
    prefix, part, word, n = prefix[order], part[order], word[order], n[order]
    new = np.ones(len(prefix), bool)
    new[1:] = (prefix[1:] != prefix[:-1]) | (part[1:] != part[:-1])
    begin = np.flatnonzero(new)
    place = np.arange(len(prefix)) - np.repeat(begin, np.diff(np.append(begin, len(prefix))))
    rows = np.flatnonzero(place % ROW_ENTRIES == 0)
    ends = pa.array(np.append(rows, len(prefix)).astype(np.int32))
    return pa.RecordBatch.from_arrays(
        [pa.array(prefix[rows].view(np.int64)), pa.array(part[rows].astype(np.int32)),
         pa.ListArray.from_arrays(ends, pa.array(word.view(np.int64))), pa.ListArray.from_arrays(ends, pa.array(n.astype(np.int32)))],
        names=["prefix", "part", "words", "counts"])


def merge_stripes(least: int):
    """Merge the stripes of each prefix, which come one after another, and keep entries of ``least`` or more."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in chain(batches, [None]):
            if batch is not None:
                lengths = batch["words"].value_lengths().to_numpy()
                new = (np.repeat(batch["prefix"].to_numpy().view(np.uint64), lengths),
                       batch["words"].flatten().to_numpy().view(np.uint64), batch["counts"].flatten().to_numpy().astype(np.int64))
                open_prefix = new[0][-1] if len(new[0]) else None
                held = merged(*(np.concatenate(pair) for pair in zip(held, new, strict=True)))
            ready = held[2] >= least
            if batch is not None:
                # The last prefix may go on in the next batch.
                last = held[0] == open_prefix if open_prefix is not None else np.ones(len(held[0]), bool)
                ready &= ~last
            prefix, word, n = (x[ready] for x in held)
            held = tuple(x[last] for x in held) if batch is not None else held
            yield pa.RecordBatch.from_arrays(
                [pa.array(prefix.view(np.int64)), pa.array(word.view(np.int64)), pa.array(phrase_keys(prefix, word).view(np.int64)),
                 pa.array(n)], names=["prefix", "word", "phrase", "n"])

    return run


def extensions(texts: DataFrame, shorter: DataFrame, size: int, total: int, least: int) -> DataFrame:
    """Phrases of ``size`` words that occur ``least`` times: ``prefix``, last ``word``, ``phrase`` and ``n``.

    ``shorter`` has the ``phrase`` and ``n`` of the frequent phrases one word shorter.  Those that hold
    more than ``HOT_SHARE`` of all words, at most 1,024, have their stripes split by next word.
    """
    context = texts.sparkSession.sparkContext
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known = context.broadcast(bloom.filters(shorter.select(F.lit(0).alias("shard"), F.col("phrase").alias("hash"))).get(0))
    hot = context.broadcast(shorter.where(F.col("n") > HOT_SHARE * total).select("phrase").toPandas()["phrase"]
                            .to_numpy(np.int64).view(np.uint64))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in words_by_lang(batches):
            if known.value is None or len(words.codes) < size:
                continue
            keys = words.keys(lang)
            word = keys[words.codes]
            # prefix[i] is the phrase of size - 1 words that ends at word i
            if size == 2:
                prefix, frequent = word, known.value.has(keys)[words.codes]
            else:
                prefix = np.append(np.uint64(0), phrase_keys(word[:-1], word[1:]))
                frequent = np.append(False, words.goes_on[:-1])
                frequent[frequent] = known.value.has(prefix[frequent])
            at = 1 + np.flatnonzero(frequent[:-1] & frequent[1:] & words.goes_on[:-1])
            yield stripe_rows(*merged(prefix[at - 1], word[at], np.ones(len(at), np.int64)), hot.value, parts)

    stripes = texts.mapInArrow(count, "prefix long, part int, words array<long>, counts array<int>")
    return (stripes.repartition("prefix", "part").sortWithinPartitions("prefix", "part")
            .mapInArrow(merge_stripes(least), "prefix long, word long, phrase long, n long"))


def word_totals(texts: DataFrame) -> DataFrame:
    """The count ``n`` of each ``word`` of each ``lang``: the stripe of the empty prefix."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in words_by_lang(batches):
            n = np.bincount(words.codes, minlength=len(words.distinct))
            yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(lang, pa.string()), len(n)), words.distinct, pa.array(n)],
                                             names=["lang", "word", "n"])

    return texts.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def with_score(phrases: DataFrame, cuts: int) -> DataFrame:
    """Add ``l``, ``r`` and ``score`` of the lowest-scoring cut, from ``l1``, ``r1`` and so on.

    Counts are multiplied as decimals of 38 digits, so the division is exact up to counts of 10^16.
    """
    whole = "CAST(a AS DECIMAL(19, 0)) * CAST(a AS DECIMAL(19, 0)) * CAST(1000000 AS DECIMAL(7, 0))"
    scores = [F.struct(F.expr(f"CAST({whole} AS DECIMAL(38, 0)) DIV (CAST(l{k} AS DECIMAL(19, 0)) * CAST(r{k} AS DECIMAL(19, 0)))")
                       .alias("score"), F.lit(k).alias("cut"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r"))
              for k in range(1, cuts + 1)]
    return phrases.withColumn("_best", F.array_min(F.array(*scores))).select("lang", "phrase", "a", "_best.l", "_best.r", "_best.score")


def collocations(documents: DataFrame, least: int = 10, covered_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each ``lang`` by how much more often they occur than their parts explain.

    Texts are lower-cased in A-Z and cut into pieces at ``. , ; : ! ?`` and line ends; words are
    separated by spaces and tabs.  ``n`` counts all words of the language and ``a`` the occurrences of
    the phrase within pieces, at least ``least``.  A phrase may be cut in two; with ``l`` and ``r``
    occurrences of the parts, the cut scores a * a / (l * r) in millionths, and the lowest counts (ties:
    the earliest).  A phrase of two words is left out where one frequent longer phrase covers
    ``covered_percent`` percent of its occurrences.  ``rank`` orders by score, then ``a``, then phrase.

    A NULL ``lang`` reads ``und``; NULL and empty texts have no words; repeated rows count each time.
    Other columns are not read, and an empty table gives an empty one.
    """
    texts = documents.select("lang", "text")
    totals = stored(word_totals(texts), "word-totals")
    of_lang = totals.groupBy("lang").agg(F.sum("n").alias("n"))
    total = totals.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    words = stored(totals.where(F.col("n") >= least).select(F.xxhash64("lang", "word").alias("phrase"), "lang", "word", "n"), "frequent-words")
    pairs = stored(extensions(texts, words, 2, total, least), "frequent-pairs")
    triples = stored(extensions(texts, pairs, 3, total, least), "frequent-triples")

    # These tables grow with the corpus and take far more memory than their files, so none is broadcast.
    words, pairs, triples = (table.hint("merge") for table in (words, pairs, triples))

    def word(place: int) -> DataFrame:
        return words.select(F.col("phrase").alias(f"k{place}"), F.col("word").alias(f"w{place}"), F.col("n").alias(f"n{place}"),
                            *(["lang"] if place == 1 else []))

    two = pairs.select(F.col("prefix").alias("k1"), F.col("word").alias("k2"), F.col("phrase").alias("k12"), F.col("n").alias("n12"))
    three = (triples.select(F.col("prefix").alias("k12"), F.col("word").alias("k3"), F.col("n").alias("a")).join(two, "k12")
             .join(two.select(F.col("k1").alias("k2"), F.col("k2").alias("k3"), F.col("k12").alias("k23"), F.col("n12").alias("n23")), ["k2", "k3"]))
    covering = three.select(F.explode(F.array("k12", "k23")).alias("k12"), "a").groupBy("k12").agg(F.max("a").alias("longest"))
    free = two.join(covering, "k12", "left").where(F.coalesce(100 * F.col("longest") < covered_percent * F.col("n12"), F.lit(True)))
    scored = with_score(free.join(word(1), "k1").join(word(2), "k2").select(
        "lang", F.concat_ws(" ", "w1", "w2").alias("phrase"), F.col("n12").alias("a"), F.col("n1").alias("l1"), F.col("n2").alias("r1")), 1)
    scored = scored.unionByName(with_score(three.join(word(1), "k1").join(word(2), "k2").join(word(3), "k3").select(
        "lang", F.concat_ws(" ", "w1", "w2", "w3").alias("phrase"), "a", F.col("n1").alias("l1"), F.col("n23").alias("r1"),
        F.col("n12").alias("l2"), F.col("n3").alias("r2")), 2))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(of_lang, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
