"""The probability of a word's spelling, from a suffix tree over the characters of words.

The tree keeps contexts of varying length: those frequent enough to trust whose next-character
distribution differs from that of the context one character shorter.  A context never reaches
before the blank in front of its word, so the tree learns from the distinct words and their
counts, which Spark gathers from the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontime.llm.words import find, mixed, sums

DEPTH = 3
LEAST_SHARE = 1e-4
LEAST_GAIN = 8.0
PRIOR = 4.0
SYMBOLS = 0x110000  # all code points; blanks inside words cannot occur and mark ends instead
FACTORS = mixed(np.arange(101, 101 + DEPTH)) | np.uint64(1)


def symbols_of(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word between two blanks as code points, each symbol's place in its word, and where words start."""
    texts = [f" {word} " for word in words.to_pylist()]
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    starts = np.concatenate(([0], np.cumsum([len(t) for t in texts], dtype=np.int64)))
    return codes, np.arange(len(codes)) - np.repeat(starts[:-1], np.diff(starts)), starts


def longer(contexts: np.ndarray, codes: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Context hashes for symbols ``at``, one character longer than before."""
    return contexts + (codes[at - length].astype(np.uint64) + np.uint64(1)) * FACTORS[length - 1]


def pair_key(contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    return mixed(contexts) + mixed(symbols + 3)


@dataclass
class Level:
    """Contexts of one length: their hashes and totals, whether the tree keeps them, and the counts behind them."""

    contexts: np.ndarray
    totals: np.ndarray
    retained: np.ndarray
    pairs: np.ndarray
    counts: np.ndarray


@dataclass
class SpellingTree:
    levels: list[Level] = field(default_factory=list)

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """log10 of the probability of each word and the blank behind it, after a blank."""
        codes, place, starts = symbols_of(words)
        at = np.flatnonzero(place)
        chance = self._chances(codes, place, at)
        total = np.zeros(len(codes))
        total[at] = np.log10(chance)
        return sums(total, starts)

    def _chances(self, codes: np.ndarray, place: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Each symbol's probability in the state of its longest retained context.

        A state's counts are smoothed with the distribution of the next shorter state, and the
        empty context's with an equal chance for every code point, so all sum to one.
        """
        result = np.full(len(at), 1 / SYMBOLS)
        live, contexts = np.arange(len(at)), np.zeros(len(at), np.uint64)
        for length, level in enumerate(self.levels):
            if length:
                deep = place[at[live]] >= length
                live, contexts = live[deep], contexts[deep]
                contexts = longer(contexts, codes, at[live], length)
            row, known = find(level.contexts, contexts)
            live, contexts, row = live[known], contexts[known], row[known]
            use = level.retained[row]
            where, row = live[use], row[use]
            pair, seen = find(level.pairs, pair_key(contexts[use], codes[at[where]]))
            count = np.where(seen, level.counts[pair], 0) if len(level.counts) else 0
            result[where] = (count + PRIOR * result[where]) / (level.totals[row] + PRIOR)
        return result


def context_counts(words: DataFrame, length: int, above: list[np.ndarray]) -> DataFrame:
    """How often each symbol follows each context of one length whose shorter contexts are all frequent."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, place, starts = symbols_of(batch["word"])
            weights = np.repeat(batch["n"].to_numpy(), np.diff(starts))
            at = np.flatnonzero(place >= max(length, 1))
            contexts = np.zeros(len(at), np.uint64)
            for size, frequent in enumerate(above):
                if size:
                    contexts = longer(contexts, codes, at, size)
                known = find(frequent, contexts)[1]
                at, contexts = at[known], contexts[known]
            parents = contexts
            if length:
                contexts = longer(contexts, codes, at, length)
            found = pd.DataFrame({"context": contexts.view(np.int64), "parent": parents.view(np.int64),
                                  "symbol": codes[at], "n": weights[at]})
            yield pa.RecordBatch.from_pandas(
                found.groupby(["context", "parent", "symbol"], as_index=False, sort=False)["n"].sum(), preserve_index=False)

    schema = "context long, parent long, symbol long, n long"
    return words.select("word", "n").mapInArrow(count, schema).groupBy("context", "parent", "symbol").agg(F.sum("n").alias("n"))


def spelling_tree(words: DataFrame) -> SpellingTree:
    """Learn the tree from word counts, one context length at a time.

    A context must precede at least ``LEAST_SHARE`` of all symbols, so each length has at most
    ``1 / LEAST_SHARE`` contexts whatever the corpus size, and the tree can go to every task.  It
    is retained if its distribution gains ``LEAST_GAIN`` nats over its parent's on the corpus.
    """
    tree = SpellingTree()
    size = words.agg(F.coalesce(F.sum(F.col("n") * (F.length("word") + 1)), F.lit(0))).first()[0]
    for length in range(DEPTH + 1):
        counted = context_counts(words, length, [level.contexts for level in tree.levels])
        totals = counted.groupBy("context").agg(F.sum("n").alias("total")).where(F.col("total") >= LEAST_SHARE * size)
        rows = counted.join(totals, "context").toPandas()
        if not len(rows):
            break
        contexts = rows["context"].to_numpy(np.int64).view(np.uint64)
        counts, symbols = rows["n"].to_numpy(np.int64), rows["symbol"].to_numpy(np.int64)
        keys, inverse = np.unique(contexts, return_inverse=True)
        total = np.bincount(inverse, counts)
        retained = np.ones(len(keys), bool)
        if length:
            above = tree.levels[-1]
            parents = rows["parent"].to_numpy(np.int64).view(np.uint64)
            shorter = above.counts[find(above.pairs, pair_key(parents, symbols))[0]] / above.totals[find(above.contexts, parents)[0]]
            retained = np.bincount(inverse, counts * np.log(counts / total[inverse] / shorter)) >= LEAST_GAIN
        pairs = pair_key(contexts, symbols)
        order = np.argsort(pairs)
        tree.levels.append(Level(keys, total, retained, pairs[order], counts[order]))
    return tree
