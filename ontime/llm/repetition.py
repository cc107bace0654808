"""Quality rules on repetition inside a text, from a suffix array over its words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ontime.llm.words import filled, mixed, owners, slices, split_words, sums, utf8, word_codes

SYMBOLS = "#*$%&|<>"

REPETITION_COLUMNS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "covered_words long, longest_repeat long, base_failed boolean, kept boolean"
)


def longest_matches(grams: np.ndarray, repeated: np.ndarray) -> np.ndarray:
    """How many further windows match elsewhere, for each position whose window repeats.

    ``grams`` numbers the word windows, equal numbers for equal windows; ``repeated`` lists the
    positions whose window occurs more than once.  The suffixes at these positions are sorted by
    prefix doubling; the longest match of a suffix is with a neighbour in that order.
    """
    n = len(grams)
    ranks = np.arange(n, 2 * n + 1, dtype=np.int32)  # a window that occurs once differs from all others
    ranks[repeated] = np.unique(grams[repeated], return_inverse=True)[1]
    levels, tied = [ranks], len(repeated) > 0
    while tied:
        step = 1 << (len(levels) - 1)
        after = ranks[np.minimum(repeated + step, n)]
        pairs = (ranks[repeated].astype(np.int64) << 32) | after
        found, order = np.unique(pairs, return_inverse=True)
        ranks = ranks.copy()
        ranks[repeated] = order
        levels.append(ranks)
        tied = len(found) < len(repeated)
    ordered = np.empty_like(repeated)
    ordered[ranks[repeated]] = repeated
    left, right = ordered[:-1].copy(), ordered[1:].copy()
    common = np.zeros(len(left), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        same = levels[level][np.minimum(left + common, n)] == levels[level][np.minimum(right + common, n)]
        common += same.astype(np.int64) << level
    best = np.zeros(n, np.int64)
    best[left] = common
    best[right] = np.maximum(best[right], common)
    return best[repeated]


def repeated_words(codes: np.ndarray, starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text: words inside repeated substrings of at least ``window`` words, and the longest such substring."""
    n, texts = len(codes), len(starts) - 1
    longest = np.zeros(texts, np.int64)
    if n < window:
        return np.zeros(texts, np.int64), longest
    owner = owners(starts)
    marks = mixed(codes)
    grams = np.zeros(n - window + 1, np.uint64)
    with np.errstate(over="ignore"):
        for i in range(window):
            grams = grams * np.uint64(0x100000001B3) + marks[i:n - window + 1 + i]
        grams = mixed(grams) + mixed(owner[:len(grams)] + 7)
    inside = np.flatnonzero(owner[:len(grams)] == owner[window - 1:])
    repeated = inside[pd.Series(grams[inside]).duplicated(keep=False).to_numpy()]
    if not len(repeated):
        return np.zeros(texts, np.int64), longest
    lengths = window - 1 + longest_matches(grams, repeated)
    np.maximum.at(longest, owner[repeated], lengths)
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, repeated, 1)
    np.add.at(edges, repeated + lengths, -1)
    return sums((np.cumsum(edges)[:-1] > 0).astype(np.int64), starts), longest


def duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Per text, the lines holding a word that equal an earlier line of the text."""
    lists = pc.split_pattern(texts, "\n")
    starts = lists.offsets.to_numpy().astype(np.int64)
    lines = lists.values[starts[0]:starts[-1]]
    starts = starts - starts[0]
    codes, _ = word_codes(lines)
    keys = pd.Series(owners(starts) * (len(codes) + 1) + codes)
    worded = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(lines)), 0).to_numpy(zero_copy_only=False)
    return sums((keys.duplicated().to_numpy() & worded).astype(np.int64), starts)


def repetition_rules(documents: DataFrame, min_words: int = 20, window: int = 8, max_covered: float = 0.3,
                     max_repeat: int = 100) -> DataFrame:
    """Add repetition measures and a verdict to every document; all columns stay.

    Measures: words and their code points, symbols of ``#*$%&|<>``, lines equal to an earlier
    line, words inside any ``window``-word run that occurs twice (``n_repeat_words``), and the
    words covered by maximal repeated substrings of at least that length with the longest of
    them.  ``base_failed`` marks texts under ``min_words`` words or with more than
    ``max_covered`` of their words in repeated runs.  ``kept`` also needs the covered share to
    stay within ``max_covered`` and the longest repeat within ``max_repeat`` words.

    A NULL or empty text has zero measures and is not kept.  Repeated rows each get their own
    result, an empty table gives an empty one, and an input column named like a measure is
    replaced.  Memory follows the longest single text.
    """
    added = [c.split()[0] for c in REPETITION_COLUMNS.split(", ")]
    held = documents.drop(*added)
    share = round(100 * max_covered)
    is_symbol = np.zeros(256, np.int64)
    is_symbol[list(SYMBOLS.encode())] = 1

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = filled(part["text"])
            starts, words = split_words(texts)
            codes, _ = word_codes(words)
            n_words = np.diff(starts)
            covered, longest = repeated_words(codes, starts, window)
            data, begins = utf8(texts)
            failed = (n_words < min_words) | (100 * covered > share * n_words)
            measures = [
                n_words,
                sums(pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64), starts),
                sums(is_symbol[data], begins),
                duplicate_lines(texts),
                covered,
                covered,
                longest,
                failed,
                ~failed & (longest <= max_repeat),
            ]
            yield pa.RecordBatch.from_arrays(
                [*part.columns, *map(pa.array, measures)], names=[*part.schema.names, *added])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in held.schema)
    return held.mapInArrow(measure, f"{types}, {REPETITION_COLUMNS}")
