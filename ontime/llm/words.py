"""Words of whole texts as flat Arrow and NumPy arrays, for use inside Arrow-batched tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


def filled(column: pa.Array) -> pa.Array:
    """A string column with NULL as the empty text."""
    return pc.fill_null(column.cast(pa.string()), "")


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece stay near ``max_bytes``; a text is never cut."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def split_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, pa.Array]:
    """All words of the texts in order, and where each text's words start (one more entry than texts)."""
    if lower:
        texts = pc.ascii_lower(texts)
    lists = pc.ascii_split_whitespace(texts)
    offsets = lists.offsets.to_numpy().astype(np.int64)
    words = lists.values[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    real = pc.greater(pc.binary_length(words), 0)
    starts = np.concatenate(([0], np.cumsum(real.to_numpy(zero_copy_only=False), dtype=np.int64)))
    return starts[offsets], words.filter(real)


def word_codes(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """A small integer per word, and the distinct words that the integers index."""
    coded = words.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary


def owners(starts: np.ndarray) -> np.ndarray:
    """For each item, the index of the text that it belongs to."""
    return np.repeat(np.arange(len(starts) - 1), np.diff(starts))


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sum of the values of each text."""
    total = np.concatenate((np.zeros(1, values.dtype), np.cumsum(values)))
    return total[starts[1:]] - total[starts[:-1]]


def mixed(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit integers scattered over their whole range, one to one."""
    x = (values.astype(np.uint64) + np.uint64(1)) * _MIX
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts."""
    starts = np.concatenate(([0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)))
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else [0, 0]
    data = texts.buffers()[2] if len(texts) else None
    return (np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)), starts


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the wanted values in sorted 64-bit hashes, and whether they are there (else the place is 0).

    A table of the leading bits of all keys spares most absent values the search.
    """
    places, known = np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    if len(keys):
        bits = min(24, len(keys).bit_length() + 4)
        shift = np.uint64(64 - bits)
        table = np.zeros(1 << bits, bool)
        table[keys >> shift] = True
        maybe = np.flatnonzero(table[wanted >> shift])
        values = wanted[maybe]
        found = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
        places[maybe], known[maybe] = found, keys[found] == values
    return places, known
