"""Scores of texts under a probabilistic suffix tree over words.

The tree's states are runs of preceding words, of varying length: those whose next-word
distribution predicts better than that of the run one word shorter.  Each state is smoothed with
the next shorter one, and single words with the chance of their spelling, so that new words have
one too.

The tree grows with the corpus and is nowhere held whole.  Texts are cut into slices.  Each slice
sends the runs that it holds, with its own counts, to the tasks that add them up, and gets back
the totals of just those runs (``totals_of_all``).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontime.llm.spelling import SpellingTree, spelling_tree
from ontime.llm.tables import stored
from ontime.llm.words import filled, mixed, slices, split_words, sums, utf8, word_codes

DEPTH = 2  # words in the longest context
LEAST_COUNT = 2  # a context must occur this often in the training texts, whatever their size
LEAST_GAIN = 2.0
PRIOR = 4.0
GAIN_UNITS = 16  # gains are added as whole numbers, so that their order does not matter
SLICE_BYTES = 6 << 20
BUCKET_KEYS = 1 << 20
SPARE_KEY_BITS = 20  # one run in a million that the training texts lack is taken for another
HASH_SEED = 42
END = xxhash.xxh64_intdigest(b"\n", HASH_SEED)  # no word is a line break


def packed(values: np.ndarray) -> bytes:
    """64-bit integers, compressed; bytes of equal weight lie together."""
    return zstandard.compress(values.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()


@dataclass
class Tokens:
    """The tokens of some texts in a row: an end, then each text's words with an end behind them.

    ``codes`` are places in ``words``, or one past them for an end.  ``starts`` has each text's first token.
    Frequent words come first and equally frequent ones in alphabetical order, which takes the least room.
    """

    doc_ids: pa.Array
    held_out: np.ndarray
    starts: np.ndarray
    codes: np.ndarray
    words: pa.Array

    @classmethod
    def of(cls, part: pa.RecordBatch) -> Tokens:
        word_starts, found = split_words(filled(part["text"]), lower=True)
        codes, words = word_codes(found)
        order = pc.sort_indices(pa.table({"n": np.bincount(codes, minlength=len(words)), "word": words}),
                                [("n", "descending"), ("word", "ascending")])
        place = np.empty(len(words), np.int64)
        place[order.to_numpy()] = np.arange(len(words))
        codes, words = place[codes], words.take(order)
        starts = 1 + np.concatenate(([0], np.cumsum(np.diff(word_starts) + 1)))
        all_codes = np.full(starts[-1], len(words))
        is_word = np.ones(starts[-1], bool)
        is_word[starts - 1] = False
        all_codes[is_word] = codes
        return cls(part["doc_id"], part["held_out"].to_numpy(zero_copy_only=False), starts, all_codes, words)

    def to_bytes(self) -> bytes:
        letters, word_starts = utf8(self.words)
        columns = {"doc_ids": self.doc_ids, "held_out": pa.array(self.held_out), "starts": pa.array(self.starts),
                   "codes": pa.array([packed(self.codes)]), "lengths": pa.array([packed(np.diff(word_starts))]), "letters": pa.array(letters)}
        row = pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns.values()],
                                         names=list(columns))
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, row.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_batch(row)
        return sink.getvalue().to_pybytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> Tokens:
        row = pa.ipc.open_stream(data).read_next_batch()
        doc_ids, held_out, starts, codes, lengths, letters = (column.flatten() for column in row.columns)
        word_starts = np.concatenate(([0], np.cumsum(unpacked(lengths[0].as_py())))).astype(np.int32)
        words = pa.StringArray.from_buffers(len(word_starts) - 1, pa.py_buffer(word_starts), pa.py_buffer(letters.to_numpy()))
        return cls(doc_ids, held_out.to_numpy(zero_copy_only=False), starts.to_numpy(), unpacked(codes[0].as_py()), words)

    def taught(self) -> np.ndarray:
        """Which tokens the model learns from."""
        return np.concatenate(([False], np.repeat(~self.held_out, np.diff(self.starts))))


def ranked(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and the place of each value among them."""
    order = np.argsort(values)
    values = values[order]
    first = np.append(True, values[1:] != values[:-1])[:len(values)]
    place = np.empty(len(values), np.int32)
    place[order] = np.cumsum(first, dtype=np.int32) - 1
    return values[first], place


class Runs:
    """All runs of up to ``DEPTH + 1`` tokens in a slice.

    ``keys`` are their distinct hashes, in order for each size, and ``sizes`` how many tokens each
    has beyond one.  ``at[size - 1]`` has the place in ``keys`` of the run that ends at each token,
    or one past them where the run would reach into the text before.

    Hashes of runs of several tokens keep only their first ``key_bits``, which take less room.
    """

    def __init__(self, tokens: Tokens, key_bits: int) -> None:
        distinct = np.append(hashed(tokens.words), np.uint64(END))
        place = np.arange(-1, len(tokens.codes) - 1)
        place[1:] -= np.repeat(tokens.starts[:-1] - 1, np.diff(tokens.starts))
        run = hashes = distinct[tokens.codes]
        keys, where = ranked(distinct)
        found, self.at, self.sizes = [keys], [where[tokens.codes]], [np.zeros(len(keys), np.int64)]
        for size in range(2, DEPTH + 2):
            run = np.append(np.uint64(0), mixed(run[:-1]) + hashes[1:] * np.uint64(0xC2B2AE3D27D4EB4F))
            inside = np.flatnonzero(place >= size - 2)
            spare = np.uint64(64 - key_bits)
            keys, where = ranked(run[inside] >> spare << spare)
            self.at.append(np.full(len(run), -1, np.int32))
            self.at[-1][inside] = where + sum(map(len, found))
            found.append(keys)
            self.sizes.append(np.full(len(keys), size - 1))
        self.keys, self.sizes = np.concatenate(found), np.concatenate(self.sizes)
        for at in self.at:
            at[at < 0] = len(self.keys)

    def contexts(self, size: int) -> np.ndarray:
        """For each token, the place in ``keys`` of the ``size`` tokens before it."""
        before = np.append(len(self.keys), self.at[size - 1][:-1])
        return np.where(self.at[size] < len(self.keys), before, len(self.keys))

    def candidates(self, counts: np.ndarray) -> np.ndarray:
        """Places in ``keys`` of all contexts frequent enough for a state."""
        used = np.zeros(len(self.keys) + 1, bool)
        for size in range(1, DEPTH + 1):
            used[self.contexts(size)] = True
        return np.flatnonzero(used[:-1] & (counts[:-1] >= LEAST_COUNT))


def hashed(words: pa.Array) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words.cast(pa.binary()).to_pylist(), repeat(HASH_SEED)), np.uint64, len(words))


def messages(part: int, runs: Runs, rows: np.ndarray, amounts: np.ndarray, bits: int) -> pa.Table:
    """Some keys of a slice with an amount each, cut by size and leading ``bits``; keys are sent as differences."""
    keys = runs.keys[rows]
    buckets = runs.sizes[rows] << bits
    if bits:
        buckets += (keys >> np.uint64(64 - bits)).astype(np.int64)
    starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    pieces = [slice(*ends) for ends in zip(starts, np.append(starts[1:], len(keys)), strict=True)]
    return pa.table({
        "slice": pa.array([part] * len(starts), pa.int64()), "bucket": pa.array(buckets[starts], pa.int32()),
        "keys": pa.array([packed(np.diff(keys[p], prepend=np.uint64(0)).view(np.int64)) for p in pieces], pa.binary()),
        "amounts": pa.array([packed(amounts[p]) for p in pieces], pa.binary())})


MESSAGE = "slice long, bucket int, keys binary, amounts binary"


def totals_of_all(sent: DataFrame) -> DataFrame:
    """Answer each message with the sums over all slices of the amounts under its keys, in the same order.

    A slice sends a key once, so a frequent one costs no more than a row for each slice.
    """
    def add(bucket: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpacked(k).view(np.uint64), dtype=np.uint64) for k in bucket["keys"].to_pylist()]
        amounts = np.concatenate([unpacked(a) for a in bucket["amounts"].to_pylist()])
        distinct, where = ranked(np.concatenate(keys))
        totals = np.bincount(where, amounts, len(distinct)).astype(np.int64)[where]
        answers = [packed(t) for t in np.split(totals, np.cumsum([len(k) for k in keys])[:-1])]
        return pa.table({"slice": bucket["slice"], "bucket": bucket["bucket"], "totals": pa.array(answers, pa.binary())})

    return sent.groupBy("bucket").applyInArrow(add, "slice long, bucket int, totals binary")


def answer(answers: pa.Table, kind: str) -> np.ndarray:
    """The totals of one kind that a slice got, in the order of its keys."""
    rows = [r for r in answers.select(["kind", "bucket", "totals"]).to_pylist() if r["kind"] == kind]
    return np.concatenate([np.zeros(0, np.int64), *(unpacked(r["totals"]) for r in sorted(rows, key=lambda r: r["bucket"]))])


def word_counts(parts: DataFrame) -> DataFrame:
    """Every ``word`` of the training texts with its count ``n``."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch["tokens"]:
                tokens = Tokens.from_bytes(data.as_py())
                n = np.bincount(tokens.codes[tokens.taught()], minlength=len(tokens.words) + 1)[:-1]
                seen = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([tokens.words.take(pa.array(seen)), pa.array(n[seen])], names=["word", "n"])

    return parts.select("tokens").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class SingleWords:
    """Chances of tokens without context: their counts add-one smoothed, and new words by their spelling."""

    spelling: SpellingTree
    new_words: int
    weight: float

    def chances(self, tokens: Tokens, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's chance, and log10 of a factor for new words, which may be too small for a float."""
        n = np.zeros(len(tokens.words) + 1, np.int64)
        n[tokens.codes] = counts
        new = np.flatnonzero(n[:-1] == 0)
        chance, factor = (n + 1) / self.weight, np.zeros(len(n))
        chance[new] = 1
        factor[new] = self.spelling.word_scores(tokens.words.take(pa.array(new))) + np.log10(self.new_words / self.weight)
        return chance[tokens.codes], factor[tokens.codes]


def chances_by_context(runs: Runs, counts: np.ndarray, single: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each context length: the contexts' places in the keys, and each token's chance before and after using them."""
    shorter = single
    for size in range(1, DEPTH + 1):
        contexts = runs.contexts(size)
        chance = (counts[runs.at[size]] + PRIOR * shorter) / (counts[contexts] + PRIOR)
        yield contexts, shorter, chance
        shorter = chance


def gains(tokens: Tokens, runs: Runs, counts: np.ndarray, single: np.ndarray) -> np.ndarray:
    """What each context adds to the log chance of the training tokens behind it, each token left out of its own counts."""
    total = np.zeros(len(runs.keys) + 1)
    taught = tokens.taught()
    for size, (contexts, shorter, _) in enumerate(chances_by_context(runs, counts, single), 1):
        at = np.flatnonzero(taught & (counts[contexts] >= LEAST_COUNT))
        others, base = counts[runs.at[size][at]] - 1, PRIOR * shorter[at]
        gain = np.log((others + base) / (counts[contexts[at]] - 1 + PRIOR) / shorter[at])
        total += np.bincount(contexts[at], np.rint(GAIN_UNITS * gain), len(total))
    return total


def text_scores(documents: DataFrame, held_out: Column) -> DataFrame:
    """Score every text under a model of the texts that are not ``held_out``.

    Tokens are the words, with A-Z in lower case, and one end per text.  Returned are ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens that the training texts hold), ``train_tokens``,
    ``base_score`` (single tokens, add-one smoothed) and ``score`` (the suffix tree), both log10
    probabilities of the whole text.

    A context becomes a state if it occurs ``LEAST_COUNT`` times and its next-word distribution
    diverges from the shorter context's: it must gain ``LEAST_GAIN`` nats on the training tokens,
    each predicted from the others.  A token's chance is that of its longest state.

    A NULL or empty text is its end alone.  Without training texts every word is unknown and
    characters are equally likely.  Repeated rows each get their result, an empty table gives an
    empty one, and other columns than ``doc_id`` and ``text`` are left out.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, part in enumerate(slices(batches, max_bytes=SLICE_BYTES), first):
            tokens = Tokens.of(part)
            yield pa.RecordBatch.from_pylist([{
                "slice": number, "tokens": tokens.to_bytes(), "n_taught": int(tokens.taught().sum()),
                "texts_taught": int((~tokens.held_out).sum()), "n": len(tokens.codes)}])

    parts = stored(texts.mapInArrow(cut, "slice long, tokens binary, n_taught long, texts_taught long, n long"), "token-slices")
    total, n_texts, size = parts.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("n_taught", "texts_taught", "n"))).first()
    words = stored(word_counts(parts), "word-counts")
    distinct, once = words.agg(F.count("*"), F.count_if(F.col("n") == 1)).first()
    distinct += n_texts > 0
    singles = SingleWords(spelling_tree(words), once + 1, float(total + distinct + once + 1 + (n_texts == 0)))
    model = documents.sparkSession.sparkContext.broadcast(singles)
    unit = float(np.log10(total + distinct + 1))
    bits = int(size // BUCKET_KEYS).bit_length()
    key_bits = min(64, int(size * DEPTH).bit_length() + SPARE_KEY_BITS)

    def send_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens = Tokens.from_bytes(row["tokens"])
                runs, taught = Runs(tokens, key_bits), tokens.taught()
                n = sum(np.bincount(at[taught], minlength=len(runs.keys) + 1) for at in runs.at)
                yield from messages(row["slice"], runs, np.arange(len(runs.keys)), n, bits).to_batches()

    def send_gains(part: pa.Table, answers: pa.Table) -> pa.Table:
        tokens = Tokens.from_bytes(part["tokens"][0].as_py())
        runs, counts = Runs(tokens, key_bits), np.append(answer(answers, "count"), 0)
        asked = runs.candidates(counts)
        gain = gains(tokens, runs, counts, model.value.chances(tokens, counts[runs.at[0]])[0])
        return messages(part["slice"][0].as_py(), runs, asked, gain[asked], bits)

    def score(part: pa.Table, answers: pa.Table) -> pa.Table:
        tokens = Tokens.from_bytes(part["tokens"][0].as_py())
        runs, counts = Runs(tokens, key_bits), np.append(answer(answers, "count"), 0)
        state = np.zeros(len(counts), bool)
        state[runs.candidates(counts)] = answer(answers, "gain") >= LEAST_GAIN * GAIN_UNITS
        n = counts[runs.at[0]]
        chance, factor = model.value.chances(tokens, n)
        best = chance
        for contexts, _, longer in chances_by_context(runs, counts, chance):
            best = np.where(state[contexts], longer, best)
        starts, lengths = tokens.starts - 1, np.diff(tokens.starts)
        return pa.table({
            "doc_id": tokens.doc_ids, "held_out": pa.array(tokens.held_out), "n_tokens": pa.array(lengths),
            "n_known": pa.array(sums((n[1:] > 0).astype(np.int64), starts)),
            "train_tokens": pa.array(np.full(len(lengths), total, np.int64)),
            "base_score": pa.array(sums(np.log10(n[1:] + 1) - unit, starts)),
            "score": pa.array(sums((np.log10(best) + factor)[1:], starts))})

    slim = parts.select("slice", "tokens")
    counts = stored(totals_of_all(slim.mapInArrow(send_counts, MESSAGE)).withColumn("kind", F.lit("count")), "run-counts")
    gained = totals_of_all(slim.groupBy("slice").cogroup(counts.groupBy("slice")).applyInArrow(send_gains, MESSAGE))
    answers = counts.unionByName(stored(gained.withColumn("kind", F.lit("gain")), "context-gains"))
    return slim.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(
        score, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
