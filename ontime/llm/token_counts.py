"""Exact token counts of every prefix of a text, for byte-level BPE vocabularies.

The count of a prefix is what the tokenizer gives for that prefix alone.  It is stored as its
change from one character to the next, so truncation and budget questions need no encoding.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ontime.llm.words import filled, slices, sums, word_codes

PIECE = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# A run of blanks stays with what follows, because its split changes once a character follows.
UNIT = regex.compile(r"""(?:\s*[^\S ])?(?:'s|'t|'re|'ve|'m|'ll|'d)|\s*(?:\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+)|\s+""")
PLAIN = regex.compile(r""" ?(?:\p{L}+|\p{N}+|[^\s\p{L}\p{N}']+)|\s+""")
# Units between blanks, found faster, for texts whose only white space is spaces and line breaks.
CHUNK = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
BLANKS = regex.compile(r"\s*")
OTHER_SPACE = re.compile(r"[^\S \n]")
# A space inside or at the end of a run of blanks, where the tokenizer may not split.
INNER_SPACE = r"[\s\v\x1c-\x1f\x{85}\p{Z}] (?:[\s\v\x1c-\x1f\x{85}\p{Z}]|$)"
CACHED = 400_000
HEAD = 7
ENDING = 3


def byte_letters() -> dict[int, str]:
    """The printable characters that byte-level vocabularies write for the bytes 0 to 255."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


LETTERS = byte_letters()
# The pieces of printable ASCII text with one space at most, at its start, spelled as in vocabularies.
ASCII_PIECE = re.compile("'s|'t|'re|'ve|'m|'ll|'d|_?[A-Za-z]+|_?[0-9]+|_?[^A-Za-z0-9_]+|_".replace("_", LETTERS[32]))


class Chunks(dict):
    """The steps or token counts of chunks of text, worked out at first use; long chunks are not kept."""

    def __init__(self, work_out: Callable[[str], bytes | int]):
        self.work_out = work_out

    def __missing__(self, chunk: str) -> bytes | int:
        steps = self.work_out(chunk)
        if len(chunk) <= 64:
            if len(self) >= CACHED:
                self.clear()
            self[chunk] = steps
        return steps


class PrefixCounter:
    """Token counts of all prefixes, by dynamic programming over the last token of each prefix."""

    def __init__(self, spec: str):
        tokenizer = Tokenizer.from_str(spec)
        self.model = tokenizer.model
        self.tokens = frozenset(tokenizer.get_vocab(with_added_tokens=False))
        self.longest: dict[str, int] = {}
        for token in self.tokens:
            if len(token) >= ENDING:
                self.longest[token[-ENDING:]] = max(len(token), self.longest.get(token[-ENDING:], 0))
        specials = sorted((t.content for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.specials = regex.compile("|".join(map(regex.escape, specials))) if specials else None
        self.adjacent: dict[tuple[str, str], bool] = {}
        self.heads: dict[str, str] = {}
        self.units = Chunks(lambda unit: changes(self.unit_counts(unit)))
        self.chunks = Chunks(lambda chunk: b"".join(map(self.units.__getitem__, UNIT.findall(chunk))))

    def follows(self, before: str, token: str) -> bool:
        """Whether the two tokens stay as they are when they stand together."""
        if len(self.adjacent) >= CACHED:
            self.adjacent.clear()
        merged = self.model.tokenize(before + token)
        self.adjacent[before, token] = fits = merged[-1].value == token and len(merged) == 1 + bool(before)
        return fits

    def char_counts(self, piece: str) -> list[int]:
        """Token counts after each character of one pre-split piece.

        A row of tokens is the encoding exactly if each neighbouring pair is, so the last token of
        a prefix is the one that may follow the last token of the prefix before it.  Words share
        their first letters, so the last tokens of short prefixes are kept; elsewhere
        the last letters bound how long a token can be.
        """
        spelled = piece.encode().decode("latin-1").translate(LETTERS)
        counts, last, tokens, longest, heads, adjacent = [0], [""], self.tokens, self.longest, self.heads, self.adjacent
        for end in range(1, len(spelled) + 1):
            token = heads.get(spelled[:end]) if end <= HEAD else None
            if token is None:
                reach = longest.get(spelled[end - ENDING:end], ENDING - 1) if end >= ENDING else end
                for start in range(end - reach if end > reach else 0, end):
                    token = spelled[start:end]
                    if token in tokens:
                        fits = adjacent.get((last[start], token))
                        if fits or (fits is None and self.follows(last[start], token)):
                            break
                else:
                    raise ValueError(f"the vocabulary has no token for {spelled[end - 1]!r}")
                if end <= HEAD:
                    if len(heads) >= CACHED:
                        heads.clear()
                    heads[spelled[:end]] = token
            counts.append(counts[end - len(token)] + 1)
            last.append(token)
        if len(spelled) == len(piece):
            return counts[1:]
        return [counts[end] for end in accumulate(len(c.encode()) for c in piece)]

    def unit_counts(self, unit: str) -> list[int]:
        """Token counts after each character of a unit, each as if the text ended there."""
        if PLAIN.fullmatch(unit):
            return self.char_counts(unit)
        blanks = BLANKS.match(unit).end()  # str.lstrip would take control characters too
        bare = unit[blanks:]
        if blanks and "'" not in bare:
            run = self.char_counts(unit[:blanks])
            joined = unit[blanks - 1] == " "
            before = run[blanks - 2] if blanks > 1 else 0
            if joined:
                return run + [before + n for n in self.char_counts(" " + bare)[1:]]
            before += self.char_counts(unit[blanks - 1])[-1]
            return run + [before + n for n in self.char_counts(bare)]
        # An apostrophe may begin a contraction: split each prefix anew, over a short end only.
        counts, settled, base = [], 0, 0
        for end in range(1, len(unit) + 1):
            pieces = PIECE.findall(unit, settled, end)
            while len(pieces) > 3:
                base += self.char_counts(pieces[0])[-1]
                settled += len(pieces.pop(0))
            counts.append(base + sum(self.char_counts(p)[-1] for p in pieces))
        return counts

    def steps(self, text: str) -> bytes:
        """The change of the token count with each character, as signed bytes."""
        if self.specials is None or not self.specials.search(text):
            if OTHER_SPACE.search(text):
                return b"".join(map(self.units.__getitem__, UNIT.findall(text)))
            return b"".join(map(self.chunks.__getitem__, CHUNK.findall(text)))
        found, at = [], 0
        for special in self.specials.finditer(text):
            units = UNIT.findall(text, at, special.start())
            found += map(self.units.__getitem__, units)
            before = units[-1] if units else ""
            tokens = lambda piece: sum(self.char_counts(p)[-1] for p in PIECE.findall(piece))
            counts = [tokens(before + special[0][:n]) - tokens(before) for n in range(1, len(special[0]))]
            found.append(changes([*counts, 1]))
            at = special.end()
        found += map(self.units.__getitem__, UNIT.findall(text, at))
        return b"".join(found)


class TotalCounter:
    """Token counts of whole texts.  What stands between two spaces is counted once for all its places."""

    def __init__(self, spec: str):
        tokenizer = Tokenizer.from_str(spec)
        self.specials = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.tokenizer, self.tokenize = tokenizer, tokenizer.model.tokenize
        self.tokens = Chunks(self.part_tokens)

    def part_tokens(self, part: str) -> int:
        if part.isascii() and part.isprintable():
            pieces = ASCII_PIECE.findall(part.replace(" ", LETTERS[32]))
        else:
            pieces = [piece.encode().decode("latin-1").translate(LETTERS) for piece in PIECE.findall(part)]
        return sum(map(len, map(self.tokenize, pieces)))

    def totals(self, texts: pa.Array) -> np.ndarray:
        uncut = pc.match_substring_regex(texts, INNER_SPACE)
        for special in self.specials:
            uncut = pc.or_(uncut, pc.match_substring(texts, special))
        totals = np.zeros(len(texts), np.int64)
        totals[uncut.to_numpy(zero_copy_only=False)] = [
            len(self.tokenizer.encode(text, add_special_tokens=False)) for text in texts.filter(uncut).to_pylist()]
        cut = pc.invert(uncut)
        lists = pc.split_pattern(texts.filter(cut), " ")
        starts = np.concatenate(([0], np.cumsum(pc.list_value_length(lists).to_numpy(), dtype=np.int64)))
        pieces = lists.flatten()
        codes, distinct = word_codes(pieces)
        counts = np.array([self.tokens[" " + piece] for piece in distinct.to_pylist()], np.int64)[codes]
        counts[starts[:-1]] = [self.tokens[piece] for piece in pieces.take(pa.array(starts[:-1])).to_pylist()]
        totals[cut.to_numpy(zero_copy_only=False)] = sums(counts, starts)
        return totals


def changes(counts: list[int]) -> bytes:
    """The differences of neighbouring counts as signed bytes; a token's length bounds them."""
    return bytes((b - a) & 0xFF for a, b in zip([0, *counts], counts, strict=False))


@functools.lru_cache(maxsize=2)
def counter_of(spec: str) -> PrefixCounter:
    """The counter of a vocabulary; a Python worker keeps it from task to task."""
    return PrefixCounter(spec)


@functools.lru_cache(maxsize=2)
def total_counter_of(spec: str) -> TotalCounter:
    """The counter of whole texts for a vocabulary; a Python worker keeps it from task to task."""
    return TotalCounter(spec)


def prefix_tokens(steps: bytes, n_chars: int | None = None) -> int:
    """The token count of the first ``n_chars`` characters, or of the whole text."""
    return int(np.frombuffer(steps, np.int8)[:n_chars].sum(dtype=np.int64))


def longest_prefix(steps: bytes, budget: int) -> int:
    """How many characters the longest prefix within a token budget has."""
    within = np.flatnonzero(np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64) <= budget)
    return int(within[-1]) + 1 if len(within) else 0


def _mapped(documents: DataFrame, vocabulary: str, added: str, use: Callable) -> DataFrame:
    """``use`` on the texts' steps, with the columns that it adds.

    The vocabulary is read here and broadcast, since tasks may not share a folder with the caller.
    """
    names = [c.split()[0] for c in added.split(", ")]
    held = documents.drop(*names)
    spec = documents.sparkSession.sparkContext.broadcast(Path(vocabulary).read_text("utf-8"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_of(spec.value)
        for part in slices(batches):
            texts = filled(part["text"])
            yield pa.RecordBatch.from_arrays(
                [*part.columns, *use(texts, [counter.steps(text) for text in texts.to_pylist()])],
                names=[*part.schema.names, *names])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in held.schema)
    return held.mapInArrow(run, f"{types}, {added}")


def token_counts(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``token_steps`` to every document.

    ``vocabulary`` is a byte-level BPE file in the ``tokenizers`` format, by default
    ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.  Counts are the library's
    own, without begin or end tokens; a special token's string in a text is one token.
    ``token_steps`` holds the counts of all prefixes for ``prefix_tokens`` and ``longest_prefix``.

    A NULL or empty text has no tokens.  Repeated rows each get their result, an empty table
    gives an empty one, and input columns named like the new ones are replaced.
    """
    def use(texts: pa.Array, steps: list[bytes]) -> list[pa.Array]:
        return [pc.binary_length(texts).cast(pa.int64()), pa.array(map(prefix_tokens, steps), pa.int64()),
                pa.array(steps, pa.binary())]

    return _mapped(documents, vocabulary or default_vocabulary(), "n_bytes long, n_tokens long, token_steps binary", use)


def within_budget(documents: DataFrame, budget: int, vocabulary: str | None = None) -> DataFrame:
    """Add ``fitting``, the longest prefix of each text that has at most ``budget`` tokens."""
    def use(texts: pa.Array, steps: list[bytes]) -> list[pa.Array]:
        return [pa.array([text[:longest_prefix(s, budget)] for text, s in zip(texts.to_pylist(), steps, strict=True)], pa.string())]

    return _mapped(documents, vocabulary or default_vocabulary(), "fitting string", use)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
