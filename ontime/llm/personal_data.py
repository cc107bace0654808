"""Personal data in texts, disguised forms included, with the places where it stands."""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from ontime.llm.words import filled, slices

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does; saying so keeps long runs linear.
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Letters of other alphabets that look like Latin ones.
LOOKALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "х": "x", "у": "y", "і": "i", "ѕ": "s", "ј": "j",
    "А": "A", "В": "B", "Е": "E", "К": "K", "М": "M", "Н": "H", "О": "O", "Р": "P", "С": "C", "Т": "T", "Х": "X",
    "ο": "o", "α": "a", "ν": "v", "ι": "i", "∙": ".", "․": ".", "。": ".", "‐": "-", "‑": "-", "–": "-", "−": "-",
}
FULL_WIDTH = {chr(0xFEE0 + c): chr(c) for c in range(33, 127)}
DIGIT_ZEROS = (0x0660, 0x06F0, 0x0966, 0x09E6)  # Arabic-Indic, Persian, Devanagari, Bengali
OTHER_DIGITS = {chr(zero + d): str(d) for zero in DIGIT_ZEROS for d in range(10)}
GLYPHS = str.maketrans(LOOKALIKES | FULL_WIDTH | OTHER_DIGITS)
GLYPH = re.compile(f"[{re.escape(''.join(map(chr, GLYPHS)))}]")

NUMBERS = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())}
NUMBER = "(?:" + "|".join(NUMBERS) + ")"
SIGN = r"[ ]?[\[({{<][ ]?(?:{})[ ]?[\])}}>][ ]?"
AT, DOT = SIGN.format("at|@"), SIGN.format(r"dot|\.")
NEXT_LABEL = rf"(?:\.|[ ]dot[ ]|{DOT})"
# The word "at" stands for the sign before a host name that is not itself the name in an address.
HOST = (rf"[a-z0-9-]{{1,63}}(?:{NEXT_LABEL}[a-z0-9-]{{1,63}}){{0,7}}{NEXT_LABEL}[a-z]{{2,63}}\b"
        rf"(?![a-z0-9._%+-]{{0,64}}(?:@|{AT}|[ ]at[ ]))")
DISGUISE = re.compile(
    rf"(?P<at>{AT}|(?<=[a-z0-9])[ ]at[ ](?={HOST}))"
    rf"|(?P<dot>{DOT}|(?<=[a-z0-9])[ ](?:dot[ ](?=[a-z0-9])|point[ ](?=[0-9]|{NUMBER}\b)))"
    rf"|(?P<plus>\bplus[ -]+(?=[0-9]|{NUMBER}\b))"
    rf"|\b(?P<digit>{NUMBER})\b(?:[ -]+(?={NUMBER}\b))?",
    re.IGNORECASE | re.ASCII)


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def emails(text: str) -> Iterator[Span]:
    """Addresses around each at sign, leftmost first; the name reaches back as far as it can."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            done = found.end()
            yield "email", start, done
        at = text.find("@", found.end() if found else at + 1)


def plain_spans(text: str) -> list[Span]:
    """Personal data written plainly: (kind, start, end) in code points, by start and then kind."""
    found = list(emails(text))
    for match in ADDRESS.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in match[0].split("."))):
            found.append(("ip", *match.span()))
    for match in CARD.finditer(text):
        if match.end() - match.start() <= 37:
            digits = match[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *match.span()))
    if "+" in text:
        for match in PHONE.finditer(text):
            if 10 <= sum(c.isdecimal() for c in match[0]) <= 15:
                found.append(("phone", *match.span()))
    return sorted(found, key=order)


def order(span: Span) -> tuple[int, int]:
    return span[1], KINDS.index(span[0])


def undisguised(text: str) -> tuple[str, list[tuple[int, int, int, int]]]:
    """The text in plain writing, and where its rewritten parts lie.

    Each part is (start, end) in the plain text and (start, end) in the source.  Characters that
    only look like others are replaced one by one, so they move nothing.
    """
    text = text.translate(GLYPHS)
    pieces, parts, done, size = [], [], 0, 0
    for match in DISGUISE.finditer(text):
        plain = {"at": "@", "dot": ".", "plus": "+"}.get(match.lastgroup) or NUMBERS[match["digit"].lower()]
        pieces += (text[done:match.start()], plain)
        size += match.start() - done
        parts.append((size, size + len(plain), *match.span()))
        size += len(plain)
        done = match.end()
    return "".join([*pieces, text[done:]]), parts


def source_position(parts: list[tuple[int, int, int, int]], at: int, is_end: bool) -> int:
    """The place in the source of a place in the plain text; inside a rewritten part, its outer edge."""
    i = bisect_right(parts, at - is_end, key=lambda part: part[0]) - 1
    if i < 0:
        return at
    start, end, source_start, source_end = parts[i]
    if at - is_end < end:
        return source_end if is_end else source_start
    return source_end + at - end


def all_spans(text: str, plain: list[Span] | None = None) -> list[Span]:
    """Plain and disguised personal data.

    A disguised span may hold a plain one, which then is only a part of the address or number.
    """
    plain = plain_spans(text) if plain is None else plain
    glyphs = not text.isascii() and GLYPH.search(text)
    if not glyphs and not DISGUISE.search(text):
        return plain
    rewritten, parts = undisguised(text)
    starts = [start for _, start, _ in plain]
    reach = list(accumulate((end for *_, end in plain), max))
    added = []
    for kind, start, end in plain_spans(rewritten):
        start, end = source_position(parts, start, False), source_position(parts, end, True)
        before = bisect_right(starts, start)
        if not before or reach[before - 1] < end:
            added.append((kind, start, end))
    return sorted(plain + added, key=order)


def written(spans: Iterable[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def personal_data(documents: DataFrame) -> DataFrame:
    """Add counts and places of e-mail addresses, IP addresses, card and phone numbers.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count the plainly written ones and
    ``base_sha256`` is the hash of their spans.  ``spans`` lists all, also those behind look-alike
    letters and digits, spelled-out digits, or words and brackets for the at sign and dots; each
    is ``kind:start:end`` in code points of the source text, ordered by start.

    A NULL or empty text has none.  Repeated rows each get their result, an empty table gives an
    empty one, and input columns named like the new ones are replaced.
    """
    added = [*(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"]
    held = documents.drop(*added)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = []
            for text in filled(part["text"]).to_pylist():
                plain = plain_spans(text)
                kinds = [kind for kind, *_ in plain]
                rows.append((*map(kinds.count, KINDS), hashlib.sha256(written(plain).encode()).hexdigest(),
                             written(all_spans(text, plain))))
            columns = zip(*rows, strict=True)
            types = [pa.int64()] * len(KINDS) + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, columns, types)],
                                             names=[*part.schema.names, *added])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in held.schema)
    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return held.mapInArrow(search, f"{types}, {counts}, base_sha256 string, spans string")
