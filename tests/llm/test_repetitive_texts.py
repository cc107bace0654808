"""Texts of few different words against benchmark items, and disguised personal data without other signs."""

import random
import time

import numpy as np
import pyarrow as pa
import pytest

from ontime.llm import decontamination as d
from ontime.llm.personal_data import all_spans


def overlaps_by_every_alignment(texts, items):
    """The best overlap of each text and item, with every alignment tried."""
    best = {}
    for t, text in enumerate(texts):
        for i, item in enumerate(items):
            a, b = np.array(text.split(), object), np.array(item.split(), object)
            for shift in range(-len(b) + 1, len(a)):
                low, high = max(0, -shift), min(len(b), len(a) - shift)
                run = d.longest_overlap(a[low + shift:high + shift] == b[low:high], min(d.SPAN, len(b)))
                if run:
                    same = int((a[low + shift:high + shift] == b[low:high])[run[0]:run[1]].sum())
                    if same > best.get((t, i), (0, 0, 0))[2]:
                        best[t, i] = low + run[0] + shift, run[1] - run[0], same
    return [(*key, *value) for key, value in sorted(best.items())]


def found(texts, items):
    passages = d.Passages.of(list(range(len(items))), items)
    return d.overlaps(pa.array(texts), passages, d._table(passages))


@pytest.mark.parametrize("seed", range(5))
def test_repetitive_texts_equal_every_alignment(seed):
    rng = random.Random(seed)
    texts = [" ".join(rng.choices("aaaaaaaab", k=n)) if n % 2 else
             " ".join(("a b c d".split() * n)[:n]) for n in (1, 14, 33, 60, 75)] + ["", "x " * 30]
    items = ["a " * 20, "a b c d " * 5, "x " * 13, "b c " * 10, "x x x x x x x"]
    assert found(texts, items) == overlaps_by_every_alignment(texts, items)


def test_long_text_of_equal_words():
    began = time.monotonic()
    for words in ("zero ", "zero one "):
        assert [row[:2] for row in found([words * 100_000], [words * 30])] == [(0, 0)]
    assert time.monotonic() - began < 20


def test_spelled_numbers_alone_are_read():
    # Made-up numbers and addresses.
    for text, kind in (("192 point 168 point 1 point 1", "ip"), ("ann[at]example[dot]org", "email"),
                       ("plus one two three four five six seven eight nine zero one", "phone")):
        assert [(k, e - s) for k, s, e in all_spans(text)] == [(kind, len(text))]
