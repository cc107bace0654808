"""Groups of alike documents, spelling variants and collocations against brute force on made-up texts."""

import itertools
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from ontime.llm import bloom, collocations, setsketch, variants

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, n long"


def near_copies(count, changes, seed):
    """Invented texts that differ from each other in a few words."""
    rng = random.Random(seed)
    base = [f"w{rng.randrange(500)}" for _ in range(120)]
    for _ in range(count):
        words = list(base)
        for at in rng.sample(range(120), rng.randint(0, changes)):
            words[at] = f"x{rng.randrange(10_000)}"
        yield " ".join(words)


@pytest.fixture(scope="module")
def rows():
    texts = [*near_copies(60, 9, 1), *near_copies(3, 2, 2), None, "", " \n\t ", "One", "one", "one two", "ONE  two", "one two three"]
    texts += [texts[0].upper(), texts[0], "ab " * 5000, "ab " * 7000, "no match at all in here"]
    rows = [(i, text, "en" if i % 3 else None, i) for i, text in enumerate(texts)]
    return [*rows, rows[5], (7, "another text of the same document, twice", "en", 0), (None, texts[0], "en", 0), (None, None, None, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def shingles(text, size):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("block_docs", [setsketch.BLOCK_DOCS, 7])
def test_alike_documents(documents, rows, monkeypatch, block_docs):
    monkeypatch.setattr(setsketch, "BLOCK_DOCS", block_docs)
    group = {i: i for i, *_ in rows if i is not None}
    sets = [(i, shingles(text, 3)) for i, text, *_ in rows if i is not None]
    links = [(i, j) for (i, a), (j, b) in itertools.combinations(sets, 2) if a and b and 100 * len(a & b) >= 85 * len(a | b)]
    for _ in group:
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    got = setsketch.alike_documents(documents, 3, 85).collect()
    assert Counter((r.doc_id, r.n_shingles) for r in got) == Counter((i, len(shingles(text, 3))) for i, text, *_ in rows)
    assert {r.doc_id: r.component_id for r in got} == group | {None: None}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_estimates_keep_pairs_in_reach():
    rng = np.random.default_rng(1)
    for n in (20, 300, 5000):
        common, rest = (rng.integers(0, 1 << 63, size, dtype=np.uint64) for size in (n, n))
        cut = n * 85 // 100
        one, other = common, np.concatenate((common[:2 * cut * 100 // 185], rest[:n - 2 * cut * 100 // 185]))
        levels = setsketch.registers(np.concatenate((one, other)), np.array([0, n, 2 * n]))
        assert setsketch.may_reach(levels[0], n, levels[1:], np.array([n]), 0.3).all()
        levels = setsketch.registers(np.concatenate((one, rest)), np.array([0, n, 2 * n]))
        assert not setsketch.may_reach(levels[0], n, levels[1:], np.array([n]), 0.3).any()


def test_registers_of_a_union_are_the_larger_ones():
    values = np.random.default_rng(2).integers(0, 1 << 63, 900, dtype=np.uint64)
    both, one, other = (setsketch.registers(part, np.array([0, len(part)])) for part in (values, values[:300], values[300:]))
    assert (both == np.maximum(one, other)).all()


def test_filters_know_all_that_they_hold(spark, monkeypatch):
    values = np.random.default_rng(3).integers(-(1 << 63), 1 << 63, 3000)
    rows = spark.createDataFrame([(int(v) % 3, int(v)) for v in values], "shard long, hash long")
    hashes = values.view(np.uint64)
    for most in (bloom.MAX_BLOCKS, 64):
        monkeypatch.setattr(bloom, "MAX_BLOCKS", most)
        found = bloom.filters(rows)
        assert all(found[s].has(hashes[values % 3 == s]).all() for s in range(3))
    assert bloom.filters(rows.limit(0)) == {}


def made_up_words():
    rng = random.Random(4)
    words = {}
    for _ in range(60):
        word = "".join(rng.choices("abcdeéß", k=rng.randint(3, 9)))
        words[word] = rng.choice([1, 2, 30, 400, 400])
        for _ in range(4):
            at, letter = rng.randrange(len(word)), rng.choice("abÿ")
            words.setdefault(rng.choice([word[:at] + word[at + 1:], word[:at] + letter + word[at:],
                                         word[:at] + letter + word[at + 1:]]), rng.choice([1, 2, 3, 35]))
    return words | {"a" * 50: 5, "a" * 49: 90, "a" * 51: 1000}


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = len(a) == len(b)
    return a != b and len(b) - len(a) <= 1 and any(a[:i] + a[i + same:] == b[:i] + b[i + 1:] for i in range(len(b)))


def test_spelling_variants(spark):
    n = {word: count for word, count in made_up_words().items() if count >= 2}
    rows = [*made_up_words().items(), (None, 7)]
    near = {word: [other for other in n if one_edit(word, other)] for word in n}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-n[other], other), default=None)
        if best and n[best] >= 10 * n[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    got = variants.spelling_variants(spark.createDataFrame(rows, "word string, n long")).collect()
    assert {tuple(r) for r in got} == {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}
    assert any(root(w) != form[w] for w in form)


def test_counted_words(spark):
    texts = [(1, "Éclair ÉCLAIR éclair x×y don't"), (2, None), (3, ""), (None, "don t")]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    got = {r.word: r.n for r in variants.word_counts(frame, 1).collect()}
    assert got == {"Éclair": 2, "éclair": 1, "x×y": 1, "don": 2, "t": 2}


def test_planted_misspellings(spark):
    words = [f"{a}{b}cdefg" for a in "abcdefgh" for b in "abcdefgh"]
    want = Counter()
    for word in words:
        check = zlib.crc32(f"12:{word}".encode())
        want[word if check % 5 else word[:check % len(word)] + word[check % len(word) + 1:]] += 2
    frame = spark.createDataFrame([(12, " ".join(words + words))], "doc_id long, text string")
    assert {r.word: r.n for r in variants.word_counts(frame, 1, 5).collect()} == want


def brute_collocations(rows, least, covered, top):
    counts, result = {}, set()
    for _, text, lang, _ in rows:
        found = counts.setdefault("und" if lang is None else lang, Counter())
        for piece in re.split("[.,;:!?\n\v\f\r]", (text or "").lower()):
            words = re.findall("[^ \t]+", piece)
            found.update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, n in counts.items():
        frequent, ranked = [p for p in n if len(p) > 1 and n[p] >= least], []
        for p in frequent:
            longer = max((n[q] for q in frequent if len(q) > len(p) and p in (q[:2], q[1:])), default=0)
            if 100 * longer < covered * n[p]:
                score, cut = min((10**6 * n[p]**2 // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -n[p], " ".join(p).encode(), n[p[:cut]], n[p[cut:]]))
        words = sum(count for p, count in n.items() if len(p) == 1)
        result |= {(lang, i + 1, p.decode(), -a, left, right, words, -score)
                   for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top])}
    return result


def test_phrase_tables_are_not_broadcast(spark, capsys):
    """They grow with the corpus; only the words' total of each language may go through the Spark driver."""
    rows = [(i, f"new york and old york {i}", "en") for i in range(20)]
    collocations.collocations(spark.createDataFrame(rows, "doc_id long, text string, lang string")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan
    assert plan.count("BroadcastExchange") <= 1


def test_collocations(spark, monkeypatch):
    monkeypatch.setattr(collocations, "HOT_SHARE", 0.02)  # so that stripes of common words are split
    monkeypatch.setattr(collocations, "ROW_ENTRIES", 2)
    rng = random.Random(6)
    words = ["New", "york", "city", "é", "a", "b", "of the", "c.", "d,\te", "f\n", "\v"]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(0, 60))), rng.choice(["en", "fr", None, ""]), i) for i in range(60)]
    rows += [(1, None, "en", 0), (2, "", None, 0), (3, "only here", "de", 0), rows[0]]
    for top in (2000, 5):
        got = collocations.collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), 10, 50, top).collect()
        assert {tuple(r) for r in got} == brute_collocations(rows, 10, 50, top)


def test_products_beyond_64_bits(spark):
    a, part = 3 * 10**12, 7 * 10**12 + 1
    frame = spark.createDataFrame([("en", "big one", a, part, part)], "lang string, phrase string, a long, l1 long, r1 long")
    assert collocations.with_score(frame, 1).first().score == 10**6 * a * a // (part * part)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert setsketch.alike_documents(none).collect() == []
    assert variants.spelling_variants(variants.word_counts(none, 1)).collect() == []
    assert collocations.collocations(none).collect() == []


def test_filters_know_their_hashes_and_reach_the_driver_in_few_rows(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", 3_000)
    monkeypatch.setattr(bloom, "PIECE_BLOCKS", 1_000)
    hashes = spark.range(9_000).selectExpr("id % 3 DIV 2 AS shard", "xxhash64(id) AS hash")
    found = bloom.filters(hashes)
    assert {shard: len(known.blocks) for shard, known in found.items()} == {0: 2_000, 1: 1_000}
    for shard, known in found.items():
        inside = hashes.where(f"shard = {shard}").toPandas()["hash"].to_numpy(np.int64).view(np.uint64)
        assert known.has(inside).all()
        assert known.has(~inside).mean() < 0.2
    assert bloom.pieces(hashes, {0: 2_000, 1: 1_000}).count() == 3
