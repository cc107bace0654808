"""Each operator against a brute-force version on small made-up texts, odd rows included."""

import itertools
import os
import random
import re
import time
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from ontime.llm import (
    decontamination,
    language_model,
    licenses,
    line_dedup,
    packing,
    personal_data,
    quality_model,
    repetition,
    simhash,
    token_counts,
)
from ontime.llm.components import components
from ontime.llm.tables import SHUFFLE_CLEANUP, stored

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LINE = "this line is long enough to be shared by documents "


def made_up_texts():
    """Invented texts: random words, near copies, shared lines, blanks, and NULL."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(60)]
    texts += [texts[0], texts[0] + " extra", texts[1].upper(), None, "", " \n\t ", "é" * 3, "a b c d e f g h " * 9]
    return texts + [f"{LINE}{i % 3}\n own {i}\n  {LINE.upper()}{i % 3} " for i in range(18)]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, text, "s0" if i % 3 else None, i) for i, text in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words long").repartition(3)


def by_doc(frame):
    return {row["doc_id"]: row for row in frame.collect()}


def test_repetition(documents, texts):
    got = by_doc(repetition.repetition_rules(documents))
    assert len(got) == len(texts)
    for i, text in texts.items():
        words = WORD.findall(text or "")
        runs = {}
        for at in range(len(words) - 7):
            runs.setdefault(tuple(words[at:at + 8]), []).append(at)
        repeated = [p for p in runs.values() if len(p) > 1]
        covered = {at + k for places in repeated for at in places for k in range(8)}
        longest = max((n for a in range(len(words)) for b in range(a) for n in range(8, len(words) - a + 1)
                       if repeated and words[a:a + n] == words[b:b + n]), default=0)
        assert (got[i].n_words, got[i].n_repeat_words, got[i].longest_repeat) == (len(words), len(covered), longest)
        assert got[i].base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_shared_lines(documents, texts):
    holders = {}
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders.setdefault(line.strip(" \t\n\v\f\r").lower(), set()).add(i)
    got = by_doc(line_dedup.without_shared_lines(documents))
    for i, text in texts.items():
        kept = [x for x in (text or "").split("\n") if not (
            len(k := x.strip(" \t\n\v\f\r").lower()) >= 40 and len(holders[k]) >= 5 and max(holders[k]) != i)]
        assert (got[i].text or "") == "\n".join(kept)


def test_near_duplicates(documents, texts):
    prints = {}
    for i, text in texts.items():
        words = (text or "").lower().split() if (text or "").isascii() else WORD.findall(text)
        shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    group = {i: i for i in texts}
    for _ in texts:
        for a, b in itertools.combinations(texts, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                group[a] = group[b] = min(group[a], group[b])
    got = by_doc(simhash.near_duplicates(documents))
    assert {i: row.fingerprint % (1 << 64) for i, row in got.items()} == prints
    assert {i: row.component_id for i, row in got.items()} == group


def test_one_row_of_each_group_stays(spark):
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in "abcd"]
    rows = [(2, texts[0]), (2, texts[0]), (1, texts[0]), (3, texts[1]), (3, texts[1]), (None, texts[1]),
            (None, texts[2]), (None, texts[2]), (None, texts[3])]
    kept = simhash.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == list(zip(texts, [1, 3, None, None], strict=True))


def test_dense_cells_lose_no_link():
    rng = np.random.default_rng(3)
    prints = np.concatenate([(np.uint64(rng.integers(1 << 63)) ^ (np.uint64(1) << rng.integers(0, 64, 60).astype(np.uint64)))
                             for _ in range(4)])
    links = {(int(f), at) for found, at in simhash.linked(prints, 4) for f in found}
    group = list(range(len(prints)))
    for _ in prints:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    for a, b in itertools.combinations(range(len(prints)), 2):
        if int(prints[a] ^ prints[b]).bit_count() <= 4:
            assert group[a] == group[b]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(90, 80)], "high long, low long")
    assert {tuple(r) for r in components(links).collect()} == {(i, 0) for i in range(1, 41)} | {(90, 80)}


def test_benchmark_passages(spark, documents, texts):
    passage = " ".join(f"q{i}" for i in range(30))
    changed = " ".join("other" if i in (7, 19) else f"q{i}" for i in range(30))
    extra = spark.createDataFrame([(900, f"x y {changed} z", None, 0), (901, "q1 q2 q3 q4", None, 0)], documents.schema)
    items = spark.createDataFrame([(1, passage), (2, None), (3, "one two"), (4, "")], "item_id long, text string")
    found = decontamination.benchmark_overlaps(documents.union(extra), items).collect()
    assert [tuple(r) for r in found] == [(900, 1, 2, 30, 28)]
    kept = decontamination.without_benchmark_passages(documents.union(extra), items)
    assert {r.doc_id for r in kept.collect()} == {*texts, 901}


def test_benchmark_passages_with_replaced_words():
    rng = random.Random(7)
    cases = [(12, [1]), (12, [0, 11]), (15, [4, 5, 6]), (20, [8, 9, 10, 11]), (6, [3]), (11, [4, 5])]
    cases += [(n, rng.sample(range(n), n // 5)) for n in range(6, 60) for _ in range(20)]
    for n, replaced in cases:
        item = [f"q{i}" for i in range(n)]
        text = " ".join(["x", "y", *("other" if i in replaced else w for i, w in enumerate(item)), "z"])
        passages = decontamination.Passages.of([1], [" ".join(item)])
        found = decontamination.overlaps(pa.array([text]), passages, decontamination._table(passages))
        assert len(found) == 1 and found[0][3] >= min(n, 12) and 5 * found[0][4] >= 4 * found[0][3], (n, replaced)
    too_many = " ".join("other" if i in (1, 5, 9) else f"q{i}" for i in range(12))
    passages = decontamination.Passages.of([1], [" ".join(f"q{i}" for i in range(12))])
    assert decontamination.overlaps(pa.array([too_many]), passages, decontamination._table(passages)) == []


def test_packing(documents, texts):
    pieces = packing.token_pieces(documents)
    rows = packing.packed(pieces, capacity=50, per_source=2).collect()
    library = token_counts.Tokenizer.from_file(token_counts.default_vocabulary())
    length = {i: len(library.encode(text or "", add_special_tokens=False)) + 1 for i, text in texts.items()}
    worded = {i for i, text in texts.items() if WORD.search(text or "")}
    placed, bins = dict.fromkeys(texts, 0), {}
    for row in rows:
        placed[row.doc_id] += row.length
        bins.setdefault(row.bin, []).append(row)
    assert placed == length
    for held in bins.values():
        held.sort(key=lambda r: r.offset)
        assert all(a.offset + a.length == b.offset for a, b in itertools.pairwise(held))
        assert held[0].offset == 0 and held[-1].offset + held[-1].length <= 50
        assert sum(r.doc_id % 3 > 0 for r in held) <= 2
        assert len({texts[r.doc_id].lower() for r in held if r.doc_id in worded}) == sum(r.doc_id in worded for r in held)


def test_prefix_token_counts(documents, texts):
    tokenizer = token_counts.counter_of(open(token_counts.default_vocabulary(), encoding="utf-8").read())
    library = token_counts.Tokenizer.from_file(token_counts.default_vocabulary())
    tokens = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    for text in ["it's  two\n\n lines", "x'llama 's\n's", "a!!<|endoftext|> é日本 ", "don't   "]:
        steps = tokenizer.steps(text)
        for end in range(len(text) + 1):
            assert token_counts.prefix_tokens(steps, end) == tokens(text[:end])
    got = by_doc(token_counts.token_counts(documents))
    assert {i: row.n_tokens for i, row in got.items()} == {i: tokens(text or "") for i, text in texts.items()}
    assert all(tokens(r.fitting) <= 9 for r in token_counts.within_budget(documents, 9).collect())


def test_prefix_token_counts_of_odd_characters():
    vocabulary = token_counts.default_vocabulary()
    tokenizer = token_counts.counter_of(open(vocabulary, encoding="utf-8").read())
    library = token_counts.Tokenizer.from_file(vocabulary)
    rng = random.Random(3)
    pieces = ["a", "B", "7", "'", "s", "ll", "re", " ", " ", "\n", "\t", "\x1c", "\u00a0", "é", "٣", "一", "!", "<|endoftext|>"]
    for _ in range(500):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 14)))
        steps = tokenizer.steps(text)
        for end in range(len(text) + 1):
            assert token_counts.prefix_tokens(steps, end) == len(library.encode(text[:end], add_special_tokens=False)), text[:end]


def test_total_token_counts_of_odd_characters():
    vocabulary = token_counts.default_vocabulary()
    counter = token_counts.total_counter_of(open(vocabulary, encoding="utf-8").read())
    library = token_counts.Tokenizer.from_file(vocabulary)
    rng = random.Random(4)
    pieces = ["a", "B", "7", "'", "s", "ll", " ", " ", " ", "\n", "\t", "\v", "\x1c", "\x85", "\u00a0", "\u2003", "é", "一", "!", "<|endoftext|>"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 14))) for _ in range(20_000)]
    assert counter.totals(pa.array(texts)).tolist() == [len(library.encode(text, add_special_tokens=False)) for text in texts]


@pytest.mark.parametrize(("text", "found"), [  # all made up for the test
    ("mail joe [at] site [dot] org now", ["joe [at] site [dot] org"]),
    ("call plus one five five five one two three four five six seven.", ["plus one five five five one two three four five six seven"]),
    ("jоe@exаmple.com, 10.0.0.1 and 10.0.0.999", ["jоe@exаmple.com", "10.0.0.1"]),
    ("4111-1111-1111-1111; 4111 1111 1111 1112", ["4111-1111-1111-1111"]),
    ("meet at ten dot", []),
    ("jоhn@example.com", ["jоhn@example.com", "hn@example.com"]),
    ("to john [dot] smith@example.com", ["john [dot] smith@example.com", "smith@example.com"]),
    ("ask john at example.com", ["john at example.com"]),
    ("ask john [at] example dot com", ["john [at] example dot com"]),
    ("ask john@example dot com", ["john@example dot com"]),
    ("host 192 dot 168 dot 1 dot 1 is up", ["192 dot 168 dot 1 dot 1"]),
    ("host one nine two dot 168 point one dot 1 is up", ["one nine two dot 168 point one dot 1"]),
    ("call +1 555 one two three 4567 now", ["+1 555 one two three 4567"]),
    ("look at john.smith@example.com", ["john.smith@example.com"]),
    ("left at 10.30 with one or two", []),
])
def test_personal_data(text, found):
    assert [text[start:end] for _, start, end in personal_data.all_spans(text)] == found


def test_license_notices(spark):
    rows = [(1, "text\n  licensed under the apache license version 2.0\n"), (2, "Licensed to drive"), (3, None), (4, "")]
    got = licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.license, r.similarity) for r in got] == [(1, "Apache-2.0", 1.0)]


def test_quality_of_held_out_documents(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    documents, labels = (spark.read.parquet(f"{data}/{name}.parquet") for name in ("documents", "labels"))
    got = quality_model.quality_scores(documents, labels, F.col("doc_id") % 3 == 1)
    held = got.where("held_out").join(labels, "doc_id").select("predicted", "quality").collect()
    assert sum(r.predicted == r.quality for r in held) >= 0.95 * len(held)
    one_class = quality_model.quality_scores(documents, labels.where("quality = 1"), F.lit(False))
    assert one_class.where("score < 0.5").count() == 0


def suffix_tree_scores(texts, taught):
    """log10 probabilities of the texts under a suffix tree that is built by counting every run in a plain loop.

    New words have their spelling's chance, which this leaves out: the result is None for texts with one.
    """
    tokens = {i: [None, *(text or "").lower().split(), None] for i, text in texts.items()}
    runs = {}
    for i in taught:
        for end in range(1, len(tokens[i])):
            for size in range(1, min(language_model.DEPTH + 1, end + 1) + 1):
                run = tuple(tokens[i][end + 1 - size:end + 1])
                runs[run] = runs.get(run, 0) + 1
    words = {run[0]: n for run, n in runs.items() if len(run) == 1}
    once = sum(n == 1 for w, n in words.items() if w is not None)
    weight = sum(words.values()) + len(words) + once + 1
    prior = language_model.PRIOR

    def chance(run, left_out=0):
        if len(run) == 1:
            return (words[run[0]] + 1) / weight
        return (runs.get(run, 0) - left_out + prior * chance(run[1:])) / (runs.get(run[:-1], 0) - left_out + prior)

    gain = {}
    for run, n in runs.items():
        if len(run) > 1 and runs[run[:-1]] >= language_model.LEAST_COUNT:
            units = round(language_model.GAIN_UNITS * float(np.log(chance(run, 1) / chance(run[1:]))))
            gain[run[:-1]] = gain.get(run[:-1], 0) + n * units
    states = {c for c, units in gain.items() if units >= language_model.LEAST_GAIN * language_model.GAIN_UNITS}
    scores = {}
    for i, found in tokens.items():
        total = 0.0
        for end in range(1, len(found)):
            if found[end] not in words:
                total = None
                break
            sizes = [k for k in range(1, min(language_model.DEPTH, end) + 1) if tuple(found[end - k:end]) in states]
            total += np.log10(chance(tuple(found[end - max(sizes, default=0):end + 1])))
        scores[i] = total
    return scores, states


@pytest.mark.parametrize("slice_bytes", [1 << 20, 300])
def test_language_model(documents, texts, monkeypatch, slice_bytes):
    monkeypatch.setattr(language_model, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(language_model, "BUCKET_KEYS", 1000)
    got = by_doc(language_model.text_scores(documents, F.col("doc_id") % 5 == 2))
    counts, tokens = {}, {i: [*(text or "").lower().split(), None] for i, text in texts.items()}
    for i, found in tokens.items():
        for token in found if i % 5 != 2 else []:
            counts[token] = counts.get(token, 0) + 1
    total = sum(counts.values())
    expected, states = suffix_tree_scores(texts, [i for i in texts if i % 5 != 2])
    assert {len(s) for s in states} == {1, 2}
    for i, found in tokens.items():
        base = sum(np.log10((counts.get(t, 0) + 1) / (total + len(counts) + 1)) for t in found)
        assert (got[i].n_tokens, got[i].n_known) == (len(found), sum(t in counts for t in found))
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0
        assert expected[i] is None or got[i].score == pytest.approx(expected[i])
    assert sum(e is not None for e in expected.values()) > len(texts) / 2


def test_empty_tables(documents):
    none = documents.limit(0)
    items = none.select(F.col("doc_id").alias("item_id"), "text")
    for result in (
        repetition.repetition_rules(none), line_dedup.shared_lines(none), simhash.near_duplicates(none),
        decontamination.benchmark_overlaps(none, items), packing.packed(packing.token_pieces(none)),
        token_counts.token_counts(none), personal_data.personal_data(none), licenses.license_notices(none),
        quality_model.quality_scores(none, none.select("doc_id", F.lit(1).alias("quality")), F.lit(False)),
        language_model.text_scores(none, F.lit(False)),
    ):
        assert result.collect() == []


def test_stored_tables_leave_no_shuffle_files(spark):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()

    def files():
        return {f for folder in folders for f in Path(folder).rglob("shuffle_*")}

    before, setting = files(), spark.conf.get(SHUFFLE_CLEANUP, None)
    got = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "sevenths")
    until = time.monotonic() + 20
    while files() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not files() - before
    assert got.count() == 7
    assert spark.conf.get(SHUFFLE_CLEANUP, None) == setting


def test_token_slices_are_compact():
    """Words that occur about equally often take little more than their share of the letters and places."""
    rng = np.random.default_rng(3)
    words = [f"{a:05x}" for a in rng.permutation(1 << 16)[:50_000]]
    text = " ".join(words[i] for i in (50_000 * rng.random(400_000) ** 4).astype(int))
    part = pa.record_batch({"doc_id": [1], "text": [text], "held_out": [False]})
    tokens = language_model.Tokens.of(part)
    data = tokens.to_bytes()
    again = language_model.Tokens.from_bytes(data)
    assert len(data) < 900_000
    assert " ".join(again.words.take(pa.array(again.codes[1:-1])).to_pylist()) == text


def test_language_model_scores_repeated_rows_apart(documents):
    twice = documents.unionByName(documents)
    got = {}
    for row in language_model.text_scores(twice, F.col("doc_id") % 5 == 2).collect():
        got.setdefault(row.doc_id, []).append(row)
    assert all(len(rows) == 2 and rows[0] == rows[1] and rows[0].n_known <= rows[0].n_tokens for rows in got.values())
    assert any(rows[0].n_known for rows in got.values())
