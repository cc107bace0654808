"""Licence notices inside other text, told apart by version, against a plain search of every passage."""

import random
import re

from ontime.llm import licenses
from ontime.llm.license_templates import BSD_DISCLAIMER, BSD_THIRD_CLAUSE, BSD_TWO_CLAUSES

C_HEADER = """/*
 * frob.c - made up for this test
 *
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version {} of the License, or
 * (at your option) any later version.
 */
int main(void) {{ return 0; }}"""
PROSE = "We met on a rainy day and talked about the harvest. "


def found(spark, texts, **options):
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, license string")
    got = {}
    for row in licenses.license_notices(documents, **options).collect():
        got.setdefault(row.doc_id, set()).add(row.license)
    return [got.get(i, set()) for i in range(len(texts))]


def test_notices_inside_other_text(spark):
    cases = [
        (C_HEADER.format(3), {"GPL-3.0"}),
        (C_HEADER.format(2), {"GPL-2.0"}),
        (C_HEADER.format(3).replace("GNU General", "GNU Lesser General"), {"LGPL-3.0"}),
        (PROSE * 5 + "Released under the MIT License. " + PROSE * 5, {"MIT"}),
        (PROSE * 3000 + "Released under the MIT License. " + PROSE * 3000, {"MIT"}),
        ("# " + BSD_TWO_CLAUSES.strip().replace("\n", "\n# "), {"BSD-2-Clause"}),
        (PROSE + BSD_TWO_CLAUSES + BSD_DISCLAIMER + PROSE, {"BSD-2-Clause"}),
        (PROSE + BSD_TWO_CLAUSES + BSD_THIRD_CLAUSE.replace("copyright holder", "Acme Corporation") + BSD_DISCLAIMER,
         {"BSD-3-Clause"}),
        ("This work is licensed under the GNU General Public License, version 2.", {"GPL-2.0"}),
        ("Code: Released under the MIT License. Text: Licensed under CC BY-SA 4.0. Bye.", {"MIT", "CC-BY-SA-4.0"}),
        (PROSE + "You need a license to drive. The general public is free to enter.", set()),
        (None, set()), ("", set()), ("license", set()), (" \n ", set()),
        ("released " * 20000, set()),
    ]
    got = found(spark, [text for text, _ in cases])
    assert got == [wanted for _, wanted in cases]


def test_templates_from_files_and_short_ones(spark, tmp_path):
    (tmp_path / "House-1.0.txt").write_text("You may read this text aloud\nat home but never in a public garden.")
    (tmp_path / "Short.txt").write_text("Free")
    templates = licenses.templates_from_files(spark, str(tmp_path))
    texts = ["free\n-- You may read this text aloud at home, but never in a public garden! --\nfree", "free"]
    assert found(spark, texts, templates=templates) == [{"House-1.0"}, set()]
    assert found(spark, texts, templates=templates.limit(0)) == [set(), set()]


def pairs(text):
    words = re.findall(r"\w+", text.lower())
    return list(zip(words, words[1:]))


def test_similarity_equals_a_search_of_every_passage(spark):
    rng = random.Random(3)
    template = " ".join(f"t{i}" for i in range(40))
    texts = []
    for n_changed in (0, 1, 2, 3, 4, 5, 6, 8, 12) * 4:
        words = template.split()
        for i in rng.sample(range(40), n_changed):
            words[i] = "other"
        before, after = (" ".join(rng.choices(["a", "b", "c", "t3", "t9"], k=rng.randint(0, 60))) for _ in range(2))
        texts.append(f"{before} {' '.join(words)} {after}")
    wanted = set(pairs(template))
    expected = {}
    for i, text in enumerate(texts):
        all_pairs = pairs(text)
        passages = [set(all_pairs[start:start + 39]) for start in range(len(all_pairs) - 38)]
        best = max(2 * len(passage & wanted) / (len(passage) + len(wanted)) for passage in passages)
        if best >= 0.8:
            expected[i] = best
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    templates = spark.createDataFrame([("T", template)], "license string, template string")
    got = licenses.license_notices(documents.unionByName(documents), templates).collect()
    assert len(got) == len(expected) > 10
    assert all(abs(row.similarity - expected[row.doc_id]) < 1e-9 for row in got)
