"""Text quality by a sparse ensemble of rules that are learned from labelled documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontime.llm.repetition import duplicate_lines
from ontime.llm.tables import stored
from ontime.llm.words import filled, owners, slices, split_words, sums, utf8, word_codes

STATISTICS = ("words", "word_length", "long_words", "distinct_words", "repeats_previous", "upper_case", "digits",
              "symbols", "bars", "exclamations", "stops", "words_a_line", "repeated_lines")
Rule = tuple[tuple[str, float, float], ...]


def _bytes_in(characters: str) -> np.ndarray:
    chosen = np.zeros(256, np.int64)
    chosen[list(characters.encode())] = 1
    return chosen


MARKS = {"symbols": "#*$%&<>@^~=_\\", "bars": "|", "exclamations": "!?", "stops": ".,;:", "digits": "0123456789"}


def text_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and measures of each whole text: counts on a log scale, lengths and shares."""
    classes = {name: _bytes_in(characters) for name, characters in MARKS.items()}

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = filled(part["text"])
            starts, words = split_words(texts)
            codes, _ = word_codes(words)
            n = np.diff(starts)
            per_word = np.maximum(n, 1)
            lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
            owner = owners(starts)
            fresh = ~pd.Series(owner * (len(codes) + 1) + codes).duplicated().to_numpy()
            again = np.concatenate(([False], (codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1])))[:len(codes)]
            letters = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
            raised = pc.utf8_length(pc.replace_substring_regex(texts, r"\p{Lu}+", "")).to_numpy(zero_copy_only=False)
            data, begins = utf8(texts)
            lines = 1 + pc.count_substring(texts, "\n").to_numpy(zero_copy_only=False)
            found = {name: sums(chosen[data], begins) / per_word for name, chosen in classes.items()} | {
                "words": np.log1p(n),
                "word_length": sums(lengths, starts) / per_word,
                "long_words": sums((lengths > 12).astype(np.int64), starts) / per_word,
                "distinct_words": sums(fresh.astype(np.int64), starts) / per_word,
                "repeats_previous": sums(again.astype(np.int64), starts) / per_word,
                "upper_case": (letters - raised) / np.maximum(letters, 1),
                "words_a_line": np.log1p(n / lines),
                "repeated_lines": duplicate_lines(texts) / lines,
            }
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], *(pa.array(found[name], pa.float64()) for name in STATISTICS)],
                names=["doc_id", *STATISTICS])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        measure, f"doc_id {kind}, " + ", ".join(f"{name} double" for name in STATISTICS))


def tree_rules(node, bounds: dict[str, tuple[float, float]] | None = None) -> Iterator[Rule]:
    """The path to each node below the root as a rule: for some statistics, the range they lie in."""
    bounds = bounds or {}
    if bounds:
        yield tuple((name, *limits) for name, limits in sorted(bounds.items()))
    if node.subtreeDepth():
        name, cut = STATISTICS[node.split().featureIndex()], node.split().threshold()
        low, high = bounds.get(name, (-np.inf, np.inf))
        yield from tree_rules(node.leftChild(), bounds | {name: (low, min(high, cut))})
        yield from tree_rules(node.rightChild(), bounds | {name: (max(low, cut), high)})


def holds(rule: Rule) -> Column:
    """The rule as a column: 1.0 where all its statistics lie above the lower and up to the upper limit."""
    tests = [test for name, low, high in rule
             for test, real in ((F.col(name) > low, low > -np.inf), (F.col(name) <= high, high < np.inf)) if real]
    return reduce(Column.__and__, tests).cast("double")


def learn_rules(labelled: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.002,
                seed: int = 7) -> tuple[float, dict[Rule, float]]:
    """An intercept and the weight of each rule that the lasso keeps.

    ``labelled`` has the statistics and a 0/1 ``label``.  The paths of a small random forest are
    the rules.  With fewer than two classes there is nothing to tell apart, and the intercept
    alone gives the share of label 1, or one half without any label.
    """
    total, good = labelled.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < good < total:
        share = (good + 1) / (total + 2)
        return float(np.log(share / (1 - share))), {}
    gathered = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(labelled)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="0.5").fit(gathered)
    rules = sorted({rule for tree in forest.trees for rule in tree_rules(tree._call_java("rootNode"))})
    held = labelled.select("label", *(holds(rule).alias(f"rule_{i}") for i, rule in enumerate(rules)))
    marked = VectorAssembler(inputCols=held.columns[1:], outputCol="features").transform(held)
    model = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(marked.select("features", "label"))
    weights = model.coefficients.toArray()
    return float(model.intercept), {rule: float(w) for rule, w in zip(rules, weights, strict=True) if w}


def rule_score(intercept: float, weights: dict[Rule, float]) -> Column:
    """The chance of label 1 as one column expression over the statistics."""
    total = reduce(Column.__add__, (holds(rule) * weight for rule, weight in weights.items()), F.lit(intercept))
    return 1 / (1 + F.exp(-total))


def quality_scores(documents: DataFrame, labels: DataFrame, held_out: Column, sample_rows: int = 20_000) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every document.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1).  Rules are learned from labelled documents
    that are not ``held_out``, from at most ``sample_rows`` of them chosen by the hash of their id.
    Scores read statistics of the whole text alone.

    NULL and empty texts are scored by their statistics, which are all 0.  Labels that are NULL,
    or whose document is missing, teach nothing.  Repeated rows each get their result, and an
    empty table gives an empty one.
    """
    statistics = stored(text_statistics(documents), "text-statistics")
    known = labels.select("doc_id", F.col("quality").cast("double").alias("label")).where("label IN (0, 1)")
    sample = known.where(~held_out).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    labelled = stored(statistics.join(sample, "doc_id").select("label", *STATISTICS), "labelled-statistics")
    score = rule_score(*learn_rules(labelled))
    return (statistics.select("doc_id", held_out.alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
