"""Score text quality with a sparse ensemble of rules learned from labels.

Shallow trees are grown on text statistics.  Every path from a root to a node
is a rule, such as "few symbols and few repeated lines".  A logistic model
with a lasso penalty gives most rules no weight; the rest become one Spark
column expression, so scoring a corpus needs no Python and no model files.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statsmith.llm.common import read_table
from statsmith.llm.quality_rules import text_statistics
from statsmith.session import materialize

# Labelled documents that the model is fitted on, at most: the first by a hash of their ids.
TRAINING_ROWS = 20_000

TREES = 24
DEPTH = 3
PENALTY = 0.002
THRESHOLD = 0.7

# Capital letters of Latin alphabets up to U+00DE.
CAPITALS = "".join(map(chr, [*range(0x41, 0x5B), *range(0xC0, 0xD7), *range(0xD8, 0xDF)]))

STATISTICS = (
    "words", "word_length", "symbols", "bars", "capitals", "exclamations", "digits", "stops", "repeated_lines", "repeated_words", "line_length",
)

Rule = tuple[tuple[int, bool, float], ...]  # (statistic, whether at most, limit) of each condition


def with_statistics(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key`` and ``stats``, an array of the numbers named in ``STATISTICS``; a null text is empty."""
    text = F.coalesce(F.col("text"), F.lit(""))

    def count(characters: str) -> Column:
        return F.length(text) - F.length(F.translate(text, characters, ""))

    counted = docs.select(
        key, "text", count("|").alias("_bars"), count(CAPITALS).alias("_capitals"), count("!").alias("_exclamations"),
        count("0123456789").alias("_digits"), count(".,;:?").alias("_stops"), (count("\n") + 1).alias("_line_count"),
    )
    rows = text_statistics(counted)
    words, letters = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    values = [
        F.log1p("n_words"), F.col("word_chars") / words, F.col("n_symbols") / letters, F.col("_bars") / letters, F.col("_capitals") / letters,
        F.col("_exclamations") / letters, F.col("_digits") / letters, F.col("_stops") / letters, F.col("n_dup_lines") / F.col("_line_count"),
        F.col("n_repeat_words") / words, F.log1p(F.col("word_chars") / F.col("_line_count")),
    ]
    return rows.select(key, F.array(*[v.cast("double") for v in values]).alias("stats"))


def rules_of(tree: str) -> set[Rule]:
    """The path to each node below the root, read from a tree's printed form."""
    path: list[tuple[int, bool, float]] = []
    found: set[Rule] = set()
    for line in tree.splitlines():
        if m := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(m[1]) - 2  # the root's conditions are indented by two
            path = [*path[:depth], (int(m[2]), m[3] == "<=", float(m[4]))]
            found.add(tuple(sorted(path)))
    return found


def holds(rule: Rule) -> Column:
    """Whether a document's ``stats`` meet all conditions of a rule."""
    out = F.lit(True)
    for i, at_most, limit in rule:
        value = F.get("stats", F.lit(i))
        out = out & ((value <= limit) if at_most else (value > limit))
    return out


def fit_score(labelled: DataFrame) -> Column:
    """Learn from ``stats`` and ``label`` (0 or 1); return the score as an expression over ``stats``.

    Without labels of both kinds the score is the same for all documents.
    """
    ones, n = labelled.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("label")).first()
    if ones in (0, n):
        return F.lit((ones + 1) / (n + 2))
    forest = RandomForestClassifier(featuresCol="x", numTrees=TREES, maxDepth=DEPTH, minInstancesPerNode=5, seed=11)
    model = forest.fit(labelled.select("label", array_to_vector("stats").alias("x")))
    rules = sorted(set().union(*(rules_of(t.toDebugString) for t in model.trees)))
    if not rules:
        return F.lit((ones + 1) / (n + 2))
    met = materialize(labelled.select("label", F.array(*[holds(r).cast("double") for r in rules]).alias("met")), "rules-met")
    lasso = LogisticRegression(featuresCol="x", elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=60)
    fitted = lasso.fit(met.select("label", array_to_vector("met").alias("x")))
    total = F.lit(float(fitted.intercept))
    for rule, weight in zip(rules, fitted.coefficients.toArray()):
        if abs(weight) > 1e-6:
            total = total + F.when(holds(rule), float(weight)).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def held_out() -> Column:
    """A fixed quarter of all ids is never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1, higher is better) and ``predicted`` for every document.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad, null unknown).
    Only statistics of the text enter the score.  Rows without an id are
    scored but never held out.
    """
    rows = materialize(with_statistics(docs), "text-statistics")
    known = labels.where("quality is not null").select("doc_id", F.col("quality").cast("double").alias("label"))
    chosen = rows.where(~held_out()).join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    score = fit_score(materialize(chosen.select("stats", "label"), "quality-training"))
    return rows.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, learned from the ``labels`` table."""
    return score_documents(read_table(spark, folder), read_table(spark, folder, "labels"))
