"""Quality rules: fixed limits on text statistics, then robust outlier rejection.

Statistics of each text are turned into a short vector.  For every language
and source the minimum-covariance-determinant (MCD) estimate describes the
vectors of its ordinary documents: the mean and covariance of the three
quarters that lie closest together.  The fewer documents a source has, the more
the estimate of its language counts beside its own.  A document whose vector is
too far from that blend, by Mahalanobis distance, is rejected.

Everything is a DataFrame expression.  Texts are read once; the estimates
work on the stored vectors, and every pass is a map-side combined aggregate,
so a source that holds a third of all rows is no special case.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statsmith.llm.common import BLANKS, read_table, whole_row, words_of
from statsmith.operators.common import broadcast_if_small
from statsmith.session import materialize

# The four entries of a document's vector.
VECTOR = ("word_length", "symbols", "repeated_lines", "repeated_words")

# Smallest standard deviation of each entry.  Most sources hold almost no
# symbols or repetition, so their own spread is near zero and a single
# harmless repeated line would already look extreme.
LEAST_SPREAD = (0.12, 0.15, 0.12, 0.12)

# Share of the documents that the estimate is taken from.
CORE = 0.75

# Share of ordinary documents that pass, were the vectors normally distributed.
CONFIDENCE = 0.999

# A source's own estimate counts n^2 / (n^2 + this) with n documents and its
# language's the rest: half at about 7 documents, 2 % at 50.
LANGUAGE_WEIGHT = 50

# Concentration passes; the estimate rarely moves after the third.
PASSES = 4

WINDOW = 5


def _chi_square_cdf(x: float, degrees: int) -> float:
    """Chi-square distribution for an even number of degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** j / math.factorial(j) for j in range(degrees // 2))


def chi_square_quantile(share: float, degrees: int = len(VECTOR)) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        mid = (low + high) / 2
        low, high = (mid, high) if _chi_square_cdf(mid, degrees) < share else (low, mid)
    return high


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    ``n_repeat_words`` counts the words lying in any five-word window that
    occurs at least twice in the text.  A null text has none of anything.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, BLANKS, "")) > 0)
    step = docs.withColumns({
        "word_chars": F.length(F.translate(text, BLANKS, "")).cast("long"),
        "n_symbols": _count_of(text, "#*$%&|<>").cast("long"),
        "_lines": lines,
        "_words": F.transform(words_of(F.col("text")), lambda w: F.xxhash64(w)),
    })
    word = F.col("_words")
    step = step.withColumns({
        "n_words": F.size(word).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.transform(
            F.slice(word, 1, F.greatest(F.size(word) - (WINDOW - 1), F.lit(0))),
            lambda w, i: F.xxhash64(w, *[F.get(word, i + k) for k in range(1, WINDOW)]),
        ),
    }).drop("_lines", "_words")
    # Texts without a repeated window, which are most, need no sort.
    window = F.col("_windows")
    step = step.withColumn("_windows", F.when(
        F.size(F.array_distinct(window)) < F.size(window),
        F.sort_array(F.transform(window, lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    ))
    window = F.col("_windows")
    repeated = F.filter(window, lambda w, i: (w.h == F.get(window, i - 1).h) | (w.h == F.get(window, i + 1).h))
    covered = F.aggregate(
        F.sort_array(F.transform(repeated, lambda w: w.i)),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda seen, i: F.struct((i + WINDOW).alias("end"), (seen.n + i + WINDOW - F.greatest(seen.end, i)).alias("n")),
        lambda seen: seen.n,
    )
    return step.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_windows")


def base_failed() -> Column:
    """Under ten words, or more than a fifth of the words in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _vector() -> dict[str, Column]:
    """Roots and logarithms bring the statistics near a normal distribution."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "word_length": F.log1p(F.col("word_chars") / words),
        "symbols": F.sqrt(F.col("n_symbols") / words),
        "repeated_lines": F.sqrt(F.col("n_dup_lines") / words),
        "repeated_words": F.sqrt(F.col("n_repeat_words") / words),
    }


def _moments(rows: DataFrame) -> DataFrame:
    """Mean and covariance of each group's vectors, from their core."""
    size = range(len(VECTOR))
    # A core of a share CORE underestimates the spread of normal data by this factor.
    shrink = _chi_square_cdf(chi_square_quantile(CORE), len(VECTOR) + 2) / CORE
    means = [F.avg(v).alias(f"m{i}") for i, v in enumerate(VECTOR)]
    products = [(F.covar_pop(VECTOR[i], VECTOR[j]) / shrink).alias(f"c{i}{j}") for i in size for j in range(i + 1)]
    return rows.groupBy("part").agg(*means, *products)


def _factored(moments: DataFrame) -> DataFrame:
    """Mean and Cholesky factor of the covariance, with the least spreads added."""
    size, out = range(len(VECTOR)), moments
    for i in size:
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}")
            if i == j:
                rest = rest + LEAST_SPREAD[i] ** 2
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            out = out.withColumn(f"l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"l{j}{j}"))
    return out.drop(*[f"c{i}{j}" for i in size for j in range(i + 1)])


def _blended(groups: DataFrame, moments: DataFrame) -> DataFrame:
    """Moments of each group's own estimate mixed with its language's.

    ``groups`` has ``group``, ``language`` and the number ``n`` of documents
    behind the group's estimate.  The result describes a mixture of both
    populations, so its covariance also holds the distance between their means:
    a source unlike the rest of its language is not rejected for being small.
    """
    entries = [c for c in moments.columns if c != "part"]
    own = moments.select(F.col("part").alias("group"), F.struct(*entries).alias("own"))
    other = moments.select(F.col("part").alias("language"), F.struct(*entries).alias("other"))
    both = groups.join(own, "group", "left").join(other, "language", "left").withColumn("own", F.coalesce("own", "other"))
    square = F.col("n").cast("double") * F.col("n")
    share = square / (square + LANGUAGE_WEIGHT)

    def mixed(name: str) -> Column:
        return share * F.col(f"own.{name}") + (1 - share) * F.col(f"other.{name}")

    def apart(i: int) -> Column:
        return F.col(f"own.m{i}") - F.col(f"other.m{i}")

    size = range(len(VECTOR))
    return both.select(
        F.col("group").alias("part"), *[mixed(f"m{i}").alias(f"m{i}") for i in size],
        *[(mixed(f"c{i}{j}") + share * (1 - share) * apart(i) * apart(j)).alias(f"c{i}{j}") for i in size for j in range(i + 1)],
    )


def _with_distance(rows: DataFrame, estimate: DataFrame) -> DataFrame:
    """Add the squared Mahalanobis distance from the estimate of the row's group."""
    out = rows.join(estimate, "part", "left")
    total = F.lit(0.0)
    for i, v in enumerate(VECTOR):
        rest = F.col(v) - F.col(f"m{i}")
        for k in range(i):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"z{k}")
        out = out.withColumn(f"z{i}", rest / F.col(f"l{i}{i}"))
        total = total + F.col(f"z{i}") * F.col(f"z{i}")
    return out.withColumn("distance", total).select(*rows.columns, "distance")


def _nearest(rows: DataFrame) -> DataFrame:
    """Keep the share CORE of each group that has the smallest distances.

    Distances are counted in narrow logarithmic classes, so no group is ever
    sorted or gathered.
    """
    classed = rows.withColumn("_class", F.floor(F.log(F.col("distance") + 1e-9) * 50))
    by_class = Window.partitionBy("part").orderBy("_class")
    limits = (
        classed.groupBy("part", "_class").count()
        .withColumn("_below", F.sum("count").over(by_class) - F.col("count"))
        .withColumn("_all", F.sum("count").over(Window.partitionBy("part")))
        .where(F.col("_below") < CORE * F.col("_all"))
        .groupBy("part").agg(F.max("_class").alias("_limit"))
    )
    limits = materialize(limits, "mcd-limits")  # one row per group, so Spark can see that it is small
    return classed.join(limits, "part").where("_class <= _limit").select(*VECTOR, "part")


def _group() -> Column:
    return F.xxhash64(F.col("lang").isNull(), "lang", F.col("source").isNull(), "source")


def _language() -> Column:
    return F.xxhash64(F.lit("language"), F.col("lang").isNull(), "lang")


def judge(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per document: its statistics, ``base_failed`` and ``kept``.

    ``docs`` needs ``text``, ``lang``, ``source`` and the ``key`` to return;
    further columns are ignored.  Null languages and sources form groups of their
    own.  Documents that fail the fixed limits are never part of an estimate.
    Repeated rows are judged alike; an empty table gives an empty result.
    """
    rows = text_statistics(docs.select(key, "text", _group().alias("group"), _language().alias("language"))).drop("text")
    rows = materialize(rows.withColumn("base_failed", base_failed()).withColumns(_vector()), "text-statistics")
    good = rows.where(~F.col("base_failed"))
    # Every document adds to the estimate of its source and to that of its language.
    pooled = good.select(*VECTOR, F.explode(F.array("group", "language")).alias("part"))
    # The start: each group's centre with the least spreads, which far outliers hardly move.
    centre = pooled.groupBy("part").agg(*[F.percentile_approx(v, 0.5, 1000).alias(f"m{i}") for i, v in enumerate(VECTOR)])
    for i in range(len(VECTOR)):
        centre = centre.withColumns({f"l{i}{j}": F.lit(LEAST_SPREAD[i] if i == j else 0.0) for j in range(i + 1)})
    estimate = materialize(centre, "mcd")
    for _ in range(PASSES):
        moments = materialize(_moments(_nearest(_with_distance(pooled, estimate))), "mcd")
        estimate = _factored(moments)
    groups = rows.groupBy("group", "language").agg(F.count_if(~F.col("base_failed")).alias("n"))
    estimate = materialize(_factored(_blended(groups, moments)), "mcd")
    judged = rows.withColumn("part", F.col("group"))
    ordinary = F.coalesce(F.col("distance") <= chi_square_quantile(CONFIDENCE), F.lit(True))
    return _with_distance(judged, estimate).select(
        key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ordinary).alias("kept"), "distance",
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that are kept, with their own columns."""
    key = F.xxhash64("doc_id", "text", "lang", "source").alias("key")
    judged = judge(docs.select(key, "text", "lang", "source"), "key")
    rejected = materialize(judged.where(~F.col("kept")).select("key").distinct(), "rejected")
    return docs.select(whole_row(docs).alias("doc"), key).join(broadcast_if_small(rejected), "key", "left_anti").select("doc.*")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document."""
    return judge(read_table(spark, folder))
