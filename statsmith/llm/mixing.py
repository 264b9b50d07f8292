"""Mix the sources of a corpus to target weights by weighted sampling.

Each source gets a share of the total budget of words.  Whole passes
(epochs) over a source come first; what is left of its budget is filled by
weighted sampling without replacement after Efraimidis and Spirakis: every
document draws an exponential key scaled by its quality weight, and documents
are taken in key order until the next one would exceed the budget.  Later
documents that still fit fill the rest.

No source is ever sorted whole.  Keys are counted in 4,096 classes per
source, the class in which the budget runs out is ranked, and the key found
there is the cut.  Whether a document is taken then follows from its key, so
applying a mix moves no text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statsmith.llm.common import read_table, unit_hash, whole_row
from statsmith.session import materialize

KEY_CLASSES = 4096

# Documents after the cut that may fill what is left of a source's budget.  A source with more
# documents than that misses its budget by a thousandth or so at most.
FILLERS = 1000

SEED = "mix"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("long")


def quality_weight(text: Column) -> Column:
    """Between 0.05 and 1: lower for texts full of markup and filler symbols."""
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))
    return F.greatest(F.coalesce(1 - 10 * symbols / F.greatest(F.length(text), F.lit(1)), F.lit(1.0)), F.lit(0.05))


def _source_part() -> Column:
    """A key for the source that is never null."""
    return F.xxhash64(F.col("source").isNull(), "source")


def _sampling_key(quality: Column) -> Column:
    """An exponential key scaled by quality, mapped to (0, 1) without changing its order."""
    exponential = -F.log(unit_hash(F.lit(SEED), "doc_id")) / quality
    return exponential / (exponential + 1)


def source_targets(sizes: DataFrame, weights: Sequence[float], limit: float) -> DataFrame:
    """Add each source's ``target`` to ``part``, ``source``, ``source_size`` (one row per source).

    Sources in code-point order, null last, take the weights in turn and
    share the sum of all sizes.  No target exceeds ``limit`` times its
    source's size; the excess goes to the others by weight.  The level at
    which that settles is the largest one over all numbers of full sources.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(order) - 1) % len(weights)
    rows = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place + 1))
    rows = rows.withColumn("most", limit * F.col("source_size"))
    by_room = Window.orderBy(F.col("most") / F.col("weight"), "part")
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full = F.coalesce(F.sum("most").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("level", (F.sum("source_size").over(everything) - full) / open_weight)
    level = F.max("level").over(everything)
    return rows.withColumn("target", F.least(F.col("most"), level * F.col("weight"))).drop("weight", "most", "level")


def mixing_plan(rows: DataFrame, weights: Sequence[float] = (1, 2, 3), limit: float = 3) -> DataFrame:
    """One row per source: ``source_size``, ``target``, whole ``epochs``, and what the last, partial one takes.

    That is every document with a key up to ``cut`` and those whose keys are
    among the ``fillers``.  ``rows`` has ``part``, ``source``, ``size`` and
    ``key`` for every document.
    """
    sizes = rows.groupBy("part").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    plan = source_targets(sizes, weights, limit)
    plan = plan.withColumn("epochs", F.floor(F.col("target") / F.greatest("source_size", F.lit(1))))
    plan = materialize(plan.withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")), "mixing-targets")
    classed = rows.withColumn("class", F.floor(F.col("key") * KEY_CLASSES))
    by_class = Window.partitionBy("part").orderBy("class")
    last_class = (
        classed.groupBy("part", "class").agg(F.sum("size").alias("words"))
        .withColumn("before", F.sum("words").over(by_class) - F.col("words"))
        .join(plan.select("part", "rest"), "part")
        .where("before < rest and before + words >= rest").drop("words")
    )
    by_key = Window.partitionBy("part").orderBy("key")
    within = F.col("reached") <= F.col("rest")
    cuts = (
        classed.join(last_class, ["part", "class"])
        .withColumn("reached", F.col("before") + F.sum("size").over(by_key))
        .groupBy("part").agg(
            F.max(F.when(within, F.col("key"))).alias("within"), F.first(F.col("class") / KEY_CLASSES).alias("start"),
            (F.first("rest") - F.coalesce(F.max(F.when(within, F.col("reached"))), F.first("before"))).alias("left"),
        )
        .select("part", F.coalesce("within", "start").alias("cut"), "left")
    )
    cuts = materialize(cuts, "mixing-cuts")
    # Rows with one key are copies of each other and are taken together.
    later = rows.join(cuts, "part").where("key > cut and size > 0 and size <= left").groupBy("part", "left", "key").agg(F.sum("size").alias("size"))
    first = later.withColumn("place", F.row_number().over(by_key)).where(F.col("place") <= FILLERS)
    fillers = first.groupBy("part").agg(_that_fit(F.sort_array(F.collect_list(F.struct("key", "size"))), F.first("left")).alias("fillers"))
    plan = plan.join(cuts.drop("left"), "part", "left").join(fillers, "part", "left")
    # Without a class where the budget runs out, rounding left a full or an empty last epoch.
    return plan.withColumns({
        "cut": F.coalesce("cut", F.when(F.col("rest") > 0.5, 1.0).otherwise(-1.0)),
        "fillers": F.coalesce("fillers", F.array().cast("array<double>")),
    })


def _that_fit(documents: Column, room: Column) -> Column:
    """Keys of the ``documents`` that go in, one after the other, if each is taken that the rest of the ``room`` can hold."""
    start = F.struct(room.cast("double").alias("room"), F.array().cast("array<double>").alias("keys"))
    return F.aggregate(documents, start, lambda done, d: F.when(
        d["size"] <= done["room"],
        F.struct((done["room"] - d["size"]).cast("double").alias("room"), F.concat(done["keys"], F.array(d["key"])).alias("keys")),
    ).otherwise(done), lambda done: done["keys"])


def _rows_for_mixing(docs: DataFrame, quality: Column) -> DataFrame:
    return docs.select("doc_id", "source", _source_part().alias("part"), word_count(F.col("text")).alias("size"), _sampling_key(quality).alias("key"))


def _copies() -> Column:
    in_last_epoch = (F.col("key") <= F.col("cut")) | F.array_contains("fillers", F.col("key"))
    return (F.col("epochs") + in_last_epoch.cast("long")).cast("long")


def mix_counts(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), limit: float = 3) -> DataFrame:
    """Per document: ``size``, its source's ``source_size`` and ``target``, and the words ``taken``, repeats counted.

    Null texts have size 0.  Null sources are one source.  Repeated rows
    share a key and are taken or left together.  Runs agree, since keys are
    hashes of ``doc_id``.  An empty table gives an empty result.
    """
    rows = materialize(_rows_for_mixing(docs, quality_weight(F.col("text"))), "mixing-sizes")
    plan = materialize(mixing_plan(rows, weights, limit), "mixing-plan").drop("source")
    return rows.join(plan, "part").select("doc_id", "size", "source_size", "target", (_copies() * F.col("size")).alias("taken"), _copies().alias("copies"))


def mix_documents(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), limit: float = 3) -> DataFrame:
    """The mixed corpus: each document as many times as the mix takes it."""
    quality = quality_weight(F.col("text"))
    rows = materialize(_rows_for_mixing(docs, quality).drop("doc_id"), "mixing-sizes")
    plan = materialize(mixing_plan(rows, weights, limit).select("part", "epochs", "cut", "fillers"), "mixing-plan")
    keyed = docs.select(whole_row(docs).alias("doc"), _source_part().alias("part"), _sampling_key(quality).alias("key"))
    repeated = keyed.join(plan, "part").where(_copies() > 0).select("doc", F.explode(F.sequence(F.lit(1), _copies())))
    return repeated.select("doc.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents, sources weighing 1, 2, 3 in turn, none repeated more than three times."""
    return mix_counts(read_table(spark, folder))
