"""Document fingerprints from spot signatures (SpotSigs).

Common words (articles, pronouns, prepositions) are spread evenly over running
text but rare in menus and lists.  Each of them is an anchor; the first
content words after it form a chain, and the set of all chains identifies the
text however it is laid out.  Two sets are compared by Jaccard similarity.

Near-duplicate search puts sets into partitions by their length: sets whose
lengths differ by more than the threshold allows cannot be similar, so only
equal or neighbouring partitions meet, and only over a set's rarest chains.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statsmith.llm.common import read_table, words_of
from statsmith.session import materialize

# Common words of English, German, French and Spanish.
ANCHORS = (
    "a", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "that", "the", "this", "to", "was", "with",
    "auf", "das", "dem", "den", "der", "des", "die", "ein", "eine", "für", "im", "ist", "mit", "nicht", "sich", "und", "von", "zu",
    "au", "avec", "dans", "de", "du", "en", "est", "et", "la", "le", "les", "par", "pas", "pour", "que", "qui", "sur", "un", "une",
    "al", "con", "del", "el", "es", "las", "lo", "los", "no", "para", "por", "se", "su", "una", "y",
)

# Content words in a chain, and how many words after an anchor they may come from.
CHAIN = 2
REACH = 8

# Punctuation that is ignored around words.
PUNCTUATION = ".,;:!?\"'()[]{}*#$%&|<>"

# Documents whose neighbours are found together.
ROWS_PER_RANGE = 2000
MOST_RANGES = 4096


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed a single time, however often it is used.

    Inside array functions nothing else keeps Spark from computing it anew;
    the element of a one-element array is a variable.
    """
    return F.get(F.transform(F.array(value), use), 0)


def signatures(text: Column, anchors: Sequence[str] = ANCHORS, chain: int = CHAIN) -> Column:
    """The sorted set of chain hashes (``array<long>``) of a text.

    Case and punctuation do not count.  A text in which no chain is found has
    one signature, the hash of all its words, so no text is without any.  Put
    the result in a column of its own before using it more than once.
    """
    plain = F.translate(F.lower(F.coalesce(text, F.lit(""))), PUNCTUATION, "")
    # Anchors get negative hashes, content words positive ones.
    top = F.lit(-(1 << 63))
    hashed = F.transform(words_of(plain), lambda w: F.when(w.isin(*anchors), F.xxhash64(w).bitwiseOR(top)).otherwise(F.xxhash64(w).bitwiseAND(F.lit((1 << 63) - 1))))

    def chains(words: Column) -> Column:
        def follow(w: Column, i: Column) -> Column:
            after = F.filter(F.slice(words, i + 2, REACH), lambda x: x >= 0)
            return F.when(w < 0, once(after, lambda a: F.when(F.size(a) >= chain, F.xxhash64(w, F.slice(a, 1, chain)))))

        found = F.sort_array(F.array_distinct(F.array_compact(F.transform(words, follow))))
        return once(found, lambda f: F.when(F.size(f) > 0, f).otherwise(F.array(F.xxhash64(words))))

    return once(hashed, chains)


def similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity of two signature sets, 0 to 1."""
    common = F.size(F.array_intersect(a, b))
    return common / (F.size(a) + F.size(b) - common)


def fingerprint(found: Column) -> Column:
    """A signature set as 16 hex digits; equal sets have equal fingerprints."""
    return F.lower(F.lpad(F.hex(F.xxhash64(found)), 16, "0"))


def similar_documents(docs: DataFrame, threshold: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Near duplicates: ``members`` and ``pairs``.

    ``members`` gives each ``doc_id`` its class, the smallest id with the same
    signature set.  ``pairs`` lists classes ``a`` < ``b`` whose sets have a
    Jaccard similarity of at least ``threshold``, with that ``similarity``.
    Copies are never expanded into pairs.
    """
    sets = materialize(docs.select("doc_id", signatures(F.col("text")).alias("chains")), "spot-sets")
    members = sets.select("doc_id", F.xxhash64("chains").alias("set"))
    classes = materialize(
        sets.groupBy(F.xxhash64("chains").alias("set")).agg(F.min("doc_id").alias("class"), F.first("chains").alias("chains")), "spot-classes")
    size = F.size("chains")
    frequency = classes.select(F.explode("chains").alias("chain")).groupBy("chain").count()
    # A similar pair shares one of the rarest chains of both sets, as many as may differ and one more.
    rare = Window.partitionBy("class").orderBy("count", "chain")
    probes = (
        classes.select("class", size.alias("n"), F.explode("chains").alias("chain")).join(frequency, "chain")
        .withColumn("place", F.row_number().over(rare))
        .where((F.col("place") <= F.col("n") - F.ceil(threshold * F.col("n")) + 1) & (F.col("count") > 1))
        .withColumn("part", F.floor(F.log("n") / -math.log(threshold) + 1e-9))
        .select("class", "n", "chain", "part")
    )
    right = probes.select(F.col("class").alias("b"), F.col("n").alias("m"), "chain", F.explode(F.array(F.col("part"), F.col("part") - 1, F.col("part") + 1)).alias("part"))
    met = probes.withColumnRenamed("class", "a").join(right, ["chain", "part"]).where(
        (F.col("a") < F.col("b")) & (F.least("n", "m") >= threshold * F.greatest("n", "m"))).select("a", "b").distinct()
    left, other = (classes.select(F.col("class").alias(c), F.col("chains").alias(f"chains_{c}")) for c in ("a", "b"))
    pairs = met.join(left, "a").join(other, "b").select("a", "b", similarity(F.col("chains_a"), F.col("chains_b")).alias("similarity")).where(F.col("similarity") >= threshold)
    return members.join(classes.select("set", "class"), "set").select("doc_id", "class"), pairs


def _range_ends(docs: DataFrame) -> list[int]:
    """Ids that end ranges of some thousand documents; the last is the largest id."""
    n, top = docs.agg(F.count("doc_id"), F.max("doc_id")).first()
    ranges = min(MOST_RANGES, max(1, n // ROWS_PER_RANGE))
    if not n:
        return []
    shares = [k / ranges for k in range(1, ranges)]
    inner = docs.agg(F.percentile_approx("doc_id", shares, 20 * MOST_RANGES)).first()[0] if shares else []
    return sorted({*inner, top})


def with_next_text(docs: DataFrame, *carried: str) -> DataFrame:
    """Add ``next_<column>`` of the next document in descending ``doc_id`` order; after the last comes the first.

    ``docs`` has distinct ids.  Rows are dealt out by ranges of ids, each
    ordered by itself; the document at the end of a range is also sent to the
    range that continues with it.
    """
    ends = _range_ends(docs)
    if not ends:
        return docs.withColumns({f"next_{c}": F.col(c) for c in carried})
    # Binary search for the range: the number of ends below the id.
    steps = [1 << k for k in reversed(range(len(ends).bit_length()))]
    bounds = F.array(*[F.lit(e).cast("long") for e in ends])
    place = F.aggregate(
        F.array(*map(F.lit, steps)), F.lit(0),
        lambda at, step: F.when((at + step <= len(ends)) & (F.get(bounds, at + step - 1) < F.col("doc_id")), at + step).otherwise(at))
    rows = docs.withColumn("range", place)
    at_end = F.get(bounds, F.col("range")) == F.col("doc_id")
    following = (F.col("range") + 1) % len(ends)
    copies = F.when(at_end, F.array(F.struct(F.col("range").alias("to"), F.lit(False).alias("guest")), F.struct(following.alias("to"), F.lit(True).alias("guest")))).otherwise(
        F.array(F.struct(F.col("range").alias("to"), F.lit(False).alias("guest"))))
    dealt = rows.withColumn("copy", F.explode(copies)).select(*docs.columns, "copy.*")
    order = Window.partitionBy("to").orderBy("guest", F.desc("doc_id"))
    return dealt.withColumns({f"next_{c}": F.lead(c).over(order) for c in carried}).where(~F.col("guest")).drop("to", "guest")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and the same text with its end replaced.

    The second half of each text gives way to the beginning of the next
    document's.  The result tells how far a fingerprint follows an edit
    (``near_edited``) and how alike unrelated documents look (``near_next``).
    Null texts are empty.  Ids must be distinct.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text")).withColumn("chains", signatures(F.col("text")))
    rows = with_next_text(rows, "text", "chains")
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    rows = rows.select("doc_id", "chains", "next_chains", n.cast("long").alias("n_chars"), F.concat(
        F.substring(F.col("text"), F.lit(1), n - half), F.substring(F.col("next_text"), F.lit(1), half)).alias("edited"))
    rows = rows.withColumn("edited_chains", signatures(F.col("edited")))
    return rows.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprint(F.col("chains")).alias("fingerprint"), fingerprint(F.col("edited_chains")).alias("edited_fingerprint"),
        similarity(F.col("chains"), F.col("edited_chains")).alias("near_edited"),
        similarity(F.col("chains"), F.col("next_chains")).alias("near_next"),
    )


def fingerprinted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents."""
    return fingerprint_documents(read_table(spark, folder))
