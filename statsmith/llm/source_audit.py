"""Show how the sources of a corpus differ in their words, language by language.

Terms are counted in numpy, packed by length: a term of up to 8 bytes is one
unsigned 64-bit word and one of up to 16 bytes two, which are radix-sorted and
counted by runs; longer terms are sorted as bytes in buckets of their own.  A
task hands on one row per source and term of several megabytes of text.

Each source's share of a term is compared with the language's and with every
other source's.  Shares are whole billionths and all sums are exact, so runs
agree to the last digit.  Pairs of sources are compared in blocks of terms,
so that no task holds a whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statsmith.llm.common import read_table
from statsmith.llm.packed_words import Words, in_portions, letter_table
from statsmith.operators.common import broadcast_if_small
from statsmith.session import materialize

LEAST_DOCUMENTS = 3
MOST_TERMS = 200

# Bytes of text that are sorted at once.
PORTION = 1 << 23

# Counts in a block of terms, and cells of the table in which sources are compared.
BLOCK_COUNTS = 200_000
CELLS = 1 << 20

LETTERS = letter_table(b"abcdefghijklmnopqrstuvwxyz")


def radix_order(keys: np.ndarray) -> np.ndarray:
    """Stable order of rows of 64-bit words, sorted by 16 bits at a time."""
    order = np.arange(len(keys))
    for word in keys.T[::-1]:
        for shift in range(0, 64, 16):
            digit = (word >> np.uint64(shift)).astype(np.uint16)
            if digit.any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _buckets(words: Words) -> Iterator[tuple[np.ndarray, int]]:
    """Words of up to 8, 16, 32, ... bytes, and how many 64-bit words hold each."""
    length, shorter, width = words.ends - words.starts, 0, 1
    while shorter < length.max(initial=0):
        bucket = np.flatnonzero((length > shorter) & (length <= 8 * width))
        if len(bucket):
            yield bucket, width
        shorter, width = 8 * width, 2 * width


def count_terms(words: Words, groups: np.ndarray) -> pd.DataFrame:
    """Occurrences ``n`` and texts ``docs`` of each term in each group.

    ``groups`` has the group of each text, in ascending order.
    """
    text, found = words.texts(), []
    for bucket, width in _buckets(words):
        keys = np.stack([words.block(k, bucket) for k in range(width)], axis=1)
        order = radix_order(keys) if width <= 2 else np.argsort(keys.view(f"S{8 * width}")[:, 0], kind="stable")
        keys, texts = keys[order], text[bucket[order]]
        group = groups[texts]
        new_term = np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)]
        run = np.flatnonzero(new_term | np.r_[True, group[1:] != group[:-1]])
        new_text = new_term | np.r_[True, texts[1:] != texts[:-1]]
        found.append(pd.DataFrame({
            "group": group[run], "term": keys[run].view(f"S{8 * width}")[:, 0].tolist(),
            "n": np.diff(run, append=len(keys)), "docs": np.add.reduceat(new_text.astype(np.int64), run),
        }))
    return pd.concat(found) if found else pd.DataFrame({"group": [], "term": [], "n": [], "docs": []})


def _term_counts(docs: DataFrame) -> DataFrame:
    """``n`` and ``docs`` of each ``term`` by ``lang`` and ``source``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in in_portions(batch["text"].to_numpy(), PORTION):
                rows = batch[part]
                group = rows.groupby(["lang", "source"]).ngroup().to_numpy()
                order = np.argsort(group, kind="stable")
                names = rows.iloc[order[np.unique(group[order], return_index=True)[1]]][["lang", "source"]].reset_index(drop=True)
                found = count_terms(Words(rows["text"].to_numpy()[order], LETTERS), group[order])
                if len(found):
                    yield found.join(names, on="group")[["lang", "source", "term", "n", "docs"]]

    parts = docs.select("lang", "source", F.col("text").cast("binary").alias("text")).mapInPandas(
        count, "lang string, source string, term binary, n long, docs long")
    return parts.groupBy("lang", "source", F.col("term").cast("string").alias("term")).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(count: str, total: str) -> Column:
    """Billionths of ``total`` after adding one to every count, at least one; exact for any size."""
    return F.expr(f"1 + (1000000000 * cast({count} + 1 as decimal(20, 0))) div greatest({total}, 1)")


def _source_gaps(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """Summed difference ``value`` of each ``source`` from every other one (``item``) of its language."""

    def compare(key: tuple, terms: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
        names, unseen = groups["source"].to_numpy(), groups["unseen"].to_numpy()
        term, column = pd.factorize(terms["term"])[0], pd.Index(names).get_indexer(terms["source"])
        order = np.argsort(term, kind="stable")
        term, column, share = term[order], column[order], terms["share"].to_numpy()[order]
        sums, step = np.zeros((len(names), len(names)), dtype=np.int64), max(1, CELLS // len(names))
        for first in range(0, term[-1] + 1 if len(term) else 0, step):
            begin, end = np.searchsorted(term, [first, first + step])
            shares = np.tile(unseen, (term[end - 1] + 1 - first, 1))
            shares[term[begin:end] - first, column[begin:end]] = share[begin:end]
            for k in range(len(names)):
                gap = shares - shares[:, k, None]
                sums[k] += (gap * gap // shares).sum(axis=0)
        one, other = np.nonzero(~np.eye(len(names), dtype=bool))
        return pd.DataFrame({"lang": key[0], "source": names[one], "item": names[other], "value": sums[one, other]})

    blocks = groups.select("lang", "source", "unseen", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    placed = terms.select("lang", "source", "term", "share", F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("block"))
    both = placed.groupBy("lang", "block").cogroup(blocks.groupBy("lang", "block"))
    parts = both.applyInPandas(compare, "lang string, source string, item string, value long")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, most_terms: int = MOST_TERMS) -> DataFrame:
    """What sets each source apart from its language's other sources, and the terms that do.

    A language keeps the terms of at least ``least_documents`` of its
    documents.  With shares ``p`` and ``q`` of a term, in billionths and after
    adding one to every count, the difference is ``(p - q)**2 / q``, rounded
    down.  Rows of ``part`` ``pair`` give its sum over all kept terms for each
    other source (``item``); rows of part ``term`` give the ``most_terms``
    terms that the source uses more than its language does and that differ
    most.  ``rank`` counts from 1 by falling ``value``, then by item.

    Null texts, languages and sources count as empty.  A source without kept
    terms is compared like any other; a language without any gives zeros.
    Repeated rows count as often as they come.  Other columns are ignored, and
    an empty table gives an empty result.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    by_source = F.collect_list(F.struct("source", "n")).alias("counts")
    kept = _term_counts(docs).groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("total"), by_source)
    kept = materialize(kept.where(F.col("docs") >= least_documents).drop("docs"), "kept-terms")

    sizes = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_size"), F.sum(F.size("counts")).alias("entries"))
    used = kept.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("source_size"))
    groups = docs.select("lang", "source").distinct().join(sizes, "lang", "left").join(used, ["lang", "source"], "left").na.fill(0)
    groups = groups.withColumns({"source_size": F.expr("source_size + terms"), "lang_size": F.expr("lang_size + terms")})
    groups = groups.withColumn("blocks", F.floor(F.col("entries") / BLOCK_COUNTS).cast("int") + 1)
    groups = materialize(groups.withColumn("unseen", _share("0", "source_size")), "audited-sources")

    terms = kept.select("lang", "term", "total", F.inline("counts")).join(broadcast_if_small(groups), ["lang", "source"])
    terms = terms.withColumns({"share": _share("n", "source_size"), "usual": _share("total", "lang_size")})
    telling = terms.where("share > usual").selectExpr("lang", "source", "term as item", "(share - usual) * (share - usual) div usual as value")
    in_order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(in_order).alias("rank"))

    return ranked(_source_gaps(terms, groups), "pair").unionAll(ranked(telling, "term").where(F.col("rank") <= most_terms))


def audited_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of all documents in ``folder`` differ in their words."""
    return audit_sources(read_table(spark, folder))
