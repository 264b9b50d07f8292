"""Identify the language of web pages by combining evidence (Bayesian fusion).

Four kinds of evidence are weighed for each page:

* its text, under character-trigram models counted from labelled documents;
* the language its markup declares;
* the suffix of its address, such as ``fr`` or ``com``;
* the languages of the other pages of its host, smoothed with those of its
  registered domain, and those with all pages.

How far a declaration or a suffix can be trusted is not assumed.  It is
counted from the pages themselves, each contributing what its text says.
All counts are grouped aggregates that combine map-side.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statsmith.llm.common import read_table
from statsmith.session import materialize

# Classes that the trigrams of bytes are hashed into.
TRIGRAMS = 1 << 14

# Neighbouring trigrams overlap, so a text counts as this share of its trigrams ...
INDEPENDENCE = 0.1
# ... and never as more than this many, lest other evidence stop counting.
MOST_TRIGRAMS = 100

# Pages that a coarser level of the host hierarchy counts for.
SMOOTHING = 5.0


def _trigrams(text: str | None) -> np.ndarray:
    """Class of every byte trigram of a lower-cased text."""
    data = np.frombuffer((" " + (text or "").lower() + " ").encode("utf-8", "ignore"), dtype=np.uint8).astype(np.uint32)
    return ((data[:-2] * 65_599 + data[1:-1]) * 65_599 + data[2:]) * np.uint32(0x9E3779B1) >> np.uint32(32 - TRIGRAMS.bit_length() + 1)


def trigram_models(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages of ``lang`` and the logarithms of their trigram shares, counted over all texts.

    The result has one row per language and one column per trigram class,
    whatever the size of the corpus.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                total = totals.setdefault(lang, np.zeros(TRIGRAMS, dtype=np.int64))
                total += np.bincount(_trigrams(text), minlength=TRIGRAMS)
        for lang, total in totals.items():
            yield pd.DataFrame({"lang": lang, "trigram": np.arange(TRIGRAMS), "n": total})

    counted = docs.where("lang is not null and text is not null").select("lang", "text").mapInPandas(count, "lang string, trigram int, n long")
    rows = counted.groupBy("lang", "trigram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    counts = np.ones((len(languages), TRIGRAMS))
    for k, lang in enumerate(languages):
        own = rows[rows["lang"] == lang]
        counts[k, own["trigram"].to_numpy()] += own["n"].to_numpy()
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True))


def visible_text(html: Column) -> Column:
    """The text of a page without scripts, styles, navigation, comments, tags and character references."""
    text = F.regexp_replace(F.coalesce(html, F.lit("")), r"(?is)<(script|style|nav|aside|footer)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    return F.regexp_replace(text, r"&#?\w+;", " ")


def _text_beliefs(text: Column, models: np.ndarray) -> Column:
    """Probability of each language given the text alone."""

    @F.pandas_udf("array<double>")
    def believe(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            found = np.bincount(_trigrams(text), minlength=TRIGRAMS)
            n = max(1, found.sum())
            score = models @ found * (min(n * INDEPENDENCE, MOST_TRIGRAMS) / n)
            belief = np.exp(score - score.max())
            out.append(belief / belief.sum())
        return pd.Series(out)

    return believe(text)


def _summed(languages: Sequence[str]) -> list[Column]:
    return [F.sum(F.get("belief", F.lit(k))).alias(f"n{k}") for k in range(len(languages))]


def _reliability(pages: DataFrame, evidence: str, languages: Sequence[str]) -> DataFrame:
    """For each value of a piece of evidence, how likely it is under each language.

    A page without the evidence says nothing, so null has no row.
    """
    size = range(len(languages))
    values = pages.where(F.col(evidence).isNotNull()).groupBy(evidence).agg(*_summed(languages))
    totals = values.agg(*[F.sum(f"n{k}").alias(f"all{k}") for k in size], F.count("*").alias("kinds"))
    # One row of totals for all values.
    share = F.array(*[(F.col(f"n{k}") + 0.5) / (F.col(f"all{k}") + 0.5 * F.col("kinds")) for k in size])
    return materialize(values.crossJoin(totals).select(evidence, share.alias(f"{evidence}_share")), f"{evidence}-reliability")


def identify_languages(pages: DataFrame, documents: DataFrame) -> DataFrame:
    """Language of every page of ``page_id``, ``url``, ``html``.

    Returns ``page_id``, ``language``, its ``probability``, the ``text_language``
    that the text alone suggests, the ``declared`` language, ``host`` and
    ``suffix``.  A page without address belongs to no host, one without text
    is judged by the other evidence, and repeated rows are judged alike.
    Ties go to the first language in code-point order.  Without labelled
    ``documents`` there are no languages to choose from and ``language`` is null.
    """
    languages, models = trigram_models(documents)
    host = F.nullif(F.lower(F.regexp_extract("url", r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/@?#]*@)?([^/:?#]+)", 1)), F.lit(""))
    declared = F.nullif(F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})", 1)), F.lit(""))
    facts = pages.select(
        "page_id", host.alias("host"), declared.alias("declared"), F.substring_index(host, ".", -2).alias("domain"),
        F.substring_index(host, ".", -1).alias("suffix"), visible_text(F.col("html")).alias("text"))
    columns = ["page_id", "language", "probability", "text_language", "declared", "host", "suffix"]
    if not languages:
        return facts.withColumns({"language": F.lit(None).cast("string"), "probability": F.lit(None).cast("double"), "text_language": F.lit(None).cast("string")}).select(*columns)
    size, names = range(len(languages)), F.array(*map(F.lit, languages))
    rows = materialize(facts.withColumn("belief", _text_beliefs(F.col("text"), models)).drop("text"), "page-evidence")

    # Pages by language at each level of the hierarchy; a page's own text is taken out again below.
    everything = rows.agg(*_summed(languages), F.count("*").alias("n")).select(F.array(*[(F.col(f"n{k}") + 1) / (F.col("n") + len(languages)) for k in size]).alias("overall"))
    domains = materialize(rows.where("domain is not null").groupBy("domain").agg(*_summed(languages)).select("domain", F.array(*[f"n{k}" for k in size]).alias("in_domain")), "domains")
    hosts = materialize(rows.where("host is not null").groupBy("host").agg(*_summed(languages)).select("host", F.array(*[f"n{k}" for k in size]).alias("in_host")), "hosts")
    overall = everything.first()
    overall = [float(x) for x in overall[0]] if overall[0] is not None and None not in overall[0] else [1 / len(languages)] * len(languages)

    out = rows.join(hosts, "host", "left").join(domains, "domain", "left")
    for evidence in ("declared", "suffix"):
        out = out.join(_reliability(rows, evidence, languages), evidence, "left")

    def others(level: str, k: int) -> Column:
        """Other pages of a host or domain in language ``k``."""
        return F.greatest(F.coalesce(F.get(level, F.lit(k)) - F.get("belief", F.lit(k)), F.lit(0.0)), F.lit(0.0))

    def smoothed(level: str, coarser: list[Column]) -> list[Column]:
        total = sum((others(level, k) for k in size), F.lit(SMOOTHING))
        return [(others(level, k) + SMOOTHING * coarser[k]) / total for k in size]

    out = out.withColumn("domain_prior", F.array(*smoothed("in_domain", [F.lit(x) for x in overall])))
    out = out.withColumn("prior", F.array(*smoothed("in_host", [F.get("domain_prior", F.lit(k)) for k in size])))
    weight = [
        F.get("prior", F.lit(k)) * (F.get("belief", F.lit(k)) + 1e-12)
        * F.coalesce(F.get("declared_share", F.lit(k)), F.lit(1.0)) * F.coalesce(F.get("suffix_share", F.lit(k)), F.lit(1.0))
        for k in size
    ]
    out = out.withColumn("weight", F.array(*weight))
    best = F.array_max("weight")
    return out.select(
        "page_id", F.get(names, F.array_position("weight", best) - 1).alias("language"),
        (best / F.aggregate("weight", F.lit(0.0), lambda a, b: a + b)).alias("probability"),
        F.get(names, F.array_position("belief", F.array_max("belief")) - 1).alias("text_language"), "declared", "host", "suffix",
    )


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all pages, with text models from the labelled documents."""
    return identify_languages(read_table(spark, folder, "pages"), read_table(spark, folder))
