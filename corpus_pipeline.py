"""Turn raw documents into token ids for training, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps;
``run`` writes every stage's result below the shared folder and hands the next
stage the stored rows, so a lost executor or a restart costs one stage at most.

All stages accept an empty table, columns beside those of the documents, and
nulls in any column.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from statsmith.llm import bpe_automaton, mixing, quality_rules, simhash, suffix_dedup
from statsmith.llm.common import read_table
from statsmith.session import scratch_path

# Bytes of the shortest repeated passage that is removed: about 40 words, so that every passage of
# over 50 words is found whatever its words.
PASSAGE_BYTES = 250


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules; null and empty texts do not."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates; of a row delivered twice one stays."""
    return simhash.keep_one_per_group(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that occur anywhere else; a document stays even if nothing is left of its text."""
    return suffix_dedup.remove_repeats(docs, PASSAGE_BYTES, PASSAGE_BYTES // 4)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's weight asks for, so ids repeat; null sources are one source."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with token ids in place of their text; none for a null or empty text."""
    return bpe_automaton.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet``."""
    docs = read_table(spark, folder)
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
