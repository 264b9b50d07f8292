"""Remove passages that occur more than once in a corpus, byte for byte.

A byte goes if it lies in a string of ``length`` bytes that also starts
anywhere else.  Such strings are found by suffix arrays, one per shard.  The
shards are divided by content so that equal strings always meet:

* Every string of ``length`` bytes is filed under the smallest hash among the
  ``GRAM``-byte strings inside it.  Neighbouring strings mostly share it, so a
  text falls into short runs of strings with one key each.
* Runs that are alone with their key hold no repeat.  Runs with a content
  seen twice are repeats throughout.  Neither needs any further look.
* Only one text of each remaining run travels to the shard of its key, where
  a suffix array and its common prefixes show which strings are repeated.
* A key with very many different runs (a common passage in ever new
  surroundings) has no shard.  Its strings are counted by hash instead, which
  combines map-side and needs no text in one place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statsmith.llm.common import read_table, whole_row
from statsmith.llm.suffix_arrays import repeated_windows
from statsmith.operators.common import broadcast_if_small
from statsmith.session import materialize

LENGTH = 400
GRAM = 100

# Bytes of a text that are hashed at once.
STRETCH = 1 << 20

# Different runs of one key that are compared in a shard, and bytes in one suffix array.
RUNS_PER_SHARD = 2000
SHARD_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_MIX = np.uint64(0xD6E8FEB86659FD93)
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 2 * len(_powers))

        def powers(base: int) -> np.ndarray:
            out = np.full(size, base % (1 << 64), dtype=np.uint64)
            out[0] = 1
            return np.cumprod(out, dtype=np.uint64)

        _powers, _inverses = powers(_BASE), powers(pow(_BASE, -1, 1 << 64))
    return _powers, _inverses


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


class _Hashes:
    """Hashes of any substrings of one stretch of bytes, from sums over its prefixes."""

    def __init__(self, data: np.ndarray):
        powers, self.inverses = _tables(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=self.sums[1:])

    def all_of(self, length: int) -> np.ndarray:
        n = len(self.sums) - length
        return _scramble((self.sums[length:] - self.sums[:n]) * self.inverses[:n])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _scramble((self.sums[ends] - self.sums[starts]) * self.inverses[starts] + (ends - starts).astype(np.uint64))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbouring values."""
    covered = 1
    while 2 * covered <= width:
        values = np.minimum(values[:-covered], values[covered:])
        covered *= 2
    rest = width - covered
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def runs(text: bytes, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with the same key: key, hash of the content, first and last start, and whether the key occurs twice."""
    parts = []
    for offset in range(0, len(text) - length + 1, STRETCH):
        data = np.frombuffer(text, dtype=np.uint8, count=min(STRETCH + length - 1, len(text) - offset), offset=offset)
        hashes = _Hashes(data)
        grams = hashes.all_of(gram)
        width = length - gram + 1
        keys = _smallest(grams, width)
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        last = np.r_[first[1:], len(keys)] - 1
        key = keys[first]
        twice = np.fromiter((np.count_nonzero(grams[a : b + width] == k) > 1 for a, b, k in zip(first, last, key)), dtype=bool, count=len(key))
        parts.append((key, hashes.of(first, last + length), first + offset, last + offset, twice))
    return tuple(map(np.concatenate, zip(*parts)))


def _all_runs(docs: DataFrame, length: int, gram: int) -> DataFrame:
    """The runs of all documents; ``doc`` is the row's key."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc, text in zip(batch["doc"], batch["text"]):
                if text is not None and len(text) >= length:
                    key, content, first, last, twice = runs(bytes(text), length, gram)
                    found.append((np.full(len(key), doc), key.view("int64"), content.view("int64"), first, last, twice))
            if found:
                yield pd.DataFrame(dict(zip(("doc", "key", "content", "first", "last", "twice"), map(np.concatenate, zip(*found)))))

    return docs.mapInPandas(cut, "doc long, key long, content long, first long, last long, twice boolean")


def _contested_texts(docs: DataFrame, contested: DataFrame, length: int) -> DataFrame:
    """``key``, ``crowded``, ``doc``, ``first`` and the bytes of each contested run."""
    wanted = materialize(
        contested.groupBy("doc").agg(F.collect_list(F.struct("key", "crowded", "first", "last")).alias("runs")), "contested-runs"
    )
    joined = docs.join(broadcast_if_small(wanted), "doc").select(F.explode("runs").alias("run"), "doc", "text")
    piece = F.substring(F.col("text"), (F.col("run.first") + 1).cast("int"), (F.col("run.last") - F.col("run.first") + length).cast("int"))
    return joined.select("run.key", "run.crowded", "doc", "run.first", piece.alias("piece"))


def _spans(starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Ranges of bytes covered by the strings at sorted ``starts``."""
    gap = np.flatnonzero(np.diff(starts) > length)
    return starts[np.r_[0, gap + 1]], starts[np.r_[gap, len(starts) - 1]] + length


def _sharded_repeats(pieces: DataFrame, length: int) -> DataFrame:
    """Repeated ranges in the pieces of each key, by suffix arrays."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []

        def repeats() -> pd.DataFrame:
            rows = pd.concat(held)
            found = []
            for doc, first, starts in zip(rows["doc"], rows["first"], repeated_windows([bytes(x) for x in rows["piece"]], length)):
                if len(starts):
                    begin, end = _spans(starts + first, length)
                    found.extend((doc, b, e) for b, e in zip(begin, end))
            return pd.DataFrame(found, columns=["doc", "begin", "end"])

        size = 0
        for batch in batches:
            while len(batch):
                room = np.searchsorted(np.cumsum(batch["piece"].str.len().to_numpy()), SHARD_BYTES - size) + 1
                key = batch["key"].to_numpy()
                # A shard ends where a key ends.
                cut = len(batch) if room >= len(batch) else int(np.searchsorted(key, key[room - 1], side="right"))
                if held and size >= SHARD_BYTES and held[-1]["key"].iloc[-1] != key[0]:
                    yield repeats()
                    held, size = [], 0
                    continue
                held.append(batch[:cut])
                size += int(batch["piece"][:cut].str.len().sum())
                if cut < len(batch):
                    yield repeats()
                    held, size = [], 0
                batch = batch[cut:]
        if held:
            yield repeats()

    rows = pieces.select("key", "doc", "first", "piece").repartition("key").sortWithinPartitions("key")
    return rows.mapInPandas(search, "doc long, begin long, end long")


def _counted_repeats(pieces: DataFrame, length: int) -> DataFrame:
    """Repeated ranges in the pieces of crowded keys, by counting each string's hash."""

    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc, first, piece in zip(batch["doc"], batch["first"], batch["piece"]):
                content = _Hashes(np.frombuffer(bytes(piece), dtype=np.uint8)).all_of(length).view("int64")
                yield pd.DataFrame({"doc": doc, "start": first + np.arange(len(content)), "content": content})

    found = materialize(pieces.select("doc", "first", "piece").mapInPandas(strings, "doc long, start long, content long"), "strings")
    again = found.groupBy("content").count().where("count > 1").select("content")
    return found.join(again, "content", "left_semi").select("doc", F.col("start").alias("begin"), (F.col("start") + length).alias("end"))


def repeated_spans(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """``doc`` and its sorted ``spans`` of repeated bytes; documents without any are left out.

    ``docs`` has a key ``doc`` (long) and a binary ``text`` per row.
    """
    found = materialize(_all_runs(docs, length, gram), "runs")
    contents = found.groupBy("key", "content").agg(
        F.count("*").alias("n"), F.max("twice").alias("twice"), F.min(F.struct("doc", "first", "last")).alias("one"),
    )
    contents = materialize(contents, "run-contents")
    whole = found.join(contents.where("n > 1").select("key", "content"), ["key", "content"], "left_semi").select(
        "doc", F.col("first").alias("begin"), (F.col("last") + length).alias("end"))
    open_keys = contents.groupBy("key").agg(F.count("*").alias("runs"), F.max("twice").alias("twice")).where("runs > 1 or twice")
    contested = contents.join(open_keys.select("key", (F.col("runs") > RUNS_PER_SHARD).alias("crowded")), "key").select("key", "crowded", "one.*")
    pieces = materialize(_contested_texts(docs, contested, length), "contested-texts")
    spans = whole.unionAll(_sharded_repeats(pieces.where("not crowded"), length)).unionAll(_counted_repeats(pieces.where("crowded"), length))
    joined = F.aggregate(
        F.array_sort(F.collect_set(F.struct("begin", "end"))),
        F.expr("cast(array() as array<struct<begin:bigint,end:bigint>>)"),
        lambda done, s: F.when(
            (F.size(done) > 0) & (F.get(done, F.size(done) - 1).end >= s.begin),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
                F.get(done, F.size(done) - 1).begin.alias("begin"), F.greatest(F.get(done, F.size(done) - 1).end, s.end).alias("end")))),
        ).otherwise(F.concat(done, F.array(s))),
    )
    return materialize(spans.groupBy("doc").agg(joined.alias("spans")), "repeated-spans")


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text").alias("doc")


def _with_spans(rows: DataFrame, length: int, gram: int) -> DataFrame:
    """Add the repeated ``spans`` to rows with a ``text``, and null where there are none.

    Rows are told apart by ``doc``, a hash of id and text, so that null or
    repeated ids do no harm.
    """
    spans = repeated_spans(rows.select("doc", F.col("text").cast("binary").alias("text")), length, gram)
    return rows.join(broadcast_if_small(spans), "doc", "left").drop("doc")


def _kept(text: bytes, spans) -> bytes:
    out, at = [], 0
    for s in spans:
        out.append(text[at : s["begin"]])
        at = s["end"]
    return b"".join([*out, text[at:]])


def removal_report(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """Per document: bytes, removed bytes, removed runs and the SHA-256 of the bytes that stay.

    Texts are taken as UTF-8; null is empty.  Repeated rows are copies of each
    other and lose their text like other copies.  Other columns are ignored.
    """

    @F.pandas_udf("string")
    def digest(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([hashlib.sha256(_kept(bytes(t), s)).hexdigest() for t, s in zip(texts, spans)], dtype=object)

    rows = _with_spans(docs.select("doc_id", "text", _row_key()), length, gram)
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.begin)
    untouched = rows.where("spans is null").select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
        F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"), F.sha2(text, 256).alias("kept_sha256"))
    cut = rows.where("spans is not null").select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
        removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), digest(text, F.col("spans")).alias("kept_sha256"))
    return untouched.unionAll(cut)


def remove_repeats(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """Documents without their repeated passages.

    Cuts inside a character drop the rest of that character.  Documents stay
    even if nothing is left of them; ``n_chars``, if present, follows the text.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([
            t if t is None or s is None else _kept(t.encode(), s).decode("utf-8", "ignore") for t, s in zip(texts, spans)
        ], dtype=object)

    rows = _with_spans(docs.select(whole_row(docs).alias("row"), "text", _row_key()), length, gram)
    rows = rows.select("row", cut("text", "spans").alias("text"))
    changed = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        changed = changed.withField("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows.select(changed.alias("row")).select("row.*")


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What removing every repeated 400-byte string leaves of each document."""
    return removal_report(read_table(spark, folder))
