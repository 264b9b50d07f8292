"""Find the passages of a benchmark that occur in the documents of a corpus.

Winnowing (Schleimer et al., 2003): of the hashes of all runs of ``GRAM``
words in a window, the smallest one stands for the window.  Equal windows
select equal hashes, and neighbouring windows mostly the same one, so every
shared span of ``SPAN`` words leaves a common fingerprint although few hashes
are kept.  Benchmark items with fewer words are one window each and are
searched for whole.

Documents are read once.  A bitmap of the benchmark's fingerprints, a few
megabytes whatever its size, lets a task keep only the fingerprints that can
match, each with the words around it.  These are joined with the benchmark's
fingerprints, extended to all windows they stand for, and compared word by
word, so that equal hashes of different words do no harm.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statsmith.llm.common import read_table
from statsmith.llm.packed_words import Words, in_portions, letter_table
from statsmith.operators.common import broadcast_if_small
from statsmith.session import materialize

SPAN = 10
GRAM = 5

# Bits of the bitmap of fingerprints.
SIEVE_BITS = 1 << 24

# Bytes of text that are hashed at once.
PORTION = 1 << 20

LETTERS = letter_table(b"0123456789abcdefghijklmnopqrstuvwxyz")
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD
    return x ^ (x >> np.uint64(29))


def word_hashes(words: Words) -> np.ndarray:
    hashes = (words.ends - words.starts).astype(np.uint64)
    rest, k = np.arange(len(words)), 0
    while len(rest):
        hashes[rest] = _scramble(hashes[rest] ^ words.block(k, rest))
        k += 1
        rest = rest[words.starts[rest] + 8 * k < words.ends[rest]]
    return hashes


def fingerprints(hashes: np.ndarray, text: np.ndarray, size: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes that stand for the windows of ``size`` words, each with the first and last window it stands for.

    ``text`` is the text of each word; a window lies in one text.  Of equal
    hashes in a window the last one counts.
    """
    windows = max(0, len(hashes) - size + 1)
    grams = np.zeros(windows + size - gram, dtype=np.uint64)
    for i in range(gram if windows else 0):
        grams = grams * _ODD + hashes[i : i + len(grams)]
    grams = _scramble(grams)
    best, at = grams[:windows], np.arange(windows)
    for i in range(1, size - gram + 1):
        nearer = grams[i : i + windows] <= best
        best, at = np.where(nearer, grams[i : i + windows], best), np.where(nearer, np.arange(i, i + windows), at)
    whole = np.flatnonzero(text[:windows] == text[size - 1 : size - 1 + windows])
    change = np.flatnonzero(np.diff(at[whole], prepend=-1, append=-1)) if len(whole) else whole
    return best[whole[change[:-1]]], whole[change[:-1]], whole[change[1:] - 1]


def _marks(rows: DataFrame, sizes: Sequence[int], span: int, gram: int, sieve: np.ndarray | None = None) -> DataFrame:
    """Add ``n_words`` and ``marks``, the fingerprints with their words, to ``row``, ``id`` and ``text``.

    Without a ``sieve`` the rows are benchmark items, whose windows have
    ``span`` words or, in shorter items, all there are.
    """

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in in_portions(batch["text"].to_numpy(), PORTION):
                words = Words(batch["text"].to_numpy()[part], LETTERS)
                text, n_words, hashes = words.texts(), np.diff(words.firsts), word_hashes(words)
                marks: list[list[tuple] | None] = [None] * len(n_words)
                for size in sizes:
                    found, first, last = fingerprints(hashes, text, size, gram if size == span else size)
                    if sieve is None:
                        kept = np.minimum(n_words, span)[text[first]] == size
                    else:
                        place = (found & np.uint64(SIEVE_BITS - 1)).astype(np.int64)
                        kept = sieve[place >> 3] >> (place & 7) & 1 > 0
                    for h, a, b in zip(found[kept].view(np.int64), first[kept], last[kept]):
                        t, around = text[a], range(a, b + size)
                        marks[t] = marks[t] or []
                        marks[t].append((h, size, a - words.firsts[t], [words.data[words.starts[i] : words.ends[i]].decode() for i in around]))
                yield pd.DataFrame({"row": batch["row"][part], "id": batch["id"][part], "n_words": n_words, "marks": marks})

    kind = rows.schema["id"].dataType.simpleString()
    return rows.select("row", "id", F.col("text").cast("binary").alias("text")).mapInPandas(
        mark, f"row long, id {kind}, n_words long, marks array<struct<hash:bigint,size:int,first:int,words:array<string>>>")


def _windows(marks: DataFrame) -> DataFrame:
    """Every window that a fingerprint stands for: its text, and its first word and the one after its last."""
    pieces = F.transform(F.sequence(F.lit(0), F.size("words") - F.col("size")), lambda i: F.array_join(F.slice("words", i + 1, F.col("size")), " "))
    rows = marks.select("row", "id", "size", "first", F.posexplode(pieces).alias("i", "window"))
    return rows.select("row", "id", "window", (F.col("first") + F.col("i")).alias("begin"), (F.col("first") + F.col("i") + F.col("size")).alias("end"))


def _sieve(hashes: DataFrame) -> np.ndarray:
    """Bitmap of the lowest bits of all ``hash`` values, built on the executors."""
    place = (F.col("hash").bitwiseAND(F.lit(SIEVE_BITS - 1)) + 1).alias("place")
    parts = hashes.select(place).groupBy(F.bitmap_bucket_number("place").alias("k")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    sieve = np.zeros(SIEVE_BITS // 8, dtype=np.uint8)
    for r in parts.collect():  # at most SIEVE_BITS / 32768 rows
        sieve[(r.k - 1) * len(r.bits) : r.k * len(r.bits)] = np.frombuffer(r.bits, dtype=np.uint8)
    return sieve


def _merged_spans(hits: DataFrame) -> DataFrame:
    """Per ``row`` the ranges of words covered by its hits, in order, and their number of words."""
    in_order = Window.partitionBy("row").orderBy("begin", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    rows = hits.select("row", "begin", "end").withColumn("apart", F.coalesce((F.col("begin") > reached).cast("int"), F.lit(0)))
    spans = rows.withColumn("span", F.sum("apart").over(in_order)).groupBy("row", "span").agg(F.min("begin").alias("begin"), F.max("end").alias("end"))
    return spans.groupBy("row").agg(F.sum(F.col("end") - F.col("begin")).alias("n_hit"), F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("spans"))


def find_leaks(docs: DataFrame, items: DataFrame, span: int = SPAN, gram: int = GRAM) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_hit`` words in benchmark passages, their ``spans`` and the ``items`` found.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored.  Words are runs of digits, letters
    and characters beyond ASCII, without regard to the case of A to Z.  A
    passage is any ``span`` successive words of an item, or all words of a
    shorter one.  Null and empty texts have no words and match nothing.
    Repeated documents each get their row; items that share an id are one
    item, and items without an id mark words but are not listed.  With no
    items, or none with words, nothing is hit.  An empty table of documents
    gives an empty result.
    """
    def keyed(rows: DataFrame, name: str, kind: str) -> DataFrame:
        return rows.select(F.xxhash64(name, "text").alias("row"), F.col(name).cast(kind).alias("id"), "text")

    wanted = materialize(_marks(keyed(items, "item_id", "string"), range(1, span + 1), span, gram), "benchmark-marks").select("row", "id", F.inline("marks"))
    hashes = materialize(wanted.select("hash", "size").distinct(), "benchmark-fingerprints")
    sizes = sorted(r["size"] for r in hashes.select("size").distinct().collect())
    doc_kind = docs.schema["doc_id"].dataType.simpleString()
    marked = materialize(_marks(keyed(docs, "doc_id", doc_kind), sizes, span, gram, _sieve(hashes)), "document-marks")

    # Windows found in the same items share a name for that set of items.
    passages = _windows(wanted).groupBy("window").agg(F.sort_array(F.collect_set("id")).alias("items"))
    passages = materialize(passages.withColumn("found_in", F.md5(F.to_json("items"))), "benchmark-passages")
    shared = marked.select("row", "id", F.inline("marks")).join(broadcast_if_small(hashes), ["hash", "size"], "left_semi")
    hits = _windows(shared).join(broadcast_if_small(passages.select("window", "found_in")), "window").select("row", "begin", "end", "found_in")
    hits = materialize(hits, "benchmark-hits")

    # Documents with the same sets of items share one list.
    sets = materialize(hits.groupBy("row").agg(F.sort_array(F.collect_set("found_in")).alias("sets")), "leaked-sets")
    members = passages.select("found_in", "items").distinct()
    lists = (
        sets.select("sets").distinct().select("sets", F.explode("sets").alias("found_in")).join(members, "found_in")
        .select("sets", F.explode_outer("items").alias("item")).groupBy("sets").agg(F.sort_array(F.collect_set("item")).alias("items"))
    )
    leaks = materialize(_merged_spans(hits).join(sets, "row").join(lists, "sets").drop("sets"), "leaks")
    rows = marked.select("row", F.col("id").alias("doc_id"), "n_words").join(broadcast_if_small(leaks), "row", "left")
    return rows.select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("spans", F.array().cast("array<struct<begin:int,end:int>>")).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document of ``folder`` stands in its benchmark, and a digest of the items found."""
    leaks = find_leaks(read_table(spark, folder), read_table(spark, folder, "benchmark"))
    return leaks.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
