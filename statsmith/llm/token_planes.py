"""Store token ids compactly, and read documents back from the files.

The ids of all documents, in order of ``doc_id``, are cut into blocks of a
fixed number of ids.  Each block is transposed into byte planes (all lowest
bytes, then all second bytes, and so on), which compress far better than
whole ids because the high bytes hardly vary.  A stored table has one row per
block: its compressed planes, and beside them the index of what it holds.
Readers that want the index or a few blocks read only those columns and rows.

Spark writes the table, so a task that is lost or runs twice leaves no
partial file, on any file system.
"""

from __future__ import annotations

import hashlib
import json
import os
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from statsmith.llm.common import read_table
from statsmith.session import scratch_path

BLOCK_IDS = 1 << 16
END_ID = 2
WORDS_KEPT = 1_200_000

# Words encoded in one call.
LINE_WORDS = 2000

# A text whose ids are those of its lower-cased words if a tokenizer can encode word by word.
PROBE = "Some  WORDS in\n\n Mixed\tcase"

# Punctuation that may close a word; none of it belongs to a special token or a contraction.
CLOSING = ".,;:!?*%$&#"

# ``shard`` is the place of the writing task in doc_id order, ``position`` the
# block's first id within the shard.  ``documents`` lists what the block
# holds: the document's number in the shard, its id, how many of its ids come
# in earlier blocks, how many are here, and how many follow in later ones.
BLOCK_SCHEMA = (
    "shard int, position long, n_ids int, planes array<binary>, "
    "documents array<struct<number:long,doc_id:long,before:long,here:long,after:long>>"
)

_SPACE = regex.compile(r"\p{White_Space}+")
_SEPARATORS = "\x1c\x1d\x1e\x1f"


def _words(text: str) -> list[str]:
    """Split at white space; where that is sure to change no ids, in lower case, so that fewer words are new."""
    try:
        text.encode("latin-1")
        text = text if "<|" in text else text.lower()  # special tokens count only as they are spelled
    except UnicodeEncodeError:
        pass  # combining marks and some Greek letters depend on their neighbours
    # str.split also splits at four control characters that are not white space.
    return _SPACE.split(text) if any(c in text for c in _SEPARATORS) else text.split()


class WordEncoder:
    """Encodes texts with a tokenizer that treats white space only as a separator.

    Such a tokenizer, which must also lower-case its input, encodes every word
    by itself, so each new word goes through the library once and is then
    looked up.  Other tokenizers raise ``ValueError``.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, bytes] = {}
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        whole, *words = (e.ids for e in self.tokenizer.encode_batch([PROBE, *PROBE.lower().split()], add_special_tokens=False))
        if not suffix or whole != sum(words, []):
            raise ValueError("only tokenizers that lower-case, mark the ends of words and drop white space can encode word by word")
        self.closes = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.closes[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

    def _encode_line(self, words: list[str]) -> None:
        """Encode words of letters in one text, and part the ids after each token that ends a word."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, dtype="<u4")
        ends = (4 * np.flatnonzero(self.closes[ids]) + 4).tolist()
        if len(ends) == len(words):  # else normalization made something other than letters of one
            data = ids.tobytes()
            self.known.update(zip(words, map(data.__getitem__, map(slice, [0, *ends], ends))))

    def _encode_words(self, words: list[str]) -> None:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        self.known.update((word, struct.pack(f"<{len(e)}I", *e.ids)) for word, e in zip(words, found))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = [_words(t) for t in texts]
        known = self.known
        if len(known) > WORDS_KEPT:
            # Short words come back most often.
            known = self.known = {w: ids for w, ids in known.items() if len(w) <= 8}
        new = set().union(*split).difference(known)
        # A word with closing punctuation is encoded as the word, then the punctuation.
        closed = {}
        for word in new:
            core = word.rstrip(CLOSING)
            if len(core) < len(word) and core[-1:].isalpha():
                closed[word] = (core, word[len(core) :])
        parts = new.difference(closed).union(*closed.values()).difference(known)
        letters = [word for word in parts if word.isalpha()]
        for at in range(0, len(letters), LINE_WORDS):
            self._encode_line(letters[at : at + LINE_WORDS])
        self._encode_words([word for word in parts if word not in known])
        known.update((word, known[core] + known[tail]) for word, (core, tail) in closed.items())
        return [b"".join(map(known.__getitem__, words)) for words in split]


_encoders: dict[str, WordEncoder] = {}


def _encoder(definition: str) -> WordEncoder:
    """One per worker process, so that tasks after the first know most words."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


def to_planes(ids: np.ndarray) -> list[bytes]:
    """Compressed byte planes of a block, lowest byte first."""
    pack = zstandard.ZstdCompressor(level=1).compress
    return [pack(plane.tobytes()) for plane in ids.astype("<u4").view(np.uint8).reshape(-1, 4).T]


def from_planes(planes: list[bytes]) -> np.ndarray:
    """The ids of a block."""
    unpack = zstandard.ZstdDecompressor().decompress
    return np.ascontiguousarray(np.stack([np.frombuffer(unpack(p), dtype=np.uint8) for p in planes]).T).view("<u4").ravel()


def write_token_blocks(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = END_ID, block_ids: int = BLOCK_IDS) -> None:
    """Encode ``doc_id``, ``text`` of every row and store the blocks at ``path``.

    A null text is empty; each document ends with ``end_id``.  Null ids come
    first, rows with equal ids follow each other by text.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())  # a few MB, whatever the corpus

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side already
        encoder, end = _encoder(definition.value), np.array([end_id], dtype="<u4").tobytes()
        shard, position, number = TaskContext.get().partitionId(), 0, 0
        held, size, listed = [], 0, []

        def block() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(held), dtype="<u4")
            row = pd.DataFrame({"shard": [shard], "position": [position], "n_ids": [len(ids)], "planes": [to_planes(ids)], "documents": [listed]})
            return row

        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch[at : at + 1000]
                for doc_id, data in zip(part["doc_id"], encoder.encode(["" if t is None else t for t in part["text"]])):
                    data += end
                    total, before = len(data) // 4, 0
                    while before < total:
                        here = min(total - before, block_ids - size)
                        held.append(data[4 * before : 4 * (before + here)])
                        listed.append({"number": number, "doc_id": None if pd.isna(doc_id) else int(doc_id), "before": before, "here": here, "after": total - before - here})
                        before, size = before + here, size + here
                        if size == block_ids:
                            yield block()
                            position, held, size, listed = position + size, [], 0, []
                    number += 1
        if size:
            yield block()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInPandas(blocks, BLOCK_SCHEMA).write.parquet(path)


def read_token_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (little-endian 32-bit) of every stored document."""
    stored = spark.read.parquet(path)

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, position, planes, documents in zip(batch["shard"], batch["position"], batch["planes"], batch["documents"]):
                data, at, rows = from_planes(list(planes)).tobytes(), 0, []
                for d in documents:
                    rows.append((shard, d["number"], d["doc_id"], position + at - d["before"], d["before"], data[4 * at : 4 * (at + d["here"])]))
                    at += d["here"]
                yield pd.DataFrame(rows, columns=["shard", "number", "doc_id", "position", "before", "ids"]).astype({"doc_id": "Int64"})

    # A document that runs over the end of a block is put together from its pieces.
    parts = stored.select("shard", "position", "planes", "documents").mapInPandas(
        pieces, "shard int, number long, doc_id long, position long, before long, ids binary").groupBy("shard", "number", "doc_id", "position").agg(
        F.array_sort(F.collect_list(F.struct("before", "ids"))).alias("parts"))
    joined = F.when(F.size("parts") == 1, F.get("parts", F.lit(0)).ids).otherwise(F.aggregate("parts", F.lit(b""), lambda done, p: F.concat(done, p.ids)))
    rows = parts.select("shard", "doc_id", "position", joined.alias("ids"))
    # One row per writing task.
    sizes = stored.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    bases = sizes.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("base"))
    return rows.join(F.broadcast(bases), "shard").select("doc_id", (F.col("base") + F.col("position")).alias("start"), "ids")


def stored_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Store the token ids of every document, read them back and describe them.

    Returns ``doc_id``, ``start``, ``n_tokens`` (with the end id) and the CRC-32 of the ids.
    """
    path = scratch_path(spark, "token-blocks")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_blocks(read_table(spark, folder), tokenizer, path)
    return read_token_documents(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
