"""Byte-pair encoding and decoding with a compiled tokenization automaton.

A tokenizer's merge list is compiled into a deterministic automaton whose
arcs are labelled with tokens and whose states remember the last token read.
It starts with one state per byte and every arc present.  Each merge
``(u, v) -> w`` is then added as a gadget, in rank order: the arc ``v`` leaves
state ``u``, an arc ``w`` appears wherever ``u`` could be read, and the new
state ``w`` continues as ``v`` did.  A sequence of tokens is the tokenizer's
own encoding exactly when the automaton accepts it, so a word has one
accepted path, found from left to right by table lookups.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterable, Iterator
from itertools import chain

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statsmith.llm.common import read_table

# How byte-level tokenizers cut a text into words before merging.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

# Entries kept in a worker's tables of known words and known pairs of tokens.
WORDS_KEPT = 300_000
PAIRS_KEPT = 250_000


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the other bytes follow
    in order from code point 256.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class _KnownWords(dict):
    """Paths of words seen before; a new word is encoded when it is looked up."""

    def __init__(self, automaton: TokenAutomaton):
        self.automaton = automaton

    def __missing__(self, word: str) -> tuple[int, ...]:
        path = self.automaton.encode_word(word)
        if len(self) >= WORDS_KEPT:
            self.clear()
        if len(word) <= 64:
            self[word] = path
        return path


class TokenAutomaton:
    """The compiled automaton of one byte-level tokenizer.

    ``definition`` is the text of the tokenizer's JSON file.  Only plain
    byte-level BPE is accepted; other kinds raise ``ValueError``.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, pre = spec["model"], spec.get("pre_tokenizer") or {}
        if model.get("type") != "BPE" or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or spec.get("normalizer"):
            raise ValueError("only byte-level BPE without normalizer or prefix space can be compiled")
        alphabet = byte_alphabet()
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.labels: dict[int, bytes] = {
            i: bytes(alphabet[c] for c in t) for t, i in model["vocab"].items() if t not in special
        }
        self.ids = {label: i for i, label in self.labels.items()}
        self.labels |= {i: t.encode() for t, i in special.items()}
        self.special = special
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.words = regex.compile(WORD_PATTERN)
        # Per token: the rank of its gadget (-1 for bytes) and the two tokens it joins.
        self.rank = {self.ids[bytes([b])]: -1 for b in range(256)}
        self.parts: dict[int, tuple[int, int]] = {}
        self.cut: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(model["merges"]):
            u, v = (self.ids[bytes(alphabet[c] for c in t)] for t in (merge.split(" ") if isinstance(merge, str) else merge))
            self._add_gadget(rank, u, v)
        # Every prefix of a token that a word can hold, with the token it spells or -1.
        self.prefixes: dict[bytes, int] = {}
        for token in self.rank:
            label = self.labels[token]
            for end in range(1, len(label)):
                self.prefixes.setdefault(label[:end], -1)
            self.prefixes[label] = token
        self._known_pairs: dict[tuple[int, int], bool] = {}
        self._known_words = _KnownWords(self)

    def _add_gadget(self, rank: int, u: int, v: int) -> None:
        if u not in self.rank or v not in self.rank or not self._arc(u, v, rank):
            return  # an earlier merge always takes one of the two
        w = self.ids[self.labels[u] + self.labels[v]]
        if w in self.rank:
            raise ValueError("two merges make the same token")
        self.cut[u, v], self.rank[w], self.parts[w] = rank, rank, (u, v)

    def _arc(self, state: int, token: int, before: int) -> bool:
        """Whether ``token`` could follow ``state`` before gadget number ``before`` was added."""
        while True:
            if self.cut.get((state, token), before) < before:
                return False
            made_state, made_token = self.rank[state], self.rank[token]
            if made_state < 0 and made_token < 0:
                return True
            if made_token > made_state:
                left, right = self.parts[token]
                if state == left == right:
                    return False  # equal neighbours merge from the left
                token, before = left, made_token
            elif made_state > made_token:
                state, before = self.parts[state][1], made_state
            else:
                (token, state), before = self.parts[token], made_token

    def follows(self, state: int, token: int) -> bool:
        """Whether the finished automaton has an arc ``token`` out of ``state``; the answer is kept."""
        if len(self._known_pairs) >= PAIRS_KEPT:
            self._known_pairs.clear()
        known = self._known_pairs[state, token] = self._arc(state, token, 1 << 60)
        return known

    def encode_word(self, word: str) -> tuple[int, ...]:
        """The accepted path through the bytes of one word."""
        data = word.encode()
        step, known_pairs, follows, size = self.prefixes.get, self._known_pairs, self.follows, len(data)
        whole = step(data, -1)
        if whole >= 0:
            return (whole,)
        # For each end of a prefix of the word: the last token of its only accepted path.
        last = [-1] * (size + 1)
        for start in range(size):
            state = last[start]
            for end in range(start + 1, size + 1):
                token = step(data[start:end])
                if token is None:
                    break
                if token >= 0 and last[end] < 0:
                    if start:
                        fits = known_pairs.get((state, token))
                        if not (follows(state, token) if fits is None else fits):
                            continue
                    last[end] = token
        path, end = [], size
        while end:
            path.append(last[end])
            end -= len(self.labels[last[end]])
        return tuple(reversed(path))

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; strings of special tokens become those tokens."""
        if self.special_pattern is not None and self.special_pattern.search(text):
            out: list[int] = []
            for k, piece in enumerate(self.special_pattern.split(text)):
                out.extend([self.special[piece]] if k % 2 else self._encode_plain(piece))
            return out
        return self._encode_plain(text)

    def _encode_plain(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self._known_words.__getitem__, self.words.findall(text))))

    def decode(self, ids: Iterable[int]) -> str:
        """Emit the arc labels of the ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.labels.__getitem__, ids)).decode("utf-8", "replace")


_compiled: dict[str, TokenAutomaton] = {}


def _automaton(definition: str) -> TokenAutomaton:
    """Compile once per worker process."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _compiled:
        _compiled.clear()
        _compiled[key] = TokenAutomaton(definition)
    return _compiled[key]


def _shared_definition(spark: SparkSession, tokenizer_file: str):
    """Send the tokenizer file (a few MB, whatever the corpus) to every executor."""
    with open(tokenizer_file, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encode_column(spark: SparkSession, text: Column | str, tokenizer_file: str) -> Column:
    """Token ids (``array<int>``) of a text column; a null text counts as empty."""
    definition = _shared_definition(spark, tokenizer_file)

    @F.pandas_udf("array<int>")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = _automaton(definition.value)
        for batch in texts:
            yield pd.Series([automaton.encode(t or "") for t in batch], dtype=object)
        _compiled.clear()  # workers live on, and later stages need the memory

    return encode(text)


def decode_column(spark: SparkSession, ids: Column | str, tokenizer_file: str) -> Column:
    """Text of a column of token ids; null ids give an empty text."""
    definition = _shared_definition(spark, tokenizer_file)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = _automaton(definition.value)
        for batch in batches:
            yield pd.Series([automaton.decode(() if x is None else x) for x in batch], dtype=object)

    return decode(ids)


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Documents with their ``token_ids`` in place of the text.

    Null and empty texts have no ids; repeated rows and ties keep one row
    each; other columns are passed through, but an input column called
    ``token_ids`` is replaced.
    """
    return docs.withColumn("token_ids", encode_column(docs.sparkSession, docs["text"], tokenizer_file)).drop("text")


def round_trip_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per document: token count, digest of its ids, and digest of the text decoded from them.

    Encoding and decoding happen in one pass over each text, so no ids leave
    the worker.  ``ids_sha256`` is over the decimal ids joined by commas.
    """
    definition = _shared_definition(docs.sparkSession, tokenizer_file)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = _automaton(definition.value)
        for batch in texts:
            rows = []
            for text in batch:
                ids = automaton.encode(text or "")
                listed = ",".join(map(str, ids)).encode()
                rows.append((len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(automaton.decode(ids).encode()).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digest("text").alias("d")).select("doc_id", "d.*")


def encoded_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document with the 50k byte-level vocabulary."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return round_trip_digests(read_table(spark, folder).select("doc_id", "text"), path)
