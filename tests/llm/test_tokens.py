"""Encoders and the token store against the tokenizers library."""

import json
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from statsmith.llm import bpe_automaton, token_planes

BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_ENDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def invented_strings():
    """Made-up strings of rare characters, runs and special tokens."""
    draw = random.Random(2)
    letters = [chr(c) for c in range(0x3100) if not 0xD800 <= c < 0xE000]
    out = ["", "aaaaaaaaaaa", "<|endoftext|>x<|endoftext|> y", "<|EndOfText|>", "\x1c \x1d a\x85b　c", "it's IT'S don't  \n\n x"]
    out += ["".join(draw.choice(letters + [" "] * 900 + ["́"] * 200 + list("ΣσAÉé'stll.") * 20) for _ in range(40)) for _ in range(800)]
    out += ["".join(draw.choice(" -=_*#ax\n") * draw.randint(1, 90) for _ in range(8)) for _ in range(100)]
    return out


def test_automaton_equals_the_library():
    library = Tokenizer.from_file(BYTE_LEVEL)
    with open(BYTE_LEVEL, encoding="utf-8") as f:
        automaton = bpe_automaton.TokenAutomaton(f.read())
    for text in invented_strings():
        ids = library.encode(text, add_special_tokens=False).ids
        assert automaton.encode(text) == ids
        assert automaton.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_documents_decode_to_their_text(spark, docs, texts, empty):
    encoded = bpe_automaton.encode_documents(docs, BYTE_LEVEL)
    rows = encoded.select("doc_id", bpe_automaton.decode_column(spark, "token_ids", BYTE_LEVEL).alias("back")).collect()
    assert len(rows) == docs.count() and all(r.back == texts[r.doc_id] for r in rows)
    assert bpe_automaton.round_trip_digests(empty, BYTE_LEVEL).count() == 0


def test_other_kinds_of_tokenizer_are_refused():
    with open(WORD_ENDS, encoding="utf-8") as f, pytest.raises(ValueError):
        bpe_automaton.TokenAutomaton(f.read())


def test_word_encoder_equals_the_library():
    library = Tokenizer.from_file(WORD_ENDS)
    with open(WORD_ENDS, encoding="utf-8") as f:
        encoder = token_planes.WordEncoder(f.read())
    texts = invented_strings()
    assert [np.frombuffer(x, dtype="<u4").tolist() for x in encoder.encode(texts)] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_planes_round_trip():
    ids = np.random.default_rng(0).integers(0, 1 << 32, 1000, dtype=np.uint32)
    assert (token_planes.from_planes(token_planes.to_planes(ids)) == ids).all()


@pytest.mark.parametrize("block_ids", [100, 1 << 16])
def test_stored_documents_come_back(spark, docs, texts, tmp_path, block_ids):
    once = docs.dropDuplicates(["doc_id"])
    token_planes.write_token_blocks(once, WORD_ENDS, str(tmp_path / "blocks"), block_ids=block_ids)
    rows = {r.doc_id: r for r in token_planes.read_token_documents(spark, str(tmp_path / "blocks")).collect()}
    library, start = Tokenizer.from_file(WORD_ENDS), 0
    for i in sorted(texts):
        ids = np.array([*library.encode(texts[i], add_special_tokens=False).ids, token_planes.END_ID], dtype="<u4")
        assert (rows[i].start, zlib.crc32(rows[i].ids)) == (start, zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert len(rows) == len(texts)


def test_word_encoder_refuses_other_tokenizers():
    with open(BYTE_LEVEL, encoding="utf-8") as f:
        byte_level = f.read()
    with open(WORD_ENDS, encoding="utf-8") as f:
        cased = json.loads(f.read())
    cased["normalizer"] = None
    for definition in (byte_level, json.dumps(cased)):
        with pytest.raises(ValueError):
            token_planes.WordEncoder(definition)
