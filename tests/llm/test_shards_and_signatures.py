import hashlib
import zlib

from pyspark.sql import functions as F

from statsmith.llm import kd_shards, spot_signatures


def test_shards_are_even_and_numbered(docs, texts, empty):
    rows = kd_shards.shard_documents(docs, shards=6).collect()
    assert len(rows) == docs.count()
    size, slots = {}, {}
    for r in rows:
        data = texts[r.doc_id].encode()
        assert (r["size"], r.text_crc32) == (len(data) + 16, zlib.crc32(data))
        size[r.shard] = size.get(r.shard, 0) + r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
    assert set(size) == set(range(6))
    assert max(size.values()) - min(size.values()) <= 2 * max(r["size"] for r in rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert kd_shards.shard_documents(empty).count() == 0


def test_few_documents_fill_all_shards_evenly(spark):
    # Two long documents outweigh a shard; the short ones have to fill the others.
    sizes = [900, 800, *range(20, 140)]
    rows = [(i, "en" if i % 3 else "de", chr(97 + i % 26) * n) for i, n in enumerate(sizes)]
    rows += [(1000 + i, lang, text) for i, lang, text in rows[2:40]]
    shards, loads = {}, {}
    for r in kd_shards.shard_documents(spark.createDataFrame(rows, "doc_id long, lang string, text string"), shards=20).collect():
        shards.setdefault(r.text_crc32, set()).add(r.shard)
        loads[r.shard] = loads.get(r.shard, 0) + r["size"]
    assert all(len(s) == 1 for s in shards.values())
    even = sorted(loads.values())[:-2]
    assert len(loads) == 20 and max(even) - min(even) <= 0.05 * sum(loads.values()) / 20


def test_edited_texts_and_likeness(docs, texts, monkeypatch):
    monkeypatch.setattr(spot_signatures, "ROWS_PER_RANGE", 15)
    rows = {r.doc_id: r for r in spot_signatures.fingerprint_documents(docs.dropDuplicates(["doc_id"])).collect()}
    ids = sorted(texts, reverse=True)
    prints = {}
    for i, following in zip(ids, [*ids[1:], ids[0]]):
        text, half = texts[i], len(texts[i]) // 2
        edited = text[: len(text) - half] + texts[following][:half]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= rows[i].near_edited <= 1 and 0 <= rows[i].near_next <= 1
        assert (rows[i].near_next == 1) == (rows[i].fingerprint == rows[following].fingerprint)
        assert prints.setdefault(text, rows[i].fingerprint) == rows[i].fingerprint


def test_similar_documents_match_all_pairs(docs):
    members, pairs = spot_signatures.similar_documents(docs, 0.8)
    chains = {r.doc_id: set(r.c) for r in docs.select("doc_id", spot_signatures.signatures(F.col("text")).alias("c")).collect()}
    classes = {r.doc_id: r["class"] for r in members.collect()}
    assert all(chains[i] == chains[c] for i, c in classes.items())
    names = sorted(set(classes.values()))
    expected = {(a, b) for k, a in enumerate(names) for b in names[k + 1 :] if len(chains[a] & chains[b]) >= 0.8 * len(chains[a] | chains[b])}
    assert expected and {(r.a, r.b) for r in pairs.collect()} == expected
