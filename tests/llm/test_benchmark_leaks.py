import hashlib
import random
import re

import numpy as np
import pytest

from statsmith.llm import benchmark_leaks
from statsmith.llm.packed_words import Words


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_leaks(text, items, span=10):
    """Number of words, words hit and ids found, by comparing every window."""
    words, hit, found = plain_words(text), set(), set()
    for i, item in items:
        wanted = plain_words(item)
        size = min(span, len(wanted))
        windows = {tuple(wanted[k : k + size]) for k in range(len(wanted) - size + 1)} if wanted else set()
        for k in range(len(words) - size + 1):
            if tuple(words[k : k + size]) in windows:
                hit |= set(range(k, k + size))
                found |= {str(i)} - {"None"}
    return len(words), sorted(hit), sorted(found)


@pytest.fixture(scope="module")
def items(texts):
    """Made-up items: parts of documents, shared phrases, short ones, and odd ones."""
    draw = random.Random(8)
    rows = []
    for i, text in enumerate(t for t in texts.values() if len(plain_words(t)) > 30):
        words = text.split()
        k = draw.randrange(len(words) - 20)
        rows.append((i, " - ".join(words[k : k + draw.choice([3, 9, 10, 11, 20])]).upper() + " and more that no document holds"))
    rows += [(500, "zebra"), (501, None), (502, " ?! "), (None, rows[0][1]), (503, rows[0][1]), (503, "a" * 1500), (504, "é日本 Ünï"), (9, "word of the")]
    return rows


def test_hits_match_comparing_every_window(spark, docs, texts, items):
    table = spark.createDataFrame([(i, t, "clash") for i, t in items], "item_id long, text string, doc_id string")
    rows = benchmark_leaks.find_leaks(docs, table).collect()
    assert len(rows) == docs.count()
    expected = {i: plain_leaks(t, items) for i, t in texts.items()}
    for r in rows:
        covered = [k for s in r.spans for k in range(s.begin, s.end)]
        assert (r.n_words, covered, r["items"]) == expected[r.doc_id] and r.n_hit == len(covered)
    assert sum(bool(x[1]) for x in expected.values()) > 30


def test_nothing_to_find(spark, docs, empty):
    none = spark.createDataFrame([(1, None)], "item_id long, text string")
    assert benchmark_leaks.find_leaks(docs, none).where("n_hit > 0 or size(items) > 0 or size(spans) > 0").count() == 0
    assert benchmark_leaks.find_leaks(docs, none.limit(0)).count() == docs.count()
    assert benchmark_leaks.find_leaks(empty, none).count() == 0


def test_equal_windows_select_equal_fingerprints():
    """Few different words, so that windows hold many ties."""
    draw = random.Random(1)
    texts = [" ".join(draw.choice(["a", "b", "averylongword", "ü" * 9]) for _ in range(draw.randint(0, 60))).encode() for _ in range(60)]
    words = Words(texts, benchmark_leaks.LETTERS)
    spelled = [words.data[a:b] for a, b in zip(words.starts, words.ends)]
    assert spelled == [w for t in texts for w in t.split()]
    found, first, last = benchmark_leaks.fingerprints(benchmark_leaks.word_hashes(words), words.texts(), 10, 5)
    selected, covered = {}, []
    for h, a, b in zip(found, first, last):
        for k in range(a, b + 1):
            covered.append(k)
            assert selected.setdefault(tuple(spelled[k : k + 10]), h) == h
    assert covered == [k for k in range(len(words)) if k + 9 < len(words) and words.texts()[k] == words.texts()[k + 9]]
    assert len(np.unique(found)) < len(covered)


def test_report_of_a_folder(spark, root):
    folder = str(root / "sf0.001")
    documents, items = (spark.read.parquet(f"{folder}/{t}.parquet").collect() for t in ("documents", "benchmark"))
    rows = {r.doc_id: r for r in benchmark_leaks.contaminated_documents(spark, folder).collect()}
    pairs = [(r.item_id, r.text) for r in items]
    for d in documents:
        n_words, hit, found = plain_leaks(d.text, pairs)
        expected = (d.doc_id, n_words, len(hit), len(found), hashlib.sha256(",".join(found).encode()).hexdigest(), bool(hit))
        assert tuple(rows[d.doc_id]) == expected
