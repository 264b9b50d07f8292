import hashlib
import random
from collections import Counter

import pytest

from statsmith.llm import suffix_arrays, suffix_dedup


def repeated(texts, length):
    """Whether each byte lies in a string that starts twice."""
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        marks = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                marks[i : i + length] = b"\1" * length
        out.append(marks)
    return out


def test_repeated_windows_match_counting():
    draw = random.Random(3)
    for _ in range(150):
        length, letters = draw.choice([3, 5, 9, 20, 33]), draw.choice([b"ab", b"abc\x00\xff", b"a"])
        base = bytes(draw.choice(letters) for _ in range(60))
        segments = [base[draw.randint(0, 60) :][: draw.randint(0, 60)] + bytes(draw.choice(letters) for _ in range(draw.randint(0, 30))) for _ in range(draw.randint(1, 8))]
        seen = Counter(s[i : i + length] for s in segments for i in range(len(s) - length + 1))
        expected = [[i for i in range(len(s) - length + 1) if seen[s[i : i + length]] > 1] for s in segments]
        assert [x.tolist() for x in suffix_arrays.repeated_windows(segments, length)] == expected


@pytest.mark.parametrize("runs_per_shard", [2000, 1])
def test_report_matches_counting(docs, texts, monkeypatch, runs_per_shard):
    monkeypatch.setattr(suffix_dedup, "RUNS_PER_SHARD", runs_per_shard)
    rows = {r.doc_id: r for r in suffix_dedup.removal_report(docs).collect()}
    # The last document comes twice, so it repeats itself.
    ids = [*texts, max(texts)]
    data = [texts[i].encode() for i in ids]
    for i, t, marks in zip(ids, data, repeated(data, suffix_dedup.LENGTH)):
        spans = sum(m and (k == 0 or not marks[k - 1]) for k, m in enumerate(marks))
        kept = bytes(b for b, m in zip(t, marks) if not m)
        assert (rows[i].n_bytes, rows[i].n_removed, rows[i].n_spans, rows[i].kept_sha256) == (len(t), sum(marks), spans, hashlib.sha256(kept).hexdigest())


@pytest.mark.parametrize("length, gram", [(400, 100), (250, 62)])
def test_texts_left_match_counting(docs, texts, length, gram):
    ids = [*texts, max(texts)]  # the last document comes twice
    data = [texts[i].encode() for i in ids]
    expected = {i: bytes(b for b, m in zip(t, marks) if not m).decode("utf-8", "ignore") for i, t, marks in zip(ids, data, repeated(data, length))}
    for r in suffix_dedup.remove_repeats(docs, length, gram).collect():
        assert (r.text or "") == expected[r.doc_id]


def test_cleaned_documents_keep_their_columns(docs, empty):
    cleaned = suffix_dedup.remove_repeats(docs)
    assert cleaned.columns == docs.columns and cleaned.count() == docs.count()
    assert all(r.text is None or len(r.text) == r.n_chars for r in cleaned.collect())
    assert suffix_dedup.removal_report(empty).count() == 0
