import re

import numpy as np
import xxhash

from statsmith.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    hashes = [xxhash.xxh64(" ".join(words[i : i + 4]).encode(), seed=42).intdigest() for i in range(max(1, len(words) - 3))] if words else []
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def components(prints, most=4):
    """Smallest id reachable over links of at most ``most`` bits."""
    found = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= most and found[b] < found[a]:
                    found[a], changed = found[b], True
    return found


def test_groups_match_all_pairs(docs, texts):
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    expected = components(prints)
    rows = simhash.near_duplicate_groups(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert (int(r.fingerprint, 16), r.component_id) == (prints[r.doc_id], expected[r.doc_id])


def test_one_document_of_each_group_stays(docs, texts, empty):
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(components({i: plain_fingerprint(t) for i, t in texts.items()}).values()))
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_repeated_rows_and_missing_ids_leave_one_row_a_group(spark):
    """Made-up rows: a document delivered twice, one without ids, and one id used for two texts."""
    texts = [" ".join(f"{name}{k}" for k in range(80)) for name in ("oak", "elm", "ash", "fir")]
    rows = [(1, texts[0], "x"), (1, texts[0], "x"), (2, texts[0], "x"), (None, texts[1], "x"), (None, texts[1], "y"),
            (None, texts[2], "x"), (3, texts[2], "x"), (3, texts[3], "x")]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == sorted([(texts[0], 1), (texts[1], None), (texts[2], 3), (texts[3], 3)])


def test_dense_groups_are_joined_by_few_links():
    values = np.array([1 << (k % 60) | 1 << (k // 60) for k in range(3000)], dtype=np.uint64)
    a, b = simhash._spanning_links(np.unique(values), 4)
    assert len(a) == len(np.unique(values)) - 1
    assert (np.bitwise_count(np.unique(values)[a] ^ np.unique(values)[b]) <= 4).all()


def test_every_allowance_finds_all_near_pairs():
    """Whatever the parts may differ in, two fingerprints four bits apart agree under one mask."""
    draw = np.random.default_rng(1)
    correlation = np.eye(64)
    for m in (3, 4, 5):
        groups = simhash.group_bits(correlation, m)
        assert sorted(b for g in groups for b in g) == list(range(64))
        costs = [{t: simhash.expected_cost(10**6, 10.0 ** (k + 2), len(g), t) for t in range(-1, 3)} for k, g in enumerate(groups)]
        _, allowed = simhash.allocate(costs, 5 - m)
        assert sum(allowed) == 5 - m
        for _ in range(300):
            bits = set(draw.choice(64, 4, replace=False).tolist())
            assert any(len(bits & set(g)) <= t for g, t in zip(groups, allowed))
