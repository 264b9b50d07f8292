import random
import re
from collections import Counter, defaultdict

import numpy as np

from statsmith.llm import source_audit


def plain_audit(rows, least=3, most=200):
    """The audit in whole numbers, one term after the other; ``rows`` hold language, source and text."""
    counts, seen, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in [[x or "" for x in r] for r in rows]:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        counts[lang, source].update(terms)
        seen[lang].update(set(terms))
        groups[lang].add(source)
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in seen[lang].items() if n >= least]

        def shares(of):
            size = sum(sum(counts[lang, s][t] for t in kept) for s in of)
            return {t: 1 + 10**9 * (sum(counts[lang, s][t] for s in of) + 1) // (size + len(kept)) for t in kept}

        usual, own = shares(sources), {s: shares([s]) for s in sources}
        for s in sources:
            pairs = [(-sum((own[s][t] - own[o][t]) ** 2 // own[o][t] for t in kept), o.encode()) for o in sources - {s}]
            terms = [(-((own[s][t] - usual[t]) ** 2 // usual[t]), t.encode()) for t in kept if counts[lang, s][t] and own[s][t] > usual[t]]
            for part, items in ("pair", sorted(pairs)), ("term", sorted(terms)[:most]):
                out += [(lang, s, part, item.decode(), -value, k + 1) for k, (value, item) in enumerate(items)]
    return sorted(out)


def invented_rows():
    """Made-up texts of short, long and very long terms in several scripts."""
    draw = random.Random(6)
    letters = "abcdeXY" + "éß" + "日本🙂"
    terms = ["".join(draw.choice(letters) for _ in range(draw.choice([1, 3, 7, 8, 9, 15, 16, 17, 40, 300]))) for _ in range(150)]
    rows = [(draw.choice(["en", "fr", None]), draw.choice(["x", "y", "", None, "zé"]), " ".join(draw.choices(terms, k=draw.randint(0, 80)))) for _ in range(150)]
    return rows + [("en", "silent", None), ("en", "silent", " 42 "), ("xx", "a", "alone"), ("xx", "b", ""), ("yy", "only", "one one one")]


def test_audit_matches_plain_counting(spark, monkeypatch):
    rows = invented_rows()
    table = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, value int").repartition(4)
    expected = plain_audit(rows)
    assert sorted(map(tuple, source_audit.audit_sources(table).collect())) == expected
    monkeypatch.setattr(source_audit, "BLOCK_COUNTS", 50)
    monkeypatch.setattr(source_audit, "CELLS", 30)
    assert sorted(map(tuple, source_audit.audit_sources(table, most_terms=5).collect())) == plain_audit(rows, most=5)


def test_documents_with_odd_rows(docs, empty):
    expected = plain_audit([(r.lang, r.source, r.text) for r in docs.collect()])
    assert expected and sorted(map(tuple, source_audit.audit_sources(docs).collect())) == expected
    assert source_audit.audit_sources(empty).count() == 0


def test_short_terms_alone(spark):
    rows = [("en", s, t) for s in "xy" for t in ("a b", "a the", "b b A")]
    found = source_audit.audit_sources(spark.createDataFrame(rows, "lang string, source string, text string"))
    assert sorted(map(tuple, found.collect())) == plain_audit(rows) != []


def test_radix_order_is_stable():
    keys = np.random.default_rng(2).integers(0, 1 << 63, (500, 2), dtype=np.uint64)[np.random.default_rng(3).integers(0, 90, 2000)]
    assert (source_audit.radix_order(keys) == np.lexsort((keys[:, 1], keys[:, 0]))).all()


def test_audit_of_a_folder(spark, root):
    folder = str(root / "sf0.001")
    documents = spark.read.parquet(f"{folder}/documents.parquet").collect()
    found = sorted(map(tuple, source_audit.audited_sources(spark, folder).collect()))
    assert found == plain_audit([(r.lang, r.source, r.text) for r in documents])
