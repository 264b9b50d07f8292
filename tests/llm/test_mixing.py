import pytest

from statsmith.llm import mixing


def plain_targets(sizes, weights=(1, 2, 3), limit=3):
    """Share by weight, cap, and share the excess again until nothing is above its cap."""
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    full = set()
    while True:
        level = (sum(sizes.values()) - sum(limit * sizes[s] for s in full)) / max(1, sum(weight[s] for s in names if s not in full))
        above = {s for s in names if s not in full and level * weight[s] > limit * sizes[s]}
        if not above:
            return {s: limit * sizes[s] if s in full else level * weight[s] for s in names}
        full |= above


def test_targets_and_taken_words(docs, texts):
    source = {r.doc_id: r.source for r in docs.collect()}
    rows = mixing.mix_counts(docs).collect()
    sizes, taken = {}, {}
    for r in rows:
        assert r["size"] == len(texts[r.doc_id].split()) and r.taken <= 3 * r["size"]
        sizes[source[r.doc_id]] = sizes.get(source[r.doc_id], 0) + r["size"]
        taken[source[r.doc_id]] = taken.get(source[r.doc_id], 0) + r.taken
    targets = plain_targets(sizes)
    for r in rows:
        assert r.source_size == sizes[source[r.doc_id]] and r.target == pytest.approx(targets[source[r.doc_id]])
    for s in sizes:
        # No document that the last pass left out would still fit.
        once_more = max(r.copies for r in rows if source[r.doc_id] == s)
        left_out = [r["size"] for r in rows if source[r.doc_id] == s and r["size"] and r.copies < once_more]
        assert 0 <= targets[s] - taken[s] < min(left_out, default=1) + 1e-6
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix_counts(docs.repartition(5)).collect()))


def test_a_small_source_is_repeated_three_times(spark):
    rows = spark.createDataFrame([(i, "w " * 10, "big") for i in range(100)] + [(200, "w " * 10, "small")], "doc_id long, text string, source string")
    small = [r for r in mixing.mix_counts(rows).collect() if r.doc_id == 200][0]
    assert (small.target, small.taken) == (30, 30)
    assert mixing.mix_documents(rows).where("doc_id = 200").count() == 3


def test_mixed_documents_follow_the_counts(docs, empty):
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in mixing.mix_counts(docs).collect())
    assert mixing.mix_counts(empty).count() == 0
