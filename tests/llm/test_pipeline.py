import re
from collections import Counter

import corpus_pipeline


def test_all_stages(spark, root):
    rows = corpus_pipeline.run(spark, str(root / "sf0.001"))
    assert len(corpus_pipeline.STAGES) == 5
    assert rows.count() > 0 and rows.where("token_ids is null").count() == 0


def test_every_stage_takes_odd_rows_and_none(spark, docs, empty):
    for table in (docs, empty):
        rows = table
        for _, stage in corpus_pipeline.STAGES:
            rows = stage(spark, rows, "unused")
        assert (rows.count() > 0) == (table is docs)


def test_passages_of_over_fifty_words_go(spark):
    """Made-up documents that share a passage of 51 short words, and some that share nothing."""
    passage = " ".join(f"pass{k:02}" for k in range(51))
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(60)) + f" {passage} " + " ".join(f"v{i}x{k}" for k in range(60)), "en", "x") for i in range(6)]
    rows += [(10 + i, " ".join(f"u{i}x{k}" for k in range(90)), "en", "x") for i in range(3)]
    left = corpus_pipeline.remove_repeated_passages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), "unused").collect()
    assert not any(re.search("pass[0-4]", r.text) for r in left)
    before = {r[0]: Counter(r[1].split()) for r in rows}
    assert all(len(before[r.doc_id] - Counter(r.text.split())) <= (53 if r.doc_id < 10 else 0) for r in left)
