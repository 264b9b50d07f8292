import re
from collections import Counter

from statsmith.llm import quality_rules


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_statistics_and_limits(docs, texts):
    rows = quality_rules.judge(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        expected = plain_statistics(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
        assert not (r.base_failed and r.kept)


def test_repeats_within_a_text(spark):
    text = "a b c d e f a b c d e\nx\nx\n\n\n" + "w " * 9
    rows = spark.createDataFrame([(1, text)], "doc_id long, text string")
    r = quality_rules.text_statistics(rows).first()
    assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_statistics(text)


def test_outliers_go_and_ordinary_documents_stay(spark):
    ordinary = [(i, " ".join(f"word{(i * 7 + k * k) % 997}" for k in range(60 + i % 50)), "en", "x") for i in range(300)]
    odd = [(1000 + i, " ".join(f"w{i}{k}***" for k in range(60)), "en", "x") for i in range(8)]
    kept = {r.doc_id for r in quality_rules.keep_good(spark.createDataFrame(ordinary + odd, "doc_id long, text string, lang string, source string")).collect()}
    assert kept == {i for i, *_ in ordinary}


def test_a_source_unlike_its_language_stays_at_any_size(spark):
    """Made-up tables, with a symbol at most words, beside made-up prose without any."""
    prose = [(i, " ".join(f"word{(i * 7 + k * k) % 997}" for k in range(60 + i % 50)), "en", "prose") for i in range(600)]
    tables = [
        (1000 * n + i, " ".join(f"cell{(i * 7 + k * k) % 997}" + "|" * ((k * 37 + i) % 100 < 60 + i % 40) for k in range(80)), "en", f"tables{n}")
        for n in (5, 40, 199, 200) for i in range(n)
    ]
    junk = [(10**6, " ".join(f"w{k}***" for k in range(60)), "en", "tables199")]  # made up to be rejected
    rows = spark.createDataFrame(prose + tables + junk, "doc_id long, text string, lang string, source string")
    kept = Counter(r.source for r in quality_rules.judge(rows).where("kept").join(rows, "doc_id").collect())
    assert kept == {"prose": 600, "tables5": 5, "tables40": 40, "tables199": 199, "tables200": 200}


def test_kept_documents_keep_their_columns(docs, empty):
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    assert quality_rules.judge(empty).count() == 0
