"""Models that are fitted on the tables: quality scores and page languages."""

from pyspark.sql import functions as F

from statsmith.llm import language_evidence, rule_ensemble


def test_held_out_accuracy(spark, root):
    folder = str(root / "sf0.01")
    rows = rule_ensemble.scored_documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    right = rows.join(labels, "doc_id").where("held_out").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right >= 0.95
    assert rows.where("score is null or score < 0 or score > 1").count() == 0


def test_scores_without_usable_labels(docs, empty, spark):
    labels = spark.createDataFrame([(1, 1), (2, None)], "doc_id long, quality int")
    rows = rule_ensemble.score_documents(docs, labels)
    assert rows.count() == docs.count() and rows.select("score").distinct().count() == 1
    assert rule_ensemble.score_documents(empty, labels).count() == 0


def test_rules_are_read_from_printed_trees():
    tree = "Tree\n  If (feature 0 <= 0.5)\n   Predict: 0.0\n  Else (feature 0 > 0.5)\n   If (feature 3 <= 2.0)\n    Predict: 1.0\n   Else (feature 3 > 2.0)\n    Predict: 0.0\n"
    assert rule_ensemble.rules_of(tree) == {
        ((0, True, 0.5),), ((0, False, 0.5),), ((0, False, 0.5), (3, True, 2.0)), ((0, False, 0.5), (3, False, 2.0))}


def test_evidence_beside_the_text_decides_bare_pages(spark):
    """Made-up pages: the text is clear on most, and one says nothing."""
    documents = spark.createDataFrame([("en", "the house of the king and the town " * 20), ("fr", "la maison du roi et de la ville " * 20)], "lang string, text string")
    pages = [(i, f"http://a.example.fr/{i}", "<html lang='fr'><p>la maison de la ville et du roi</p></html>") for i in range(9)]
    pages += [(i, f"http://b.example.com/{i}", "<html lang=en><script>la maison du roi</script><p>the house of the town</p></html>") for i in range(10, 19)]
    pages += [(20, "http://a.example.fr/x", "<html><p>42</p></html>"), (21, "http://b.example.com/x", None), (22, None, "<p>the king and the house</p>"), (22, None, None)]
    found = language_evidence.identify_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), documents).collect()
    assert len(found) == len(pages)
    languages = {r.page_id: r.language for r in found if r.page_id != 22}
    assert all(languages[i] == "fr" for i in [*range(9), 20]) and all(languages[i] == "en" for i in [*range(10, 19), 21])


def test_no_labelled_documents_no_language(spark):
    pages = spark.createDataFrame([(1, "http://x.y/", "<p>text</p>")], "page_id long, url string, html string")
    none = spark.createDataFrame([], "lang string, text string")
    assert language_evidence.identify_languages(pages, none).first().language is None
