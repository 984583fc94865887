"""The stages one after another over a small table of documents."""

import corpus_pipeline
from roadflow.llm.tables import kept_table, source_table


def test_stages_keep_the_columns_and_clean_documents(spark, sf001):
    docs = source_table(spark, sf001, "documents")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        after = kept_table(stage(spark, docs, sf001), "stage")
        if name != "tokenisation":
            assert after.schema == docs.schema
        docs = after
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.7 * counts[0]
    assert docs.where("size(ids) = 0").count() == 0


def test_texts_in_other_languages_go(spark, sf001):
    docs = source_table(spark, sf001, "documents")
    # Sentences from a public declaration, in languages that no labelled document has, and odd rows.
    texts = ["Все люди рождаются свободными и равными в своем достоинстве и правах.", "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.",
             "すべての人間は、生まれながらにして自由であり、かつ、尊厳と権利とについて平等である。", "", None, "12 !"]
    others = spark.createDataFrame([(-1 - n, text) for n, text in enumerate(texts)], "doc_id long, text string")
    kept = corpus_pipeline.known_languages(spark, docs.unionByName(others, allowMissingColumns=True), sf001)
    assert kept.where("doc_id < 0").count() == 0 and kept.count() > 0.95 * docs.count()


def test_repeated_rows_and_ids_keep_no_copies(spark):
    words = " ".join(f"word{n}" for n in range(60))
    rows = [(1, words), (1, words), (2, words), (2, words + " more"), (3, "something else altogether is written here"), (3, "something else altogether is written here"),
            (3, words + " again"), (4, ""), (4, ""), (5, None), (None, "a text without any id of its own"), (None, words)]
    docs = spark.createDataFrame([(*row, 0, 0, 0) for row in rows], "doc_id long, text string, copies int, digest int, id int")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.select("doc_id", "text").collect())) == sorted(map(str, docs.select("doc_id", "text").where(
        "doc_id is null or doc_id > 3 or text like 'something%'").distinct().collect()))
    assert corpus_pipeline.one_of_each_group(spark, docs.where("false"), "").count() == 0
