"""The corpus pipeline from end to end, and its stages on odd rows."""

import corpus_pipeline
from starforge.llm import simhash


def test_stages_hand_on_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns and 0 < after.count() <= docs.count()
        docs = after
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {p.doc_id for p in pieces} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_one_document_of_each_group_stays(spark, data_dir):
    rows = [(1, "a b c d", "en", "s", 7), (2, "A b c d", "en", "s", 7), (2, "other words here now", "en", "s", 20), (3, None, None, None, None),
            (4, "", "en", "s", 0), (5, "other words here now", "de", "t", 20), (None, "a b c d", "en", "s", 7), (1, "a b c d", "en", "s", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    left = corpus_pipeline.distinct_documents(spark, docs, data_dir).collect()
    assert sorted((r.doc_id or 0, r.text) for r in left if r.text) == [(1, "a b c d"), (2, "other words here now")]
    assert [r.doc_id for r in left if not r.text] == [3]
    assert simhash.groups(docs).count() == len(rows)
    assert corpus_pipeline.distinct_documents(spark, docs.limit(0), data_dir).count() == 0


def test_one_of_several_copies_with_the_least_id_stays(spark, data_dir):
    rows = [(7, "one two three four"), (7, "One two three four"), (7, "ONE two three four"), (8, "one two three four"), (None, "one two three four"),
            (9, "quite another text"), (9, "and a third one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.distinct_documents(spark, docs, data_dir).collect()
    assert sorted(r.doc_id for r in left) == [7, 9, 9]
