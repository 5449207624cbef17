"""The stages of the corpus pipeline on odd rows."""

import corpus_pipeline
from tests.llm.test_documents import prose, shingles


def test_one_row_of_each_group_stays(spark):
    one, other = prose(1, 80), prose(2, 80)
    rows = [(1, one), (1, one), (2, one + " more"), (3, other), (None, one), (None, None), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_copy(spark, docs, "").collect()
    assert sorted(map(str, kept)) == sorted(map(str, spark.createDataFrame([rows[0], *rows[3:]], docs.schema).collect()))


def test_documents_that_are_80_percent_alike_are_copies(spark):
    words = prose(3, 100).split()
    edited = [*words[:30], "one", *words[30:60], "two", *words[60:]]
    rows = [(1, " ".join(words)), (2, " ".join(edited))]
    one, two = (shingles(text) for _, text in rows)
    assert 0.8 < len(one & two) / len(one | two) < 0.85
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.keep_one_copy(spark, docs, "").collect()] == [1]
