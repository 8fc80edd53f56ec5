import tempfile

import pytest

from .conftest import prose

corpus_pipeline = pytest.importorskip("corpus_pipeline")

# Made-up documents: two near copies, junk, a leaked passage and an e-mail address.
ROWS = [(1, prose(1)), (2, prose(1) + " "), (3, "$$$ " * 40), (4, prose(4) + " " + prose(50, 30)),
        (5, prose(5) + " me@example.com " + prose(6)), (6, prose(7, 900)), (7, None), (None, prose(8)), (9, prose(9)), (9, prose(9))]


def test_stages_keep_the_columns_and_take_effect(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in ROWS],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, prose(50, 30))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        left.append(sorted(str(r.doc_id) for r in docs.collect()))
    assert left == [["1", "2", "4", "5", "6", "9", "9", "None"], ["1", "4", "5", "6", "9", "None"],
                    ["1", "5", "6", "9", "None"], ["1", "5", "6", "9", "None"]]
    masked = {r.doc_id: r for r in docs.collect()}[5]
    assert "<EMAIL>" in masked.text and masked.n_chars == len(masked.text)
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == {1, 5, 6, 9, None}


def test_documents_without_an_own_id_are_judged_by_their_text(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(1, prose(50, 30))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    # Made-up documents: for each id two clean texts, one of them twice, and one with a leaked passage.
    clean = {i: [prose(60 + i), prose(70 + i)] for i in (1, 2)}
    rows = [(i if i == 1 else None, t) for i in clean for t in (*clean[i], clean[i][0], prose(80 + i) + " " + prose(50, 30))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    distinct = corpus_pipeline.keep_distinct(spark, docs, folder)
    assert sorted(r.text for r in distinct.collect()) == sorted({t for _, t in rows})
    unseen = corpus_pipeline.keep_unseen(spark, distinct, folder)
    assert sorted(r.text for r in unseen.collect()) == sorted(t for texts in clean.values() for t in texts)
