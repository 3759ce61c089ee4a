from collections import Counter

import corpus_pipeline
import pandas as pd
from corpora import documents, prose


def test_every_stage_takes_odd_documents(spark, tmp_path, odd_docs, odd_rows):
    """Each stage over the odd rows; then the whole pipeline over them and over an empty table."""
    folder = str(tmp_path)
    labels = spark.createDataFrame([(1, 1, 0), (8, 1, 0), (11, 0, 1)], "doc_id long, quality int, toxic int")
    labels.write.parquet(folder + "/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, odd_docs, folder)
        assert kept.columns == odd_docs.columns, name
        known = {(r[0], r[1]) for r in odd_rows}
        assert {(r.doc_id, r.text) for r in kept.collect()} <= known
    odd_docs.write.parquet(folder + "/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() > 0
    empty = str(tmp_path / "empty")
    odd_docs.where("false").write.parquet(empty + "/documents.parquet")
    labels.where("false").write.parquet(empty + "/labels.parquet")
    assert corpus_pipeline.run(spark, empty).isEmpty()


def test_one_document_of_each_group_stays(spark):
    """Exact copies, near copies and different texts."""
    texts = [prose(k, 400) for k in range(4)]
    rows = [(i, texts[i % 4] + (" end" if i % 8 > 3 else ""), "en", "a") for i in range(24)]
    docs = documents(spark, rows)
    exact = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert sorted(r.doc_id for r in exact.collect()) == list(range(16, 24))
    near = corpus_pipeline.drop_near_copies(spark, exact, "")
    assert Counter(r.doc_id % 4 for r in near.collect()) == {0: 1, 1: 1, 2: 1, 3: 1}


def test_encoding_keeps_the_order_of_files(spark, tmp_path):
    """Later files are larger, and Spark reads the largest first."""
    names = ["part-00002-a-c000", "part-00002-a-c001", "part-00010-a-c000", "part-99999-a-c000", "part-100000-a-c000"]
    for k, name in enumerate(names):
        rows = [(k * 10 + i, prose(k * 10 + i, 20 + 400 * k), "en", "a") for i in range(10)]
        pd.DataFrame(rows, columns=["doc_id", "text", "lang", "source"]).to_parquet(tmp_path / f"{name}.snappy.parquet")
    docs = spark.read.parquet(str(tmp_path))
    assert [r.doc_id for r in docs.collect()] != list(range(50))
    coded = corpus_pipeline.encode(spark, docs, "")
    assert [r.doc_id for r in coded.collect()] == list(range(50))
    coded.write.parquet(str(tmp_path / "coded"))
    again = spark.read.parquet(str(tmp_path / "coded")).orderBy("file", "row")
    assert [r.doc_id for r in again.collect()] == list(range(50))
