"""The quality classifier by its accuracy on documents it did not learn from."""

import os
import zlib

from voltlane.llm import quality


def test_held_out_accuracy(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    rows = {r.doc_id: r for r in quality.document_quality(spark, root).collect()}
    assert len(rows) == spark.read.parquet(f"{root}/documents.parquet").count()
    marks = {r.doc_id: r.quality for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    held = [d for d in marks if zlib.crc32(str(d).encode()) % 5 == 0]
    assert all(rows[d].held_out == (zlib.crc32(str(d).encode()) % 5 == 0) and 0 <= rows[d].score <= 1 for d in marks)
    right = [rows[d].predicted == marks[d] for d in held]
    bad_found = [rows[d].predicted == 0 for d in held if marks[d] == 0]
    assert sum(right) / len(right) > 0.98 and sum(bad_found) / len(bad_found) > 0.95


def test_odd_rows_and_missing_labels(table):
    docs = table([(None, None, 1.0), (1, "", 2.0), (1, "", 2.0), (2, "é" * 100_000, 3.0), (3, "a", 4.0)], "doc_id long, text string, score double")
    for labels in ([], [(1, 1), (3, 1)], [(1, 1), (2, 0), (2, 0), (3, None), (9, 0)]):
        model = quality.learn_quality(docs, table(labels, "doc_id long, quality int"))
        rows = quality.score_texts(docs, model).collect()
        assert len(rows) == 5 and all(0 <= r.score <= 1 for r in rows)
        assert quality.keep_good(docs, model, 0).count() == 5
        assert quality.keep_good(docs, model, 1.1).columns == docs.columns
    assert quality.score_texts(docs.limit(0), model).collect() == []
