"""The whole pipeline on a small corpus with copies, near copies, bad texts and odd rows."""

import random

import corpus_pipeline


def test_stages_take_effect(table, spark, tmp_path):
    rng = random.Random(9)
    words = ["the", "old", "river", "runs", "slowly", "past", "green", "hills", "and", "quiet", "towns", "every", "day"]
    good = [" ".join(rng.choices(words, k=60)) + "." for _ in range(150)]
    bad = [" ".join(w.upper() + "!!" for w in rng.choices(words, k=40)) for _ in range(60)]
    near = [good[0] + f" extra{i}" for i in range(30)]
    texts = good + bad + near + [good[1]] * 20 + [good[1].replace(" ", "\n")]
    rows = [(i, t, "en", f"s{i % 4}", 0) for i, t in enumerate(texts)] + [(5000, None, None, None, None), (5001, "", "en", None, 0), (None, good[2] + " x y", None, "s1", 0), (7, good[7], "en", "s3", 0)]
    labels = [(i, int(t not in bad)) for i, t in enumerate(texts) if i % 2]
    table(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    table(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for step, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{step}")
        before, docs = docs.columns, spark.read.parquet(f"{tmp_path}/{step}")
        left[name] = [r.doc_id for r in docs.collect()]
        assert docs.columns == before or step == len(corpus_pipeline.STAGES) - 1
    assert set(range(150)) <= set(left["quality classifier"]) and not set(range(150, 210)) & set(left["quality classifier"])
    copies = {1, *range(240, 261)}
    assert len(copies & set(left["exact dedup"])) == 1 and left["exact dedup"].count(7) == 1
    assert len({0, *range(210, 240)} & set(left["n-gram Jaccard join"])) == 1
    assert set(range(3, 150)) <= set(left["n-gram Jaccard join"])
    assert sorted(left["mixing sources"], key=str) == sorted(left["byte-level BPE"], key=str)


def test_empty_documents(table, spark, tmp_path):
    table([], "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    table([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
