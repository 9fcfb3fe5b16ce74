"""Every stage of the corpus pipeline on small odd tables."""

import random

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, documents, tmp_path):
    draw = random.Random(8)
    words = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("an", "elo", "irt", "ust")]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    item = prose(30)
    rows = [(i, prose(80)) for i in range(60)]
    rows += [(100, rows[0][1]), (101, f"{prose(50)} {item} {prose(9)}"), (102, None), (103, "")]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, 0) for i in range(9)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = documents(rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == documents([]).columns
    assert {r["doc_id"] for r in docs.collect()} == {*range(60), 102}
    assert {r["score"] for r in docs.collect()} == {1.5}
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["copies"] for r in mixed.collect()} <= {1, 2}
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents([]), str(tmp_path)).count() == 0


def test_stages_tell_rows_without_or_of_equal_ids_apart(spark, documents, tmp_path):
    draw = random.Random(9)
    prose = lambda n: " ".join(f"w{draw.randrange(5000)}" for _ in range(n))
    item = prose(30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = [(None, prose(60)), (None, prose(60)), (7, prose(60)), (7, prose(60)), (8, prose(60))]
    rows = clean + [(None, f"{prose(9)} {item}"), (8, f"{item} {prose(9)}")]
    texts = lambda docs: sorted(r["text"] for r in docs.collect())
    want = sorted(text for _, text in clean)
    assert texts(corpus_pipeline.drop_benchmark_leaks(spark, documents(rows), str(tmp_path))) == want
    assert texts(corpus_pipeline.drop_near_copies(spark, documents(clean + clean[1:4]), str(tmp_path))) == want
    assert texts(corpus_pipeline.mix(spark, documents(clean), str(tmp_path))) == want
