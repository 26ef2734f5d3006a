"""The corpus pipeline on made-up documents, stage by stage."""

import random

import corpus_pipeline


def test_each_decision_takes_effect(spark, tmp_path):
    rng = random.Random(2)
    words = "the a of house river water stone green small light night bread horse paper sound window garden letter".split()

    def prose(n=120):
        return " ".join(rng.choice(words) + rng.choice(["", "s", "er", "ing"]) for _ in range(n))

    item, copied = prose(40), prose()
    # The password is made up for the test.
    texts = {1: prose(), 2: copied, 3: copied, 4: copied.upper(), 5: "12345 ...", 6: None, 7: f"{prose()} {item} {prose()}", 8: prose() + " password=hunter2222", 9: prose()}
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path))
        assert after.columns == docs.columns
        docs = after
        kept.append({r.doc_id for r in docs.collect()})
    assert kept == [{1, 2, 3, 4, 7, 8, 9}, {1, 2, 7, 8, 9}, {1, 2, 8, 9}, {1, 2, 8, 9}]
    assert docs.where("doc_id = 8").first().text.endswith("password=[secret]")
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in encoded.collect()} == {1, 2, 8, 9}


def test_one_row_stays_of_each_group_of_copies(spark):
    """Also if a batch was loaded twice, rows have no doc_id, or one doc_id holds two texts."""
    rng = random.Random(4)
    a, b, c, d = (" ".join(f"w{rng.randrange(3_000)}" for _ in range(80)) for _ in range(4))
    rows = [(1, a), (1, a), (None, a), (None, b), (None, b), (2, c), (3, c), (3, d), (5, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (None, b), (2, c), (3, d), (5, None)], key=str)


def test_texts_stay_without_any_labelled_language(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "12 ...", None), (3, "日本", None), (4, None, None)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_identified(spark, docs, "").collect()} == {1, 3}
