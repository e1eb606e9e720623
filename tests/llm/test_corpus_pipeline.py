"""The stages in order on small tables: each one's decisions take effect and clean documents stay."""

import random

import corpus_pipeline


def test_stages_leave_clean_distinct_text(spark, scratch):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 7))) for _ in range(3000)]
    text = lambda n: " ".join(rng.choices(words, k=n)).capitalize() + "."
    leak, shared = text(30), text(40)
    # Made-up texts: 0-59 are clean prose, odd ids from 61 are runs of symbols.
    clean = {i: text(120) for i in range(60)}
    docs = clean | {i: "%%% $$$ &&& ### " * 40 for i in range(61, 121, 2)}
    docs |= {200: clean[0], 201: clean[1] + " end", 202: text(60) + " " + leak + " " + text(60), 203: text(90) + " " + shared, 204: text(90) + " " + shared}
    rows = [(i, t, "en", "src", len(t)) for i, t in docs.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60), 0) for i in docs if i < 110], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(out) == {*range(60), 203, 204}
    assert all(out[i].decoded == clean[i] for i in range(60))
    assert out[203].decoded == docs[203] and shared not in out[204].decoded


def test_kept_columns_and_repeated_ids(spark):
    rows = [(1, "a b c d e", 1), (1, "a b c d e", 2), (2, "A b c d e", 3), (None, "a b c d e", 4), (None, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept_id int")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "None", "None"]
