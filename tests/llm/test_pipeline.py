"""The whole pipeline on a small corpus and on odd rows."""

import corpus_pipeline


def test_stages(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    odd = spark.createDataFrame([(None, None, None, None, None), (10**9, "", "en", None, 0), (10**9, "", "en", None, 0)],
                                docs.schema)
    docs = docs.union(odd)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_tables)
        assert kept.columns == docs.columns and kept.schema.simpleString() == docs.schema.simpleString()
        assert 0 < kept.count() <= docs.count(), name
        assert stage(spark, docs.limit(0), small_tables).count() == 0
        docs = kept


def test_packing_keeps_odd_rows(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    # Made-up rows without an id, without text, and with an id that others have too.
    texts = [(None, None), (None, "no id"), (10**9, ""), (10**9, "same"), (10**9, "same"), (10**9, "another text")]
    odd = spark.createDataFrame([(i, t, "en", None, 0) for i, t in texts], docs.schema)
    stage = dict(corpus_pipeline.STAGES)["packing"]
    pieces = stage(spark, docs.union(odd), small_tables).collect()
    assert sum(r["piece"] == 0 for r in pieces) == docs.count() + len(texts)
    got = [(r["doc_id"], r["text"]) for r in pieces if r["doc_id"] in (None, 10**9)]
    assert sorted(got, key=str) == sorted(texts, key=str)
    assert stage(spark, docs.limit(0), small_tables).count() == 0


def test_run_packs_what_is_left(spark, small_tables):
    rows = corpus_pipeline.run(spark, small_tables).collect()
    assert rows and all(len(r["text"].split()) == r["n_words"] for r in rows if r["n_words"])


def test_columns_named_like_helpers_stay(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet").selectExpr("*", "1 as _score", "'x' as _deleted")
    for name in ("quality", "repeated lines"):
        docs = dict(corpus_pipeline.STAGES)[name](spark, docs, small_tables)
        assert docs.where("_score = 1 and _deleted = 'x'").count() == docs.count() > 0
