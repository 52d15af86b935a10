import os

import corpus_pipeline


def test_stages_keep_the_columns_and_drop_only_unwanted_documents(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(os.path.join(base, "documents.parquet"))
    before = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, base).checkpoint()
        assert after.columns == docs.columns and [f.dataType for f in after.schema] == [f.dataType for f in docs.schema]
        assert 0.5 * before.count() < after.count() <= before.count()
        before = after
    tokens = corpus_pipeline.STAGES[-1][1](spark, before, base)
    assert tokens.count() == before.count()


def test_stages_take_odd_and_no_rows(spark, data_root):
    odd = os.path.join(data_root, "odd")
    for path in (odd, None):
        docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
        docs = docs if path else docs.limit(0)
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, odd).checkpoint()
        assert (docs.count() > 0) == bool(path)
