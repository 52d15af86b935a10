import os

from pyspark.sql import functions as F

from flatreg.llm import quality


def test_held_out_labels(spark, data_root):
    """Trained on four fifths of the labels, the classifier agrees with most of the rest, and finds toxic documents in every language."""
    docs, labels = (spark.read.parquet(os.path.join(data_root, "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    shown = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5)) > 0
    judged = quality.judge(docs, labels.where(shown)).select("doc_id", "lang", "unfit")
    unfit = ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad")
    rows = judged.join(labels.where(~shown), "doc_id").select(unfit, (F.col("unfit") >= 0.5).alias("rejected"), "toxic", "lang").collect()
    assert len(rows) > 100
    assert sum(r.bad == r.rejected for r in rows) >= 0.93 * len(rows)
    toxic = [r for r in rows if r.toxic == 1]
    found = {lang: (sum(r.rejected for r in toxic if r.lang == lang), sum(r.lang == lang for r in toxic)) for lang in {r.lang for r in toxic}}
    assert sum(r.rejected for r in toxic) >= 0.9 * len(toxic), found
    assert all(n >= 0.8 * total for n, total in found.values()), found


def sample(spark):
    good, bad = "a calm walk along the river bank {}", "buy now!!! $$$ {} $$$ click"
    docs = [(i, (good, bad)[i % 2].format(i % 7), "site", "en", 1.0) for i in range(60)]
    docs += [(100, None, None, None, 0.0), (101, "", "site", None, 0.0), (102, "walk " * 100_000, "other", "en", 0.0), (0, docs[0][1], "site", "en", 1.0)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, source string, lang string, evidence double")
    labels = spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(40)] + [(41, None, None), (None, 1, 0), (0, 1, 0)], "doc_id long, quality int, toxic int")
    return docs, labels


def test_odd_rows_are_judged(spark):
    docs, labels = sample(spark)
    judged = quality.judge(docs, labels).collect()
    assert len(judged) == 64
    assert all(0 <= x <= 1 for r in judged for x in (r.evidence, r.site_rate, r.unfit))
    assert all((r.unfit >= 0.5) == (r.doc_id % 2 == 1) for r in judged if r.doc_id < 60)


def test_sparse_sites_are_drawn_to_the_corpus_rate(spark):
    rows = [("big", "en", 0.9)] * 500 + [("tiny", "en", 0.9)] + [(f"host{i}", "en", 0.1) for i in range(300)]
    rates = {r["_host"]: r["_site_rate"] for r in quality.site_rates(spark.createDataFrame(rows, "_host string, _section string, _evidence double")).collect()}
    assert rates["big"] > 0.85
    assert rates["tiny"] < rates["big"]


def test_without_labels_everything_stays(spark):
    docs, labels = sample(spark)
    assert quality.keep_fit(docs, labels.where("doc_id < 0")).count() == 64
    assert quality.keep_fit(docs.where("doc_id < 0"), labels).count() == 0
