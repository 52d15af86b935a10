"""Quality classifier: a document's own evidence combined with that of its site.

A sparse logistic regression on words, trained on labelled documents, gives the
probability that a text is unfit. The few words that matter stand out against
thousands that don't, so its penalty is on absolute weights. The mean over a host, and over each section
of it, says how much to expect there. Sites with few documents tell little, so
their means are drawn towards those above them: a section's to its host's, a host's
to that of the whole corpus. How strongly is estimated from the spread between
hosts, as empirical Bayes does. A document is rejected if its own evidence,
moved from the corpus's rate to its section's, makes it more likely unfit than fit.

Toxic documents have a regression of their own, and either one rejects. Insults are
inflected and compounded, so it knows words by how they begin, and by their share of the text, for
a long one holds some by chance. Each language and class weighs the same in it, so
languages with few labels are learnt too.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, Normalizer, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatreg.session import checkpoint_root, new_work_dir

#: Labelled documents that the regression is trained on, at most, and words that it knows.
TRAINING_ROWS = 20_000
VOCABULARY = 1 << 16
#: Letters of a word's beginning, the shorter and the longer one.
BEGINNINGS = (4, 6)
#: A class of a language with fewer labels than this weighs less than the others.
FULL_WEIGHT = 20
#: Tasks in each of the regression's many steps. The sample is small, and up to five send their sums without a shuffle.
TRAINING_PARTS = 5
#: Sites sent to all tasks, at most; more are joined by a shuffle.
SENT_SITES = 100_000
#: A site's documents count as this many more or fewer at most.
LEAST_WEIGHT, MOST_WEIGHT = 1.0, 10_000.0


def with_words(docs: DataFrame, text: str) -> DataFrame:
    """The rows with `_words`, the words and signs of the text and how much it repeats itself, and `_beginnings` of words."""
    marked = docs.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
    split = RegexTokenizer(inputCol="_text", outputCol="_split", pattern=r"\p{L}+|[^\p{L}\s]+", gaps=False).transform(marked)
    fresh = F.floor(10 * F.size(F.array_distinct("_split")) / F.greatest(F.size("_split"), F.lit(1)))
    words = F.concat("_split", F.array(F.concat(F.lit("distinct words "), fresh.cast("string"))))
    short, long = BEGINNINGS
    longer = F.transform(F.filter("_split", lambda word: F.length(word) > short), lambda word: F.substring(word, 1, long))
    # the empty one is in every text, so there is always something to count
    beginnings = F.concat(F.array(F.lit("")), F.transform("_split", lambda word: F.substring(word, 1, short)), longer)
    return split.withColumns({"_words": words, "_beginnings": beginnings}).drop("_text", "_split")


def regression(penalty: float, name: str, **columns: str) -> LogisticRegression:
    """A sparse logistic regression on `_features_name` that gives `_probability_name`."""
    return LogisticRegression(
        featuresCol=f"_features_{name}", probabilityCol=f"_probability_{name}", rawPredictionCol=f"_raw_{name}", predictionCol=f"_prediction_{name}", regParam=penalty, elasticNetParam=1.0, maxIter=100, **columns
    )


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", section: str = "lang", training_rows: int = TRAINING_ROWS) -> tuple[PipelineModel | None, PipelineModel | None]:
    """The regressions of unfit documents, of low quality or toxic, and of toxic ones; each None without labels of both its kinds.

    Of more labels than `training_rows`, those with the smallest hashes are used.
    """
    toxic = F.coalesce(F.col("toxic"), F.lit(0)) == 1
    unfit = (F.coalesce(F.col("quality"), F.lit(1)) == 0) | toxic
    known = labels.where("quality is not null or toxic is not null").select(F.col("doc_id").alias("_id"), unfit.cast("double").alias("_unfit"), toxic.cast("double").alias("_toxic"))
    chosen = known.orderBy(F.xxhash64("_id"), "_id", "_unfit", "_toxic").limit(training_rows)
    rows = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("text"), F.coalesce(F.col(section).cast("string"), F.lit("")).alias("_section")).join(F.broadcast(chosen), "_id")
    # texts take far less disk than their words
    sample = rows.select("text", "_section", "_unfit", "_toxic").repartition(TRAINING_PARTS).checkpoint()
    classes = sample.groupBy("_section", "_toxic").agg((1 / F.greatest(F.count("*"), F.lit(FULL_WEIGHT))).alias("_weight"))
    by_word = [CountVectorizer(inputCol="_words", outputCol="_features_unfit", vocabSize=VOCABULARY, minDF=3, binary=True), regression(1e-3, "unfit", labelCol="_unfit")]
    by_beginning = [
        CountVectorizer(inputCol="_beginnings", outputCol="_counts", vocabSize=VOCABULARY, minDF=3),
        Normalizer(inputCol="_counts", outputCol="_features_toxic", p=1.0),
        regression(5e-3, "toxic", labelCol="_toxic", weightCol="_weight"),
    ]
    both = sample.agg(F.count_distinct("_unfit"), F.count_distinct("_toxic")).first()
    split = with_words(sample, "text")
    weighted = split.join(F.broadcast(classes), ["_section", "_toxic"]).select("_beginnings", "_toxic", "_weight")
    return Pipeline(stages=by_word).fit(split.select("_words", "_unfit")) if both[0] == 2 else None, Pipeline(stages=by_beginning).fit(weighted) if both[1] == 2 else None


def log_odds(p: Column) -> Column:
    inside = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(inside / (1 - inside))


def site_rates(evidence: DataFrame) -> DataFrame:
    """For each host and section, the rate of unfit documents to expect, and that of the corpus."""
    sections = evidence.groupBy("_host", "_section").agg(F.count("*").alias("n"), F.sum("_evidence").alias("unfit"))
    hosts = sections.groupBy("_host").agg(F.sum("n").alias("host_n"), F.sum("unfit").alias("host_unfit"))
    mean = F.col("host_unfit") / F.col("host_n")
    corpus = hosts.agg((F.sum("host_unfit") / F.sum("host_n")).alias("rate"), F.coalesce(F.var_samp(mean), F.lit(0.0)).alias("spread"))
    # a beta distribution of this mean and spread weighs as much as so many documents
    weight = F.coalesce(F.try_divide(F.col("rate") * (1 - F.col("rate")), F.col("spread")) - 1, F.lit(MOST_WEIGHT))
    corpus = corpus.select("rate", F.greatest(F.lit(LEAST_WEIGHT), F.least(F.lit(MOST_WEIGHT), weight)).alias("weight"))
    # the corpus is a single row
    hosts = hosts.join(F.broadcast(corpus)).withColumn("host_rate", (F.col("host_unfit") + F.col("weight") * F.col("rate")) / (F.col("host_n") + F.col("weight")))
    section_rate = (F.col("unfit") + F.col("weight") * F.col("host_rate")) / (F.col("n") + F.col("weight"))
    return sections.join(hosts, "_host").select("_host", "_section", section_rate.alias("_site_rate"), F.col("rate").alias("_rate"))


def judge(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source", section: str = "lang", keep: tuple[str, ...] | None = None
) -> DataFrame:
    """The rows with three more columns: `evidence`, `site_rate` and `unfit`, all probabilities.

    `keep` names the columns to return beside these, all if it is not given. Null texts are judged as
    empty, null hosts and sections as ones of their own. Repeated rows are judged each. `unfit` is
    at least the probability that the text is toxic. Without labels of both kinds all three are 0.
    Columns of these names are replaced.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.drop("evidence", "site_rate", "unfit")
    kept = docs.columns if keep is None else list(keep)
    model, toxic_model = train(docs, labels, doc_id, text, section)
    if model is None:
        return docs.select(*kept, *[F.lit(0.0).alias(name) for name in ("evidence", "site_rate", "unfit")])
    place = {"_host": F.coalesce(F.col(host).cast("string"), F.lit("")), "_section": F.coalesce(F.col(section).cast("string"), F.lit(""))}

    def scored(rows: DataFrame, by: PipelineModel, name: str, out: str) -> DataFrame:
        return by.transform(rows).withColumn(out, vector_to_array(f"_probability_{name}")[1]).drop("_counts", *(f"_{x}_{name}" for x in ("features", "probability", "raw", "prediction")))

    judged = scored(with_words(docs.withColumns(place), text), model, "unfit", "_evidence")
    judged = scored(judged, toxic_model, "toxic", "_toxicity") if toxic_model else judged.withColumn("_toxicity", F.lit(0.0))
    # the sites' rates need all evidence first, so it is written down, and each text is judged once
    judged = judged.select(*kept, *place, "_evidence", "_toxicity")
    path = new_work_dir(spark, "evidence")
    judged.write.option("compression", "zstd").parquet(path)
    judged = spark.read.schema(judged.schema).parquet(path)
    rates = site_rates(judged).checkpoint()
    judged = judged.join(F.broadcast(rates) if rates.count() <= SENT_SITES else rates, ["_host", "_section"])
    odds = log_odds(F.col("_evidence")) - log_odds(F.col("_rate")) + log_odds(F.col("_site_rate"))
    unfit = F.greatest(1 / (1 + F.exp(-odds)), F.col("_toxicity"))
    return judged.select(*kept, F.col("_evidence").alias("evidence"), F.col("_site_rate").alias("site_rate"), unfit.alias("unfit"))


def keep_fit(docs: DataFrame, labels: DataFrame, **settings) -> DataFrame:
    """The judged rows that are more likely fit than unfit."""
    return judge(docs, labels, **settings).where("unfit < 0.5")
