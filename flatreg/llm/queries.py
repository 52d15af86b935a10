"""The corpus jobs: each reads its tables from a folder and returns the operator's result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatreg.llm import bpe, conversation_trie, decontaminate, html_text, jaccard_join, languages, neighbours, phrases, quality, secret_scan, sharding, token_counts, url_filter

#: Sites that are blocked or allowed whatever their URL holds.
SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    return secret_scan.find_secrets(read(spark, base_dir, "documents"))


def shards(spark: SparkSession, base_dir: str) -> DataFrame:
    dealt = sharding.ring_shards(read(spark, base_dir, "documents"), shards=24)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return url_filter.filter_urls(read(spark, base_dir, "pages"), SITE_RULES)


def token_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    return token_counts.length_histogram(bpe.count_tokens(read(spark, base_dir, "documents"), tokenizer_file()))


def encodings(spark: SparkSession, base_dir: str) -> DataFrame:
    return bpe.encoding_digests(read(spark, base_dir, "documents"), tokenizer_file())


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    return html_text.extract_text(read(spark, base_dir, "pages"))


def similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every fiftieth vector is a query."""
    vectors = read(spark, base_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    return jaccard_join.similarity_groups(read(spark, base_dir, "documents"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    return decontaminate.find_leaks(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))


def fit_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents that the quality classifier keeps, with their probabilities."""
    kept = quality.keep_fit(read(spark, base_dir, "documents"), read(spark, base_dir, "labels"), keep=("doc_id", "source", "lang"))
    return kept.select("doc_id", "source", "lang", "evidence", "site_rate", "unfit")


def conversation_beginnings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trie of conversations whose first 0 to 5 turns, by their id, are those of the first conversation of their hundred."""
    base = F.col("conv_id") - F.col("conv_id") % 100
    return conversation_trie.prefix_trie(read(spark, base_dir, "conversations"), base, F.crc32(F.col("conv_id").cast("string")) % 6, longest_head=5)


def text_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of each document; a quarter of them, by their ids, teach nothing and so measure the accuracy."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = read(spark, base_dir, "documents").withColumn("held_out", held_out)
    return languages.identify_languages(docs, ~F.col("held_out"), keep=("doc_id", "held_out"))


def common_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 best phrases of each language."""
    return phrases.mine_phrases(read(spark, base_dir, "documents"))
