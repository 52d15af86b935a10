"""Token counts of a corpus for every context limit, from an exact length histogram.

Documents are counted by encoded length. Running sums over the histogram then
tell, for every limit, how many documents fit, how many tokens they hold and
how many tokens are left when longer documents are cut at the limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatreg.session import checkpoint_root

#: Lengths summed together first, so that no task sorts the whole histogram.
BLOCK = 1024


def length_histogram(lengths: DataFrame, length: str = "n_tokens") -> DataFrame:
    """One row for each length that occurs, read as a context limit.

    - documents, tokens: of exactly this length
    - documents_over, tokens_over: of greater length
    - truncated_tokens: all tokens left when each text is cut at this length
    - share_within: share of documents that fit, so the first row with 0.5 or more holds the median

    Between two rows a limit L has truncated_tokens = (tokens within the lower
    row) + L * documents_over. Null lengths are not counted; no rows give no rows.
    """
    checkpoint_root(lengths.sparkSession)
    # the small histogram is read twice, the texts behind it once
    counts = (
        lengths.where(F.col(length).isNotNull())
        .groupBy(F.col(length).cast("long").alias("length"))
        .agg(F.count("*").alias("documents"))
        .withColumn("tokens", F.col("length") * F.col("documents"))
        .withColumn("block", F.floor(F.col("length") / BLOCK))
        .checkpoint()
    )
    over = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    blocks = (
        counts.groupBy("block")
        .agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
        .select(
            "block",
            F.coalesce(F.sum("d").over(over), F.lit(0)).alias("block_documents_over"),
            F.coalesce(F.sum("t").over(over), F.lit(0)).alias("block_tokens_over"),
            F.sum("d").over(every).alias("all_documents"),
            F.sum("t").over(every).alias("all_tokens"),
        )
    )
    longer = Window.partitionBy("block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    summed = counts.join(blocks, "block").select(
        "*",
        (F.coalesce(F.sum("documents").over(longer), F.lit(0)) + F.col("block_documents_over")).alias("documents_over"),
        (F.coalesce(F.sum("tokens").over(longer), F.lit(0)) + F.col("block_tokens_over")).alias("tokens_over"),
    )
    return summed.select(
        F.col("length").alias("context_limit"),
        "documents",
        "tokens",
        "documents_over",
        "tokens_over",
        (F.col("all_tokens") - F.col("tokens_over") + F.col("length") * F.col("documents_over")).alias("truncated_tokens"),
        (1 - F.col("documents_over") / F.col("all_documents")).alias("share_within"),
    )
