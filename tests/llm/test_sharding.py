from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from flatreg.llm import sharding


def checked(docs, shards):
    """The rows by shard, after checking that sizes differ by one at most and slots have no gap."""
    rows = sharding.ring_shards(docs, shards).collect()
    counts = Counter(r.shard for r in rows)
    sizes = [counts[s] for s in range(shards)]
    assert set(counts) <= set(range(shards)) and max(sizes) - min(sizes) <= 1
    for shard, n in counts.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    return rows


@pytest.mark.parametrize("n", [0, 1, 23, 24, 25, 1000])
def test_equal_shards(spark, n):
    docs = spark.range(n).select(F.col("id").alias("doc_id"), F.concat(F.lit("text ü "), "id").alias("text"), F.lit(9).alias("shard"))
    rows = checked(docs, 24)
    assert sorted(r.doc_id for r in rows) == list(range(n))
    assert all((r.size, r.text_crc32) == (len(t) + 8, crc32(t)) for r in rows for t in [f"text ü {r.doc_id}".encode()])


def test_repeated_rows_are_spread(spark, monkeypatch):
    monkeypatch.setattr(sharding, "COPIES_TOGETHER", 50)
    same = spark.range(3000).select(F.lit(7).cast("long").alias("doc_id"), F.lit("same").alias("text"))
    odd = spark.createDataFrame([(None, None), (None, None), (1, None), (1, "")], "doc_id long, text string")
    rows = checked(same.union(odd), 5)
    assert len(rows) == 3004
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == {(7, 12, crc32(b"same")): 3000, (None, 8, 0): 2, (1, 8, 0): 2}


def test_few_documents_move_when_a_shard_is_added(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    before, after = ({r.doc_id: r.shard for r in checked(docs, n)} for n in (24, 25))
    assert sum(before[i] != after[i] for i in before) < 0.3 * len(before)


def test_no_python_in_the_plan(spark):
    docs = spark.range(10).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    plan = sharding.ring_shards(docs)._jdf.queryExecution().toString()
    assert not any(word in plan for word in ("Python", "Pandas", "Arrow"))
