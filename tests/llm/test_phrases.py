"""Phrases against a plain count of all words, pairs and triples."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from flatreg.llm import phrases, queries

SCHEMA = "doc_id long, text string, lang string"


def brute_force(rows, least=10, most=2000):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        kept = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {part for p, a in kept.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= 50 * f[part]}
        scored = []
        for p, a in kept.items():
            if p not in covered:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def found(docs, **settings):
    return sorted(map(tuple, phrases.mine_phrases(docs, **settings).collect()))


def made_up_rows(seed, n=300):
    """Texts of few words, some of which stand together on purpose."""
    rng = random.Random(seed)
    vocabulary = ["New", "york", "Çay", "é", "the", "of", "-", "a'b"] + [f"w{i}" for i in range(25)]
    rows = []
    for i in range(n):
        words = [rng.choice(vocabulary) + rng.choice(["", "", "", ".", ",", "\n", "\t", "  ", "\x85"]) for _ in range(rng.randrange(60))]
        words += ["in New York city"] * (i % 3) + ["San  Marino; san marino"] * (i % 2)
        rows.append((i, " ".join(words), rng.choice(["en", "de", None])))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_plain_counts(spark, seed):
    rows = made_up_rows(seed)
    expected = brute_force(rows)
    assert any(len(r[2].split()) == 3 for r in expected)
    assert found(spark.createDataFrame(rows, SCHEMA).repartition(5)) == expected


def test_frequent_pairs_that_the_sample_misses_are_counted_in_another_pass(spark, monkeypatch):
    rows = made_up_rows(3)
    monkeypatch.setattr(phrases, "SAMPLE_EVERY", 10**9)
    assert found(spark.createDataFrame(rows, SCHEMA)) == brute_force(rows)


def test_long_texts_are_counted_in_slices(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SLICE_LENGTH", 64)
    text = ", ".join(r[1] for r in made_up_rows(4))
    rows = [(1, text, "en"), (2, "one two three " * 2000, "de")]
    # functions reach Spark's tasks by name, so the slices are counted here
    counts = Counter()
    for lang, words in (("en", rows[0][1]), ("de", rows[1][1])):
        for batch in phrases.counted(lang, [words], [], True):
            counts.update({(lang, r["word"]): r["n"] for r in batch.to_pylist() if r["word"]})
    plain = Counter((lang, w) for _, t, lang in rows for w in re.findall("[^ \t.,;:!?\n-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)))
    assert counts == plain
    assert found(spark.createDataFrame(rows, SCHEMA)) == brute_force(rows)


def test_counts_are_handed_over_in_small_batches():
    # many different words, made up for the test, so that words, pairs and triples each fill several batches
    text = " ".join(f"w{i}" for i in range(100_000))
    every_pair = [np.full(1 << phrases.FIELD_BITS - 6, ~np.uint64(0))]
    batches = list(phrases.counted("en", [text], every_pair, True))
    assert max(b.num_rows for b in batches) <= 1 << 15
    assert sum(b.num_rows for b in batches) == 100_000 + 1 + 99_999 + 99_998


def test_odd_rows(spark):
    rows = [(1, None, "en"), (2, "", "en"), (3, "...", None), (4, "x", "en"), (None, "a b " * 20, "en"), (None, "a b " * 20, "en")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("?") for c in ("w1", "n", "word", "rank")})
    assert found(docs) == brute_force(rows)
    assert found(docs.limit(0)) == []


def test_settings(spark):
    rows = made_up_rows(5)
    docs = spark.createDataFrame(rows, SCHEMA)
    assert found(docs, least=25, most=7) == brute_force(rows, 25, 7)


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 999_999_999_937, 999_999_999_989, 1_000_000_000_039
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long").select(phrases.cut_score("a", "l", "r")).first()
    assert row[0] == 1_000_000 * a * a // (left * right)


def test_given_documents(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text", "lang").collect()]
    assert sorted(map(tuple, queries.common_phrases(spark, small_dir).collect())) == brute_force(rows)
