"""The trie of rebuilt conversations against one built from whole texts in Python."""

import hashlib
import random
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from flatreg.llm import conversation_trie, queries

SCHEMA = "conv_id long, turn long, role string, text string"


def rebuilt_in_full(rows):
    """Each conversation's turns, put together from whole texts."""
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    head = lambda c: zlib.crc32(str(c).encode()) % 6
    return {c: own.get(c - c % 100, [])[: head(c)] + turns[head(c) :] for c, turns in own.items()}


def brute_force(rows):
    members = defaultdict(list)
    rebuilt = rebuilt_in_full(rows)
    for c, turns in rebuilt.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        inner = {n[:-1] for n in members if n}
        ends = ",".join(str(c) for c in sorted(convs) if len(rebuilt[c]) == len(node))
        out.append((
            min(convs),
            len(node),
            min(members[node[:-1]]) if node else None,
            len(convs),
            sum(len(n) == len(node) + 1 for n in below),
            sum(n not in inner for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=str)


def trie(turns):
    base = F.col("conv_id") - F.col("conv_id") % 100
    return conversation_trie.prefix_trie(turns, base, F.crc32(F.col("conv_id").cast("string")) % 6, 5)


def found(spark, rows, schema=SCHEMA):
    return sorted(map(tuple, trie(spark.createDataFrame(rows, schema)).collect()), key=str)


def made_up_rows(seed, apart=1):
    """Chat turns made up for the test, of few words so that many conversations begin alike."""
    rng = random.Random(seed)
    rows = []
    for conv in rng.sample(range(350), 60):
        for turn in range(rng.randrange(1, 10)):
            rows.append((conv, turn * apart, "user" if turn % 2 == 0 else "assistant", rng.choice(["hello", "yes", "no", "çok iyi"])))
    return rows


def test_matches_a_trie_of_whole_texts(spark):
    rows = made_up_rows(1)
    assert found(spark, rows) == brute_force(rows)


def test_turn_numbers_far_apart_fall_into_several_blocks(spark):
    rows = made_up_rows(2, apart=conversation_trie.BLOCK_TURNS // 2 + 1)
    assert found(spark, rows) == brute_force(rows)


def test_odd_rows(spark):
    rows = made_up_rows(3)
    # nulls, ties, repeated rows, empty and very long texts
    rows += [(7, None, None, None), (7, 2, "user", None), (7, 2, "user", "b"), (7, 2, "user", "b"), (None, 1, "user", "lost")]
    rows += [(c, 0, "user", "x" * 300_000) for c in (400, 403, 405)] + [(500, None, "", "")]
    assert found(spark, rows) == brute_force(rows)


def test_many_conversations_that_end_alike(spark):
    rows = [(c, 0, "user", "hello") for c in range(3000)]
    assert found(spark, rows) == brute_force(rows)


def test_other_columns_do_not_matter(spark):
    rows = made_up_rows(4)
    turns = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("?") for c in ("block", "key", "place", "depth", "total", "n")})
    assert sorted(map(tuple, trie(turns).collect()), key=str) == brute_force(rows)


def test_no_turns_give_no_rows(spark):
    assert found(spark, []) == []


def test_given_conversations(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_dir}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    assert sorted(map(tuple, queries.conversation_beginnings(spark, small_dir).collect()), key=str) == brute_force(rows)
