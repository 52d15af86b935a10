"""A trie of conversations that borrow the first turns of another one.

A rebuilt conversation is the head of a base conversation followed by its own
later turns. Its texts are never put together. Each turn has a number drawn from
its role and text, and a run of turns has a polynomial in these numbers as its
fingerprint. Fingerprints of runs compose like the runs themselves, so that of a rebuilt
prefix comes from the stored fingerprints of the base's head and of the
conversation's own turns. Equal fingerprints make one node. That they stand for
equal turns is checked node by node; if one fails, all is done again with other numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatreg.session import checkpoint_root

#: Each fingerprint is a polynomial modulo each of these primes.
PRIMES = (2**31 - 1, 2**31 - 19, 2**31 - 61)
LANES = range(len(PRIMES))
SHIFT = 31
#: Turn numbers that are summed up as one block, so that a very long conversation fills many tasks.
BLOCK_TURNS = 4096
#: Conversation ids joined into one text at a time for the digests.
BLOCK_IDS = 1024

NODE = ["node_a", "node_b"]
PARENT = ["parent_a", "parent_b"]


def base_of(seed: int, lane: int) -> int:
    """The number at which a lane's polynomial is taken."""
    return int.from_bytes(hashlib.sha256(f"{seed}:{lane}".encode()).digest()[:8]) % (PRIMES[lane] - 2) + 2


def power(base: int, exponent: Column, prime: int) -> Column:
    """base ** exponent modulo a prime below 2**31, for exponents from 0 to 2**40, by repeated squaring."""
    squares = F.array(*[F.struct(F.lit(1 << b).cast("long").alias("bit"), F.lit(pow(base, 1 << b, prime)).cast("long").alias("factor")) for b in range(40)])
    return F.aggregate(squares, F.lit(1).cast("long"), lambda x, s: F.when(exponent.cast("long").bitwiseAND(s.bit) != 0, x * s.factor % prime).otherwise(x))


def placed_turns(turns: DataFrame, seed: int) -> DataFrame:
    """Each turn's place in its conversation, with the fingerprint and the characters up to it.

    f0, f1, ... are the fingerprint of all turns so far, w0, w1, ... what this turn adds to it.
    """
    in_block = Window.partitionBy("conv_id", "block")
    so_far = in_block.orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    local = turns.select(
        "conv_id",
        "block",
        "key",
        F.char_length("text").cast("long").alias("chars"),
        F.row_number().over(in_block.orderBy(F.asc_nulls_first("turn"), "role", "text")).cast("long").alias("place"),
    )
    weight = lambda i: F.pmod(F.xxhash64("key", F.lit(i)), F.lit(PRIMES[i])) * power(base_of(seed, i), F.col("place"), PRIMES[i]) % PRIMES[i]
    local = local.select("*", *[weight(i).alias(f"w{i}") for i in LANES])
    local = local.select("*", F.sum("chars").over(so_far).alias("total"), *[(F.sum(f"w{i}").over(so_far) % PRIMES[i]).alias(f"f{i}") for i in LANES]).checkpoint()

    # a block's fingerprint counts its places from 1: times base ** (turns before it), it takes its place in the conversation
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    none = lambda c: F.coalesce(c, F.lit(0).cast("long"))
    blocks = local.groupBy("conv_id", "block").agg(F.count("*").alias("n"), F.sum("chars").alias("chars"), *[F.sum(f"w{i}").alias(f"w{i}") for i in LANES])
    blocks = blocks.select("*", none(F.sum("n").over(before)).alias("n_before"), none(F.sum("chars").over(before)).alias("chars_before"))
    blocks = blocks.select("*", *[power(base_of(seed, i), F.col("n_before"), PRIMES[i]).alias(f"scale{i}") for i in LANES])
    whole = lambda i: F.col(f"w{i}") % PRIMES[i] * F.col(f"scale{i}") % PRIMES[i]
    blocks = blocks.select("conv_id", "block", "n_before", "chars_before", *[f"scale{i}" for i in LANES], *[(none(F.sum(whole(i)).over(before)) % PRIMES[i]).alias(f"f{i}_before") for i in LANES])
    return local.join(blocks, ["conv_id", "block"]).select(
        "conv_id",
        (F.col("place") + F.col("n_before")).alias("place"),
        "key",
        "chars",
        (F.col("total") + F.col("chars_before")).alias("total"),
        *[((F.col(f"f{i}") * F.col(f"scale{i}") + F.col(f"f{i}_before")) % PRIMES[i]).alias(f"f{i}") for i in LANES],
        *[(F.col(f"w{i}") * F.col(f"scale{i}") % PRIMES[i]).alias(f"w{i}") for i in LANES],
    )


def packed(depth: Column, lanes: list[Column]) -> list[Column]:
    """A node's key in two numbers: two lanes, and the depth with the third."""
    return [F.shiftleft(lanes[0], SHIFT) + lanes[1], F.shiftleft(depth.cast("long"), SHIFT) + lanes[2]]


def prefixes(placed: DataFrame, base: Column, head: Column, longest_head: int, seed: int) -> DataFrame:
    """One row for each rebuilt conversation and depth, the textless root included."""
    state = F.struct("place", "key", "chars", "total", *[f"f{i}" for i in LANES], *[f"w{i}" for i in LANES])
    lengths = placed.groupBy("conv_id").agg(F.max("place").alias("n"), F.sort_array(F.collect_list(F.when(F.col("place") <= longest_head, state))).alias("first"))
    asked = F.least(head, F.lit(longest_head)).cast("int")
    convs = lengths.select("*", base.alias("base_id"), asked.alias("head")).join(lengths.select(F.col("conv_id").alias("base_id"), F.col("first").alias("base_first")), "base_id", "left")
    taken = F.least("head", F.coalesce(F.size("base_first"), F.lit(0)))
    at = lambda states, place, name: F.when(place > 0, F.try_element_at(states, place)[name])
    none = lambda c: F.coalesce(c, F.lit(0).cast("long"))
    convs = convs.select("*", taken.alias("taken")).select(
        "conv_id",
        "head",
        "taken",
        F.slice("base_first", 1, F.col("taken")).alias("borrowed"),
        (F.col("taken") + F.greatest(F.col("n") - F.col("head"), F.lit(0))).alias("depths"),
        (none(at("base_first", F.col("taken"), "total")) - none(at("first", F.col("head"), "total"))).alias("chars_moved"),
        # own turns stand head - taken places further up than in their own conversation
        *[power(pow(base_of(seed, i), -1, PRIMES[i]), F.col("head") - F.col("taken"), PRIMES[i]).alias(f"scale{i}") for i in LANES],
        *[none(at("base_first", F.col("taken"), f"f{i}")).alias(f"lead{i}") for i in LANES],
        *[none(at("first", F.col("head"), f"f{i}")).alias(f"cut{i}") for i in LANES],
    )

    def rows(steps: DataFrame, depth: Column, total: Column, reached: list[Column], added: list[Column]) -> DataFrame:
        before = [(f - w + p) % p for f, w, p in zip(reached, added, PRIMES, strict=True)]
        keys = zip(NODE + PARENT, packed(depth, reached) + packed(depth - 1, before), strict=True)
        return steps.select("conv_id", depth.cast("long").alias("depth"), (depth == F.col("depths")).alias("ends"), "key", "chars", total.alias("total"), *[c.alias(name) for name, c in keys])

    own = placed.join(convs, "conv_id").where("place > head")
    moved = lambda i: ((F.col(f"f{i}") - F.col(f"cut{i}") + PRIMES[i]) % PRIMES[i] * F.col(f"scale{i}") + F.col(f"lead{i}")) % PRIMES[i]
    own = rows(own, F.col("place") - F.col("head") + F.col("taken"), F.col("total") + F.col("chars_moved"), [moved(i) for i in LANES], [F.col(f"w{i}") * F.col(f"scale{i}") % PRIMES[i] for i in LANES])
    borrowed = convs.select("conv_id", "depths", F.explode("borrowed").alias("turn")).select("conv_id", "depths", "turn.*")
    borrowed = rows(borrowed, F.col("place"), F.col("total"), [F.col(f"f{i}") for i in LANES], [F.col(f"w{i}") for i in LANES])
    zero = F.lit(0).cast("long")
    root = convs.select("conv_id", zero.alias("depth"), (F.col("depths") == 0).alias("ends"), *[zero.alias(c) for c in ("key", "chars", "total", *NODE, *PARENT)])
    return own.union(borrowed).union(root)


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, ascending and joined by commas.

    Ids are joined in blocks first, and a node's blocks then stream through one digest.
    """
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    blocks = ends.groupBy(*NODE, F.floor(F.col("conv_id") / BLOCK_IDS).alias("block")).agg(ids.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, held = None, None
        for batch in batches:
            done = []
            for a, b, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (a, b) == node:
                    held.update(b",")
                else:
                    if node:
                        done.append((*node, held.hexdigest()))
                    node, held = (a, b), hashlib.sha256()
                held.update(text.encode())
            yield as_batch(done)
        if node:
            yield as_batch([(*node, held.hexdigest())])

    def as_batch(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], [*NODE, "ends_sha256"])

    return blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block").select(*NODE, "ids").mapInArrow(digest, "node_a long, node_b long, ends_sha256 string")


def differs(*columns: str) -> Column:
    """Whether a group holds two values of any of these columns."""
    found = F.lit(False)
    for c in columns:
        found = found | (F.min(c) != F.max(c))
    return found


def prefix_trie(turns: DataFrame, base: Column, head: Column, longest_head: int) -> DataFrame:
    """One row for each distinct beginning of the rebuilt conversations.

    `turns` has conv_id, turn, role and text. A conversation is rebuilt from the first
    `head` turns of conversation `base` (both are expressions over conv_id; fewer if it has
    fewer, none if it is absent) and its own turns after its first `head`. `head` may be 0 to `longest_head`.

    A node at depth d is a sequence of d turns, equal in role and text; d = 0 is the root.

    - conv_id: smallest id among its members, the rebuilt conversations that begin with it
    - parent_conv_id: that of its parent; null for the root
    - n_convs, n_children, n_leaves: members, children, and childless nodes at or below it
    - saved_tokens: characters not stored twice at or below it, (members - 1) x length of each node's last text
    - ends_sha256: digest of the ids of the members that end here

    Turns stand in order of turn, null first; equal numbers in order of role and text. A
    null role or text is empty. Turns without a conv_id are left out; repeated rows are
    turns of their own; other columns are not read. No turns give no rows.
    """
    checkpoint_root(turns.sparkSession)
    text = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    block = F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-(2**62))).alias("block")
    clean = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), block, "turn", text("role"), text("text"))
    for seed in count():
        keyed = clean.withColumn("key", F.xxhash64(F.lit(seed), "role", "text"))
        shared = keyed.select("key", "role", "text").distinct().groupBy("key").count().where("count > 1")
        steps = prefixes(placed_turns(keyed, seed), base, head, longest_head, seed).checkpoint()
        nodes = steps.groupBy(*NODE).agg(
            F.max("depth").alias("depth"),
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            F.max("chars").alias("chars"),
            F.max("total").alias("total"),
            *[F.max(c).alias(c) for c in PARENT],
            differs("key", *PARENT).alias("mixed"),
        ).checkpoint()
        if nodes.where("mixed").isEmpty() and shared.isEmpty():
            return described(steps, nodes)


def described(steps: DataFrame, nodes: DataFrame) -> DataFrame:
    """The nodes with what their subtrees hold.

    Each node belongs to its smallest member, and a conversation owns all nodes below
    its first one. So a subtree's sums are sums over the members of its top: each counts its leaf, and
    the characters between the top and its own first node, which others store.
    """
    parents = [F.col(p).alias(n) for p, n in zip(PARENT, NODE, strict=True)]
    children = nodes.where("depth > 0").groupBy(*parents).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, NODE, "left").fillna(0, ["n_children"]).checkpoint()
    owned = nodes.groupBy("conv_id").agg(F.min(F.col("total") - F.col("chars")).alias("stored_by_others"), F.count(F.when(F.col("n_children") == 0, 1)).alias("leaf"))
    ends = steps.where("ends")
    members = ends.select("conv_id", F.col("total").alias("whole")).join(owned, "conv_id", "left")
    members = members.select("conv_id", F.coalesce("stored_by_others", "whole").alias("stored_by_others"), F.coalesce("leaf", F.lit(0)).alias("leaf"))
    saved = F.greatest(F.col("stored_by_others") - F.col("total") + F.col("chars"), F.lit(0))
    sums = steps.join(members, "conv_id").groupBy(*NODE).agg(F.sum("leaf").alias("n_leaves"), F.sum(saved).alias("saved_tokens"))
    above = nodes.where("n_children > 0").select(*[F.col(n).alias(p) for p, n in zip(PARENT, NODE, strict=True)], F.col("conv_id").alias("parent_conv_id"), F.lit(True).alias("inner"))
    root_parent = F.when(F.col("depth") > 0, F.col("parent_conv_id"))
    return (
        nodes.join(above, PARENT, "left")
        .join(sums, NODE)
        .join(end_digests(ends.select("conv_id", *NODE)), NODE, "left")
        .select(
            "conv_id",
            "depth",
            root_parent.alias("parent_conv_id"),
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
