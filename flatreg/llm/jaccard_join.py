"""Similarity join of documents on word n-grams, with PartEnum signatures.

A document is the set of its five-word shingles. Two documents link when their
sets have a Jaccard similarity of 0.75 or more. Such sets differ in few
shingles for their size. If the space of all shingles is cut into more parts than
that, the two sets are equal in at least one part. So each set
gets a signature for every part, made of all its shingles there, and similar
sets share one. Sizes are taken in bands, each with its own number of parts,
and a set signs for its own band and the next larger one. In sets of 64
shingles or fewer, parts are single shingles, of which the first quarter in a
fixed order suffices.

Equal sets are one node from the start. Where several nodes share a
signature, each is first compared with the two that look nearest to it; only those
that are then not yet in one component are compared with each other. Every
comparison is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatreg.functions.sizing import broadcast_if_small
from flatreg.llm.components import connected_components
from flatreg.llm.words import MULTIPLIERS, gram_hashes, scattered, word_hashes
from flatreg.session import checkpoint_root

SHINGLE = 5
#: Least similarity, as a ratio of whole numbers.
SIMILAR = (3, 4)
SMALL = 64
#: Signatures sorted by one task, about.
BUCKET_ROWS = 4_000_000
#: Nodes sent to all tasks, at most, so that only their documents' texts are shuffled.
SENT_NODES = 2_000_000
#: How many of a node's earlier heaps are kept with it, to pass over pairs found there.
EARLIER = 8


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct shingles; of fewer than five words, the whole sequence is one."""
    words = word_hashes(text)
    found = np.sort(gram_hashes(words, min(SHINGLE, max(1, len(words)))))
    return found[np.concatenate([found[:1] == found[:1], found[1:] != found[:-1]])]


def node_of(own: np.ndarray) -> int:
    """The number of a set, equal for equal sets only."""
    return int(scattered(scattered(own ^ MULTIPLIERS[2]).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(own))).view(np.int64)[0])


@lru_cache(maxsize=None)
def band_limit(size: int) -> int:
    """The largest size in the band of this one; bands grow by the least similarity."""
    limit = 1
    while limit < size:
        limit = -(-limit * SIMILAR[1] // SIMILAR[0])
    return limit


def signatures(own: np.ndarray) -> np.ndarray:
    """Signatures of a set of shingles: sets similar enough share one."""
    limit = band_limit(len(own))
    out = [own[: len(own) // 4 + 1]] if limit <= SMALL else []
    for top in (limit, band_limit(limit + 1)):
        if top > SMALL:
            # sets of up to `top` shingles that are similar enough differ in this many at most
            differ = 2 * top * (SIMILAR[1] - SIMILAR[0]) // (SIMILAR[1] + SIMILAR[0])
            parts = differ + 1 + (differ + 1) // 6
            # the shingles are sorted, so those of one part stand together
            part = (own >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
            starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
            out.append(scattered(np.add.reduceat(scattered(own + MULTIPLIERS[3]), starts) + part[starts] * MULTIPLIERS[4] + np.uint64(top)))
    return np.concatenate(out)


def parity(own: np.ndarray) -> bytes:
    """For each of a number of slots, whether an odd number of shingles falls there.

    A shingle that only one of two sets holds flips one slot, so the slots that
    differ never outnumber the shingles that do.
    """
    slots = 1 << max(8, (2 * len(own) - 1).bit_length())
    counts = np.bincount((own & np.uint64(slots - 1)).astype(np.int64), minlength=slots)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").tobytes()


def document_nodes(docs: DataFrame) -> DataFrame:
    """doc_id, the number of shingles, and the node of the set with its parity; no node without words."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(value.as_py()) for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([node_of(s) if len(s) else None for s in sets], pa.int64()),
                    pa.array([parity(s) if len(s) else None for s in sets], pa.binary()),
                ],
                ["doc_id", "n_shingles", "node", "parity"],
            )

    return docs.mapInArrow(read, "doc_id long, n_shingles long, node long, parity binary")


def shared_signatures(docs: DataFrame, buckets: int) -> DataFrame:
    """Nodes that share a signature: (heap, node), each distinct heap once.

    Signatures travel in packets, one for each bucket and batch of documents, so the
    shuffle carries little more than four bytes for each.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signed = {}
            for value in batch.column(0):
                if len(own := shingles(value.as_py())) and (node := node_of(own)) not in signed:
                    signed[node] = signatures(own)
            if not signed:
                continue
            counts = np.fromiter(map(len, signed.values()), np.int64, len(signed))
            rows = np.repeat(np.arange(len(signed)), counts)
            every = np.concatenate(list(signed.values()))
            nodes = np.fromiter(signed, np.int64, len(signed))
            bucket = ((every >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
            packets = []
            for b in np.flatnonzero(np.diff(ends)):
                at = order[ends[b] : ends[b + 1]]
                held, n = np.unique(rows[at], return_counts=True)
                packets.append((int(b), nodes[held].tobytes(), n.astype(np.int32).tobytes(), scattered(every[at]).astype(np.uint32).tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*packets, strict=True), [pa.int32()] + [pa.binary()] * 3, strict=True)], ["bucket", "nodes", "counts", "signatures"])

    def match(packets: pa.Table) -> pa.Table:
        joined = lambda name, kind: np.frombuffer(b"".join(packets.column(name).to_pylist()), kind)
        nodes = np.repeat(joined("nodes", np.int64), joined("counts", np.int32))
        signs = joined("signatures", np.uint32)
        # only signatures that occur again matter
        order = np.argsort(signs, kind="stable")
        same = signs[order][1:] == signs[order][:-1]
        order = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
        order = order[np.lexsort((nodes[order], signs[order]))]
        signs, nodes = signs[order], nodes[order]
        fresh = np.concatenate([[True], (signs[1:] != signs[:-1]) | (nodes[1:] != nodes[:-1])])[: len(signs)]
        signs, nodes = signs[fresh], nodes[fresh]
        starts = np.flatnonzero(np.concatenate([[True], signs[1:] != signs[:-1]])[: len(signs)])
        sizes = np.diff(np.append(starts, len(signs)))
        heaps = np.add.reduceat(scattered(nodes.view(np.uint64)), starts) if len(starts) else np.empty(0, np.uint64)
        _, once = np.unique(heaps, return_index=True)
        once = once[sizes[once] > 1]
        rows = np.concatenate([np.arange(a, a + n) for a, n in zip(starts[once], sizes[once], strict=True)] or [np.empty(0, np.int64)])
        return pa.table({"heap": np.repeat(heaps[once].view(np.int64), sizes[once]), "node": nodes[rows]})

    packets = docs.select("text").mapInArrow(sign, "bucket int, nodes binary, counts binary, signatures binary")
    return packets.groupBy("bucket").applyInArrow(match, "heap long, node long").distinct()


def similar_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes whose sets are similar enough, compared on the whole texts.

    `texts` may hold further texts of a node's document, where ids repeat; they are passed over.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = lru_cache(maxsize=64)(shingles)
        for batch in batches:
            kept = []
            for a, b, *texts in zip(*(batch.column(i) for i in range(4)), strict=True):
                left, right = (read(text.as_py()) for text in texts)
                both = len(left) + len(right) - len(np.union1d(left, right))
                own = len(left) and len(right) and (node_of(left), node_of(right)) == (a.as_py(), b.as_py())
                kept.append(bool(own) and SIMILAR[1] * both >= SIMILAR[0] * (len(left) + len(right) - both))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    left = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def differences(heap: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each node of a heap, how much it differs from every node at least, and which may be similar enough."""
    size = heap.column("n_shingles").to_numpy()
    bits = [np.frombuffer(x, np.uint64) for x in heap.column("parity").to_pylist()]
    narrow = min(map(len, bits))
    # slots fold: those that fall together add up
    bits = np.array([np.bitwise_xor.reduce(x.reshape(-1, narrow), axis=0) for x in bits])
    for i in range(len(size)):
        differ = np.bitwise_count(bits ^ bits[i]).sum(axis=1, dtype=np.int64)
        near = differ * (SIMILAR[0] + SIMILAR[1]) <= (SIMILAR[1] - SIMILAR[0]) * (size + size[i])
        near[i] = False
        yield i, differ, near


def in_step(left: pa.Table, right: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """For rows of nodes side by side, how much each two differ at least, and whether they may be similar enough."""
    sides = [side.column("parity").to_pylist() for side in (left, right)]
    widths = np.array([[len(x) for x in side] for side in sides])
    differ = np.zeros(len(left), np.int64)
    for a, b in np.unique(widths, axis=1).T.tolist():
        rows = np.flatnonzero((widths[0] == a) & (widths[1] == b))
        narrow = min(a, b) // 8
        # slots fold: those that fall together add up
        bits = [np.bitwise_xor.reduce(np.frombuffer(b"".join([side[i] for i in rows]), np.uint64).reshape(len(rows), -1, narrow), axis=1) for side in sides]
        differ[rows] = np.bitwise_count(bits[0] ^ bits[1]).sum(axis=1, dtype=np.int64)
    size = left.column("n_shingles").to_numpy() + right.column("n_shingles").to_numpy()
    return differ, differ * (SIMILAR[0] + SIMILAR[1]) <= (SIMILAR[1] - SIMILAR[0]) * size


def each_heap(rows: DataFrame, two: Callable[[pa.Table, pa.Table], pa.Table], more: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """The results for all heaps of rows: of `two` for the many heaps of two nodes, all at once, and of `more` for each larger one."""

    def whole(table: pa.Table) -> Iterator[pa.RecordBatch]:
        heap = table.column("heap").to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], heap[1:] != heap[:-1]]))
        sizes = np.diff(np.append(starts, len(heap)))
        pairs = starts[sizes == 2]
        if len(pairs):
            yield from two(table.take(pairs), table.take(pairs + 1)).to_batches()
        for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
            yield from more(table.slice(start, size)).to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            heap = batch.column("heap").to_numpy()
            # the last heap may go on in the next batch
            last = int(np.searchsorted(heap, heap[-1]))
            if last or held and held[-1].column("heap")[-1].as_py() != heap[0]:
                yield from whole(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = []
            held.append(batch.slice(last))
        if held:
            yield from whole(pa.Table.from_batches(held))

    return rows.repartition("heap").sortWithinPartitions("heap").mapInArrow(run, schema)


def nearest_pairs(heaps: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each node with the one that looks nearest to it, and with the nearest of smaller number: two pairs (a, b) at most.

    The first finds the text that many were copied from, the second joins what is left to one tree.
    """

    def choose(heap: pa.Table) -> pa.Table:
        node, found = heap.column("node").to_numpy(), []
        for i, differ, near in differences(heap):
            for some in (np.flatnonzero(near), np.flatnonzero(near & (node < node[i]))):
                if len(some):
                    other = some[differ[some].argmin()]
                    found.append((node[other], node[i], differ[other]))
        a, b, differ = np.array(found, np.int64).reshape(-1, 3).T
        return pa.table({"a": a, "b": b, "differ": differ})

    def both(left: pa.Table, right: pa.Table) -> pa.Table:
        differ, near = in_step(left, right)
        a, b = (side.column("node").to_numpy()[near] for side in (left, right))
        return pa.table({"a": np.concatenate([a, b]), "b": np.concatenate([b, a]), "differ": np.tile(differ[near], 2)})

    rows = heaps.join(nodes, "node").select("heap", "node", "n_shingles", "parity")
    found = each_heap(rows, both, choose, "a long, b long, differ long")
    rank = F.struct("differ", "a")
    best = found.groupBy("b").agg(F.min(rank)["a"].alias("any"), F.min(F.when(F.col("a") < F.col("b"), rank))["a"].alias("smaller"))
    pairs = best.select("b", F.explode(F.array("any", "smaller")).alias("a")).where("a is not null")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def open_pairs(heaps: DataFrame, nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Pairs of nodes that share a signature but no component, and may be similar by size and parity.

    Two nodes often meet in many heaps. A pair is passed over where one of the last
    heaps before this one held both, so the first heap that both are in always finds it.
    """
    placed = heaps.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = placed.groupBy("heap").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("heap")
    before = Window.partitionBy("node").orderBy("heap").rowsBetween(-EARLIER, -1)
    marked = placed.join(split, "heap").withColumn("earlier", F.collect_list("heap").over(before))
    rows = marked.join(nodes, "node").select("heap", "node", "component", "earlier", "n_shingles", "parity")

    def read(heap: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        node, component = heap.column("node").to_numpy(), heap.column("component").to_numpy()
        # filled up with the node's own number, which no other node has
        earlier = [(x + [n] * EARLIER)[:EARLIER] for x, n in zip(heap.column("earlier").to_pylist(), node.tolist(), strict=True)]
        return node, component, np.array(earlier, np.int64).reshape(-1, EARLIER)

    def both(left: pa.Table, right: pa.Table) -> pa.Table:
        (a, a_component, a_earlier), (b, b_component, b_earlier) = read(left), read(right)
        met = (a_earlier[:, :, None] == b_earlier[:, None, :]).any(axis=(1, 2))
        found = in_step(left, right)[1] & (a_component != b_component) & ~met
        return pa.table({"a": np.minimum(a, b)[found], "b": np.maximum(a, b)[found]})

    def cross(heap: pa.Table) -> pa.Table:
        node, component, earlier = read(heap)
        found = [np.empty((0, 2), np.int64)]
        for i, _, near in differences(heap):
            others = np.flatnonzero(near & (component != component[i]) & (node > node[i]))
            met = (earlier[others][:, :, None] == earlier[i]).any(axis=(1, 2))
            others = node[others[~met]]
            found.append(np.column_stack([np.full(len(others), node[i]), others]))
        a, b = np.concatenate(found).T
        return pa.table({"a": a, "b": b})

    return each_heap(rows, both, cross, "a long, b long").distinct()


def texts_of(docs: DataFrame, wanted: DataFrame, sent_nodes: int = SENT_NODES) -> DataFrame:
    """The distinct texts (node, text) of the documents in `wanted`, which has node and doc_id.

    Few documents look near any other, so the rest are passed over where they are read.
    """
    wanted = wanted.select("doc_id", "node").checkpoint()
    found = docs.join(broadcast_if_small(wanted, sent_nodes), "doc_id").select("doc_id", "node", "text", F.xxhash64("text").alias("h"))
    return found.dropDuplicates(["doc_id", "node", "h"]).select("node", "text")


def similarity_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: doc_id, n_shingles and component_id.

    The component is the smallest doc_id that a chain of links reaches, the
    document's own included. Documents without words, or without an id, link with
    nothing; the latter have a null component. Rows that repeat an id count as
    further documents of that id. Other columns are not read.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    keys = document_nodes(docs).checkpoint()
    total = keys.agg(F.sum("n_shingles")).first()[0] or 0
    nodes = keys.where("doc_id is not null and node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n_shingles"), F.min("parity").alias("parity"))
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // BUCKET_ROWS + 1)
    heaps = shared_signatures(docs.where("doc_id is not null"), buckets).checkpoint()

    # a node that looks near any other is in one of these pairs, so no other texts are needed
    pairs = nearest_pairs(heaps, nodes).checkpoint()
    wanted = nodes.join(pairs.select("a").union(pairs.select("b")).toDF("node").distinct(), "node")
    texts = texts_of(docs, wanted).checkpoint()
    links = similar_pairs(pairs, texts).checkpoint()
    more = similar_pairs(open_pairs(heaps, nodes, connected_components(links)), texts)
    components = connected_components(links.union(more))

    placed = keys.drop("parity").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(least, "component", "left").select("doc_id", "n_shingles", F.coalesce(F.when(F.col("doc_id").isNotNull(), F.col("component_id")), "doc_id").alias("component_id"))
