"""Benchmark decontamination by shared n-grams and local alignment.

Every word n-gram of a test item is a seed, however common it is: a copy
that many documents repeat makes its own n-grams common. Where a document holds a seed, and enough
of the item's words around it for a copy, the item is aligned with those words
by the Smith-Waterman method, which finds edited and paraphrased copies too.
The score is 1 for a whole copy.

Test items are taken in blocks of bounded size, and each block is sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatreg.llm.words import SIGNS, gram_hashes, word_hashes

#: Words in a seed.
SEED_WORDS = 3
MISMATCH = GAP = 0.5
#: Share of the full score from which a passage counts as a copy.
LEAK_SCORE = 0.5
#: Test items sent to the tasks at once.
BLOCK_ITEMS = 20_000

TABLE = np.uint64((1 << 20) - 1)


class Benchmark:
    """Test items as numbers of their words, with the places of their n-grams."""

    def __init__(self, items: list[tuple[object, str]]):
        self.ids = [item for item, _ in items]
        hashed = [word_hashes(text.lower(), SIGNS) for _, text in items]
        self.sizes = np.array([len(words) for words in hashed], np.int64)
        self.vocabulary = np.unique(np.concatenate([np.empty(0, np.uint64), *hashed]))
        self.items = [np.searchsorted(self.vocabulary, words) for words in hashed]
        grams = [gram_hashes(words, SEED_WORDS) for words in hashed]
        every = np.concatenate([np.empty(0, np.uint64), *grams])
        order = np.argsort(every, kind="stable")
        self.seeds = every[order]
        self.item = np.repeat(np.arange(len(grams)), [len(x) for x in grams])[order]
        self.place = np.concatenate([np.empty(0, np.int64), *(np.arange(len(x)) for x in grams)])[order]
        # rules out most other n-grams at once
        self.possible = np.zeros(1 << 20, bool)
        self.possible[self.seeds & TABLE] = True

    def windows(self, grams: np.ndarray) -> list[tuple[int, int]]:
        """Items that share an n-gram with the text, and which stretch of the item's length the copy would begin in."""
        at = np.flatnonzero(self.possible[grams & TABLE])
        first, last = (np.searchsorted(self.seeds, grams[at], side) for side in ("left", "right"))
        n = last - first
        seed = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        item = self.item[seed]
        # the seeds of one copy put its beginning at nearly the same word, so they share a window
        nth = (np.repeat(at, n) - self.place[seed]) // self.sizes[item]
        both = np.unique(item << 32 | nth + 1)
        return list(zip((both >> 32).tolist(), ((both & (1 << 32) - 1) - 1).tolist(), strict=True))

    def leaks(self, text: str) -> dict[int, float]:
        """The items that the text copies, with the best score of each."""
        hashed = word_hashes(text.lower(), SIGNS)
        best: dict[int, float] = {}
        if not (windows := self.windows(gram_hashes(hashed, SEED_WORDS))):
            return best
        # words that no item has get the number after the last
        words = np.searchsorted(self.vocabulary, hashed)
        words[self.vocabulary[np.minimum(words, len(self.vocabulary) - 1)] != hashed] = len(self.vocabulary)
        present = np.zeros(len(self.vocabulary) + 1, bool)
        for item, nth in windows:
            own, size = self.items[item], len(self.items[item])
            near = words[max(0, (nth - 1) * size) : max(0, (nth + 3) * size)]
            # no alignment scores more than the item's words that occur there at all
            present[near] = True
            most = np.count_nonzero(present[own])
            present[near] = False
            if most < LEAK_SCORE * size or most <= best.get(item, 0) * size:
                continue
            score = alignment(own, near) / size
            if score >= LEAK_SCORE and score > best.get(item, 0):
                best[item] = score
        return best


def alignment(item: np.ndarray, words: np.ndarray) -> float:
    """Smith-Waterman score: 1 for each equal word, less for words changed, added or left out."""
    slope = GAP * np.arange(len(words) + 1)
    row, best = np.zeros(len(words) + 1), 0.0
    for word in item:
        step = np.maximum(row - GAP, 0)
        step[1:] = np.maximum(step[1:], row[:-1] + np.where(words == word, 1.0, -MISMATCH))
        row = np.maximum.accumulate(step + slope) - slope
        best = max(best, row.max())
    return float(best)


def prepared_blocks(docs: DataFrame, benchmark: DataFrame, item_id: str, item_text: str) -> Iterator:
    """Broadcast blocks of test items."""
    rows = benchmark.select(F.col(item_id).alias("item"), F.coalesce(F.col(item_text), F.lit("")).alias("text")).distinct()
    blocks = -(-rows.count() // BLOCK_ITEMS)
    for block in range(blocks):
        chosen = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        yield docs.sparkSession.sparkContext.broadcast(Benchmark(sorted(map(tuple, chosen), key=str)))


def find_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row for each document and test item that it copies: doc_id, item_id and score.

    Null and empty texts copy nothing, and items of fewer than three words are too
    short to be told. Repeated documents are reported each. Without test items
    there are no rows. Other columns are not read.
    """
    narrow = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = T.StructType([narrow.schema["doc_id"], T.StructField("item_id", benchmark.schema[item_id].dataType), T.StructField("score", T.DoubleType())])
    found = docs.sparkSession.createDataFrame([], schema)
    for sent in prepared_blocks(narrow, benchmark, item_id, item_text):

        def report(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            own = sent.value
            for batch in batches:
                rows = [(i, own.ids[item], score) for i, value in enumerate(batch.column(1)) for item, score in own.leaks(value.as_py() or "").items()]
                if rows:
                    at, items, scores = map(list, zip(*rows, strict=True))
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), pa.array(items), pa.array(scores)], ["doc_id", "item_id", "score"])

        found = found.unionByName(narrow.mapInArrow(report, schema))
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The documents, with all their columns, that copy no test item."""
    place = docs.columns.index(text)

    def kept_by(sent) -> Callable:
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not sent.value.leaks(value.as_py() or "") for value in batch.column(place)], pa.bool_()))

        return keep

    kept = docs
    for sent in prepared_blocks(docs, benchmark, item_id, item_text):
        kept = kept.mapInArrow(kept_by(sent), docs.schema)
    return kept
