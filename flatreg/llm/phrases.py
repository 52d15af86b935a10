"""Phrase mining: two and three words that stand together more often than apart, with exact counts.

Toivonen's method saves passes over the texts. A sample proposes pairs that may be frequent. One
pass over all texts then counts all words and pairs, and those triples whose two pairs were both
proposed: the proposals and their negative border. A border failure is a frequent pair that the sample
did not propose. Triples with such a pair are not counted yet, so another pass counts them.
Afterwards the counts are closed: a triple is as frequent as asked only if its pairs are.

Words are told apart by 64-bit hashes of the word and its language. Proposed and frequent pairs reach
the tasks as a bit field of fixed size. Two pairs may share a bit; then more is counted, never less.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatreg.functions.sizing import broadcast_if_small
from flatreg.llm.words import CODES, MULTIPLIERS, powers, scattered
from flatreg.session import checkpoint_root

#: One in so many texts is in the sample. Rare pairs are proposed at this share of the least count, halved.
SAMPLE_EVERY = 16
#: Bits of the field that holds pairs.
FIELD_BITS = 26
#: Letters of one language that are counted together, and turned into numbers at a time.
COUNTED_LENGTH = 1 << 22
SLICE_LENGTH = 1 << 18
#: Counts that a task hands to Spark at a time. Both sides hold them outside Spark's heap.
HANDED_ROWS = 1 << 15
#: Parts of a language's phrases that are ranked before the best of each are ranked together.
RANK_PARTS = 64

UNKNOWN = "und"
#: A-Z in lower case, all ends of pieces as a line feed, tabs as a space.
LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")
COUNTS = "w1 long, w2 long, w3 long, lang string, word string, n long"
NAMES = ["w1", "w2", "w3", "lang", "word", "n"]


def slices(raw: bytes) -> Iterator[tuple[int, int]]:
    """Where to cut a long text: at ends of pieces, so that no phrase is cut."""
    start = 0
    while start < len(raw):
        end = start + SLICE_LENGTH
        if end < len(raw):
            last = raw.rfind(b"\n", start, end)
            end = last if last > start else raw.find(b"\n", end)
        end = len(raw) if end < 0 else min(end, len(raw))
        yield start, end
        start = end


def split_words(raw: bytes, salt: np.uint64) -> tuple[np.ndarray, ...]:
    """Hash, start, length and piece of each word."""
    letters = np.frombuffer(raw, np.uint8)
    ends = letters == 10
    inside = ~ends & (letters != 32)
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.empty(0, np.uint64), starts, lengths, starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(first[-1] + lengths[-1]) - np.repeat(first, lengths)
    hashes = np.add.reduceat(CODES[letters[inside]] * powers(int(lengths.max()).bit_length())[place], first)
    return scattered(scattered(hashes) ^ salt), starts, lengths, np.cumsum(ends)[starts]


def run_hashes(*words: np.ndarray) -> np.ndarray:
    """One hash for each run of words given by place."""
    total = np.full(len(words[0]), len(words), np.uint64)
    for word, factor in zip(words, MULTIPLIERS, strict=False):
        total += word * factor
    return scattered(total)


def holds(field: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Whether the field has the bit of each pair, given by its hash."""
    bit = pairs >> np.uint64(64 - FIELD_BITS)
    return (field[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) != 0


def counted(lang: str, texts: list[str], fields: list[np.ndarray], single: bool) -> Iterator[pa.RecordBatch]:
    """Counts over some texts of one language: triples whose pairs the last field holds, but no earlier one holds both.

    With `single`, words, pairs and the number of all words are counted, too.
    """
    raw = "\n".join(texts).encode().translate(LETTERS)
    salt = np.uint64(int.from_bytes(hashlib.sha256(lang.encode()).digest()[:8]))
    words, starts, lengths, pairs, triples = [], [], [], [], []
    for start, end in slices(raw):
        word, at, length, piece = split_words(raw[start:end], salt)
        joined = piece[1:] == piece[:-1]
        if single:
            words.append(word)
            starts.append(at + start)
            lengths.append(length)
            pairs.append((word[:-1][joined], word[1:][joined]))
        if fields and len(word) > 2:
            pair = run_hashes(word[:-1], word[1:])
            whole = joined[1:] & joined[:-1]
            for i, field in enumerate(reversed(fields)):
                held = holds(field, pair)
                both = held[1:] & held[:-1]
                whole &= both if i == 0 else ~both
            triples.append((word[:-2][whole], word[1:-1][whole], word[2:][whole]))

    def rows(*runs: np.ndarray, found: tuple[np.ndarray, np.ndarray], spelt: tuple[np.ndarray, np.ndarray] | None = None) -> Iterator[pa.RecordBatch]:
        for i in range(0, len(found[0]), HANDED_ROWS):
            first, n = (column[i : i + HANDED_ROWS] for column in found)
            numbers = [pa.array(run[first].view(np.int64)) for run in runs] + [pa.nulls(len(n), pa.int64())] * (3 - len(runs))
            named = [pa.nulls(len(n), pa.string())] * 2
            if spelt:
                at, length = (column[first].tolist() for column in spelt)
                named = [pa.array([lang] * len(n)), pa.array([raw[s : s + n].decode() for s, n in zip(at, length, strict=True)])]
            yield pa.RecordBatch.from_arrays([*numbers, *named, pa.array(n)], NAMES)

    if single:
        word, start, length = map(np.concatenate, (words, starts, lengths)) if words else [np.empty(0, np.uint64)] * 3
        if len(word):
            yield from rows(word, found=np.unique(word, return_index=True, return_counts=True)[1:], spelt=(start, length))
            none = pa.nulls(1, pa.int64())
            yield pa.RecordBatch.from_arrays([none, none, none, pa.array([lang]), pa.nulls(1, pa.string()), pa.array([len(word)])], NAMES)
    for runs in (pairs, triples):
        if any(len(run[0]) for run in runs):
            together = [np.concatenate(column) for column in zip(*runs, strict=True)]
            yield from rows(*together, found=np.unique(run_hashes(*together), return_index=True, return_counts=True)[1:])


def count_runs(docs: DataFrame, fields: list[np.ndarray], single: bool, least: int) -> DataFrame:
    """Words, pairs and triples that occur at least so often, and the number of words of each language.

    Each task counts its own texts first, so a very common word is one row of each task.
    """
    sent = docs.sparkSession.sparkContext.broadcast(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[str]] = {}
        sizes: dict[str, int] = {}
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                waiting.setdefault(lang, []).append(text)
                sizes[lang] = sizes.get(lang, 0) + len(text)
                if sizes[lang] >= COUNTED_LENGTH:
                    sizes.pop(lang)
                    yield from counted(lang, waiting.pop(lang), sent.value, single)
        for lang, texts in waiting.items():
            yield from counted(lang, texts, sent.value, single)

    counts = docs.mapInArrow(run, COUNTS).groupBy(*NAMES[:-1]).agg(F.sum("n").alias("n"))
    return counts.where((F.col("n") >= least) | F.col("w1").isNull())


def pair_field(counts: DataFrame) -> np.ndarray:
    """A field with the bits of all pairs in counts; at most 2 ** FIELD_BITS bits reach Spark's driver."""

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = (c.to_numpy().view(np.uint64) for c in batch.columns)
            yield pa.RecordBatch.from_arrays([pa.array((run_hashes(first, second) >> np.uint64(64 - FIELD_BITS)).view(np.int64))], ["bit"])

    pairs = counts.where("w2 IS NOT NULL AND w3 IS NULL").select("w1", "w2")
    slots = pairs.mapInArrow(bits, "bit long").groupBy(F.shiftright("bit", 6).alias("slot")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 AS int))")).alias("bits"))
    found = slots.toArrow()
    field = np.zeros(1 << FIELD_BITS - 6, np.uint64)
    field[found["slot"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return field


def closed_counts(docs: DataFrame, least: int) -> DataFrame:
    """Exact counts of all words, pairs and triples that occur at least so often."""
    sample = docs.where(F.pmod(F.xxhash64("text"), F.lit(SAMPLE_EVERY)) == 0)
    fields = [pair_field(count_runs(sample, [], True, max(1, least // SAMPLE_EVERY // 2)))]
    counts = count_runs(docs, fields, True, least).checkpoint()
    frequent = pair_field(counts)
    if (frequent & ~fields[0]).any():
        counts = counts.union(count_runs(docs, [*fields, frequent], False, least).checkpoint())
    return counts


def cut_score(a: str, left: str, right: str) -> Column:
    """floor(1000000 a a / (left right)), exact for counts of up to 15 digits."""
    wide = lambda c: f"cast({c} AS decimal(15, 0))"
    return F.expr(f"(cast(1000000 AS decimal(7, 0)) * ({wide(a)} * {wide(a)})) div ({wide(left)} * {wide(right)})")


def mine_phrases(docs: DataFrame, least: int = 10, most: int = 2000, covered: int = 50, text: str = "text", lang: str = "lang") -> DataFrame:
    """The `most` phrases of each language whose words stand together more often than apart.

    A-Z count as a-z. Texts are cut at . , ; : ! ? and line ends, and the pieces at spaces and tabs. A
    phrase is two or three words in a row of one piece that occur `least` times or more. Cut in two, it has
    the score floor(1000000 a a / (l r)), where a, l and r count the phrase and its parts; the lowest
    score over its cuts counts, and of equal ones the shorter left part. A pair goes if it lies in a phrase of
    three words that makes up `covered` percent of its occurrences or more.

    Returns lang, rank (from 1; by score and a, descending, then phrase), phrase, a, l, r, n
    (all words of the language) and score. Rows without a language have `und`. Null and empty texts have no
    words; repeated rows count each time; other columns are not read. No phrases give no rows.
    """
    checkpoint_root(docs.sparkSession)
    clean = docs.select(F.coalesce(F.col(lang), F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text")).where("text != ''")
    counts = closed_counts(clean, least)
    words = broadcast_if_small(counts.where("w1 IS NOT NULL AND w2 IS NULL").select("w1", "lang", "word", "n"))
    pairs = counts.where("w2 IS NOT NULL AND w3 IS NULL").select("w1", "w2", "n")
    triples = counts.where("w3 IS NOT NULL").select("w1", "w2", "w3", F.col("n").alias("a"))
    totals = counts.where("w1 IS NULL").select("lang", F.col("n").alias("total"))

    nth = lambda i: words.select(F.col("w1").alias(f"w{i}"), F.col("word").alias(f"word{i}"), F.col("n").alias(f"n{i}"), *(["lang"] if i == 1 else []))
    inside = triples.select("w1", "w2", "a").union(triples.select("w2", "w3", "a")).groupBy("w1", "w2").agg(F.max("a").alias("longer"))
    short = pairs.withColumnRenamed("n", "a").join(inside, ["w1", "w2"], "left").where(F.coalesce(F.lit(100) * F.col("longer") < F.lit(covered) * F.col("a"), F.lit(True)))
    short = short.join(nth(1), "w1").join(nth(2), "w2")
    short = short.select("lang", F.concat_ws(" ", "word1", "word2").alias("phrase"), "a", F.col("n1").alias("l"), F.col("n2").alias("r"), cut_score("a", "n1", "n2").alias("score"))

    parts = triples.join(pairs.withColumnRenamed("n", "n12"), ["w1", "w2"]).join(pairs.toDF("w2", "w3", "n23"), ["w2", "w3"])
    parts = parts.join(nth(1), "w1").join(nth(2), "w2").join(nth(3), "w3").select("*", cut_score("a", "n1", "n23").alias("after_one"), cut_score("a", "n12", "n3").alias("after_two"))
    one = F.col("after_one") <= F.col("after_two")
    choose = lambda first, second: F.when(one, F.col(first)).otherwise(F.col(second))
    long = parts.select("lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), "a", choose("n1", "n12").alias("l"), choose("n23", "n3").alias("r"), choose("after_one", "after_two").alias("score"))

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    ranked = short.union(long).withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS)))
    # the best of a language are among the best of each part of it, so no task ranks all its phrases
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best))).where(F.col("rank") <= most)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= most)
    return ranked.join(broadcast_if_small(totals), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
