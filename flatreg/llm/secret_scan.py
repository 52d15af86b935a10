"""Scan of whole texts for secrets: known forms, and strings that pass for random.

Known forms are assignments to a secret's name, access keys and long
hexadecimal strings. Beyond them, every long unbroken string is tested for
randomness. Its encoding is inferred from its characters, and three tests ask
whether it could be uniform draws from that alphabet: chi-squared over equal
parts of the alphabet, the number of runs above and below the middle, and
the correlation of neighbours. The smallest of the three p-values, times
three, is the string's p-value.

Ordinary strings (long words, paths, names) are those that fail. Among many
strings some random ones fail too, so the Benjamini-Hochberg procedure sets
the limit for each length band, over all texts: of the strings that a band
discards as ordinary, at most the share `missed` is expected to be random. Short
strings give weak tests, so each length band has its own limit.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
LONG = re.compile(r"[A-Za-z0-9+/_-]{24,}")
KINDS = ("assign", "access", "hex", "random")

#: Encodings from the smallest alphabet to the largest, each in its own order.
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = "0123456789"
ALPHABETS = (
    DIGITS + "abcdef",
    DIGITS + "ABCDEF",
    LETTERS + "234567",
    LETTERS.lower() + "234567",
    LETTERS + DIGITS,
    LETTERS.lower() + DIGITS,
    LETTERS + LETTERS.lower() + DIGITS,
    LETTERS + LETTERS.lower() + DIGITS + "+/",
    LETTERS + LETTERS.lower() + DIGITS + "-_",
)

#: Share of random strings allowed among those discarded as ordinary, and steps of the p-value histogram for each power of ten.
MISSED = 0.01
STEPS = 10
LAST_STEP = 30 * STEPS


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def normal_tail(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def uniformity(codes: list[int], size: int) -> float:
    """P-value of the chi-squared test over equal parts of the alphabet, five expected in each."""
    cells = max(2, min(size, len(codes) // 5))
    counts = [0] * cells
    for code in codes:
        counts[code * cells // size] += 1
    widths = [0] * cells
    for code in range(size):
        widths[code * cells // size] += 1
    expected = [len(codes) * width / size for width in widths]
    statistic = sum((n - e) ** 2 / e for n, e in zip(counts, expected, strict=True))
    # Wilson and Hilferty: the cube root of chi-squared over its degrees of freedom is nearly normal
    free = cells - 1
    return normal_tail(((statistic / free) ** (1 / 3) - 1 + 2 / (9 * free)) / math.sqrt(2 / (9 * free)))


def runs(codes: list[int], size: int) -> float:
    """Two-sided p-value of the number of runs above and below the middle of the alphabet."""
    high = [2 * code >= size for code in codes]
    n, above = len(codes), sum(high)
    pairs = 2 * above * (n - above)
    if not pairs or pairs <= n:
        return 2.0 ** (1 - n) if not pairs else 1.0
    found = 1 + sum(a != b for a, b in zip(high, high[1:], strict=False))
    mean, variance = 1 + pairs / n, pairs * (pairs - n) / (n * n * (n - 1))
    return 2 * normal_tail(abs(found - mean) / math.sqrt(variance))


def correlation(codes: list[int]) -> float:
    """Two-sided p-value of the correlation between neighbouring characters."""
    n = len(codes)
    mean = sum(codes) / n
    off = [code - mean for code in codes]
    spread = sum(x * x for x in off)
    if not spread:
        return 0.0
    return 2 * normal_tail(abs(sum(a * b for a, b in zip(off, off[1:], strict=False)) / spread) * math.sqrt(n))


def randomness(string: str) -> float | None:
    """P-value of the string as uniform draws from its inferred alphabet; None if it has none, or digits only."""
    used = set(string)
    # small letters alone are a long word, not a key that happens to have no digit
    wordlike = string.isalpha() and string.islower()
    alphabet = next((a for a in ALPHABETS if used <= set(a) and not (wordlike and a.islower())), None)
    if alphabet is None or string.isdigit():
        return None
    codes = [alphabet.index(x) for x in string]
    return min(1.0, 3 * min(uniformity(codes, len(alphabet)), runs(codes, len(alphabet)), correlation(codes)))


def length_band(length: int) -> int:
    """Bands that grow by a half power of two."""
    return int(2 * math.log2(length))


def step_of(p: float) -> int:
    """The p-value's step in the histogram, from 0 for 1."""
    return min(LAST_STEP, int(-STEPS * math.log10(max(p, 1e-300))))


def known_spans(text: str) -> list[Span]:
    """Spans of the known forms, each kind from left to right without overlap."""
    separated = "=" in text or ":" in text
    found = [Span(m.start(), 0, m.end()) for m in (ASSIGN.finditer(text) if separated else ()) if len(m[2]) >= 6]
    found += [Span(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return sorted(found + [Span(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def long_strings(text: str, known: list[Span] | None = None) -> Iterator[tuple[Span, int, int]]:
    """Strings outside the known spans that have an alphabet, with their length band and p-value step."""
    for m in LONG.finditer(text):
        known = known_spans(text) if known is None else known
        if not any(s.start < m.end() and m.start() < s.end for s in known) and (p := randomness(m[0])) is not None:
            yield Span(m.start(), 3, m.end()), length_band(len(m[0])), step_of(p)


def discard_limits(docs: DataFrame, text: str = "text", missed: float = MISSED) -> dict[int, int]:
    """For each length band the first histogram step whose strings count as ordinary.

    The histogram is counted over all texts. It has a fixed number of steps and
    a few bands, so its size doesn't grow with the corpus.
    """

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x[1:] for value in batch.column(0) if (body := value.as_py()) for x in long_strings(body)]
            yield pa.RecordBatch.from_pydict({"band": pa.array([b for b, _ in found], pa.int32()), "step": pa.array([s for _, s in found], pa.int32())})

    steps = docs.select(text).mapInArrow(tally, "band int, step int").groupBy("band", "step").count().collect()
    limits = {}
    for band in {r["band"] for r in steps}:
        counts = {r["step"]: r["count"] for r in steps if r["band"] == band}
        total, beyond = sum(counts.values()), 0
        for step in sorted(counts, reverse=True):
            beyond += counts[step]
            if 10 ** (-step / STEPS) * total <= missed * beyond:
                limits[band] = step
    return limits


def secret_spans(text: str, limits: dict[int, int]) -> list[Span]:
    """All secrets of a text by start and kind."""
    known = known_spans(text)
    return sorted(known + [span for span, band, step in long_strings(text, known) if step < limits.get(band, LAST_STEP + 1)])


def spell(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in spans)


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", missed: float = MISSED) -> DataFrame:
    """One row for each document with the number of spans of each kind and the spans themselves.

    `spans` lists kind:start:end in code points; `base_sha256` is the digest of
    those of known forms. A null text is empty. Repeated rows are scanned each;
    other columns are not read.
    """
    limits = discard_limits(docs, text, missed)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [secret_spans(value.as_py() or "", limits) for value in batch.column(1)]
            columns = {"doc_id": batch.column(0)}
            for i, kind in enumerate(KINDS):
                columns[f"n_{kind}"] = pa.array([sum(s.kind == i for s in spans) for spans in found], pa.int64())
            columns["base_sha256"] = pa.array([hashlib.sha256(spell([s for s in spans if s.kind < 3]).encode()).hexdigest() for spans in found], pa.string())
            columns["spans"] = pa.array([spell(spans) for spans in found], pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        scan, f"doc_id {kind}, n_assign long, n_access long, n_hex long, n_random long, base_sha256 string, spans string"
    )


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "<secret>", missed: float = MISSED) -> DataFrame:
    """The same rows with each secret in the text replaced by the mask; overlapping secrets get one mask."""
    limits = discard_limits(docs, text, missed)
    at = docs.columns.index(text)

    def cover(body: str | None) -> str | None:
        done, out = 0, []
        for span in secret_spans(body or "", limits):
            if span.start >= done:
                out += [body[done : span.start], mask]
            done = max(done, span.end)
        return "".join(out) + body[done:] if out else body

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            covered = pa.array([cover(value.as_py()) for value in batch.column(at)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], covered, *batch.columns[at + 1 :]], batch.schema.names)

    return docs.mapInArrow(rewrite, T.StructType([T.StructField(f.name, f.dataType) for f in docs.schema]))
