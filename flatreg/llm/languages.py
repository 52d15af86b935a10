"""Language identification with hyperdimensional profiles.

Each letter has a random vector of many +1s and -1s. The vector of three letters in
a row is the product of theirs, those of the first two turned by two places and by one, so
that their order counts. A text's profile is the sum over its words, each with the space
before and after it. The sum over all texts of a language is that language's, and a text
belongs to the one whose profile has the largest cosine with its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Length of all vectors, and how many letters have a vector of their own; the rest share these by code point.
DIMENSIONS = 1024
LETTERS = 4096
#: All that is no letter counts as one space, which has the last vector.
SPACE = LETTERS
#: Texts of a language are learnt together up to about this length.
JOINED_LENGTH = 1 << 20
#: Vectors added up at a time.
GRAMS = 256
#: The language of texts without letters.
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letter_numbers() -> np.ndarray:
    """For each code point the number of its vector."""
    return np.array([i % LETTERS if chr(i).isalpha() else SPACE for i in range(0x110000)], np.int64)


@lru_cache(maxsize=1)
def letter_vectors() -> list[np.ndarray]:
    """The vectors for the first, second and third letter of three in a row, one bit for each place: 1 stands for -1."""
    minus = np.random.default_rng(0).integers(0, 2, (LETTERS + 1, DIMENSIONS), np.uint8)
    return [np.packbits(np.roll(minus, turns, axis=1), axis=1).view(np.uint64) for turns in (2, 1, 0)]


def profile(text: str | None) -> np.ndarray | None:
    """The sum of the vectors of all three letters in a row of a word; None if the text has no letters."""
    numbers = letter_numbers()[np.frombuffer((text or "").lower().encode("utf-32-le"), np.uint32)]
    numbers = np.concatenate([[SPACE], numbers, [SPACE]])
    middle = np.flatnonzero(numbers != SPACE)
    if not len(middle):
        return None
    grams, counts = np.unique((numbers[middle - 1] * (LETTERS + 1) + numbers[middle]) * (LETTERS + 1) + numbers[middle + 1], return_counts=True)
    pairs, third = np.divmod(grams, LETTERS + 1)
    first, second = np.divmod(pairs, LETTERS + 1)
    vectors, minus = letter_vectors(), np.zeros(DIMENSIONS)
    for i in range(0, len(grams), GRAMS):
        a, b, c = (v[letters[i : i + GRAMS]] for v, letters in zip(vectors, (first, second, third), strict=True))
        # signs multiply as their bits add up
        minus += counts[i : i + GRAMS].astype(np.float32) @ np.unpackbits((a ^ b ^ c).view(np.uint8), axis=1).astype(np.float32)
    return counts.sum() - 2 * minus


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """The profile of each language, from all texts of it.

    Each task sums up its own texts; only one vector for each language reaches Spark's driver.
    Rows without a language, and texts without letters, teach nothing.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        waiting: dict[str, list[str]] = {}
        lengths: dict[str, int] = {}

        def add(name: str) -> None:
            found = profile(" ".join(waiting.pop(name)))
            lengths.pop(name)
            if found is not None:
                totals[name] = totals.get(name, 0) + np.rint(found).astype(np.int64)

        for batch in batches:
            for name, words in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                waiting.setdefault(name, []).append(words)
                lengths[name] = lengths.get(name, 0) + len(words)
                if lengths[name] >= JOINED_LENGTH:
                    add(name)
        for name in list(waiting):
            add(name)
        for name, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([total.tolist()], pa.list_(pa.int64()))], ["name", "vector"])

    known = docs.select(F.col(lang).alias("name"), F.col(text).alias("words")).where("name IS NOT NULL AND words IS NOT NULL")
    sums = known.mapInArrow(run, "name string, vector array<long>").select("name", F.posexplode("vector").alias("place", "value")).groupBy("name", "place").agg(F.sum("value").alias("value"))
    profiles: dict[str, np.ndarray] = {}
    for row in sums.collect():
        profiles.setdefault(row["name"], np.zeros(DIMENSIONS))[row["place"]] = row["value"]
    return profiles


def identify_languages(docs: DataFrame, learn_from: Column, text: str = "text", lang: str = "lang", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns in keep, with lang_pred, the language of each whole text, and score, its cosine with that language's profile.

    The languages are the values of `lang` in the rows where `learn_from` holds; nothing but the text counts
    for a prediction. A null text, one without letters, and every text if nothing was learnt
    get the language `und` and score 0; cosines below 0 count as 0. Of equally near languages the first by name is
    taken. Repeated rows stay; a kept column named lang_pred or score gives way.
    """
    learnt = {name: p / np.linalg.norm(p) for name, p in sorted(learn_profiles(docs.where(learn_from), text, lang).items()) if p.any()}
    names, profiles = list(learnt), np.array(list(learnt.values()))
    keep = tuple(c for c in keep if c not in ("lang_pred", "score"))

    def judge(words: str | None) -> tuple[str, float]:
        own = profile(words) if names else None
        if own is None:
            return UNKNOWN, 0.0
        cosines = profiles @ own / max(np.linalg.norm(own), 1.0)
        best = int(np.argmax(cosines))
        return names[best], float(np.clip(cosines[best], 0, 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            judged = [judge(words.as_py()) for words in batch.column(len(keep))]
            found = [pa.array([j[0] for j in judged], pa.string()), pa.array([j[1] for j in judged], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *found], [*keep, "lang_pred", "score"])

    fields = [*(docs.schema[c] for c in keep), T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return docs.select(*keep, F.col(text).alias("lang_pred")).mapInArrow(run, T.StructType(fields))
