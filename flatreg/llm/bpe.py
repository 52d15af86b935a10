"""Byte-level BPE encoding and decoding, cut at forced boundaries.

A pair of neighbouring bytes that occurs inside no token of the vocabulary can
never be merged, so a text is certain to be cut there. Texts are cut in two
steps: before each space that begins a word, for no token holds such a space
after another character; then, within a word, at every other such pair. The fragments
are encoded independently and their ids concatenated. They equal the ids of
the text encoded as a whole.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from operator import add

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

#: Where a text is cut first; what follows begins with the space that the cut takes away.
WORD_START = re.compile(r" (?=\S)")
#: The tokenizer's own split into words, numbers, signs and white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Pieces of text kept in a process's memory with their ids, and the longest piece that is kept.
KEPT_PIECES = 400_000
KEPT_LENGTH = 40


def byte_letters() -> str:
    """The letter that stands for each byte in a byte-level vocabulary: printable bytes stand for themselves."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in printable else next(others)) for b in range(256))


def keep(kept: dict[str, bytes], piece: str, ids: bytes) -> None:
    """Remember a piece, in bounded memory."""
    if len(piece) <= KEPT_LENGTH:
        if len(kept) >= KEPT_PIECES:
            kept.clear()
        kept[piece] = ids


class Codec(dict):
    """Encodes and decodes texts; as a dict it holds the ids, as bytes, of pieces seen before."""

    def __init__(self, settings: str):
        self.words: dict[str, bytes] = {}
        self.model = Tokenizer.from_str(settings).model
        read = json.loads(settings)
        self.letters = byte_letters()
        vocabulary = read["model"]["vocab"]
        self.inside = {pair for token in vocabulary for pair in map(add, token, token[1:])}
        byte_of = {letter: byte for byte, letter in enumerate(self.letters)}
        self.token_bytes = {i: bytes(byte_of[x] for x in token) for token, i in vocabulary.items() if set(token) <= byte_of.keys()}
        self.spaced = not any(WORD_START.search(x.decode("utf-8", "replace"), 1) for x in self.token_bytes.values())
        self.added = {x["content"]: x["id"] for x in read["added_tokens"]}
        self.token_bytes |= {i: content.encode() for content, i in self.added.items()}
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None

    def fragments(self, word: str) -> list[str]:
        """The word in byte letters, cut between bytes that no token holds side by side."""
        spelt = word.encode("utf-8").decode("latin-1").translate(self.letters)
        cuts = [i for i, pair in enumerate(map(add, spelt, spelt[1:]), 1) if pair not in self.inside]
        return [spelt[a:b] for a, b in zip([0, *cuts], [*cuts, len(spelt)], strict=True)] if cuts else [spelt]

    def word_ids(self, word: str) -> bytes:
        """Ids of one word of the tokenizer's own split."""
        found = self.words.get(word)
        if found is None:
            ids = [token.id for fragment in self.fragments(word) for token in self.model.tokenize(fragment)]
            found = array("i", ids).tobytes()
            keep(self.words, word, found)
        return found

    def __missing__(self, piece: str) -> bytes:
        found = b"".join(map(self.word_ids, WORDS.findall(piece)))
        keep(self, piece, found)
        return found

    def plain(self, text: str) -> bytes:
        """Ids of a text without special tokens."""
        if not self.spaced:
            return self[text]
        first, *rest = WORD_START.split(text)
        return self[first] + b"".join(map(self.__getitem__, map(" ".__add__, rest)))

    def encode(self, text: str) -> np.ndarray:
        parts = self.added_pattern.split(text) if self.added_pattern else [text]
        ids = (np.int32(self.added[part]).tobytes() if i % 2 else self.plain(part) for i, part in enumerate(parts))
        return np.frombuffer(b"".join(ids), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(settings: str) -> Codec:
    """One codec for each tokenizer in a process."""
    return Codec(settings)


#: Rows turned into Python values at a time.
ROWS = 1000
DIGESTS = T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()), T.StructField("decoded_sha256", T.StringType())])


def map_column(docs: DataFrame, source: str, into: T.StructField, keep: tuple[str, ...], tokenizer_path: str, convert: Callable[[Codec, pa.Array], pa.Array]) -> DataFrame:
    """The columns in keep, and the column `into` that `convert` makes of `source`; a kept column of that name gives way."""
    keep = tuple(c for c in keep if c != into.name)
    narrow = docs.select(*keep, F.col(source).alias(into.name))
    with open(tokenizer_path, encoding="utf-8") as f:
        settings = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(settings.value)
        for batch in batches:
            for part in (batch.slice(i, ROWS) for i in range(0, batch.num_rows, ROWS)):
                yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], convert(own, part.column(len(keep)))], [*keep, into.name])

    return narrow.mapInArrow(run, T.StructType([*(docs.schema[c] for c in keep), into]))


def encoded(own: Codec, texts: pa.Array) -> pa.Array:
    ids = [own.encode(text or "") for text in texts.to_pylist()]
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids)], dtype=np.int32), np.concatenate(ids))


def decoded(own: Codec, lists: pa.Array) -> pa.Array:
    ends = np.cumsum([n or 0 for n in lists.value_lengths().to_pylist()])
    return pa.array([own.decode(ids) for ids in np.split(lists.flatten().to_numpy(), ends[:-1])], pa.string())


def counted(own: Codec, texts: pa.Array) -> pa.Array:
    return pa.array([len(own.encode(text or "")) for text in texts.to_pylist()], pa.int64())


def encode_texts(docs: DataFrame, tokenizer_path: str, text: str = "text", into: str = "token_ids", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The token ids of each whole text, beside the columns in keep.

    A null or empty text gets an empty list. Special tokens spelt out in a text
    get their own id. Repeated rows stay; other columns are not read.
    """
    return map_column(docs, text, T.StructField(into, T.ArrayType(T.IntegerType())), keep, tokenizer_path, encoded)


def decode_texts(docs: DataFrame, tokenizer_path: str, ids: str = "token_ids", into: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The text that each list of token ids spells, beside the columns in keep; a null list gives an empty text."""
    return map_column(docs, ids, T.StructField(into, T.StringType()), keep, tokenizer_path, decoded)


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text", into: str = "n_tokens", keep: tuple[str, ...] = ()) -> DataFrame:
    """How many tokens each whole text has, beside the columns in keep; null and empty texts have none."""
    return map_column(docs, text, T.StructField(into, T.LongType()), keep, tokenizer_path, counted)


def digested(own: Codec, texts: pa.Array) -> pa.Array:
    """For each text the number of its ids, and digests of the ids and of the text decoded from them."""
    counts, ids_digests, text_digests = [], [], []
    for text in texts.to_pylist():
        ids = own.encode(text or "")
        counts.append(len(ids))
        ids_digests.append(sha256(",".join(map(str, ids.tolist())).encode()).hexdigest())
        text_digests.append(sha256(own.decode(ids).encode()).hexdigest())
    return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())], DIGESTS.fieldNames())


def encoding_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Each document's number of tokens, and SHA-256 digests of its ids and of the text decoded from them."""
    return map_column(docs, "text", T.StructField("digests", DIGESTS), ("doc_id",), tokenizer_path, digested).select("doc_id", "digests.*")
