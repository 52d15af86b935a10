import hashlib
import os
import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from flatreg.llm import bpe, token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [None, "", " ", "  a  b\n\n c\t", "don't I'LL we'Ve", "x" * 30_000, "ü 𝄞 日本語    \x00", "<|endoftext|> a<|endoftext|>", "1234 5%$§ --- ...", "\r\n \r\n"]


def reference(texts):
    return [x.ids for x in Tokenizer.from_file(PATH).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_ids_equal_the_whole_text_encoding_and_round_trip(spark):
    draw = random.Random(5)
    noise = ["".join(draw.choices("ab cé'ſ\n\t .,1٣ 日sS-_<|>", k=draw.randrange(60))) for _ in range(3000)]
    texts = ODD + noise
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = bpe.encode_texts(docs, PATH)
    got = dict(map(tuple, encoded.collect()))
    assert [got[i] for i in range(len(texts))] == reference(texts)
    back = dict(map(tuple, bpe.decode_texts(encoded, PATH).collect()))
    assert [back[i] for i in range(len(texts))] == [t or "" for t in texts]


def test_documents_encode_alike(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    rows = bpe.encode_texts(docs, PATH, keep=("text",)).collect()
    assert [r.token_ids for r in rows] == reference([r.text for r in rows])


def test_digests_and_counts_are_those_of_the_whole_text(spark):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = [(i, len(ids), digest(",".join(map(str, ids))), digest(text or "")) for i, (ids, text) in enumerate(zip(reference(ODD), ODD, strict=True))]
    assert sorted(map(tuple, bpe.encoding_digests(docs, PATH).collect())) == want
    assert sorted(map(tuple, bpe.count_tokens(docs, PATH, keep=("doc_id",)).collect())) == [w[:2] for w in want]


def test_no_rows_and_null_ids(spark):
    assert bpe.encode_texts(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0
    ids = spark.createDataFrame([(1, None), (2, [64, 65])], "doc_id long, token_ids array<int>")
    assert dict(map(tuple, bpe.decode_texts(ids, PATH).collect()))[1] == ""


@pytest.mark.parametrize("lengths", [[], [0], [3, 3, 5, None, 5000, 0, 5000, 1024, 1023]])
def test_length_histogram_matches_brute_force(spark, lengths):
    rows = token_counts.length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens long")).collect()
    known = [n for n in lengths if n is not None]
    want = {
        limit: (n, n * limit, sum(x > limit for x in known), sum(x for x in known if x > limit), sum(min(x, limit) for x in known), sum(x <= limit for x in known) / len(known))
        for limit, n in Counter(known).items()
    }
    assert {r.context_limit: tuple(r)[1:6] for r in rows} == {k: v[:5] for k, v in want.items()}
    assert all(abs(r.share_within - want[r.context_limit][5]) < 1e-12 for r in rows)
