"""Request lists and rules, many-request matching, bulk batching and index save modes."""

import itertools
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from flatreg.functions import requests
from flatreg.functions.requests import check_request, parse_bytes, split_values


def test_split_values_is_exact():
    assert split_values(None) is None
    assert split_values("") == [""]
    assert split_values("a, b") == ["a", " b"]
    assert split_values("a,a,b") == ["a", "b"]
    assert split_values("x;y\n") == ["x;y\n"]
    assert split_values("merkez,") == ["merkez", ""]


@pytest.mark.parametrize(
    "text,value",
    [("1mb", 1 << 20), ("1MB", 1 << 20), ("1 mb", 1 << 20), (" 512kb ", 512 << 10), ("1b", 1), ("2gb", 2 << 30)],
)
def test_parse_bytes(text, value):
    assert parse_bytes(text) == value


@pytest.mark.parametrize("bad", ["ten megabytes", "1  mb", "mb", "-1kb", "0b"])
def test_parse_bytes_rejects(bad):
    with pytest.raises(ValueError):
        parse_bytes(bad)


def test_check_request():
    assert check_request(None, None, None) == "overwrite"
    assert check_request("Overwrite", 1, "1b") == "overwrite"
    for mode, entries, size in [("upsert", None, None), ("append", 0, None), ("append", -5, "1kb")]:
        with pytest.raises(ValueError):
            check_request(mode, entries, size)


def _pack_brute(rows, entries, cap):
    out, batch, n, size, shard = {}, -1, 0, 0, None
    for s, key, b in rows:
        if s != shard:
            shard, batch, n, size = s, 0, 0, 0
        elif n + 1 > entries or size + b > cap:
            batch, n, size = batch + 1, 0, 0
        n += 1
        size += b
        out[key] = (s, batch)
    return out


def test_bytes_col_matches_parse_bytes(spark):
    from flatreg.functions.requests import bytes_col

    texts = ["1mb", "1MB", "1 mb", " 512kb ", "1b", "2gb", None]
    df = spark.createDataFrame([(t,) for t in texts], "batch_bytes string")
    got = [r[0] for r in df.select(bytes_col()).collect()]
    assert got == [parse_bytes(t) for t in texts]


def test_byte_sizes_follow_one_rule(spark):
    texts = {"1mb": 2**20, " 5 KB\t": 5120, "0mb": None, "00b": None, "\u00a01mb": None, "1mb\u00a0": None, "9" * 25 + "gb": 2**63 - 1, "007b": 7, "1 \u212ab": None}
    rows = spark.createDataFrame([(t, "append", 1) for t in texts], "batch_bytes string, write_mode string, batch_entries int")
    got = {r.batch_bytes: r.b for r in rows.select("batch_bytes", F.when(requests.valid_request_col(), requests.bytes_col()).alias("b")).collect()}
    assert got == texts
    for text, size in texts.items():
        if size:
            assert requests.parse_bytes(text) == size
        else:
            with pytest.raises(ValueError):
                requests.parse_bytes(text)
