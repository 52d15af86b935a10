"""Hand-built owners and assets that pin the join and filter semantics.

All names, places and plates below are made up for the test.
"""

import datetime as dt

import pytest

from flatreg import specs
from flatreg.operators import owners

D = dt.date(2001, 2, 3)


@pytest.fixture(scope="module")
def tables(spark):
    residents = spark.createDataFrame(
        [
            ("north", "n1", 1, "Ayşe \"Ay\" Öz", "00101", "line one\nline two"),
            ("north", "n2", 2, None, "12345", "addr 2"),
            ("south", "s1", 3, "three", "00003", "addr 3"),
            ("south", "s1", 4, "four", "00004", "addr 4"),
            ("south", "s2", 5, "five", "00005", "addr 5"),
            ("north", "n1", 6, "six north", "00006", "addr 6n"),
            ("south", "s2", 6, "six south", "00006", "addr 6s"),
            ("east end", "n1", 7, "seven", "00007", "addr 7"),
        ],
        specs.RESIDENTS.schema,
    )
    dwellings = spark.createDataFrame(
        [
            ("north", "n1", "a st", 1, 1, 1),
            ("north", "n1", "a st", 1, 2, 1),
            ("south", "s9", "b st", 2, 1, 2),
            ("north", "n3", "c st", 3, 1, 3),
            ("north", "n1", "d st", 6, 1, 6),
            ("north", "n1", "e st", 7, 1, 7),
            ("north", "n1", "f st", 8, 1, 8),
            ("north", "n1", "g st", 9, 1, None),
        ],
        specs.DWELLINGS.schema,
    )
    vehicles = spark.createDataFrame(
        [
            ("P-1a", "b", "m", D, 1),
            ("P-1b", "b", "m", D, 1),
            ("P-2", "b", "m", D, 2),
            ("P-4", "b", "m", D, 4),
            ("P-6", "b", "m", D, 6),
            ("P-7", "b", "m", D, 7),
            ("P-8", "b", "m", D, 8),
        ],
        specs.VEHICLES.schema,
    )
    return residents, dwellings, vehicles


CASES = [
    (None, None, 8),
    ("north", None, 6),
    ("south", None, 1),
    (None, "n1", 6),
    ("north", "n1", 5),
    ("north,south", "s2,n2", 2),
    ("south", "n1", 0),
    ("north,north", None, 6),
    ("north, south", None, 6),
    ("NORTH", None, 0),
    ("", None, 0),
    ("east end", None, 1),
]


@pytest.mark.parametrize("cities,districts,expected", CASES)
def test_request_row_counts(tables, cities, districts, expected):
    residents, dwellings, vehicles = tables
    docs = owners.owner_assets(residents, dwellings, vehicles, cities, districts)
    assert docs.count() == expected


@pytest.mark.parametrize("skew_rows", [None, 1, 2])
def test_salting_changes_nothing(tables, skew_rows):
    residents, dwellings, vehicles = tables
    base = sorted(owners.owner_assets(residents, dwellings, vehicles, skew_rows=None).collect())
    salted = sorted(owners.owner_assets(residents, dwellings, vehicles, skew_rows=skew_rows).collect())
    assert base == salted


def test_columns_and_values(tables):
    residents, dwellings, vehicles = tables
    docs = owners.owner_assets(residents, dwellings, vehicles, "north", "n1")
    assert tuple(docs.columns) == specs.DOCUMENT_COLUMNS
    one = [r for r in docs.collect() if r.owner_national_id == 1]
    assert len(one) == 4
    assert {r.owner_postcode for r in one} == {"00101"}
    assert one[0].owner_user_address == "line one\nline two"
    assert one[0].owner_user_name == 'Ayşe "Ay" Öz'


def test_owner_view_keeps_extra_columns_and_refuses_collisions(spark):
    df = spark.createDataFrame([(1, "x", "y")], "user_national_id bigint, a string, owner_a string")
    view = owners.owner_view(df)
    assert view.columns == ["owner_national_id", "owner_a", "owner_owner_a"]
    assert view.first().owner_a == "x"
    with pytest.raises(ValueError):
        owners.owner_view(spark.createDataFrame([(1,)], "id bigint"))


def test_size_is_sum_of_products(tables):
    residents, dwellings, vehicles = tables
    docs = owners.owner_assets(residents, dwellings, vehicles).count()
    d = {r[0]: r[1] for r in dwellings.groupBy("owner_national_id").count().collect()}
    v = {r[0]: r[1] for r in vehicles.groupBy("owner_national_id").count().collect()}
    want = sum(d.get(r.user_national_id, 0) * v.get(r.user_national_id, 0) for r in residents.collect())
    assert docs == want


def _product_skew(spark):
    # Key 1 has 30 left rows and 40 right rows: neither side is large, but its
    # output (1200 rows) is. Key 2 is small; key None never joins.
    left = spark.createDataFrame(
        [(1, f"l{i}") for i in range(30)] + [(2, "l"), (None, "ln")], "k bigint, lv string"
    )
    right = spark.createDataFrame(
        [(1, f"r{i}") for i in range(40)] + [(1, "r0"), (2, "r"), (None, "rn")], "k bigint, rv string"
    )
    return left, right


def test_key_hot_by_its_product_is_salted(spark):
    left, right = _product_skew(spark)
    hot = owners.hot_keys(owners.key_counts("k", _l=left, _r=right), "k", 100)
    # 30 x 41 = 1230 rows -> 13 salts, within the key's 41 right rows.
    assert [tuple(r) for r in hot.collect()] == [(1, 13)]
    base = sorted(left.join(right, "k").collect())
    assert sorted(owners.salted_join(left, right, "k", ["rv"], 100).collect()) == base


def test_salts_never_exceed_right_rows(spark):
    left, right = _product_skew(spark)
    hot = owners.hot_keys(owners.key_counts("k", _l=left, _r=right), "k", 1)
    assert dict(tuple(r) for r in hot.collect()) == {1: 41}


def test_hot_keys_beyond_the_broadcast_bound_are_staged(spark, monkeypatch):
    left, right = _product_skew(spark)
    monkeypatch.setattr(owners, "BROADCAST_ROW_LIMIT", 0)
    joined = owners.salted_join(left, right, "k", ["rv"], 100)
    assert "hot-keys-" in joined._jdf.queryExecution().executedPlan().toString()
    assert sorted(joined.collect()) == sorted(left.join(right, "k").collect())
