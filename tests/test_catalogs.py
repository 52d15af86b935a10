"""Catalogues stored as one JSON array: reading, flattening and a round trip of the places table."""

import json
import os
import tempfile

from flatreg import specs
from flatreg.sources.catalogs import flatten_catalog, read_json_catalog
from flatreg.sources.tables import read_table


def _write(text):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "catalog.json")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_json_array_over_many_lines(spark):
    # A made-up catalogue: a ragged list, an empty list and non-ASCII names.
    text = """[
      {"brand": "Zeta", "models": ["z1", "Z 2"]},
      {"brand": "Ärzt", "models": ["ä"]},
      {"brand": "Empty", "models": []},
      {"brand": "alpha", "models": ["a1", "a2", "a3"]}
    ]"""
    got = read_json_catalog(spark, _write(text), "brand", "models")
    assert got.columns == ["brand", "models"]
    assert sorted((r.brand, tuple(r.models)) for r in got.collect()) == [
        ("Empty", ()),
        ("Zeta", ("z1", "Z 2")),
        ("alpha", ("a1", "a2", "a3")),
        ("Ärzt", ("ä",)),
    ]
    flat = flatten_catalog(
        got, "brand", "models", parent_position="p", child="model", child_position="c", child_count="n"
    )
    rows = sorted((r.p, r.brand, r.c, r.model, r.n) for r in flat.collect())
    # Parents are ranked in code point order ("Empty" < "Zeta" < "alpha" < "Ärzt"); empty lists give no rows.
    assert rows == [
        (1, "Zeta", 0, "z1", 2),
        (1, "Zeta", 1, "Z 2", 2),
        (2, "alpha", 0, "a1", 3),
        (2, "alpha", 1, "a2", 3),
        (2, "alpha", 2, "a3", 3),
        (3, "Ärzt", 0, "ä", 1),
    ]


def test_places_round_trip_through_json(spark, sf_dir):
    places = read_table(spark, sf_dir, specs.PLACES)
    want = sorted((r.city_name, tuple(r.districts)) for r in places.collect())
    text = json.dumps([{"city_name": c, "districts": list(d)} for c, d in want], ensure_ascii=False, indent=2)
    got = read_json_catalog(spark, _write(text), "city_name", "districts")
    assert sorted((r.city_name, tuple(r.districts)) for r in got.collect()) == want
