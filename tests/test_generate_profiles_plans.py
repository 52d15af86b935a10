"""Generators, estimates and physical plans."""

import os
import tempfile
from collections import Counter

from flatreg import specs
from flatreg.operators import generate
from flatreg.plans import catalog
from flatreg.sources.tables import read_table


def test_generation_ignores_partitioning(spark, small_dir):
    places = read_table(spark, small_dir, specs.PLACES)
    a = generate.residents(spark, places, 500, seed=7).collect()
    b = generate.residents(spark, places.repartition(3), 500, seed=7).repartition(5).collect()
    assert sorted(a) == sorted(b)
    c = generate.residents(spark, places, 500, seed=8).collect()
    assert sorted(a) != sorted(c)


def test_generated_values_follow_rules(spark, small_dir):
    places = read_table(spark, small_dir, specs.PLACES)
    pairs = {(r.city_name, d) for r in places.collect() for d in r.districts}
    rows = generate.residents(spark, places, 2000, seed=3).collect()
    assert sorted(r.user_national_id for r in rows) == list(range(2000))
    assert all((r.city, r.district) in pairs for r in rows)
    assert all(len(r.postcode) == 5 and r.postcode.isdigit() for r in rows)
    assert all(r.user_name and r.user_address for r in rows)
    v = generate.vehicles(spark, read_table(spark, small_dir, specs.CAR_MODELS), 3000, 100, seed=3).collect()
    assert len({r.licence_plate for r in v}) == 3000
    assert {r.owner_national_id for r in v} <= set(range(101))
    d = generate.dwellings(spark, places, 2000, 100, 10, 5, seed=3).collect()
    keys = {(r.city, r.district, r.street, r.building_number, r.apartment_number) for r in d}
    assert len(keys) == 2000
    assert all(0 <= r.building_number <= 10 and 0 <= r.apartment_number <= 5 for r in d)


def test_two_stage_draws_weight_parents_equally(spark, small_dir):
    models = read_table(spark, small_dir, specs.CAR_MODELS)
    n = 40_000
    draws = generate.pick_models(spark, models, n, seed=11).collect()
    known = {(r.brand, m) for r in models.collect() for m in r.models}
    assert all((r.brand, r.model) in known for r in draws)
    brands = Counter(r.brand for r in draws)
    expected = n / models.count()
    assert all(abs(c - expected) < 0.05 * expected for c in brands.values())


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_unknown_places_resemble_catalogue(spark, sf_dir):
    rows = catalog.unknown_places(spark, sf_dir).collect()
    for r in rows:
        if r.canonical_city is not None:
            assert r.canonical_city == r.city.strip().lower()


def test_parents_without_children_are_never_drawn(spark):
    # A made-up catalogue whose first parent (in code point order) has no children.
    catalog = spark.createDataFrame(
        [("a", []), ("b", ["b1", "b2"]), ("c", ["c1"])], "city_name string, districts array<string>"
    )
    got = generate.pick_places(spark, catalog, 3000, seed=5).groupBy("city").count().collect()
    counts = {r.city: r["count"] for r in got}
    assert set(counts) == {"b", "c"}
    assert sum(counts.values()) == 3000
    assert abs(counts["b"] - counts["c"]) < 300


def test_seeded_stores_follow_the_tables_and_the_seed(spark, small_dir):
    from flatreg.sources.tables import read_keyed, read_path

    n = read_table(spark, small_dir, specs.RESIDENTS).count()
    first = os.path.join(tempfile.mkdtemp(prefix="run-"), "stores")
    docs = catalog.seed_owner_stores(spark, small_dir, first, seed=11)
    assert docs.columns == list(specs.DOCUMENT_COLUMNS)
    residents = read_keyed(spark, f"{first}/residents", specs.RESIDENTS)
    assert sorted(r.user_national_id for r in residents.select("user_national_id").collect()) == list(range(n))
    vehicles = read_path(spark, f"{first}/vehicles", specs.VEHICLES)
    assert vehicles.count() == read_table(spark, small_dir, specs.VEHICLES).count()
    again = os.path.join(tempfile.mkdtemp(prefix="run-"), "stores")
    assert sorted(catalog.seed_owner_stores(spark, small_dir, again, seed=11).collect()) == sorted(docs.collect())
