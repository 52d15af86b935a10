"""Intake validation, reruns of loads, upsert laws and history on small made-up feeds."""

import datetime as dt
import os
import random
import tempfile

from flatreg import specs
from flatreg.operators import upsert
from flatreg.plans import history
from flatreg.sources.tables import read_path

D = dt.date(2010, 1, 1)
T0 = dt.datetime(2026, 10, 1, 8, 0, 0)


def _vehicles(spark):
    return spark.createDataFrame([("34 ABC 1", "b", "m", D, 1)], specs.VEHICLES.schema)


def _intake(spark):
    long_model = "m" * 256
    rows = [
        (1, T0, "34 ABC 2", "b", "m", D, 1),  # accepted
        (1, T0, "34 ABC 2", "b", "m", D, 1),  # resent copy of row 1
        (2, T0, "34 ABC 1", "b", "m", D, 2),  # plate already loaded
        (3, T0, "34 abc 3", "b", "m", D, 3),  # shares a plate with row 4
        (4, T0, "34 abc 3", "b", "m2", D, 3),
        (5, T0, None, None, long_model, D, None),  # nulls and a long model
        (6, T0, " 34 ABC 2", "b", "m", D, 1),  # differs from row 1 only by a space
    ]
    return spark.createDataFrame(rows, specs.VEHICLE_INTAKE.schema)


def _batches(spark):
    rows = [
        (1, T0, "c", "d", 1, "one", "00001", "a"),
        (1, T0, "c", "d", 1, "one", "00001", "a"),  # resent copy
        (2, T0, "c", "d", 1, "one b", "00001", "a"),
        (2, T0, "c", "d", 2, "two", None, "a"),
        (2, T0, "c", "d", 2, "two x", None, "a"),  # conflicts inside batch 2
        (3, T0, "c", "e", 1, "one b", "00001", "a"),  # a move of id 1
        (3, T0, None, "d", 9, "nine", None, None),
        (4, T0, "c", "d", 1, "one b", "00001", "a"),  # equal rewrite
    ]
    return spark.createDataFrame(rows, specs.RESIDENT_BATCHES.schema)


def _residents(spark):
    return spark.createDataFrame([("c", "d", 1, "zero", "00001", "a")], specs.RESIDENTS.schema)


def test_upsert_rules(spark):
    classified = upsert.classify_batches(_batches(spark))
    reasons = sorted((r.batch_id, r.user_national_id, r.reason) for r in upsert.rejected_rows(classified).collect())
    assert reasons == [(2, 2, "key_conflict"), (2, 2, "key_conflict"), (3, 9, "null_key")]
    accepted = upsert.accepted_rows(classified)
    state = sorted(tuple(r) for r in upsert.apply_batches(_residents(spark), accepted).collect())
    assert state == [("c", "d", 1, "one b", "00001", "a"), ("c", "e", 1, "one b", "00001", "a")]
    twice = accepted.unionByName(accepted)
    assert sorted(tuple(r) for r in upsert.apply_batches(_residents(spark), twice).collect()) == state
    before = sorted(tuple(r) for r in upsert.apply_batches(_residents(spark), accepted, 0).collect())
    assert before == [("c", "d", 1, "zero", "00001", "a")]


def test_versions_and_moves(spark):
    accepted = upsert.accepted_rows(upsert.classify_batches(_batches(spark)))
    versions = sorted(
        (r.district, r.user_name, r.valid_from_batch, r.valid_to_batch)
        for r in upsert.versions(_residents(spark), accepted).collect()
    )
    assert versions == [("d", "one", 1, 2), ("d", "one b", 2, None), ("d", "zero", 0, 1), ("e", "one b", 3, None)]
    moves = [tuple(r) for r in upsert.moves(_residents(spark), accepted).collect()]
    assert moves == [(3, "c", "e", 1, 1)]
    changed = sorted((r.user_national_id, r.change) for r in upsert.changed_by_batch(_residents(spark), accepted, 2).collect())
    assert changed == [(1, "updated")]
    assert upsert.changed_by_batch(_residents(spark), accepted, 4).count() == 0


def test_store_resumes_after_last_batch(spark):
    store = os.path.join(tempfile.mkdtemp(prefix="run-"), "residents")
    batches = _batches(spark)
    first = history.upsert_into_store(spark, store, _residents(spark), batches.filter("batch_id <= 2"))
    assert {r.user_name for r in first.collect()} == {"one b"}
    full = history.upsert_into_store(spark, store, _residents(spark), batches)
    again = history.upsert_into_store(spark, store, _residents(spark), batches)
    assert sorted(full.collect()) == sorted(again.collect())
    assert full.count() == 2
    assert spark.read.parquet(f"{store}/received/run=2").count() == 3
    compacted = history.upsert_into_store(spark, store, _residents(spark), batches, compact_every=1)
    assert sorted(compacted.collect()) == sorted(full.collect())
    assert read_path(spark, f"{store}/snapshots/run=3", specs.RESIDENTS).count() == 2


def test_late_rows_end_like_one_run(spark):
    """Rows of batches 1 and 2 arrive after batches 3 and 4; one of them conflicts with a row accepted before."""
    late = [(1, T0, "c", "f", 5, "late", None, None), (2, T0, "c", "d", 1, "rival", "00001", "a"), (4, T0, "c", "g", 6, "six", None, None)]
    late = spark.createDataFrame(late, specs.RESIDENT_BATCHES.schema)
    batches = _batches(spark).filter("user_name != 'one b' or batch_id < 4 or district = 'd'")
    whole = tempfile.mkdtemp(prefix="run-")
    want = sorted(history.upsert_into_store(spark, whole, _residents(spark), batches.union(late)).collect())
    for only_new in (False, True):
        store = tempfile.mkdtemp(prefix="run-")
        history.upsert_into_store(spark, store, _residents(spark), batches.filter("batch_id <= 2"), compact_every=1)
        history.upsert_into_store(spark, store, _residents(spark), batches, compact_every=1)
        got = history.upsert_into_store(spark, store, _residents(spark), late if only_new else batches.union(late))
        assert sorted(got.collect()) == want
    assert any(r.user_name == "late" for r in want)


def test_daily_runs_with_late_rows_write_only_what_they_change(spark):
    """Twenty daily runs, each with rows of earlier days, end like one run over all rows."""
    rng = random.Random(7)
    people = [("c", "d", i, "given", None, None) for i in range(400)]
    residents = spark.createDataFrame(people, specs.RESIDENTS.schema)
    rows = [(b, T0, "c", rng.choice("de"), rng.randrange(60), rng.choice("xyz"), None, None) for b in range(1, 21) for _ in range(6)]
    arrivals = [(min(20, r[0] + (rng.randrange(1, 6) if rng.random() < 0.3 else 0)), r) for r in rows]
    store = tempfile.mkdtemp(prefix="run-")
    for day in range(1, 21):
        came = spark.createDataFrame([r for d, r in arrivals if d == day], specs.RESIDENT_BATCHES.schema)
        current = history.upsert_into_store(spark, store, residents, came)
    accepted = upsert.accepted_rows(upsert.classify_batches(spark.createDataFrame(rows, specs.RESIDENT_BATCHES.schema)))
    assert sorted(current.collect()) == sorted(upsert.apply_batches(residents, accepted).collect())
    runs = spark.read.parquet(f"{store}/_progress").collect()
    assert any(r.taken_back for r in runs)
    # the changes of all days are few beside the 400 residents, so these were written once or twice
    assert sum(r.kind == "snapshot" for r in runs) <= 2
    assert all(r.rows < 40 for r in runs if r.kind == "changes")


def test_a_run_reads_only_the_batches_of_its_feed(spark):
    store = tempfile.mkdtemp(prefix="run-")
    row = lambda b: (b, T0, "c", "d", b, "n", None, None)
    for b in range(1, 5):
        history.upsert_into_store(spark, store, _residents(spark), spark.createDataFrame([row(b)], specs.RESIDENT_BATCHES.schema))
    # rows of earlier batches can't be read any more
    for b in range(1, 4):
        for name in os.listdir(f"{store}/received/run={b}"):
            if name.startswith("part-"):
                with open(f"{store}/received/run={b}/{name}", "wb") as f:
                    f.write(b"made unreadable for the test")
    feed = spark.createDataFrame([row(4), row(5)], specs.RESIDENT_BATCHES.schema)
    assert history.upsert_into_store(spark, store, _residents(spark), feed).count() == 5


def test_rows_without_a_batch_are_quarantined(spark):
    store = tempfile.mkdtemp(prefix="run-")
    rows = [(0, T0, "c", "d", 1, "n", None, None), (None, T0, "c", "d", 1, "n", None, None), (1, T0, "c", "d", 7, "n", None, None)]
    feed = spark.createDataFrame(rows, specs.RESIDENT_BATCHES.schema)
    for _ in range(2):
        assert history.upsert_into_store(spark, store, _residents(spark), feed).count() == 2
    assert [r.reason for r in spark.read.parquet(f"{store}/_quarantine/run=1").collect()] == ["no_batch"] * 2


def test_store_survives_a_stop_before_its_first_record(spark):
    store = tempfile.mkdtemp(prefix="run-")
    os.makedirs(f"{store}/_progress/_temporary")
    assert history.upsert_into_store(spark, store, _residents(spark), _batches(spark)).count() == 2
