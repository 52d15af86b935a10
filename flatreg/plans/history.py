"""Resident batch jobs: upsert, rejects, point-in-time state, changes and history.

``upsert_resident_batches`` keeps the owner store as a snapshot plus the rows that
each run changed (see ``upsert_into_store``). A run is recorded only when its folders
are complete; one that stops before is simply redone, and applying a batch
twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatreg import specs
from flatreg.operators import owners, upsert
from flatreg.plans import loads
from flatreg.session import checkpoint_root, new_work_dir, staged
from flatreg.sinks.tables import path_exists
from flatreg.sources.tables import read_table

# The batch the point-in-time jobs look at when none is given: mid-way through the feed.
DEFAULT_BATCH = 45
# Runs after which a keyed store writes a new snapshot, if their changes make up this share of it.
COMPACT_EVERY = 8
COMPACT_SHARE = 0.2
PROGRESS_SCHEMA = "run bigint, kind string, first_batch bigint, last_batch bigint, rows bigint, taken_back bigint"
# Rows of the store with the batch they came from; taken_back marks a row that no longer counts.
CHANGE_SCHEMA = T.StructType([specs.RESIDENT_BATCHES.schema["batch_id"], *specs.RESIDENTS.schema, T.StructField("taken_back", T.BooleanType())])


def _inputs(spark: SparkSession, base_dir: str):
    residents = read_table(spark, base_dir, specs.RESIDENTS)
    classified = upsert.classify_batches(read_table(spark, base_dir, specs.RESIDENT_BATCHES))
    return residents, classified


def _runs(spark: SparkSession, store_dir: str) -> list[Row]:
    """The store's finished runs: one small row each, read on the driver to pick folders."""
    path = f"{store_dir}/_progress"
    return spark.read.schema(PROGRESS_SCHEMA).parquet(path).collect() if path_exists(spark, path) else []


def _record(spark: SparkSession, store_dir: str, *row) -> Row:
    """Add a finished run; nothing a run wrote counts before that."""
    added = spark.createDataFrame([row], PROGRESS_SCHEMA)
    added.coalesce(1).write.mode("append").parquet(f"{store_dir}/_progress")
    return Row(*[f.name for f in added.schema])(*row)


def _folders(spark: SparkSession, store_dir: str, name: str, runs: Iterable[Row], schema: T.StructType) -> DataFrame:
    paths = [f"{store_dir}/{name}/run={r.run}" for r in runs]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def upsert_into_store(
    spark: SparkSession,
    store_dir: str,
    residents: DataFrame,
    batches: DataFrame,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Apply ``batches`` to the store at ``store_dir``; return its current rows.

    Each row of the store carries the batch it came from, and the highest batch of a
    key wins. So a late row is written like any other, and takes effect only where
    no later batch has its key. A run writes no more than what it changes:

    - ``received/run=<n>``: batch rows that are new to the store
    - ``changes/run=<n>``: accepted rows, and rows taken back because a row that came now
      conflicts with one accepted before; the key's earlier rows are then listed again
    - ``_quarantine/run=<n>``: rejected rows with their reason

    It reads earlier rows only of the batches in its feed, and all rows only of keys with a row taken back. The
    current rows are those of the newest snapshot and of the changes since. A new snapshot is
    written once there are ``compact_every`` runs of changes that make up a fifth of it.

    The ``_progress`` table records each run once it is complete; a run that
    stopped before is redone. The store is created from ``residents`` when absent.
    """
    log = _runs(spark, store_dir)
    if not log:
        first = residents.select(F.lit(0).cast("long").alias("batch_id"), *upsert.ROW)
        first.write.mode("overwrite").parquet(f"{store_dir}/snapshots/run=0")
        rows = _folders(spark, store_dir, "snapshots", [Row(run=0)], CHANGE_SCHEMA).count()
        log = [_record(spark, store_dir, 0, "snapshot", 0, 0, rows, 0)]
    run = max(r.run for r in log) + 1
    applied = _apply_feed(spark, store_dir, batches, log, run)
    if applied:
        log.append(applied)

    base = max((r for r in log if r.kind == "snapshot"), key=lambda r: r.run)
    since = [r for r in log if r.kind == "changes" and r.run > base.run]
    rows = _folders(spark, store_dir, "snapshots", [base], CHANGE_SCHEMA).unionByName(_folders(spark, store_dir, "changes", since, CHANGE_SCHEMA))
    if any(r.taken_back for r in since):
        rows = rows.filter("taken_back IS NULL").join(rows.filter("taken_back"), ["batch_id", *upsert.KEY], "left_anti")
    latest = rows.groupBy(*upsert.KEY).agg(F.max_by(F.struct("batch_id", *upsert.VALUES), "batch_id").alias("_v")).select(*upsert.KEY, "_v.*")
    if len(since) >= compact_every and sum(r.rows for r in since) >= COMPACT_SHARE * base.rows:
        latest.write.mode("overwrite").parquet(f"{store_dir}/snapshots/run={run}")
        latest = _folders(spark, store_dir, "snapshots", [Row(run=run)], CHANGE_SCHEMA)
        _record(spark, store_dir, run, "snapshot", 0, 0, latest.count(), 0)
    return latest.select(*specs.RESIDENTS.columns)


def _apply_feed(spark: SparkSession, store_dir: str, batches: DataFrame, log: list[Row], run: int) -> Row | None:
    """Write what a feed changes and record the run; None if the store has all its rows already."""
    batch = F.coalesce("batch_id", F.lit(0))
    feed = batches.select(*specs.RESIDENT_BATCHES.columns)
    first, last = feed.agg(F.min(batch), F.max(batch)).first()
    if first is None:
        return None
    received = lambda runs: _folders(spark, store_dir, "received", runs, specs.RESIDENT_BATCHES.schema)
    changes = [r for r in log if r.kind == "changes"]
    known = received([r for r in changes if r.first_batch <= last and r.last_batch >= first]).filter(batch.between(first, last))
    feed.subtract(known).write.mode("overwrite").parquet(f"{store_dir}/received/run={run}")
    new = received([Row(run=run)])
    first, last = new.agg(F.min(batch), F.max(batch)).first()
    if first is None:
        return None

    group = ["batch_id", *upsert.KEY]
    rivals = known.join(new.select(*group), group, "left_semi")
    judged = upsert.classify_batches(new.unionByName(rivals)).withColumn("reason", F.when(batch < 1, "no_batch").otherwise(F.col("reason")))
    upsert.rejected_rows(judged).write.mode("overwrite").parquet(f"{store_dir}/_quarantine/run={run}")
    back = rivals.select(*group).distinct().checkpoint()
    accepted = upsert.accepted_rows(judged)
    n_back = back.count()
    if n_back:
        # what these keys had before counts again, wherever it is by now
        keys = back.select(*upsert.KEY).distinct()
        history = received([*changes, Row(run=run)]).join(keys, upsert.KEY, "left_semi")
        given = _folders(spark, store_dir, "snapshots", [Row(run=0)], CHANGE_SCHEMA).join(keys, upsert.KEY, "left_semi").select("batch_id", *upsert.ROW)
        accepted = accepted.unionByName(upsert.accepted_rows(upsert.classify_batches(history.filter("batch_id > 0")))).unionByName(given)
    rows = accepted.unionByName(back.withColumn("taken_back", F.lit(True)), allowMissingColumns=True)
    rows.write.mode("overwrite").parquet(f"{store_dir}/changes/run={run}")
    n = _folders(spark, store_dir, "changes", [Row(run=run)], CHANGE_SCHEMA).count()
    return _record(spark, store_dir, run, "changes", first, last, n, n_back)


def upsert_resident_batches(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """The owner store after every daily batch, kept as a resumable snapshot store."""
    store_dir = store_dir or new_work_dir(spark, "residents-store")
    return upsert_into_store(
        spark,
        store_dir,
        read_table(spark, base_dir, specs.RESIDENTS),
        read_table(spark, base_dir, specs.RESIDENT_BATCHES),
    )


def resident_batch_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct batch rows the upsert rejects, with null_key or key_conflict."""
    _, classified = _inputs(spark, base_dir)
    return upsert.rejected_rows(classified)


def residents_as_of_batch(spark: SparkSession, base_dir: str, b: int = DEFAULT_BATCH) -> DataFrame:
    """The owner store as it stands after batches up to and including ``b``."""
    residents, classified = _inputs(spark, base_dir)
    return upsert.apply_batches(residents, upsert.accepted_rows(classified), b)


def owners_changed_by_batch(spark: SparkSession, base_dir: str, b: int = DEFAULT_BATCH) -> DataFrame:
    """Keys batch ``b`` inserted or changed."""
    residents, classified = _inputs(spark, base_dir)
    return upsert.changed_by_batch(residents, upsert.accepted_rows(classified), b).select(
        *upsert.KEY, "change"
    )


def documents_delta_for_batch(spark: SparkSession, base_dir: str, b: int = DEFAULT_BATCH) -> DataFrame:
    """Documents batch ``b`` adds to and removes from the unfiltered document set.

    Only owner rows that batch ``b`` inserted or changed produce a difference:
    their new rows add documents and the old rows of changed keys remove
    theirs. The join runs over those rows only.
    """
    residents, classified = _inputs(spark, base_dir)
    dwellings = read_table(spark, base_dir, specs.DWELLINGS)
    vehicles = read_table(spark, base_dir, specs.VEHICLES)
    checkpoint_root(spark)
    # few rows, needed on both sides and for the hot owner ids
    changed = upsert.changed_by_batch(residents, upsert.accepted_rows(classified), b).checkpoint()
    new_rows = changed.select(*upsert.ROW, F.lit("added").alias("change"))
    old_rows = changed.filter(F.col("change") == "updated").select(
        *upsert.KEY, *[F.col(f"_old_{c}").alias(c) for c in upsert.VALUES], F.lit("removed").alias("change")
    )
    # One join for both sides: the tag rides along as an extra owner column.
    docs = owners.owner_assets(new_rows.unionByName(old_rows), dwellings, vehicles)
    return docs.select(*specs.DOCUMENT_COLUMNS, F.col("owner_change").alias("change"))


def refresh_documents_for_batch(spark: SparkSession, base_dir: str, b: int = DEFAULT_BATCH) -> DataFrame:
    """All documents, as of batch ``b``, of every owner id that batch ``b`` touched."""
    residents, classified = _inputs(spark, base_dir)
    accepted = upsert.accepted_rows(classified)
    checkpoint_root(spark)
    touched = upsert.changed_by_batch(residents, accepted, b).select("user_national_id").distinct().checkpoint()
    of_touched = lambda rows: rows.join(touched, "user_national_id", "left_semi")
    state = upsert.apply_batches(of_touched(residents), of_touched(accepted), b).checkpoint()
    return owners.owner_assets(
        state.select(*specs.RESIDENTS.columns),
        read_table(spark, base_dir, specs.DWELLINGS),
        read_table(spark, base_dir, specs.VEHICLES),
    )


def resident_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batches that put an existing national id under a new (city, district) key."""
    residents, classified = _inputs(spark, base_dir)
    return upsert.moves(residents, upsert.accepted_rows(classified))


def resident_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per version of each owner key, with the batches it was valid for."""
    residents, classified = _inputs(spark, base_dir)
    return upsert.versions(residents, upsert.accepted_rows(classified))


def retire_moved_residents(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Apply all batches so that movers leave their old places; return the store and its archive.

    The store, in ``store_dir``/residents.parquet, holds the rows that migrations should find. Rows that a move
    left behind are in ``store_dir``/archive.parquet, with the batch that retired them.
    """
    store_dir = store_dir or new_work_dir(spark, "moved-residents")
    checkpoint_root(spark)
    residents, classified = _inputs(spark, base_dir)
    rows = upsert.retire_moved(residents, upsert.accepted_rows(classified).checkpoint()).checkpoint()
    rows.filter("retired_by_batch IS NULL").drop("retired_by_batch").write.mode("overwrite").parquet(f"{store_dir}/residents.parquet")
    rows.filter("retired_by_batch IS NOT NULL").write.mode("overwrite").parquet(f"{store_dir}/archive.parquet")
    archive = spark.read.schema(rows.schema).parquet(f"{store_dir}/archive.parquet")
    return read_table(spark, store_dir, specs.RESIDENTS).withColumn("retired_by_batch", F.lit(None).cast("long")).unionByName(archive)


def owner_assets_after_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unfiltered documents over the stores after the intake loads and batch upserts."""
    # read twice by the join: for the hot owners, and for their rows
    residents = staged(upsert_resident_batches(spark, base_dir), "residents")
    dwellings = loads.load_dwelling_intake(spark, base_dir)
    vehicles = loads.load_vehicle_intake(spark, base_dir)
    return owners.owner_assets(residents, dwellings, vehicles)
