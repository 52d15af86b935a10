"""Daily upsert batches for the keyed owner store, and their history.

Rules: rows equal in every column count once; a row with a null key part is
rejected (``null_key``); inside one batch, a key with two or more distinct
rows rejects all of them (``key_conflict``). Batches apply in ascending
``batch_id``; each accepted row replaces the whole row of its key or adds it,
so the state after batch *b* is, per key, the accepted row of the highest
batch up to *b*, else the store's row. That makes the upsert one aggregate
per key instead of a loop over batches, and applying a batch twice changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatreg.operators.checks import all_not_null

KEY = ["city", "district", "user_national_id"]
VALUES = ["user_name", "postcode", "user_address"]
ROW = KEY + VALUES


def classify_batches(batches: DataFrame) -> DataFrame:
    """Distinct batch rows with ``reason``: null_key, key_conflict or null (accepted)."""
    group = ["batch_id", *KEY]
    # spread by key once, for both steps
    rows = batches.repartition(*group).distinct()
    n = F.count(F.lit(1)).over(Window.partitionBy(*group))
    return rows.withColumn("reason", F.when(~all_not_null(KEY), F.lit("null_key")).when(n >= 2, F.lit("key_conflict")))


def accepted_rows(classified: DataFrame) -> DataFrame:
    """Accepted rows: one per (batch_id, key)."""
    return classified.filter(F.col("reason").isNull()).select("batch_id", *ROW)


def rejected_rows(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull())


def _versions(residents: DataFrame, accepted: DataFrame) -> DataFrame:
    return residents.select(F.lit(0).cast("bigint").alias("batch_id"), *ROW).unionByName(
        accepted.select("batch_id", *ROW)
    )


def apply_batches(residents: DataFrame, accepted: DataFrame, up_to: int | None = None) -> DataFrame:
    """The store after applying accepted rows of batches up to ``up_to`` (all when None)."""
    if up_to is not None:
        accepted = accepted.filter(F.col("batch_id") <= up_to)
    latest = F.max_by(F.struct(*VALUES), "batch_id").alias("_v")
    return (
        _versions(residents, accepted)
        .groupBy(*KEY)
        .agg(latest)
        .select(*[F.col(c) for c in KEY[:2]], "user_national_id", *[F.col(f"_v.{c}").alias(c) for c in VALUES])
    )


def rows_differ(a: str, b: str, cols) -> Column:
    """True when any column differs between struct-prefixed sides, nulls compared as values."""
    pred = F.lit(False)
    for c in cols:
        pred = pred | ~F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return pred


def changed_by_batch(residents: DataFrame, accepted: DataFrame, b: int) -> DataFrame:
    """Keys batch ``b`` inserted or changed, with ``change`` and the new and old rows.

    Only keys with an accepted row in batch ``b`` can change, so the state
    before ``b`` is worked out for those keys only.
    """
    now = accepted.filter(F.col("batch_id") == b).select(*ROW)
    keys = now.select(*KEY)
    before = apply_batches(residents.join(keys, KEY, "left_semi"), accepted.join(keys, KEY, "left_semi"), b - 1).alias("old")
    now = now.alias("new")
    joined = now.join(before, [F.col(f"new.{k}") == F.col(f"old.{k}") for k in KEY], "left")
    change = F.when(F.col("old.user_national_id").isNull(), F.lit("inserted")).when(
        rows_differ("new", "old", VALUES), F.lit("updated")
    )
    return joined.select(
        *[F.col(f"new.{c}").alias(c) for c in ROW],
        *[F.col(f"old.{c}").alias(f"_old_{c}") for c in VALUES],
        change.alias("change"),
    ).filter(F.col("change").isNotNull())


def key_first_batches(residents: DataFrame, accepted: DataFrame) -> DataFrame:
    """Per key, the batch that first added it (0 for keys already in the store)."""
    return _versions(residents, accepted).groupBy(*KEY).agg(F.min("batch_id").alias("first_batch"))


def moves(residents: DataFrame, accepted: DataFrame) -> DataFrame:
    """Keys added by a batch for an id that already had another place before it.

    Keys are never removed, so the places an id has just before batch *b* are
    its keys first added before *b*. Keys are first grouped per (id, first
    batch), and the running count runs over those few rows per id.
    """
    first = key_first_batches(residents, accepted)
    per_batch = first.groupBy("user_national_id", "first_batch").agg(F.count(F.lit(1)).alias("_added"))
    w = Window.partitionBy("user_national_id").orderBy("first_batch").rowsBetween(
        Window.unboundedPreceding, -1
    )
    before = per_batch.withColumn("previous_places", F.coalesce(F.sum("_added").over(w), F.lit(0)))
    return (
        first.filter(F.col("first_batch") > 0)
        .join(before, ["user_national_id", "first_batch"])
        .filter(F.col("previous_places") >= 1)
        .select(
            F.col("first_batch").alias("batch_id"),
            "city",
            "district",
            "user_national_id",
            F.col("previous_places").cast("int").alias("previous_places"),
        )
    )


def versions(residents: DataFrame, accepted: DataFrame) -> DataFrame:
    """History per key: one row per version with the batches it was valid for.

    A row starts a version when its values differ from the previous row of
    its key (or it is the key's first row); the previous row always carries
    the current version's values, because equal rewrites start nothing.
    """
    w = Window.partitionBy(*KEY).orderBy("batch_id")
    rows = _versions(residents, accepted).withColumn("_prev", F.lag(F.struct(*VALUES)).over(w))
    starts = rows.filter(
        F.col("_prev").isNull()
        | ~F.col("_prev.user_name").eqNullSafe(F.col("user_name"))
        | ~F.col("_prev.postcode").eqNullSafe(F.col("postcode"))
        | ~F.col("_prev.user_address").eqNullSafe(F.col("user_address"))
    ).drop("_prev")
    return starts.select(
        *ROW,
        F.col("batch_id").alias("valid_from_batch"),
        F.lead("batch_id").over(w).alias("valid_to_batch"),
    )


def move_batches(residents: DataFrame, accepted: DataFrame) -> DataFrame:
    """The batches in which each id moved, as an ascending array ``moves``; ids that never moved have no row.

    An id moves when a batch gives it a place that it lacks while it has others. Its rows then are those
    of that batch, so which places it lacks depends on its last move. The batches of an
    id are therefore followed in order, but only for ids with a place that the store did not have.
    """
    one = "user_national_id"
    places = F.collect_set(F.struct("city", "district"))
    newcomers = accepted.join(residents.select(*KEY), KEY, "left_anti").select(one).distinct()
    given = residents.join(newcomers, one, "left_semi").groupBy(one).agg(places.alias("held"))
    batches = (
        accepted.join(newcomers, one, "left_semi")
        .groupBy(one, "batch_id")
        .agg(places.alias("places"))
        .groupBy(one)
        .agg(F.sort_array(F.collect_list(F.struct("batch_id", "places"))).alias("batches"))
    )

    def follow(state: Column, batch: Column) -> Column:
        settles = F.size(F.array_except(batch["places"], state["held"])) > 0
        moved = settles & (F.size(state["held"]) > 0)
        return F.struct(
            F.when(settles, batch["places"]).otherwise(state["held"]).alias("held"),
            F.when(moved, F.array_append(state["moves"], batch["batch_id"])).otherwise(state["moves"]).alias("moves"),
        )

    nothing = F.expr("array_remove(array(named_struct('city', '', 'district', '')), named_struct('city', '', 'district', ''))")
    start = F.struct(F.coalesce("held", nothing).alias("held"), F.expr("cast(array() as array<bigint>)").alias("moves"))
    moves = F.aggregate("batches", start, follow, lambda state: state["moves"])
    return batches.join(given, one, "left").select(one, moves.alias("moves")).filter(F.size("moves") > 0)


def retire_moved(residents: DataFrame, accepted: DataFrame) -> DataFrame:
    """The store after all batches, where a move ends the id's other rows, and the rows ended.

    ``retired_by_batch`` is null for rows of the store, else the batch of the move. A row that
    left comes again with the key's next accepted row, and may leave again.
    """
    rows = _versions(residents, accepted).join(move_batches(residents, accepted), "user_national_id", "left")
    following = F.lead("batch_id").over(Window.partitionBy(*KEY).orderBy("batch_id"))
    left = F.get(F.filter("moves", lambda move: move > F.col("batch_id")), F.lit(0))
    ended = rows.withColumn("_next", following).withColumn("_left", left)
    retired = F.when(F.col("_next").isNull() | (F.col("_left") < F.col("_next")), F.col("_left"))
    return ended.withColumn("retired_by_batch", retired).filter("_next IS NULL OR retired_by_batch IS NOT NULL").select(*ROW, "retired_by_batch")
