"""Owner documents: rename, filter and join the owner store to its asset tables.

The document grain is (owner row, dwelling, vehicle): an owner row with *a*
dwellings and *c* vehicles gives *a x c* documents, an owner lacking either
kind of asset gives none, assets with a null or unknown owner drop out, and an
id stored under two places joins once per place. Nothing is de-duplicated.

Plan shape: the place filter sits on the owner scan (pushed into Parquet and
pruning partitions of a keyed store), the smaller asset table joins first, and
the largest asset table joins last. Both joins share one key, so Spark reuses
the first join's hash partitioning for the second.

Skew: one owner id (a fleet company) may hold a large share of all vehicles,
and its documents grow as rows x dwellings x vehicles. AQE splits skewed
partitions only by input bytes, not by the product, so hot ids are detected
up front from per-id counts (owner rows x dwellings x vehicles) and their
vehicles are salted over as many tasks as their documents need, with the
owner side of those ids replicated once per salt.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatreg.functions.requests import place_filter
from flatreg.functions.sizing import BROADCAST_ROW_LIMIT
from flatreg.session import new_work_dir

OWNER_KEY = "owner_national_id"
USER_KEY = "user_national_id"
OWNER_PREFIX = "owner_"

# An owner id is salted once its documents reach this many rows (about one
# task's worth of join output); each salt's task then makes about this many
# documents of that id.
DEFAULT_SKEW_ROWS = 100_000


def owner_view(
    residents: DataFrame, key: str = USER_KEY, new_key: str = OWNER_KEY, prefix: str = OWNER_PREFIX
) -> DataFrame:
    """Rename owner columns for joining: ``key`` becomes ``new_key``, every other
    column gains ``prefix``, in one projection.

    Any extra column of the store passes through with the prefix. Renaming by
    one positional ``toDF`` cannot collide the way chained renames do on a
    table that has both ``a`` and ``owner_a``.
    """
    if key not in residents.columns:
        raise ValueError(f"column {key!r} not in {residents.columns}")
    names = [new_key if c == key else prefix + c for c in residents.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"renamed columns collide: {names}")
    ordered = [new_key] + [n for n in names if n != new_key]
    return residents.toDF(*names).select(*ordered)


def filter_owners(
    residents: DataFrame,
    city_names=None,
    district_names=None,
    city_col: str = "city",
    district_col: str = "district",
) -> DataFrame:
    """Keep owner rows whose own city and district are in the optional lists.

    ``None`` turns a list off; a string splits on commas exactly (see
    ``functions.requests.split_values``). Both lists are ANDed and are sets,
    not (city, district) pairs.
    """
    pred = place_filter(city_names, district_names, city_col, district_col)
    return residents if pred is None else residents.filter(pred)


def owners_with_dwellings(owners: DataFrame, dwellings: DataFrame, key: str = OWNER_KEY) -> DataFrame:
    """Inner join of renamed owner rows with the dwellings they own.

    The key appears once, first; dwellings with a null owner never match.
    """
    return owners.join(dwellings, key, "inner")


def key_counts(key: str, **tables: DataFrame) -> DataFrame:
    """Rows per non-null key in each of ``tables``, in one aggregate: (key, one column per name).

    The key columns of all tables are unioned with a tag and counted in a
    single group-by, so the shuffle carries one partial count row per key and
    task, whatever the number of tables. A key missing from a table counts 0.
    """
    parts = [
        df.select(F.col(key), F.lit(i).alias("_t")).filter(F.col(key).isNotNull())
        for i, df in enumerate(tables.values())
    ]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.groupBy(key).agg(
        *[F.count(F.when(F.col("_t") == i, 1)).alias(name) for i, name in enumerate(tables)]
    )


def hot_keys(counts: DataFrame, key: str, skew_rows: int) -> DataFrame:
    """Keys whose join output reaches ``skew_rows`` rows, with the salts each needs.

    ``counts`` holds (key, ``_l``, ``_r``): left and right rows per key. A
    key's output is ``_l * _r``; it gets ``ceil(output / skew_rows)`` salts,
    but never more than ``_r`` (a salt holds at least one right row).
    """
    out = F.col("_l") * F.col("_r")
    return (
        counts.filter(out >= F.lit(skew_rows))
        .select(key, F.least(F.ceil(out / F.lit(skew_rows)), F.col("_r")).cast("int").alias("_salts"))
        .filter(F.col("_salts") >= 2)
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    spread_by: Sequence[str],
    skew_rows: int | None = DEFAULT_SKEW_ROWS,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Inner equi-join on ``key`` that spreads hot keys over many tasks.

    A key is hot when its output (left rows x right rows) reaches
    ``skew_rows``; it gets about output / ``skew_rows`` salts, so each salt's
    task makes about ``skew_rows`` rows whatever the key's size. Its right rows
    go to a salt picked by a hash of ``spread_by`` and its left rows are
    replicated once per salt; every (left, right) pair still meets exactly
    once. ``counts`` (key, ``_l``, ``_r``) may be given when the left rows per
    key are cheaper to derive than to count (e.g. from the inputs of a join).
    Output columns: the key, then left's other columns, then right's.

    The hot-key list is broadcast when it is within the broadcast bound;
    beyond it the list is staged to a work table and joined by shuffle.
    """
    if not skew_rows:
        return left.join(right, key, "inner")
    if counts is None:
        counts = key_counts(key, _l=left, _r=right)
    hot_df = hot_keys(counts, key, skew_rows)
    hot_rows = hot_df.limit(BROADCAST_ROW_LIMIT + 1).collect()
    if not hot_rows:
        return left.join(right, key, "inner")
    spark = right.sparkSession
    if len(hot_rows) > BROADCAST_ROW_LIMIT:
        path = new_work_dir(spark, "hot-keys")
        hot_df.write.parquet(path)
        hot = spark.read.schema(hot_df.schema).parquet(path)
    else:
        key_type = right.schema[key].dataType.simpleString()
        hot = F.broadcast(spark.createDataFrame([tuple(r) for r in hot_rows], f"{key} {key_type}, _salts int"))
    right_s = right.join(hot, key, "left").withColumn(
        "_salt",
        F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(
            F.pmod(F.xxhash64(*spread_by), F.col("_salts")).cast("int")
        ),
    ).drop("_salts")
    left_s = left.join(hot, key, "left").withColumn(
        "_salt",
        F.explode(
            F.when(F.col("_salts").isNull(), F.array(F.lit(0))).otherwise(
                F.sequence(F.lit(0), F.col("_salts") - 1)
            )
        ),
    ).drop("_salts")
    right_cols = [c for c in right.columns if c != key]
    left_cols = [c for c in left.columns if c != key]
    return left_s.join(right_s, [key, "_salt"], "inner").select(key, *left_cols, *right_cols)


def owner_assets(
    residents: DataFrame,
    dwellings: DataFrame,
    vehicles: DataFrame,
    city_names=None,
    district_names=None,
    skew_rows: int | None = DEFAULT_SKEW_ROWS,
) -> DataFrame:
    """The flat owner x dwelling x vehicle documents for owners matching the lists.

    Columns: ``owner_national_id``, the other owner columns prefixed
    ``owner_``, the dwelling's place columns, then the vehicle's columns.
    """
    owners = owner_view(filter_owners(residents, city_names, district_names))
    with_dwellings = owners_with_dwellings(owners, dwellings)
    # Rows per id of the first join (owner rows x dwellings) and vehicles per
    # id, all from one aggregate over the three key columns.
    counts = key_counts(OWNER_KEY, _o=owners, _d=dwellings, _r=vehicles).select(
        OWNER_KEY, (F.col("_o") * F.col("_d")).alias("_l"), "_r"
    )
    return salted_join(with_dwellings, vehicles, OWNER_KEY, ["licence_plate"], skew_rows, counts)


def owner_assets_of(ids: DataFrame, residents: DataFrame, dwellings: DataFrame, vehicles: DataFrame) -> DataFrame:
    """The documents of the owners whose ``owner_national_id`` is in ``ids``; all tables are cut to them before the join."""
    named = ids.select(F.col("owner_national_id").alias("user_national_id"))
    r = residents.join(named, "user_national_id", "left_semi").select(residents.columns)
    d, v = (t.join(ids, "owner_national_id", "left_semi").select(t.columns) for t in (dwellings, vehicles))
    return owner_assets(r, d, v)
