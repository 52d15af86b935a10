"""Catalogue jobs: flattening, membership checks, catalogue draws and stand-in stores.

The draw and generator jobs size their output from the given tables (as many
draws or rows as the matching store holds) unless ``n`` is passed, so the
stand-in data grows with the real data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatreg import specs
from flatreg.functions.sizing import broadcast_if_small
from flatreg.operators import generate, owners
from flatreg.session import new_work_dir
from flatreg.sinks.tables import load_validated, upsert_keyed
from flatreg.sources.catalogs import model_pairs, place_pairs
from flatreg.sources.tables import read_keyed, read_table

SEED = 42


def place_catalog_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (city, district) of the places catalogue, with positions."""
    return place_pairs(read_table(spark, base_dir, specs.PLACES))


def model_catalog_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (brand, model) of the car models catalogue, with positions."""
    return model_pairs(read_table(spark, base_dir, specs.CAR_MODELS))


def trim_lower(c):
    """Text without white space around it, in lower case by no language's rules."""
    return F.lower(F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", ""))


def unknown_pairs(
    df: DataFrame, pairs: DataFrame, parent: str, child: str, source: str | None = None
) -> DataFrame:
    """(parent, child) values of ``df`` that are not catalogue pairs, with row counts.

    ``pairs`` holds the catalogue's (parent, child) pairs under the same names.
    Values are counted first, so the catalogue check runs once per distinct
    value; the catalogue side is broadcast when its row count is within the
    broadcast bound, else the anti join shuffles.
    """
    counts = df.groupBy(parent, child).agg(F.count(F.lit(1)).alias("rows"))
    known = broadcast_if_small(pairs.select(parent, child).distinct())
    unknown = counts.join(known, [parent, child], "left_anti")
    if source is not None:
        unknown = unknown.select(F.lit(source).alias("source"), "*")
    return unknown


def unknown_places(spark: SparkSession, base_dir: str) -> DataFrame:
    """Owner and dwelling places that are not catalogue pairs, with the pair they resemble."""
    pairs = place_pairs(read_table(spark, base_dir, specs.PLACES)).select(
        F.col("city_name").alias("city"), "district"
    )
    parts = [
        unknown_pairs(read_table(spark, base_dir, spec), pairs, "city", "district", spec.name)
        for spec in (specs.RESIDENTS, specs.DWELLINGS)
    ]
    unknown = parts[0].unionByName(parts[1])
    canonical = (
        pairs.select(
            trim_lower("city").alias("_nc"),
            trim_lower("district").alias("_nd"),
            F.col("city").alias("canonical_city"),
            F.col("district").alias("canonical_district"),
        )
        .groupBy("_nc", "_nd")
        .agg(F.min(F.struct("canonical_city", "canonical_district")).alias("_c"))
    )
    return (
        unknown.withColumn("_nc", trim_lower("city"))
        .withColumn("_nd", trim_lower("district"))
        .join(broadcast_if_small(canonical), ["_nc", "_nd"], "left")
        .select(
            "source",
            "city",
            "district",
            F.col("_c.canonical_city").alias("canonical_city"),
            F.col("_c.canonical_district").alias("canonical_district"),
            "rows",
        )
    )


def unknown_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vehicle (brand, model) values that are not catalogue pairs, with vehicle counts."""
    pairs = model_pairs(read_table(spark, base_dir, specs.CAR_MODELS))
    return unknown_pairs(read_table(spark, base_dir, specs.VEHICLES), pairs, "brand", "model").withColumnRenamed(
        "rows", "vehicles"
    )


def _rows(spark: SparkSession, base_dir: str, spec) -> int:
    return read_table(spark, base_dir, spec).count()


def pick_place(spark: SparkSession, base_dir: str, n: int | None = None, seed: int = SEED) -> DataFrame:
    """n two-stage place draws (default: one per owner row of the store)."""
    n = _rows(spark, base_dir, specs.RESIDENTS) if n is None else n
    return generate.pick_places(spark, read_table(spark, base_dir, specs.PLACES), n, seed)


def pick_model(spark: SparkSession, base_dir: str, n: int | None = None, seed: int = SEED) -> DataFrame:
    """n two-stage model draws (default: one per vehicle of the store)."""
    n = _rows(spark, base_dir, specs.VEHICLES) if n is None else n
    return generate.pick_models(spark, read_table(spark, base_dir, specs.CAR_MODELS), n, seed)


def generate_residents(spark: SparkSession, base_dir: str, n: int = 10_000, seed: int = SEED) -> DataFrame:
    """n stand-in owner rows."""
    return generate.residents(spark, read_table(spark, base_dir, specs.PLACES), n, seed)


def generate_vehicles(
    spark: SparkSession, base_dir: str, n: int = 3_000, n_users: int = 10_000, seed: int = SEED
) -> DataFrame:
    """n stand-in vehicles of owners 0 to ``n_users``."""
    return generate.vehicles(spark, read_table(spark, base_dir, specs.CAR_MODELS), n, n_users, seed)


def generate_dwellings(
    spark: SparkSession,
    base_dir: str,
    n: int = 2_000,
    n_users: int = 10_000,
    top_building: int = 1_000,
    top_apartment: int = 100,
    seed: int = SEED,
) -> DataFrame:
    """n stand-in dwellings of owners 0 to ``n_users``."""
    return generate.dwellings(
        spark, read_table(spark, base_dir, specs.PLACES), n, n_users, top_building, top_apartment, seed
    )


def seed_owner_stores(
    spark: SparkSession, base_dir: str, store_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Generate stand-in stores as large as the given ones and load them: vehicles, then dwellings, then residents.

    Vehicles and dwellings go through the validated append (so key and column
    rules are checked before the load); residents are upserted into the
    keyed store, partitioned by place.
    Returns the unfiltered documents over the seeded stores.
    """
    store_dir = store_dir or new_work_dir(spark, "seeded-stores")
    n_users = _rows(spark, base_dir, specs.RESIDENTS)
    vehicles = load_validated(
        spark,
        generate_vehicles(spark, base_dir, _rows(spark, base_dir, specs.VEHICLES), n_users, seed).select(
            F.lit(0).cast("bigint").alias("intake_id"), "*"
        ),
        f"{store_dir}/vehicles",
        specs.VEHICLES,
        ["licence_plate"],
        "plate",
        f"{store_dir}/_load_vehicles",
    )
    dwellings = load_validated(
        spark,
        generate_dwellings(spark, base_dir, _rows(spark, base_dir, specs.DWELLINGS), n_users, seed=seed).select(
            F.lit(0).cast("bigint").alias("intake_id"), "*"
        ),
        f"{store_dir}/dwellings",
        specs.DWELLINGS,
        list(specs.DWELLINGS.key),
        "key",
        f"{store_dir}/_load_dwellings",
    )
    residents_path = f"{store_dir}/residents"
    upsert_keyed(spark, generate_residents(spark, base_dir, n=n_users, seed=seed), residents_path, specs.RESIDENTS)
    residents = read_keyed(spark, residents_path, specs.RESIDENTS)
    return owners.owner_assets(residents, dwellings, vehicles)


def catalog_pair_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per catalogue pair: owner rows and dwellings placed there, vehicles of that model.

    One row per (kind, parent, child) of the two catalogues, zeros included,
    so unused pairs show up. Counts are aggregated per value before the
    catalogue (broadcast when within the size check) joins them.
    """
    places = place_pairs(read_table(spark, base_dir, specs.PLACES)).select(
        F.col("city_name").alias("parent"), F.col("district").alias("child")
    ).distinct()
    models = model_pairs(read_table(spark, base_dir, specs.CAR_MODELS)).select(
        F.col("brand").alias("parent"), F.col("model").alias("child")
    ).distinct()

    def counts(spec, parent, child, name):
        return (
            read_table(spark, base_dir, spec)
            .groupBy(F.col(parent).alias("parent"), F.col(child).alias("child"))
            .agg(F.count(F.lit(1)).alias(name))
        )

    place_use = (
        broadcast_if_small(places)
        .join(counts(specs.RESIDENTS, "city", "district", "residents"), ["parent", "child"], "left")
        .join(counts(specs.DWELLINGS, "city", "district", "dwellings"), ["parent", "child"], "left")
        .select(F.lit("place").alias("kind"), "parent", "child", "residents", "dwellings", F.lit(0).cast("bigint").alias("vehicles"))
    )
    model_use = (
        broadcast_if_small(models)
        .join(counts(specs.VEHICLES, "brand", "model", "vehicles"), ["parent", "child"], "left")
        .select(
            F.lit("model").alias("kind"),
            "parent",
            "child",
            F.lit(0).cast("bigint").alias("residents"),
            F.lit(0).cast("bigint").alias("dwellings"),
            "vehicles",
        )
    )
    return place_use.unionByName(model_use).na.fill(0, ["residents", "dwellings", "vehicles"])
