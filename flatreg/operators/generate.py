"""Reproducible stand-in tables, generated on the executors.

Every value is a pure function of ``(seed, column tag, row id)`` through a
64-bit hash, so the rows do not depend on partitioning, and the same seed and
parameters give the same rows on any cluster. Catalogue draws are two-stage:
a uniform parent (city, brand), then a uniform child of that parent, so a
brand with 2 models is as likely as one with 33. The catalogues are fixed in
size and are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatreg.functions.sizing import BROADCAST_ROW_LIMIT
from flatreg.sources.catalogs import flatten_catalog

# Word lists for stand-in names and addresses (made up for generated data).
FIRST_NAMES = ["Ayla", "Baran", "Cemre", "Deniz", "Ece", "Emir", "Gül", "Kaan", "Leyla", "Mert",
               "Nehir", "Oğuz", "Pınar", "Rüzgar", "Selin", "Tolga", "Umut", "Yağmur", "Zeynep", "İlker"]
LAST_NAMES = ["Akın", "Bulut", "Çelik", "Doğan", "Erdem", "Güneş", "Işık", "Kaya", "Koç", "Özkan",
              "Polat", "Sarı", "Şahin", "Tekin", "Uysal", "Yıldız"]
STREET_WORDS = ["Çınar", "Lale", "Menekşe", "Papatya", "Zambak", "Güneşli", "Karanfil", "Meşe",
                "Ihlamur", "Söğüt", "Nergis", "Yasemin"]
STREET_KINDS = ["Sokak", "Cadde", "Bulvar", "Yolu"]
PLATE_LETTERS = "ABCDEFGHJKLMNPRSTUVYZ"
# Production dates are drawn from this many days after the first one.
FIRST_DATE = "1995-01-01"
DATE_SPAN_DAYS = 11_000


def draw(seed: int, tag: str, id_col: str = "id") -> Column:
    """A non-negative 63-bit value determined by (seed, tag, id)."""
    return F.abs(F.xxhash64(F.lit(seed), F.lit(tag), F.col(id_col)) % F.lit(2**62))


def pick_below(seed: int, tag: str, n: Column | int, id_col: str = "id") -> Column:
    """Uniform integer in ``0..n-1``."""
    return F.pmod(draw(seed, tag, id_col), n if isinstance(n, Column) else F.lit(n))


def element(words: list[str], seed: int, tag: str, id_col: str = "id") -> Column:
    arr = F.array(*[F.lit(w) for w in words])
    return F.element_at(arr, (pick_below(seed, tag, len(words), id_col) + 1).cast("int"))


def pick_from_catalog(
    draws: DataFrame,
    catalog: DataFrame,
    parent: str,
    children: str,
    seed: int,
    tag: str,
    out_parent: str,
    out_child: str,
    id_col: str = "id",
) -> DataFrame:
    """Add a two-stage catalogue draw (uniform parent, then uniform child) to each row.

    Parents are ordered by code point and numbered; each row hashes to a
    parent number and then to a position in that parent's list. The numbered
    catalogue is broadcast when its row count is within the broadcast bound.
    """
    # Only parents with children are numbered, so draws below the parent
    # count land on a parent that has a child to draw.
    numbered = (
        flatten_catalog(
            catalog.filter(F.size(children) > 0),
            parent,
            children,
            parent_position="_p",
            child="_child",
            child_position="_c",
            child_count="_cn",
        )
        .select("_p", F.col(parent).alias("_parent"), "_c", "_child", "_cn")
    )
    # One job fetches the numbered catalogue when it is within the broadcast
    # bound; the parent count and both lookups then come from those rows.
    rows = numbered.limit(BROADCAST_ROW_LIMIT + 1).collect()
    if not rows:
        raise ValueError("catalogue has no parent with children")
    if len(rows) <= BROADCAST_ROW_LIMIT:
        numbered = F.broadcast(draws.sparkSession.createDataFrame(rows, numbered.schema))
        n_parents = len({r._p for r in rows})
    else:
        n_parents = numbered.select("_p").distinct().count()
    parents = numbered.select("_p", "_cn").distinct()
    with_parent = draws.withColumn("_p", pick_below(seed, f"{tag}:parent", n_parents, id_col).cast("int"))
    with_parent = with_parent.join(parents, "_p")
    with_child = with_parent.withColumn(
        "_c", pick_below(seed, f"{tag}:child", F.col("_cn"), id_col).cast("int")
    )
    return (
        with_child.join(numbered.drop("_cn"), ["_p", "_c"])
        .withColumnRenamed("_parent", out_parent)
        .withColumnRenamed("_child", out_child)
        .drop("_p", "_c", "_cn")
    )


def pick_places(spark: SparkSession, places: DataFrame, n: int, seed: int) -> DataFrame:
    """n draws of (city, district): draw_id, city, district."""
    draws = spark.range(n).withColumnRenamed("id", "draw_id")
    picked = pick_from_catalog(draws, places, "city_name", "districts", seed, "place", "city", "district", "draw_id")
    return picked.select("draw_id", "city", "district")


def pick_models(spark: SparkSession, car_models: DataFrame, n: int, seed: int) -> DataFrame:
    """n draws of (brand, model): draw_id, brand, model."""
    draws = spark.range(n).withColumnRenamed("id", "draw_id")
    picked = pick_from_catalog(draws, car_models, "brand", "models", seed, "model", "brand", "model", "draw_id")
    return picked.select("draw_id", "brand", "model")


def residents(spark: SparkSession, places: DataFrame, n: int = 10_000, seed: int = 42) -> DataFrame:
    """n stand-in owner rows with ids 0..n-1 and a catalogue place."""
    base = spark.range(n)
    placed = pick_from_catalog(base, places, "city_name", "districts", seed, "resident_place", "city", "district")
    name = F.concat_ws(" ", element(FIRST_NAMES, seed, "first"), element(LAST_NAMES, seed, "last"))
    postcode = F.lpad(pick_below(seed, "postcode", 100_000).cast("string"), 5, "0")
    address = F.concat_ws(
        " ",
        element(STREET_WORDS, seed, "addr_street"),
        element(STREET_KINDS, seed, "addr_kind"),
        F.concat(F.lit("No:"), (pick_below(seed, "addr_no", 200) + 1).cast("string")),
    )
    return placed.select(
        "city",
        "district",
        F.col("id").alias("user_national_id"),
        name.alias("user_name"),
        postcode.alias("postcode"),
        address.alias("user_address"),
    )


def vehicles(
    spark: SparkSession, car_models: DataFrame, n: int = 3_000, n_users: int = 10_000, seed: int = 42,
    first_id: int = 0,
) -> DataFrame:
    """n stand-in vehicles; plates carry the row id, so they are unique."""
    base = spark.range(first_id, first_id + n)
    modelled = pick_from_catalog(base, car_models, "brand", "models", seed, "vehicle_model", "brand", "model")
    letters = F.concat(
        *[
            F.substring(F.lit(PLATE_LETTERS), (pick_below(seed, f"plate{i}", len(PLATE_LETTERS)) + 1).cast("int"), 1)
            for i in range(3)
        ]
    )
    plate = F.concat_ws(
        " ", F.lpad((pick_below(seed, "plate_region", 81) + 1).cast("string"), 2, "0"), letters, F.col("id").cast("string")
    )
    made = F.date_add(F.lit(FIRST_DATE).cast("date"), pick_below(seed, "made", DATE_SPAN_DAYS).cast("int"))
    return modelled.select(
        plate.alias("licence_plate"),
        "brand",
        "model",
        made.alias("production_year"),
        pick_below(seed, "vehicle_owner", n_users + 1).alias("owner_national_id"),
    )


def dwellings(
    spark: SparkSession,
    places: DataFrame,
    n: int = 2_000,
    n_users: int = 10_000,
    top_building: int = 1_000,
    top_apartment: int = 100,
    seed: int = 42,
    first_id: int = 0,
) -> DataFrame:
    """n stand-in dwellings; streets carry the row id, so the five-column key is unique."""
    base = spark.range(first_id, first_id + n)
    placed = pick_from_catalog(base, places, "city_name", "districts", seed, "dwelling_place", "city", "district")
    street = F.concat_ws(
        " ", element(STREET_WORDS, seed, "street"), element(STREET_KINDS, seed, "street_kind"), F.col("id").cast("string")
    )
    return placed.select(
        "city",
        "district",
        street.alias("street"),
        pick_below(seed, "building", top_building + 1).cast("int").alias("building_number"),
        pick_below(seed, "apartment", top_apartment + 1).cast("int").alias("apartment_number"),
        pick_below(seed, "dwelling_owner", n_users + 1).alias("owner_national_id"),
    )
