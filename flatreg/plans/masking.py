"""A test copy of the stores without real ids, names, addresses, streets or plates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatreg import specs
from flatreg.session import new_work_dir
from flatreg.sources.tables import read_table, table_path

ROUNDS = 4
#: Ids are mixed in two halves of at least this many bits.
LEAST_BITS = 16

COPY_COLUMNS = (
    "source", "national_id", "city", "district", "user_name", "postcode", "user_address", "street",
    "building_number", "apartment_number", "licence_plate", "brand", "model", "production_year",
)


def masked_text(column: str, secret: str, *also: str) -> Column:
    """A digest in place of a text: equal for equal texts (and equal columns `also`), null for null."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (*also, column)]
    return F.when(F.col(column).isNotNull(), F.substring(F.sha2(F.concat_ws("\n", F.lit(secret), F.lit(column), *parts), 256), 1, 32))


def masked_id(column: str, secret: str, lowest: int, highest: int) -> Column:
    """Another id for each id from `lowest` to `highest`, one to one, and outside this range.

    The distance from `lowest` is split in two halves of bits, and in turn each is
    changed by a digest of the other; every such step can be undone, so no two ids meet.
    """
    half = max(LEAST_BITS, ((highest - lowest).bit_length() + 1) // 2)
    ids = 1 << 2 * half
    first = highest + 1 if highest + ids < 1 << 63 else lowest - ids
    if first < -(1 << 63):
        raise ValueError(f"ids from {lowest} to {highest} leave no room for as many others")
    cut = F.lit((1 << half) - 1)
    distance = F.col(column) - F.lit(lowest)
    left, right = F.shiftright(distance, half), distance.bitwiseAND(cut)
    for i in range(ROUNDS):
        digest = F.sha2(F.concat_ws("\n", F.lit(secret), F.lit(str(i)), right.cast("string")), 256)
        left, right = right, left.bitwiseXOR(F.conv(F.substring(digest, 1, 15), 16, 10).cast("long").bitwiseAND(cut))
    return F.lit(first) + F.shiftleft(left, half) + right


def masked_registry_copy(spark: SparkSession, base_dir: str, secret: str = "flatreg", copy_dir: str | None = None) -> DataFrame:
    """Copy the three stores with masked values to `copy_dir`, and return the rows of all three.

    The copy has the stores' own columns, so every job runs on it. Ids, plates and streets are replaced one to one,
    and ids alike in all stores, so joins, filters and skew stay as they are. Names and addresses are
    digests that differ from owner to owner. Everyone who knows the secret can repeat the copy: choose your own
    for data that leaves the house.
    """
    copy_dir = copy_dir or new_work_dir(spark, "masked-copy")
    stores = [(specs.RESIDENTS, "user_national_id"), (specs.DWELLINGS, "owner_national_id"), (specs.VEHICLES, "owner_national_id")]
    ids = reduce(DataFrame.union, [read_table(spark, base_dir, spec).select(F.col(id_column).alias("id")) for spec, id_column in stores])
    lowest, highest = ids.agg(F.min("id"), F.max("id")).first()

    copies = []
    for spec, id_column in stores:
        table = read_table(spark, base_dir, spec)
        masks = {c: masked_text(c, secret) for c in ("licence_plate", "street") if c in table.columns}
        masks |= {c: masked_text(c, secret, id_column) for c in ("user_name", "user_address") if c in table.columns}
        if lowest is not None:
            masks[id_column] = masked_id(id_column, secret, lowest, highest)
        table.withColumns(masks).write.mode("overwrite").parquet(table_path(copy_dir, spec))
        copies.append(read_table(spark, copy_dir, spec).withColumnRenamed(id_column, "national_id").withColumn("source", F.lit(spec.name)))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), copies)
    return rows.select(*COPY_COLUMNS)
