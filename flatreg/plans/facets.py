"""Facets of a request's documents: what a search page lists beside the hits, with counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatreg import specs
from flatreg.operators import owners
from flatreg.sources.tables import read_table

KEY = owners.OWNER_KEY


def _values(table: DataFrame, side: str, **fields: Column) -> DataFrame:
    """Rows of each owner id with each value of the fields: (id, side, field, value, n)."""
    pairs = F.explode(F.array(*[F.struct(F.lit(name).alias("field"), column.alias("value")) for name, column in fields.items()]))
    return table.select(KEY, F.lit(side).alias("side"), pairs.alias("pair")).select(KEY, "side", "pair.*").groupBy(KEY, "side", "field", "value").agg(F.count(F.lit(1)).alias("n"))


def index_facets(spark: SparkSession, base_dir: str, city_names: str | None = None, district_names: str | None = None) -> DataFrame:
    """Per field and value: documents, and the distinct owners, dwellings and vehicles among them.

    No document is built. The documents of an owner id are its owner rows x dwellings x vehicles, so
    one with n dwellings in a city has n x owner rows x vehicles documents there. Every dwelling and
    vehicle has one owner, so their distinct counts add up over owners.
    """
    found = owners.owner_view(owners.filter_owners(read_table(spark, base_dir, specs.RESIDENTS), city_names, district_names))
    dwellings, vehicles = read_table(spark, base_dir, specs.DWELLINGS), read_table(spark, base_dir, specs.VEHICLES)
    totals = owners.key_counts(KEY, owner=found, dwelling=dwellings, vehicle=vehicles).filter("owner > 0 AND dwelling > 0 AND vehicle > 0")
    year = F.lpad(F.year("production_year").cast("string"), 4, "0")
    values = [
        _values(found, "owner", owner_city=F.col("owner_city"), owner_district=F.col("owner_district")),
        _values(dwellings, "dwelling", city=F.col("city"), district=F.col("district")),
        _values(vehicles, "vehicle", brand=F.col("brand"), model=F.col("model"), production_year=year),
    ]
    having = lambda side: F.when(F.col("side") == side, F.col("n")).otherwise(F.col(side))
    return (
        reduce(DataFrame.unionByName, values)
        .join(totals, KEY)
        .groupBy("field", "value")
        .agg(
            F.sum(having("owner") * having("dwelling") * having("vehicle")).alias("documents"),
            F.count(F.lit(1)).alias("owners"),
            F.sum(having("dwelling")).alias("dwellings"),
            F.sum(having("vehicle")).alias("vehicles"),
        )
    )
