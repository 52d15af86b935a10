"""Two-level catalogues: parent -> list of children (cities -> districts, brands -> models).

A catalogue is small and fixed in size. It arrives either as a table with a
list column, or as one JSON array spread over many lines. Both readers return
the same two-column frame; ``flatten_catalog`` turns it into one row per
(parent, child) with positions, the form that samplers and membership checks
join against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_json_catalog(
    spark: SparkSession, path: str, parent: str, children: str
) -> DataFrame:
    """Read a catalogue stored as one JSON array of ``{parent, [children]}`` objects."""
    schema = T.ArrayType(
        T.StructType(
            [
                T.StructField(parent, T.StringType()),
                T.StructField(children, T.ArrayType(T.StringType())),
            ]
        )
    )
    return (
        spark.read.text(path, wholetext=True)
        .select(F.explode(F.from_json("value", schema)).alias("e"))
        .select(f"e.{parent}", f"e.{children}")
    )


def flatten_catalog(
    catalog: DataFrame,
    parent: str,
    children: str,
    *,
    parent_position: str,
    child: str,
    child_position: str,
    child_count: str,
) -> DataFrame:
    """One row per (catalogue row, element of its list), with positions.

    ``parent_position`` is the 0-based rank of the parent in code point
    order; ``child_position`` is the element's 0-based position in the list as
    stored; ``child_count`` is the list's length. Empty lists give no rows.

    The catalogue is tiny (fixed size), so the rank window over it runs in one
    task by design.
    """
    ranked = catalog.withColumn(
        parent_position,
        (F.dense_rank().over(Window.orderBy(F.col(parent).cast("binary"))) - 1).cast("int"),
    )
    return ranked.select(
        parent_position,
        parent,
        F.posexplode(children).alias(child_position, child),
        F.size(children).cast("int").alias(child_count),
    ).select(
        parent_position,
        parent,
        F.col(child_position).cast("int").alias(child_position),
        child,
        child_count,
    )


def place_pairs(places: DataFrame) -> DataFrame:
    """Flatten the city -> districts catalogue."""
    return flatten_catalog(
        places,
        "city_name",
        "districts",
        parent_position="city_position",
        child="district",
        child_position="district_position",
        child_count="district_count",
    )


def model_pairs(car_models: DataFrame) -> DataFrame:
    """Flatten the brand -> models catalogue."""
    return flatten_catalog(
        car_models,
        "brand",
        "models",
        parent_position="brand_position",
        child="model",
        child_position="model_position",
        child_count="model_count",
    )
