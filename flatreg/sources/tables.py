"""Readers for the registry tables.

Every reader declares the table's schema instead of inferring it. Three store
kinds are supported, each as a Spark format plus options:

- files: one Parquet file or folder per table (``read_table``);
- relational: any JDBC database, read in parallel over owner id ranges
  (``read_jdbc``);
- keyed: the owner store, laid out as Parquet partitioned by its partition key
  ``(city, district)`` so that place filters prune whole folders
  (``read_keyed``), or any other Spark data source such as a Cassandra
  connector (``read_format``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatreg.specs import TableSpec


def table_path(base_dir: str, spec: TableSpec) -> str:
    """Path of a table stored as ``<base_dir>/<name>.parquet``."""
    return os.path.join(base_dir, f"{spec.name}.parquet")


def read_table(spark: SparkSession, base_dir: str, spec: TableSpec) -> DataFrame:
    """Read a whole Parquet table with its declared schema, columns in spec order."""
    return spark.read.schema(spec.schema).parquet(table_path(base_dir, spec)).select(*spec.columns)


def read_path(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a Parquet file or folder at ``path`` with the spec's schema."""
    return spark.read.schema(spec.schema).parquet(path).select(*spec.columns)


def read_format(
    spark: SparkSession, spec: TableSpec, fmt: str, options: dict[str, str]
) -> DataFrame:
    """Read any Spark data source (e.g. a Cassandra connector) with the spec's schema."""
    reader = spark.read.format(fmt).options(**options)
    if not fmt.endswith("cassandra"):
        reader = reader.schema(spec.schema)
    df = reader.load()
    return df.select(*[F.col(f.name).cast(f.dataType) for f in spec.schema.fields])


def read_jdbc(
    spark: SparkSession,
    spec: TableSpec,
    url: str,
    table: str | None = None,
    *,
    driver: str | None = None,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a relational table over JDBC, optionally in parallel over ranges of a column.

    With ``partition_column``, Spark issues ``num_partitions`` range queries.
    The first range also takes NULLs and values below ``lower_bound`` and the
    last takes values at or above ``upper_bound``, so the union of the ranges
    is every row exactly once; the bounds only shape the split.
    """
    opts = {"url": url, "dbtable": table or spec.name, "fetchsize": str(fetch_size)}
    if driver:
        opts["driver"] = driver
    opts.update(properties or {})
    if partition_column:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("partition_column needs lower_bound, upper_bound and num_partitions")
        opts.update(
            partitionColumn=partition_column,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
            numPartitions=str(num_partitions),
        )
    df = spark.read.format("jdbc").options(**opts).load()
    # JDBC reports upper-case names on some databases; map back to the spec.
    by_lower = {c.lower(): c for c in df.columns}
    return df.select(
        *[F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in spec.schema.fields]
    )


def read_keyed(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a keyed store written by ``sinks.tables.write_keyed``.

    The store is Parquet partitioned by the spec's leading key columns (the
    partition key). The declared schema keeps text partition values such as
    ``'007'`` as text, and the columns come back in spec order.
    """
    return (
        spark.read.option("basePath", path)
        .schema(spec.schema)
        .parquet(path)
        .select(*spec.columns)
    )


def split_ranges(
    df: DataFrame, column: str, lower_bound: int, upper_bound: int, num_ranges: int
) -> list[DataFrame]:
    """Split a DataFrame into ``num_ranges`` disjoint slices over ranges of ``column``.

    The same rule as a parallel JDBC read: the first slice also takes NULLs
    and values below the lower bound, the last takes everything at or above
    its start. Each slice is a filter, so on Parquet each reaches the scan as a
    pushed range predicate.
    """
    if num_ranges < 1 or upper_bound < lower_bound:
        raise ValueError("need num_ranges >= 1 and upper_bound >= lower_bound")
    step = max((upper_bound - lower_bound) // num_ranges, 1)
    starts = [lower_bound + i * step for i in range(num_ranges)]
    c = F.col(column)
    slices = []
    for i, start in enumerate(starts):
        conds = []
        if i > 0:
            conds.append(c >= F.lit(start))
        if i < num_ranges - 1:
            conds.append(c < F.lit(starts[i + 1]))
        pred = conds[0] if conds else F.lit(True)
        for extra in conds[1:]:
            pred = pred & extra
        if i == 0:
            pred = pred | c.isNull()
        slices.append(df.filter(pred))
    return slices
