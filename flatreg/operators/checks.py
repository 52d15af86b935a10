"""Constraint checks: repeated keys and column rules, as reports.

Files and tables that Spark's JDBC writer creates carry no keys, so the
stores' declared rules (primary keys, NOT NULL, VARCHAR(255)) run as checks
before a load. Every check is a set operation; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatreg.specs import TableSpec


def all_not_null(cols: Sequence[str]) -> Column:
    pred = F.lit(True)
    for c in cols:
        pred = pred & F.col(c).isNotNull()
    return pred


def repeated_keys(df: DataFrame, key: Sequence[str], count_name: str = "rows") -> DataFrame:
    """Keys carried by two or more rows of ``df``, with how many."""
    return (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias(count_name))
        .filter(F.col(count_name) > 1)
    )


def key_repeats_against(
    batch: DataFrame, existing: DataFrame, key: Sequence[str], batch_rows: str, in_existing: str
) -> DataFrame:
    """Keys repeated within a batch (distinct rows, non-null key) or already in ``existing``.

    ``batch_rows`` counts distinct batch rows with the key; ``in_existing``
    says whether ``existing`` holds it. Both sides are aggregated to one row
    per key before the join, so a hot key meets itself once.
    """
    rows = (
        batch.distinct()
        .filter(all_not_null(key))
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias(batch_rows))
    )
    present = existing.select(*key).filter(all_not_null(key)).distinct().withColumn(in_existing, F.lit(True))
    return (
        rows.join(present, list(key), "left")
        .withColumn(in_existing, F.coalesce(F.col(in_existing), F.lit(False)))
        .filter((F.col(batch_rows) >= 2) | F.col(in_existing))
    )


def rule_breaks(df: DataFrame, spec: TableSpec, table_name: str | None = None) -> DataFrame:
    """One row per (distinct row, broken rule): ``column_name``, ``rule`` ('null' or 'too_long').

    Rules come from the spec: required columns must not be null, limited text
    columns must not exceed their length in Unicode characters.
    """
    hits = [
        F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"), F.lit("null").alias("rule")))
        for c in spec.required
    ] + [
        F.when(
            F.char_length(F.col(c)) > n,
            F.struct(F.lit(c).alias("column_name"), F.lit("too_long").alias("rule")),
        )
        for c, n in spec.max_length.items()
    ]
    out = df.distinct().select(F.explode(F.array_compact(F.array(*hits))).alias("h")).select("h.*")
    if table_name is not None:
        out = out.select(F.lit(table_name).alias("table_name"), "*")
    return out


def rule_summary(df: DataFrame, spec: TableSpec, table_name: str) -> DataFrame:
    """Distinct rows breaking each rule of the spec, per (table, column, rule)."""
    return (
        rule_breaks(df, spec, table_name)
        .groupBy("table_name", "column_name", "rule")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
