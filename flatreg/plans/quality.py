"""Data quality jobs over the stores and the intake feeds.

Key checks, rule summaries, resent rows, postcode and plate anomalies, and
arrival statistics of the daily resident batches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatreg import specs
from flatreg.functions.time import late_micros, utc_day
from flatreg.operators.checks import key_repeats_against, repeated_keys, rule_summary
from flatreg.sources.tables import read_table


def resident_key_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Owner store keys (city, district, user_national_id) held by more than one row."""
    residents = read_table(spark, base_dir, specs.RESIDENTS)
    return repeated_keys(residents, specs.RESIDENTS.key)


def resident_key_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """(batch, key) pairs with two or more distinct rows inside one daily batch."""
    batches = read_table(spark, base_dir, specs.RESIDENT_BATCHES)
    group = ["batch_id", *specs.RESIDENTS.key]
    keyed = batches.filter(
        F.col("city").isNotNull() & F.col("district").isNotNull() & F.col("user_national_id").isNotNull()
    )
    per_row = keyed.groupBy(*batches.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_row.groupBy(*group)
        .agg(F.count(F.lit(1)).alias("distinct_rows"), F.sum("_copies").alias("copies"))
        .filter(F.col("distinct_rows") >= 2)
    )


def vehicle_plate_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intake plates repeated within the feed or already present in vehicles."""
    vehicles = read_table(spark, base_dir, specs.VEHICLES)
    intake = read_table(spark, base_dir, specs.VEHICLE_INTAKE)
    return key_repeats_against(intake, vehicles, ["licence_plate"], "intake_rows", "in_vehicles")


def dwelling_key_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intake dwelling keys repeated within the feed or already present in dwellings."""
    dwellings = read_table(spark, base_dir, specs.DWELLINGS)
    intake = read_table(spark, base_dir, specs.DWELLING_INTAKE)
    return key_repeats_against(intake, dwellings, list(specs.DWELLINGS.key), "intake_rows", "in_dwellings")


def intake_rule_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct intake and batch rows breaking a null or length rule, per table and column."""
    parts = [
        rule_summary(read_table(spark, base_dir, spec), spec, spec.name)
        for spec in (specs.VEHICLE_INTAKE, specs.DWELLING_INTAKE, specs.RESIDENT_BATCHES)
    ]
    return reduce(DataFrame.unionByName, parts)


def _resent(df: DataFrame, feed: str) -> DataFrame:
    return (
        df.groupBy("intake_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("received_at").alias("first_received_at"))
        .filter(F.col("copies") >= 2)
        .select(F.lit(feed).alias("feed"), "intake_id", "copies", "first_received_at")
    )


def resent_intake_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intake rows received two or more times, per feed, with the first arrival."""
    return _resent(read_table(spark, base_dir, specs.VEHICLE_INTAKE), "vehicle").unionByName(
        _resent(read_table(spark, base_dir, specs.DWELLING_INTAKE), "dwelling")
    )


def postcode_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Owner rows whose postcode is present but not exactly five ASCII digits."""
    residents = read_table(spark, base_dir, specs.RESIDENTS)
    five_digits = (F.char_length("postcode") == 5) & (F.regexp_replace("postcode", "[0-9]", "") == "")
    return residents.filter(F.col("postcode").isNotNull() & ~five_digits).select(
        "city", "district", "user_national_id", "postcode"
    )


def normal_plate(col: str = "licence_plate"):
    """Plate without any white space, upper-cased."""
    return F.upper(F.regexp_replace(F.col(col), r"(?U)\s", ""))


def plate_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normal plate forms written in two or more ways across vehicles and the intake."""
    vehicles = read_table(spark, base_dir, specs.VEHICLES)
    intake = read_table(spark, base_dir, specs.VEHICLE_INTAKE).distinct()
    plates = vehicles.select("licence_plate", F.lit(1).alias("_v"), F.lit(0).alias("_i")).unionByName(
        intake.select("licence_plate", F.lit(0).alias("_v"), F.lit(1).alias("_i"))
    ).filter(F.col("licence_plate").isNotNull())
    per_text = plates.groupBy("licence_plate").agg(F.sum("_v").alias("_v"), F.sum("_i").alias("_i"))
    return (
        per_text.groupBy(normal_plate().alias("normal_plate"))
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.sum("_v").cast("bigint").alias("vehicle_rows"),
            F.sum("_i").cast("bigint").alias("intake_rows"),
        )
        .filter(F.col("variants") >= 2)
    )


def late_resident_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch rows ingested at or after the end of their batch's UTC day, with the delay."""
    batches = read_table(spark, base_dir, specs.RESIDENT_BATCHES)
    late = late_micros(F.col("ingested_at"), F.col("batch_id"))
    return batches.filter(late >= 0).select(
        "batch_id",
        "ingested_at",
        "city",
        "district",
        "user_national_id",
        F.floor(late / 1_000_000).cast("bigint").alias("late_by_seconds"),
    )


def batch_arrival_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per daily batch: rows, distinct rows, late rows, first and last ingestion time."""
    batches = read_table(spark, base_dir, specs.RESIDENT_BATCHES)
    per_row = batches.groupBy(*batches.columns).agg(F.count(F.lit(1)).alias("_n"))
    is_late = (late_micros(F.col("ingested_at"), F.col("batch_id")) >= 0).cast("bigint")
    return per_row.groupBy("batch_id").agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.col("_n") * is_late).alias("late_rows"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def _per_day(df: DataFrame, feed: str) -> DataFrame:
    per_id = df.groupBy(utc_day(F.col("received_at")).alias("day"), "intake_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_id.groupBy("day").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("intake_ids")
    ).select(F.lit(feed).alias("feed"), "day", "rows", "intake_ids")


def intake_counts_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and distinct intake ids per feed and UTC day of arrival."""
    return _per_day(read_table(spark, base_dir, specs.VEHICLE_INTAKE), "vehicle").unionByName(
        _per_day(read_table(spark, base_dir, specs.DWELLING_INTAKE), "dwelling")
    )
