"""Approximate answers with stated error bounds, a weighted sample and vehicle linkage.

These trade exactness for a fixed memory and shuffle budget: a HyperLogLog++ sketch per make, a
quantile sketch per severity, Misra-Gries summaries for frequent charge texts and a Bernoulli sample
that keeps every fatality. Vehicle linkage groups crashes that share a VIN into components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions import predicates as P
from crashlens.operators.components import connected_components
from crashlens.operators.skew import join_one_per_key
from crashlens.operators.sketches import frequent_values
from crashlens.operators.versions import current_persons
from crashlens.plans.common import load


def approx_distinct_crashes_by_make(units: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct crashes per make (NULL a group), relative standard deviation ``rsd``."""
    return units.groupBy("VEH_MAKE_ID").agg(
        F.approx_count_distinct("CRASH_ID", rsd).cast("double").alias("crashes_estimate")
    )


def approx_age_quantiles_by_severity(persons: DataFrame, accuracy: int = 10_000, current: bool = False) -> DataFrame:
    """Approximate median and 90th percentile of valid ages (0..120) per injury severity.

    The returned values are ages present in the group, with rank error at most 1/accuracy.
    """
    ages = current_persons(persons, current).where(F.col("PRSN_AGE").between(0, 120))
    quantiles = F.percentile_approx("PRSN_AGE", [0.5, 0.9], accuracy)
    return ages.groupBy("PRSN_INJRY_SEV_ID").agg(quantiles.alias("q")).select(
        "PRSN_INJRY_SEV_ID",
        F.col("q")[0].cast("int").alias("age_p50"),
        F.col("q")[1].cast("int").alias("age_p90"),
    )


def approx_frequent_charges(charges: DataFrame, support: float = 0.01, error: float = 0.0005) -> DataFrame:
    """Normalised charge texts with at least ``support`` of all non-NULL charges, with estimates.

    Every text at or above the support is reported; none below ``support - error`` is; estimates are
    at most ``error`` times the charge count below the truth.
    """
    texts = charges.where(F.col("CHARGE").isNotNull()).select(P.normalise_text("CHARGE").alias("charge_text"))
    found = frequent_values(texts, "charge_text", support, error)
    return found.select(F.col("value").alias("charge_text"), F.col("estimate").alias("estimated_rows"))


def stratified_person_sample(persons: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Every killed person row with weight 1 and a Bernoulli sample of the rest with weight 1/fraction.

    Rows are drawn independently (repeated rows too), by a hash of their file's name and their place
    in it. So ``persons`` must come straight from files, and the same files and seed give the same
    sample however Spark splits them.
    """
    killed = F.coalesce(P.is_killed(), F.lit(False))
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    drawn = F.pmod(place, F.lit(1 << 40)) / F.lit(1 << 40)
    kept = persons.where(killed | (drawn < F.lit(fraction)))
    return kept.withColumn("weight", F.when(killed, F.lit(1.0)).otherwise(F.lit(1.0 / fraction)))


def vin_links(units: DataFrame) -> DataFrame:
    """Crash-to-crash links through shared VINs, as a star per VIN (never all pairs).

    Each crash of a VIN seen in two or more crashes is linked to that VIN's smallest crash id, so the
    link count grows with the number of (VIN, crash) rows, not with their square.
    """
    seen = units.where(P.valid_vin("VIN")).select("VIN", "CRASH_ID").distinct()
    hubs = seen.groupBy("VIN").agg(F.min("CRASH_ID").alias("hub"), F.count(F.lit(1)).alias("n"))
    shared = join_one_per_key(seen, hubs.where(F.col("n") >= 2), "VIN")
    return shared.select(F.col("CRASH_ID").alias("src"), F.col("hub").alias("dst"))


def vehicle_crash_components(units: DataFrame) -> DataFrame:
    """Crashes linked through shared VINs, with the smallest crash id and size of their cluster."""
    components = connected_components(vin_links(units))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return join_one_per_key(components, sizes, "component").select(
        F.col("node").alias("CRASH_ID"),
        F.col("component").alias("component_id"),
        F.col("component_size").cast("long"),
    )


# --- Runners ------------------------------------------------------------------------------------


def run_approx_distinct_crashes_by_make(spark: SparkSession, root: str) -> DataFrame:
    (units,) = load(spark, root, "units")
    return approx_distinct_crashes_by_make(units)


def run_approx_age_quantiles_by_severity(spark: SparkSession, root: str) -> DataFrame:
    (persons,) = load(spark, root, "primary_person")
    return approx_age_quantiles_by_severity(persons)


def run_approx_frequent_charges(spark: SparkSession, root: str) -> DataFrame:
    (charges,) = load(spark, root, "charges")
    return approx_frequent_charges(charges)


def run_stratified_person_sample(spark: SparkSession, root: str) -> DataFrame:
    (persons,) = load(spark, root, "primary_person")
    return stratified_person_sample(persons)


def run_vehicle_crash_components(spark: SparkSession, root: str) -> DataFrame:
    (units,) = load(spark, root, "units")
    return vehicle_crash_components(units)
