"""Learned views of the extract: a driver fatality-risk model and crash profile clusters.

Both are Spark ML pipelines, so feature encoding, training and scoring run as distributed jobs.
Training rows are split by a hash of the crash id, so all persons of a crash fall on the same side
and the held-out score measures generalisation to unseen crashes.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import schema
from crashlens.functions import predicates as P
from crashlens.operators.versions import current_persons, current_units, distinct_rows
from crashlens.plans.common import load, run_folder
from crashlens.plans.worded import crash_summary
from crashlens.sinks.files import read_result, write_result

UNIT_KEY = list(schema.UNIT_KEY)

# Person and own-vehicle attributes known before the outcome; injury counts and death times are
# left out because they encode the outcome itself.
RISK_CATEGORIES = (
    "PRSN_GNDR_ID", "PRSN_AIRBAG_ID", "PRSN_REST_ID", "PRSN_EJCT_ID", "PRSN_HELMET_ID",
    "PRSN_ALC_RSLT_ID", "PRSN_DRG_RSLT_ID", "PRSN_SOL_FL", "DRVR_LIC_TYPE_ID",
    "UNIT_DESC_ID", "VEH_BODY_STYL_ID", "VEH_HNR_FL", "CONTRIB_FACTR_1_ID",
)
RISK_NUMBERS = ("age", "vehicle_age", "age_missing", "vehicle_age_missing")

# Fill values for unknown numbers; the *_missing indicators let the model tell them apart.
_TYPICAL_AGE = 40.0
_TYPICAL_VEHICLE_AGE = 10.0


def driver_features(units: DataFrame, persons: DataFrame, current: bool = False) -> DataFrame:
    """One row per current driver record: attributes, and ``killed`` as 0/1. Without an own unit, its attributes are missing."""
    drivers = current_persons(persons, current).where(F.col("PRSN_TYPE_ID") == "DRIVER")
    vehicles = current_units(units, current).select(
        *UNIT_KEY, "UNIT_DESC_ID", "VEH_BODY_STYL_ID", "VEH_HNR_FL", "CONTRIB_FACTR_1_ID", "VEH_MOD_YEAR", "CRASH_TS"
    )
    joined = drivers.join(vehicles, on=UNIT_KEY, how="left")
    age = F.when(F.col("PRSN_AGE").between(0, 120), F.col("PRSN_AGE").cast("double"))
    crash_year = F.year(P.utc_day("CRASH_TS"))
    vehicle_age = F.when(
        F.col("VEH_MOD_YEAR").between(1900, 2100), (crash_year - F.col("VEH_MOD_YEAR")).cast("double")
    )
    return joined.select(
        *UNIT_KEY,
        "PRSN_NBR",
        *[F.coalesce(F.col(c), F.lit("(null)")).alias(c) for c in RISK_CATEGORIES],
        F.coalesce(age, F.lit(_TYPICAL_AGE)).alias("age"),
        F.coalesce(vehicle_age, F.lit(_TYPICAL_VEHICLE_AGE)).alias("vehicle_age"),
        age.isNull().cast("double").alias("age_missing"),
        vehicle_age.isNull().cast("double").alias("vehicle_age_missing"),
        F.coalesce(P.is_killed(), F.lit(False)).cast("double").alias("killed"),
        (F.pmod(F.xxhash64("CRASH_ID"), F.lit(5)) == 0).alias("held_out"),
    )


def risk_pipeline() -> Pipeline:
    """One-hot encode categories, scale numbers, then a logistic regression."""
    indexed = [f"{c}_ix" for c in RISK_CATEGORIES]
    encoded = [f"{c}_oh" for c in RISK_CATEGORIES]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=list(RISK_CATEGORIES), outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=list(RISK_NUMBERS), outputCol="numbers"),
            StandardScaler(inputCol="numbers", outputCol="numbers_scaled", withMean=True, withStd=True),
            VectorAssembler(inputCols=encoded + ["numbers_scaled"], outputCol="features"),
            LogisticRegression(
                featuresCol="features", labelCol="killed",
                regParam=0.05, elasticNetParam=0.0, maxIter=50,
            ),
        ]
    )


def train_risk_model(features: DataFrame) -> PipelineModel:
    """Fit the pipeline on the rows not held out.

    Deaths are rare, but rows aren't weighted for that: probabilities must stay true to their rate.
    """
    return risk_pipeline().fit(features.where(~F.col("held_out")))


def score_drivers(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Probability of being killed for every driver, with the outcome and the split it belongs to."""
    scored = model.transform(features)
    return scored.select(
        *UNIT_KEY,
        "PRSN_NBR",
        vector_to_array("probability")[1].alias("p_killed"),
        F.col("killed").cast("int").alias("killed"),
        F.when(F.col("held_out"), F.lit("test")).otherwise(F.lit("train")).alias("split"),
    )


def held_out_auc(scores: DataFrame) -> float:
    """Area under the ROC curve on the held-out drivers."""
    test = scores.where(F.col("split") == "test").select(
        F.col("p_killed").alias("rawPrediction"), F.col("killed").cast("double").alias("label")
    )
    return BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(test)


def _written(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written once to the work folder, so that training and scoring read them instead of joining the tables twice."""
    path = run_folder(rows.sparkSession, name)
    write_result(rows, path, "parquet")
    return read_result(rows.sparkSession, path, rows.schema, "parquet")


def fatality_risk_model(units: DataFrame, persons: DataFrame, current: bool = False) -> DataFrame:
    """Train on most crashes and score every driver."""
    features = _written(driver_features(units, persons, current), "driver_features")
    training = features.persist()
    try:
        model = train_risk_model(training)
    finally:
        training.unpersist()
    return score_drivers(model, features)


# --- Crash profile clusters ---------------------------------------------------------------------

PROFILE_FEATURES = (
    "units", "persons", "killed", "charges", "damage_entries",
    "motorcycles", "hit_and_runs", "alcohol_units", "speeding_charges", "injuries",
)


def crash_profiles(units: DataFrame, persons: DataFrame, charges: DataFrame, damages: DataFrame, current: bool = False) -> DataFrame:
    """One row per crash with counts describing its vehicles, persons, charges and damage."""
    summary = crash_summary(units, persons, charges, damages, current)
    cu = current_units(units, current)
    unit_side = cu.groupBy("CRASH_ID").agg(
        F.sum(F.coalesce(P.contains_any_case("VEH_BODY_STYL_ID", "MOTORCYCLE"), F.lit(False)).cast("int")).alias("motorcycles"),
        F.sum((F.col("VEH_HNR_FL") == "Y").cast("int")).alias("hit_and_runs"),
        F.sum(P.any_contains(schema.FACTOR_COLUMNS, "ALCOHOL").cast("int")).alias("alcohol_units"),
        F.sum(F.coalesce(F.col("TOT_INJRY_CNT"), F.lit(0))).alias("injuries"),
    )
    speeding = F.coalesce(P.contains_any_case("CHARGE", "SPEED"), F.lit(False)).cast("int").alias("speeding")
    charge_side = distinct_rows(charges, "CRASH_ID", speeding).groupBy("CRASH_ID").agg(F.sum("speeding").alias("speeding_charges"))
    profiles = summary.join(unit_side, on="CRASH_ID", how="left").join(charge_side, on="CRASH_ID", how="left")
    return profiles.select(
        "CRASH_ID", *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in PROFILE_FEATURES]
    )


def cluster_pipeline(k: int = 6, seed: int = 7) -> Pipeline:
    """log1p-scaled counts, standardised, clustered with k-means."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=[f"{c}_log" for c in PROFILE_FEATURES], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=30),
        ]
    )


def crash_profile_clusters(
    units: DataFrame, persons: DataFrame, charges: DataFrame, damages: DataFrame, k: int = 6, current: bool = False
) -> DataFrame:
    """Assign every crash to one of ``k`` profile clusters; also returns its distance to the centre."""
    profiles = crash_profiles(units, persons, charges, damages, current)
    logged = _written(profiles.select("CRASH_ID", *[F.log1p(c).alias(f"{c}_log") for c in PROFILE_FEATURES]), "crash_profiles")
    training = logged.persist()
    try:
        model = cluster_pipeline(k).fit(training)
    finally:
        training.unpersist()
    assigned = model.transform(logged)
    centres = model.stages[-1].clusterCenters()
    centre_cols = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    distance = F.sqrt(
        F.aggregate(
            F.zip_with(vector_to_array("features"), F.element_at(centre_cols, F.col("cluster") + 1), lambda a, b: (a - b) * (a - b)),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
    )
    return assigned.select("CRASH_ID", F.col("cluster").cast("int").alias("cluster"), distance.alias("distance"))


# --- Runners ------------------------------------------------------------------------------------


def run_fatality_risk_model(spark: SparkSession, root: str) -> DataFrame:
    units, persons = load(spark, root, "units", "primary_person")
    return fatality_risk_model(units, persons)


def run_crash_profile_clusters(spark: SparkSession, root: str) -> DataFrame:
    units, persons, charges, damages = load(spark, root, "units", "primary_person", "charges", "damages")
    return crash_profile_clusters(units, persons, charges, damages)
