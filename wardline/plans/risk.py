"""Readmission risk of encounters, by logistic regression on what is known at discharge.

Patients, not encounters, are dealt to training and held-out rows, so that no patient is in both. All
features come from the visit itself, from earlier visits, or from an assessment up to the discharge.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.functions.parse import parse_flag
from wardline.functions.text import clean_key
from wardline.operators.enrich import completed_years
from wardline.operators.select import first_per_group
from wardline.plans import specs
from wardline.plans.silver import latest
from wardline.sources.extracts import Extracts, read_table

#: One patient in so many is held out.
HELD_OUT = 5
CATEGORIES = ("visit_type", "department", "admission_type", "diagnosis_group", "gender", "discharged_to", "lives_alone")
NUMBERS = ("age", "stay_days", "diagnoses", "chronic_diagnoses", "visits_before", "admissions_before",
           "prior_admissions", "chronic_conditions", "mobility_score")


def earlier_visits(visits: DataFrame, days: int = 365) -> DataFrame:
    """``visits`` with the patient's visits and admissions in the ``days`` before the visit date.

    Counted from totals per patient and day, so that a busy patient gives no more rows to sort than days.
    """
    daily = visits.where("patient_id is not null and visit_date is not null").groupBy("patient_id", "visit_date").agg(
        F.count(F.lit(1)).alias("all"), F.count_if(F.col("visit_type").startswith("INPATIENT")).alias("inpatient"))
    before = Window.partitionBy("patient_id").orderBy(F.unix_date("visit_date")).rangeBetween(-days, -1)
    totals = daily.select("patient_id", "visit_date", F.sum("all").over(before).alias("visits_before"),
                          F.sum("inpatient").over(before).alias("admissions_before"))
    return visits.join(totals, ["patient_id", "visit_date"], "left")


def encounter_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per encounter: ids, the delivered readmission flag as ``readmitted`` (null if unknown), and features."""
    x = Extracts(spark, source_dir)
    visits = latest(x.encounters, specs.ENCOUNTERS, fills=False).select(
        "encounter_id", F.nullif("patient_id", F.lit("")).alias("patient_id"), "visit_date",
        *[F.upper(c).alias(c) for c in ("visit_type", "department", "admission_type")],
        F.substring("diagnosis_code", 1, 3).alias("diagnosis_group"),
        F.greatest("visit_date", F.coalesce("discharge_date", "visit_date")).alias("left_on"),
        parse_flag("readmitted_flag").alias("readmitted"))
    patients = latest(x.patients, specs.PATIENTS, fills=False).select("patient_id", "dob", F.upper(F.substring("gender", 1, 1)).alias("gender"))
    diagnoses = x.diagnoses.select(
        clean_key("encounter_id").alias("encounter_id"), clean_key("diagnosis_code").alias("code"), parse_flag("chronic_flag").alias("chronic")
    ).groupBy("encounter_id", "code").agg(F.bool_or("chronic").alias("chronic")).groupBy("encounter_id").agg(
        F.count("code").alias("diagnoses"), F.count_if("chronic").alias("chronic_diagnoses"))
    # an assessment after the discharge would tell what the model is to foresee
    assessed = read_table(spark, source_dir, "discharge_assessments").join(visits.select("encounter_id", "left_on"), "encounter_id")
    assessed = first_per_group(assessed.where("assessed_on <= left_on"), ["encounter_id"], [F.desc("assessed_on"), F.col("assessment_id")]).select(
        "encounter_id", "prior_admissions", "chronic_conditions", "mobility_score", F.lower("discharged_to").alias("discharged_to"),
        F.col("lives_alone").cast("string").alias("lives_alone"))
    rows = earlier_visits(visits).join(patients, "patient_id", "left").join(diagnoses, "encounter_id", "left").join(
        assessed, "encounter_id", "left")
    return rows.withColumns({
        "age": completed_years(F.col("dob"), F.col("visit_date")), "stay_days": F.datediff("left_on", "visit_date")}).select(
        "encounter_id", "patient_id", "readmitted", *[F.coalesce(c, F.lit("unknown")).alias(c) for c in CATEGORIES],
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMBERS],
        # unknown numbers count as zero, and a category tells them apart from real zeros
        F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in ("age", "mobility_score", "prior_admissions")]).alias("missing"))


def readmission_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every encounter with its predicted ``risk`` of readmission (0 to 1), highest first in ``risk_decile`` 1.

    Trained on encounters with a known flag of the patients that aren't ``held_out``; an encounter without
    a patient is held out. Deciles are cut at approximate quantiles of all risks.
    """
    patient = F.pmod(F.xxhash64("patient_id"), F.lit(HELD_OUT)) == 0
    rows = encounter_features(spark, source_dir).withColumn("held_out", patient | F.col("patient_id").isNull())
    known = rows.where("not held_out and readmitted is not null").withColumn("label", F.col("readmitted").cast("double"))
    categories = [*CATEGORIES, "missing"]
    pipeline = Pipeline(stages=[
        FeatureHasher(inputCols=categories, outputCol="hashed", numFeatures=1 << 12),
        VectorAssembler(inputCols=list(NUMBERS), outputCol="numbers"),
        StandardScaler(inputCol="numbers", outputCol="scaled", withMean=True),
        VectorAssembler(inputCols=["hashed", "scaled"], outputCol="features"),
        LogisticRegression(regParam=0.05, maxIter=50, standardization=False)])
    if known.select("label").distinct().count() < 2:
        scored = rows.withColumn("risk", F.lit(None).cast("double"))  # nothing to tell apart
    else:
        scored = pipeline.fit(known).transform(rows).withColumn("risk", vector_to_array("probability")[1])
    cuts = scored.agg(F.percentile_approx("risk", [k / 10 for k in range(9, 0, -1)], 10_000)).first()[0] or []
    decile = F.when(F.col("risk").isNotNull(), sum((F.col("risk") <= F.lit(cut)).cast("int") for cut in cuts) + F.lit(1))
    return scored.select("encounter_id", "patient_id", "held_out", "readmitted", "risk", decile.alias("risk_decile"))
