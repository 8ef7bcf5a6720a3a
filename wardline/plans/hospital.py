"""Hospital jobs over a folder of landed extracts.

Each function takes ``(spark, source_dir)``, where ``source_dir`` holds one
Parquet folder per extract (``patients.parquet`` ...), and returns a
DataFrame. Nothing is evaluated until the caller acts on the result, apart
from the small counting jobs that pin surrogate keys.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardline.plans import dashboards as dash
from wardline.plans.gold import GoldBuild
from wardline.plans.star import Star
from wardline.sources.extracts import Extracts


#: Spark setting with the folder of published gold tables that dashboards read; without it, they derive what they need.
GOLD_SETTING = "spark.wardline.gold.dir"


def star_of(spark: SparkSession, source_dir: str) -> Star:
    return Star(Extracts(spark, source_dir))


def dashboard_star(spark: SparkSession, source_dir: str) -> Star:
    """The star schema that dashboards read: published tables where the session names them."""
    folder = spark.conf.get(GOLD_SETTING, None)
    return GoldBuild(spark, folder).star(Extracts(spark, source_dir)) if folder else star_of(spark, source_dir)


# ---- gold tables --------------------------------------------------------------


def dim_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_of(spark, source_dir).dim_patient


def dim_provider(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_of(spark, source_dir).dim_provider


def dim_diagnosis(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_of(spark, source_dir).dim_diagnosis


def dim_procedure(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_of(spark, source_dir).dim_procedure


def dim_medication(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_of(spark, source_dir).dim_medication


def fact_encounter(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_of(spark, source_dir).fact_encounter


def fact_billing(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_of(spark, source_dir).fact_billing


def fact_lab_test(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_of(spark, source_dir).fact_lab_test


def fact_denial(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_of(spark, source_dir).fact_denial


def current_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    star = star_of(spark, source_dir)
    return star.dim_patient.where("is_current").select("patient_key", "patient_id", "insurance_type", "phone", "valid_from")


# ---- dashboards ---------------------------------------------------------------


def over_extracts(metric: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """The dashboard query as a job over landed extracts; its own parameters are passed by name."""

    def job(spark: SparkSession, source_dir: str, **parameters) -> DataFrame:
        return metric(dashboard_star(spark, source_dir), **parameters)

    job.__name__, job.__doc__ = metric.__name__, metric.__doc__
    return job


total_patients = over_extracts(dash.total_patients)
total_encounters = over_extracts(dash.total_encounters)
active_providers = over_extracts(dash.active_providers)
daily_admissions = over_extracts(dash.daily_admissions)
top_departments = over_extracts(dash.top_departments)
visit_type_mix = over_extracts(dash.visit_type_mix)
recent_encounters = over_extracts(dash.recent_encounters)
total_billed = over_extracts(dash.total_billed)
total_paid = over_extracts(dash.total_paid)
avg_collection_rate = over_extracts(dash.avg_collection_rate)
avg_denial_rate = over_extracts(dash.avg_denial_rate)
daily_revenue = over_extracts(dash.daily_revenue)
revenue_by_insurer = over_extracts(dash.revenue_by_insurer)
claim_status_mix = over_extracts(dash.claim_status_mix)
top_denial_reasons = over_extracts(dash.top_denial_reasons)
top_diagnoses = over_extracts(dash.top_diagnoses)
top_procedures = over_extracts(dash.top_procedures)
readmission_heatmap = over_extracts(dash.readmission_heatmap)
chronic_conditions = over_extracts(dash.chronic_conditions)
provider_patient_volume = over_extracts(dash.provider_patient_volume)
experience_vs_volume = over_extracts(dash.experience_vs_volume)
provider_utilization = over_extracts(dash.provider_utilization)
provider_avg_stay = over_extracts(dash.provider_avg_stay)
top_medications = over_extracts(dash.top_medications)
medication_cost_trend = over_extracts(dash.medication_cost_trend)
top_prescribers = over_extracts(dash.top_prescribers)
high_cost_medications = over_extracts(dash.high_cost_medications)
encounter_listing = over_extracts(dash.encounter_listing)
dashboard_filters = over_extracts(dash.encounter_slices)
