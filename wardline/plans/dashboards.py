"""Dashboard queries over the star schema.

Operational, financial, clinical, provider and medication views. Every top-k
has a tie-break on its group so results are deterministic; null groups sort
last in ascending order, as the warehouse the dashboards were written for does.
Counts of distinct patients deduplicate (group, patient) pairs before
counting, so a very large group is counted with map-side partial sums.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.measures import percent_of
from wardline.operators.select import slice_rows, trailing_days
from wardline.plans.star import Star

AS_OF = dt.date(2025, 6, 30)


def _share(grouped: DataFrame, count_col: str) -> DataFrame:
    total = F.sum(count_col).over(Window.partitionBy())
    return grouped.withColumn("share_percent", F.col(count_col) * F.lit(100.0) / total)


def _in_calendar(star: Star, df: DataFrame, date_col: str) -> DataFrame:
    """Rows whose date is a day of the calendar dimension (a fixed-size broadcast side)."""
    days = F.broadcast(star.dim_date.select(F.col("date").alias("__day")))
    return df.join(days, F.col(date_col) == F.col("__day"), "left_semi")


# ---- operational --------------------------------------------------------------


def total_patients(star: Star) -> DataFrame:
    fe = star.fact_encounter
    return fe.agg(F.count_distinct("patient_key").alias("total_patients"))


def total_encounters(star: Star) -> DataFrame:
    return star.fact_encounter.agg(F.count(F.lit(1)).alias("total_encounters"))


def active_providers(star: Star) -> DataFrame:
    return star.fact_encounter.agg(F.count_distinct("provider_key").alias("active_providers"))


def daily_admissions(star: Star, as_of: dt.date = AS_OF, days: int = 30) -> DataFrame:
    fe = _in_calendar(star, star.fact_encounter, "visit_date")
    fe = trailing_days(fe, "visit_date", as_of, days)
    return fe.groupBy("visit_date", "visit_type").agg(F.count(F.lit(1)).alias("encounters"))


def top_departments(star: Star, k: int = 10) -> DataFrame:
    # Departments with encounters but no known patient count, too, with 0.
    per = star.fact_encounter.groupBy("department").agg(F.count_distinct("patient_key").alias("patients"))
    return per.orderBy(F.col("patients").desc(), F.col("department").asc_nulls_last()).limit(k)


def visit_type_mix(star: Star) -> DataFrame:
    grouped = star.fact_encounter.groupBy("visit_type").agg(F.count(F.lit(1)).alias("encounters"))
    return _share(grouped, "encounters")


def recent_encounters(star: Star, k: int = 20) -> DataFrame:
    fe = _in_calendar(star, star.fact_encounter, "visit_date")
    return fe.select("encounter_id", "patient_key", "provider_key", "visit_date", "visit_type", "status").orderBy(
        F.col("visit_date").desc(), F.col("encounter_id").asc()
    ).limit(k)


def encounter_listing(star: Star, k: int = 10) -> DataFrame:
    people = star.dim_patient.select("patient_key", "first_name", "last_name")
    df = star.fact_encounter.join(people, "patient_key", "inner")
    full_name = F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))
    return df.select(
        "encounter_id", full_name.alias("full_name"), "visit_type", "visit_date", "department"
    ).orderBy(F.col("visit_date").desc_nulls_last(), F.col("encounter_id").asc()).limit(k)


def encounter_slices(
    star: Star,
    date_range: tuple[dt.date, dt.date] | None = (dt.date(2025, 4, 1), dt.date(2025, 4, 30)),
    departments: list[str] | None = ("Cardiology", "Emergency Department"),
    visit_types: list[str] | None = ("Emergency", "Inpatient"),
) -> DataFrame:
    """Encounters per (department, visit_type) after the optional dashboard slices."""
    df = slice_rows(
        star.encounters,
        date_col="visit_date",
        date_range=date_range,
        department=list(departments) if departments is not None else None,
        visit_type=list(visit_types) if visit_types is not None else None,
    )
    return df.groupBy("department", "visit_type").agg(F.count(F.lit(1)).alias("encounters"))


# ---- financial ----------------------------------------------------------------


def _billing_window(star: Star, days: int | None, as_of: dt.date) -> DataFrame:
    fb = star.fact_billing
    return fb if days is None else trailing_days(fb, "claim_billing_date", as_of, days)


def _money_sum(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,2)")


def total_billed(star: Star, days: int | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    return _billing_window(star, days, as_of).agg(_money_sum("billed_amount").alias("total_billed"))


def total_paid(star: Star, days: int | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    return _billing_window(star, days, as_of).agg(_money_sum("paid_amount").alias("total_paid"))


def denied_per_bill(star: Star) -> DataFrame:
    """Total denied amount per billing_key (0 when a bill has no denial)."""
    denied = (
        star.fact_denial.where(F.col("billing_key").isNotNull())
        .groupBy("billing_key")
        .agg(F.sum("denied_amount").alias("denied_amount"))
    )
    return star.fact_billing.join(denied, "billing_key", "left").withColumn(
        "denied_amount", F.coalesce(F.col("denied_amount"), F.lit(0)).cast("decimal(18,2)")
    )


def avg_collection_rate(star: Star) -> DataFrame:
    fb = star.fact_billing
    rate = F.when(F.col("billed_amount") > 0, percent_of("paid_amount", "billed_amount")).otherwise(F.lit(0.0))
    return fb.agg(F.avg(rate).alias("avg_collection_rate"))


def avg_denial_rate(star: Star) -> DataFrame:
    fb = denied_per_bill(star)
    return fb.agg(F.avg(percent_of("denied_amount", "billed_amount")).alias("avg_denial_rate"))


def daily_revenue(star: Star, as_of: dt.date = AS_OF, days: int = 90) -> DataFrame:
    fb = _in_calendar(star, star.fact_billing, "claim_billing_date")
    fb = trailing_days(fb, "claim_billing_date", as_of, days)
    return fb.groupBy("claim_billing_date").agg(
        _money_sum("billed_amount").alias("billed"), _money_sum("paid_amount").alias("paid")
    )


def revenue_by_insurer(star: Star, k: int = 10) -> DataFrame:
    grouped = star.fact_billing.groupBy("insurance_provider").agg(
        _money_sum("billed_amount").alias("billed"),
        _money_sum("paid_amount").alias("paid"),
        F.count(F.lit(1)).alias("claims"),
    )
    return grouped.orderBy(F.col("billed").desc(), F.col("insurance_provider").asc_nulls_last()).limit(k)


def claim_status_mix(star: Star) -> DataFrame:
    grouped = star.fact_billing.groupBy("claim_status").agg(F.count(F.lit(1)).alias("claims"))
    return _share(grouped, "claims").orderBy(F.col("claims").desc(), F.col("claim_status").asc_nulls_last())


def top_denial_reasons(star: Star, k: int = 10) -> DataFrame:
    grouped = star.fact_denial.groupBy("denial_reason_description").agg(
        F.count(F.lit(1)).alias("denials"), _money_sum("denied_amount").alias("total_denied")
    )
    return grouped.orderBy(F.col("denials").desc(), F.col("denial_reason_description").asc_nulls_last()).limit(k)


# ---- clinical -----------------------------------------------------------------


def top_diagnoses(star: Star, k: int = 20) -> DataFrame:
    dims = star.dim_diagnosis.select("diagnosis_key", "diagnosis_description")
    df = star.fact_encounter.join(dims, "diagnosis_key", "inner")
    grouped = df.groupBy("diagnosis_description").agg(F.count(F.lit(1)).alias("encounters"))
    return grouped.orderBy(F.col("encounters").desc(), F.col("diagnosis_description").asc_nulls_last()).limit(k)


def top_procedures(star: Star, k: int = 20) -> DataFrame:
    dims = star.dim_procedure.select("procedure_code", "procedure_description")
    events = star.procedure_events.select(F.nullif("procedure_code", F.lit("")).alias("procedure_code"))
    df = events.join(dims, "procedure_code", "inner")
    grouped = df.groupBy("procedure_description").agg(F.count(F.lit(1)).alias("procedures"))
    return grouped.orderBy(F.col("procedures").desc(), F.col("procedure_description").asc_nulls_last()).limit(k)


def readmission_heatmap(star: Star, k: int = 10) -> DataFrame:
    fe = star.fact_encounter
    top = (
        fe.groupBy("diagnosis_key")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("diagnosis_key").asc_nulls_last())
        .limit(k)
        .select("diagnosis_key")
    )
    chosen = fe.join(top, "diagnosis_key", "left_semi")
    dims = star.dim_diagnosis.select("diagnosis_key", "diagnosis_description")
    df = chosen.join(dims, "diagnosis_key", "inner")
    readmitted = F.when(F.col("readmitted_flag"), F.lit(1)).otherwise(F.lit(0))
    return df.groupBy("department", "diagnosis_description").agg(
        F.count(F.lit(1)).alias("encounters"),
        (F.sum(readmitted) * F.lit(100.0) / F.count(F.lit(1))).alias("readmission_percent"),
    )


def chronic_conditions(star: Star) -> DataFrame:
    dims = star.dim_diagnosis.where(F.col("is_chronic")).select("diagnosis_key", "diagnosis_description")
    df = star.fact_encounter.join(dims, "diagnosis_key", "inner")
    out = df.groupBy("diagnosis_description").agg(
        F.count_distinct("patient_key").alias("patients"), F.count(F.lit(1)).alias("encounters")
    )
    return out.orderBy(F.col("patients").desc(), F.col("diagnosis_description").asc_nulls_last())


# ---- providers ----------------------------------------------------------------


def _with_provider(star: Star) -> DataFrame:
    dims = star.dim_provider.select("provider_key", "name")
    return star.fact_encounter.join(dims, "provider_key", "inner")


def provider_patient_volume(star: Star, k: int = 20) -> DataFrame:
    out = _with_provider(star).groupBy("name").agg(
        F.count_distinct("patient_key").alias("patients"), F.count(F.lit(1)).alias("encounters")
    )
    return out.orderBy(F.col("patients").desc(), F.col("name").asc_nulls_last()).limit(k)


def _provider_volume(star: Star) -> DataFrame:
    fe = star.fact_encounter.where(F.col("provider_key").isNotNull())
    volume = fe.groupBy("provider_key").agg(
        F.count(F.lit(1)).alias("encounters"), F.count_distinct("patient_key").alias("patients")
    )
    return (
        star.dim_provider.join(volume, "provider_key", "left")
        .withColumns(
            {
                "encounters": F.coalesce("encounters", F.lit(0)).cast("bigint"),
                "patients": F.coalesce("patients", F.lit(0)).cast("bigint"),
            }
        )
    )


def experience_vs_volume(star: Star) -> DataFrame:
    return _provider_volume(star).select("provider_id", "years_experience", "encounters", "patients")


def provider_utilization(star: Star) -> DataFrame:
    return (
        _provider_volume(star)
        .select("provider_id", "name", "specialty", "department", "encounters", "patients")
        .orderBy(F.col("encounters").desc(), F.col("provider_id").asc())
    )


def provider_avg_stay(star: Star, k: int = 20) -> DataFrame:
    df = _with_provider(star).where(F.col("length_of_stay").isNotNull())
    grouped = df.groupBy("name").agg(
        F.avg(F.col("length_of_stay").cast("double")).alias("avg_stay"), F.count(F.lit(1)).alias("encounters")
    )
    return grouped.orderBy(F.col("avg_stay").desc(), F.col("name").asc_nulls_last()).limit(k)


# ---- medications --------------------------------------------------------------


def top_medications(star: Star, k: int = 20) -> DataFrame:
    grouped = star.medication_events.groupBy("drug_name").agg(F.count(F.lit(1)).alias("prescriptions"))
    return grouped.orderBy(F.col("prescriptions").desc(), F.col("drug_name").asc_nulls_last()).limit(k)


def medication_cost_trend(star: Star, as_of: dt.date = AS_OF, days: int = 90) -> DataFrame:
    ev = trailing_days(star.medication_events, "prescribed_date", as_of, days)
    return ev.groupBy("prescribed_date").agg(
        _money_sum("cost").alias("total_cost"), F.count(F.lit(1)).alias("prescriptions")
    )


def top_prescribers(star: Star, k: int = 20) -> DataFrame:
    ev = star.medication_events.select(F.nullif("prescriber_id", F.lit("")).alias("provider_id"))
    df = ev.join(star.dim_provider.select("provider_id", "name"), "provider_id", "inner")
    grouped = df.groupBy("name").agg(F.count(F.lit(1)).alias("prescriptions"))
    return grouped.orderBy(F.col("prescriptions").desc(), F.col("name").asc_nulls_last()).limit(k)


def high_cost_medications(star: Star, k: int = 20, threshold: float = 100) -> DataFrame:
    ev = star.medication_events.where(F.col("cost") > F.lit(threshold))
    grouped = ev.groupBy("drug_name", "dosage").agg(
        F.count(F.lit(1)).alias("prescriptions"), F.avg(F.col("cost").cast("double")).alias("avg_cost")
    )
    return grouped.orderBy(
        F.col("avg_cost").desc(), F.col("drug_name").asc_nulls_last(), F.col("dosage").asc_nulls_last()
    ).limit(k)
