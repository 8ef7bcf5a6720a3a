"""Jobs that look at visits over time: patient versions, readmissions and bed occupancy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.text import clean_key, title_case
from wardline.operators.intervals import daily_levels, valid_at, with_next_date
from wardline.plans import specs
from wardline.plans.silver import latest
from wardline.plans.star import Star
from wardline.sources.extracts import Extracts, read_table

READMISSION_DAYS = 30
#: Visits that never took place.
NOT_HELD = ("Cancelled", "No Show")


def patient_at_visit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each encounter with the patient's details as they stood on the visit date, not as they are now."""
    star = Star(Extracts(spark, source_dir))
    versions = star.dim_patient.select("patient_id", "patient_key", "valid_from", "valid_to", "insurance_type", "city", "is_current")
    visits = star.encounters.select("encounter_id", "patient_id", "visit_date")
    return valid_at(visits, versions, ["patient_id"], "visit_date").drop("valid_to")


def was_held(status: str = "status") -> F.Column:
    return F.coalesce(~F.col(status).isin(*NOT_HELD), F.lit(True))


def readmissions_30_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inpatient stays and the days until the patient was admitted again, from the visit dates themselves.

    An admission on the day of discharge is a transfer and doesn't count. The delivered readmission flag
    plays no part.
    """
    stays = latest(Extracts(spark, source_dir).encounters, specs.ENCOUNTERS, fills=False).where(
        (F.upper("visit_type") == "INPATIENT") & (F.col("patient_id") != "") & was_held()
    ).select("encounter_id", "patient_id", "visit_date", "discharge_date")
    ended = stays.where(F.col("discharge_date") >= F.col("visit_date"))
    days = F.datediff("__next", "discharge_date")
    return with_next_date(ended, stays, ["patient_id"], "discharge_date", "visit_date", "__next").select(
        "encounter_id", "patient_id", "discharge_date", days.alias("days_to_readmission"),
        F.coalesce(days <= READMISSION_DAYS, F.lit(False)).alias("readmitted"))


def bed_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inpatients and staffed beds per department and day, from the first to the last admission.

    A patient holds a bed from the admission up to the day before discharge, and for one day at least.
    Without a usable discharge date the stored length of stay counts; without either, a stay in progress
    lasts and any other counts for one day. ``utilization_percent`` is null on days without a staffed
    bed, and above 100 where patients outnumber beds.
    """
    def department(name: str = "department") -> F.Column:
        return F.coalesce(title_case(clean_key(name)), F.lit("Unknown")).alias("department")

    visits = latest(Extracts(spark, source_dir).encounters, specs.ENCOUNTERS, fills=False)
    stays = visits.where(F.upper("visit_type").isin("INPATIENT", "INPATIENTS") & was_held() & F.col("visit_date").isNotNull())
    discharged = F.when(F.col("discharge_date") >= F.col("visit_date"), F.col("discharge_date"))
    by_length = F.when(F.col("length_of_stay").between(0, 3_650), F.date_add("visit_date", F.col("length_of_stay").cast("int")))
    lasting = F.when(F.coalesce(F.col("status") == "In Progress", F.lit(False)), F.lit(None).cast("date")).otherwise(F.col("visit_date"))
    end = F.when(discharged.isNotNull() | by_length.isNotNull(), F.coalesce(discharged, by_length)).otherwise(lasting)
    patients = stays.select(
        department(), F.col("visit_date").alias("start"),
        F.when(end.isNotNull(), F.greatest(end, F.date_add("visit_date", 1))).alias("end"),
        F.lit(1).alias("occupied"), F.lit(0).alias("beds"))
    wards = read_table(spark, source_dir, "ward_beds").select(
        department(), F.col("valid_from").alias("start"), F.col("valid_to").alias("end"),
        F.lit(0).alias("occupied"), F.coalesce("beds", F.lit(0)).alias("beds"))
    first, last = stays.agg(F.min("visit_date"), F.max("visit_date")).first()
    levels = daily_levels(patients.unionByName(wards), ["department"], "start", "end", ["occupied", "beds"],
                          F.lit(first).cast("date"), F.lit(last).cast("date"))
    return levels.select(
        "department", "day", "occupied", "beds",
        F.when(F.col("beds") > 0, F.round(F.col("occupied") * 100.0 / F.col("beds"), 2)).alias("utilization_percent"))
