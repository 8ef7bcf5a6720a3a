"""Cleansing and enrichment jobs over the landed extracts.

Each function takes ``(spark, source_dir)`` and returns a DataFrame; each
shows one step of silver processing applied to a real extract, row for row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import measures
from wardline.functions.hashing import row_digest
from wardline.functions.parse import parse_dmy_date, parse_double, parse_flag
from wardline.functions.text import clean_key, clean_text
from wardline.operators import cleanse, enrich
from wardline.operators.keys import hash_key
from wardline.operators import scd2 as scd2_ops
from wardline.operators import select as select_ops
from wardline.operators.scd2 import scd2_from_history
from wardline.operators.select import first_per_group, latest_per_key
from wardline.plans import specs
from wardline.plans.receivables import claim_balances
from wardline.plans.silver import latest, typed, with_keys
from wardline.plans.star import Star, calendar_key
from wardline.sources.extracts import Extracts

AS_OF = dt.date(2025, 6, 30)


def _x(spark: SparkSession, source_dir: str) -> Extracts:
    return Extracts(spark, source_dir)


def load_time() -> dt.datetime:
    """One load timestamp for a whole job run (UTC, whole microseconds)."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


# ---- single-step cleaning -------------------------------------------------------


def standardize_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    enc = _x(spark, source_dir).encounters
    out = cleanse.standardize_dates(enc, ["visit_date", "discharge_date"])
    return out.select("run_date", "line_no", "visit_date", "discharge_date")


def clean_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    cols = ["first_name", "last_name", "phone", "email", "zip"]
    out = cleanse.clean_strings(_x(spark, source_dir).patients, cols)
    return out.select("run_date", "line_no", *cols)


def coerce_integers(spark: SparkSession, source_dir: str) -> DataFrame:
    out = cleanse.coerce_integers(_x(spark, source_dir).encounters, ["length_of_stay"])
    return out.select("run_date", "line_no", "length_of_stay")


def coerce_decimals(spark: SparkSession, source_dir: str) -> DataFrame:
    cols = ["billed_amount", "paid_amount"]
    out = cleanse.coerce_decimals(_x(spark, source_dir).claims_and_billing, cols)
    return out.select("run_date", "line_no", *cols)


def timestamps_to_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    logs = _x(spark, source_dir).run_log
    zone = spark.conf.get("spark.sql.session.timeZone")
    out = cleanse.timestamps_to_dates(logs, zone)
    return out.select("log_id", "ts", "level", "task_id")


def fill_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    cols = ["admission_type", "reason_for_visit"]
    enc = cleanse.clean_strings(_x(spark, source_dir).encounters, cols)
    out = cleanse.fill_missing(enc, {c: specs.ENCOUNTERS.fills[c] for c in cols})
    return out.select("run_date", "line_no", *cols)


def drop_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    enc = cleanse.clean_strings(_x(spark, source_dir).encounters, ["patient_id"])
    return cleanse.drop_missing(enc, ["patient_id"]).select("run_date", "line_no", "encounter_id", "patient_id")


def _dedup_patients(spark: SparkSession, source_dir: str, keep: str) -> DataFrame:
    pats = _x(spark, source_dir).patients.select(
        "run_date", "line_no", clean_key("patient_id").alias("patient_id"), "phone"
    )
    out = cleanse.deduplicate(pats, ["patient_id"], keep=keep)
    return out.select("run_date", "patient_id", "line_no", "phone")


def dedup_keep_first(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dedup_patients(spark, source_dir, "first")


def dedup_keep_last(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dedup_patients(spark, source_dir, "last")


def dedup_drop_all(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dedup_patients(spark, source_dir, "none")


def record_hash(spark: SparkSession, source_dir: str) -> DataFrame:
    pats = typed(_x(spark, source_dir).patients, specs.PATIENTS, fills=False)
    return pats.select("run_date", "line_no", "patient_id", row_digest(list(specs.PATIENTS.columns)).alias("record_hash"))


def audit_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _x(spark, source_dir).diagnoses.withColumn("__raw_id", F.col("diagnosis_id"))
    diag = typed(raw, specs.DIAGNOSES, fills=False)
    out = cleanse.audit_columns(
        diag, list(specs.DIAGNOSES.columns), cleanse.source_file_name("diagnoses"), load_time()
    )
    return out.select("run_date", "line_no", F.col("__raw_id").alias("diagnosis_id"), "source_file", "load_timestamp", "record_hash")


def cleanse_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleanse.cleanse_table(_x(spark, source_dir).encounters, specs.ENCOUNTERS, load_time())


def cleanse_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleanse.cleanse_stats(_x(spark, source_dir).encounters, specs.ENCOUNTERS)


def coerce_booleans(spark: SparkSession, source_dir: str) -> DataFrame:
    enc = _x(spark, source_dir).encounters
    return enc.select("run_date", "line_no", parse_flag("readmitted_flag").alias("readmitted_flag"))


# ---- enrichments ----------------------------------------------------------------


def normalize_text(spark: SparkSession, source_dir: str) -> DataFrame:
    pats = _x(spark, source_dir).patients
    out = enrich.normalize_text(
        pats,
        title_cols=["first_name", "last_name", "city"],
        lower_cols=["email"],
        upper_cols=["state"],
        full_name=("first_name", "last_name", "full_name"),
    )
    return out.select("run_date", "line_no", "first_name", "last_name", "city", "state", "email", "full_name")


def normalize_contacts(spark: SparkSession, source_dir: str) -> DataFrame:
    out = enrich.normalize_contacts(_x(spark, source_dir).patients)
    return out.select("run_date", "line_no", "phone", "email")


def impute_defaults(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _x(spark, source_dir).claims_and_billing
    text = ["insurance_provider", "payment_method", "claim_status", "denial_reason"]
    rows = with_keys(cleanse.clean_strings(raw, ["billing_id", *text]), ["billing_id"])
    rows = latest_per_key(rows, ["billing_id"])
    rows = rows.withColumns({c: parse_double(c) for c in ("billed_amount", "paid_amount")})
    out = enrich.impute_defaults(rows, median_cols=["billed_amount", "paid_amount"], text_cols=text)
    return out.select("billing_id", "billed_amount", "paid_amount", *text)


def dedup_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    return _x(spark, source_dir).lab_tests.distinct()


def map_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    out = enrich.map_categories(
        _x(spark, source_dir).patients,
        {
            "gender": ("gender", enrich.GENDER_CATEGORIES, "Unknown"),
            "ethnicity": ("ethnicity", enrich.ETHNICITY_CATEGORIES, "Other/Unknown"),
            "insurance_category": ("insurance_type", enrich.INSURANCE_CATEGORIES, "Other"),
        },
    )
    return out.select("run_date", "line_no", "gender", "ethnicity", "insurance_category")


def require_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    x = _x(spark, source_dir)
    claims = latest(x.claims_and_billing, specs.CLAIMS)
    current = Star(x).current_patient_keys.select("patient_id")
    return claims.join(current, "patient_id", "left_semi").select("billing_id", "patient_id")


def age_bands(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    pats = latest(_x(spark, source_dir).patients, specs.PATIENTS)
    age = enrich.completed_years(F.col("dob"), as_of)
    return pats.select("patient_id", age.alias("current_age")).withColumn(
        "age_group", enrich.age_band(F.col("current_age"))
    )


def hash_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    meds = typed(_x(spark, source_dir).medications, specs.MEDICATIONS).where(F.col("drug_name").isNotNull())
    members = meds.select("drug_name", "dosage", "route").distinct()
    return members.withColumn("medication_hash_key", hash_key(["drug_name", "dosage", "route"]))


def scd2_history(spark: SparkSession, source_dir: str) -> DataFrame:
    pats = _x(spark, source_dir).patients.select(
        clean_key("patient_id").alias("patient_id"), clean_text("insurance_type").alias("insurance_type"),
        "run_date", "line_no",
    ).where(F.col("patient_id").isNotNull())
    records = first_per_group(pats, ["patient_id", "run_date"], [F.col("line_no").asc()])
    out = scd2_from_history(records, ["patient_id"], "run_date")
    return out.select("patient_id", "effective_date", "expiry_date", "is_current", "insurance_type")


def stay_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    star = Star(_x(spark, source_dir))
    charges = star.claims.groupBy("encounter_id").agg(F.sum("billed_amount").alias("charges"))
    enc = star.encounters.join(charges, "encounter_id", "left").withColumn(
        "charges", F.coalesce(F.col("charges"), F.lit(0))
    )
    out = enrich.stay_measures(enc)
    return out.select(
        "encounter_id", "stay", "charges_per_day", "is_long_stay", "is_emergency", "date_logic_error", "stay_error"
    )


def balance_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    claims = latest(_x(spark, source_dir).claims_and_billing, specs.CLAIMS)
    return enrich.balance_measures(claims).select("billing_id", "net_amount", "has_outstanding_balance", "is_fully_paid")


def date_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    enc = latest(_x(spark, source_dir).encounters, specs.ENCOUNTERS)
    return enc.select(
        "encounter_id",
        calendar_key("visit_date").alias("visit_date_key"),
        calendar_key("discharge_date").alias("discharge_date_key"),
    )


def parse_visit_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct visit date that parses, for calendar maintenance."""
    enc = _x(spark, source_dir).encounters
    return enc.select(parse_dmy_date("visit_date").alias("date")).where(F.col("date").isNotNull()).distinct()


# ---- measures and predicates --------------------------------------------------------


def payment_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    claims = latest(_x(spark, source_dir).claims_and_billing, specs.CLAIMS)
    return claims.select(
        "billing_id", "billed_amount", "paid_amount",
        measures.payment_rate("billed_amount", "paid_amount").alias("payment_rate"),
    )


def abnormal_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    labs = cleanse.fill_missing(
        cleanse.clean_strings(_x(spark, source_dir).lab_tests, ["test_result"]), {"test_result": "PENDING"}
    )
    return labs.select("run_date", "line_no", "test_result", measures.abnormal_flag("test_result").alias("is_abnormal"))


def billing_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    x = _x(spark, source_dir)
    df = claim_balances(latest(x.claims_and_billing, specs.CLAIMS), latest(x.denials, specs.DENIALS))
    return df.select(
        "billing_id",
        "denied_amount",
        measures.percent_of("paid_amount", "billed_amount").alias("collection_rate"),
        measures.percent_of("denied_amount", "billed_amount").alias("denial_rate"),
        "outstanding_amount",
    )


def orphan_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    x = _x(spark, source_dir)
    known = x.encounters.select(clean_key("encounter_id").alias("encounter_id")).where(
        F.col("encounter_id").isNotNull()
    ).distinct()
    claims = x.claims_and_billing.select(
        "billing_id", clean_key("encounter_id").alias("encounter_id"), "run_date", "line_no"
    ).where(F.col("encounter_id").isNotNull())
    return claims.join(known, "encounter_id", "left_anti").select("billing_id", "encounter_id", "run_date", "line_no")


def head_rows(spark: SparkSession, source_dir: str, n: int = 3) -> DataFrame:
    """A quick look at what arrived: the first rows of each delivery of encounters, as landed."""
    return select_ops.head_rows(_x(spark, source_dir).encounters, n).select(
        "run_date", "position", "line_no", "encounter_id", "patient_id", "visit_date", "status"
    )


def high_water_mark(spark: SparkSession, source_dir: str, cutoff: dt.date = dt.date(2025, 3, 31)) -> DataFrame:
    claims = _x(spark, source_dir).claims_and_billing
    target = claims.where(F.col("run_date") <= F.lit(cutoff))
    return select_ops.high_water_mark(claims, target, "run_date").select("billing_id", "run_date", "line_no")


def trailing_days(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF, days: int = 30) -> DataFrame:
    enc = latest(_x(spark, source_dir).encounters, specs.ENCOUNTERS)
    return select_ops.trailing_days(enc, "visit_date", as_of, days).select("encounter_id", "visit_date")


def change_detection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest patient snapshot labelled new / changed / unchanged against the dimension before it."""
    star = Star(_x(spark, source_dir))
    snaps = star.patient_snapshots
    newest = snaps.agg(F.max("run_date")).first()[0]
    history = Star.from_snapshots(star, snaps.where(F.col("run_date") < F.lit(newest)))
    incoming = snaps.where(F.col("run_date") == F.lit(newest)).withColumn(
        "record_hash", row_digest(list(specs.PATIENTS.columns))
    )
    current = history.where("is_current")
    return scd2_ops.change_detection(current, incoming, ["patient_id"]).select("patient_id", "change_type")


def approx_distinct_patients(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct patients per department and visit month (HyperLogLog++, ~1% error)."""
    enc = latest(_x(spark, source_dir).encounters, specs.ENCOUNTERS).where(F.col("visit_date").isNotNull())
    return enc.groupBy("department", F.trunc("visit_date", "month").alias("month")).agg(
        F.approx_count_distinct(F.nullif("patient_id", F.lit("")), rsd).alias("patients")
    )
