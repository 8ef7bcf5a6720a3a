"""The hospital star schema: five dimensions, a calendar and four facts.

``Star`` derives every gold table lazily from the landed extracts (a first
build over all run dates). Tables are plain DataFrames: a query that only
needs ``fact_encounter`` plans only what that table reads, and Catalyst
prunes the columns nobody asks for. The incremental, table-writing build
lives in ``wardline.plans.gold``.

Lookups use the patient's current version, not the one valid at the event.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.measures import abnormal_flag, payment_rate
from wardline.functions.parse import parse_flag
from wardline.functions.text import clean_text
from wardline.operators.aggregate import distinct_count_by
from wardline.operators.keys import dense_keys
from wardline.operators.scd2 import Scd2Columns, scd2_versions
from wardline.operators.select import first_per_group, latest_per_key
from wardline.plans import specs
from wardline.plans.silver import latest, typed, with_keys
from wardline.sources.extracts import Extracts

PATIENT_SCD = Scd2Columns(surrogate="patient_key")

DIM_PATIENT_COLUMNS = (
    "patient_key", "patient_id", "first_name", "last_name", "dob", "age", "gender", "insurance_type",
    "marital_status", "city", "zip", "phone", "email", "valid_from", "valid_to", "is_current",
)
DIM_PROVIDER_COLUMNS = (
    "provider_key", "provider_id", "name", "department", "specialty", "npi", "inhouse", "location", "years_experience",
)
DIM_DIAGNOSIS_COLUMNS = ("diagnosis_key", "diagnosis_code", "diagnosis_description", "is_chronic")
DIM_PROCEDURE_COLUMNS = ("procedure_key", "procedure_code", "procedure_description")
DIM_MEDICATION_COLUMNS = ("medication_key", "drug_name", "dosage", "route", "frequency")
DIM_DATE_COLUMNS = (
    "date_key", "date", "year", "quarter", "month", "month_name", "week", "day_of_month", "day_of_week",
    "day_name", "is_weekend", "is_holiday",
)
FACT_ENCOUNTER_COLUMNS = (
    "encounter_key", "encounter_id", "patient_key", "provider_key", "diagnosis_key", "visit_date", "discharge_date",
    "visit_type", "department", "admission_type", "length_of_stay", "status", "readmitted_flag", "total_procedures",
    "total_medications", "total_lab_tests", "total_cost",
)
FACT_BILLING_COLUMNS = (
    "billing_key", "billing_id", "claim_id", "encounter_key", "patient_key", "claim_billing_date",
    "insurance_provider", "payment_method", "claim_status", "denial_reason", "billed_amount", "paid_amount",
    "payment_rate",
)
FACT_LAB_TEST_COLUMNS = (
    "lab_test_key", "lab_id", "encounter_id", "test_code", "encounter_key", "test_date", "test_name",
    "specimen_type", "test_result", "status", "is_abnormal",
)
FACT_DENIAL_COLUMNS = (
    "denial_key", "denial_id", "claim_id", "billing_key", "denial_date", "appeal_resolution_date",
    "denial_reason_code", "denial_reason_description", "denied_amount", "appeal_filed", "appeal_status",
    "final_outcome",
)

CALENDAR_YEARS = (2020, 2030)


def date_dimension(spark, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from start to end inclusive; Monday is day 1, ISO weeks."""
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return (
        spark.range(days)
        .select(d.alias("date"))
        .select(
            F.date_format("date", "yyyyMMdd").cast("int").alias("date_key"),
            "date",
            F.year("date").alias("year"),
            F.quarter("date").alias("quarter"),
            F.month("date").alias("month"),
            F.date_format("date", "MMMM").alias("month_name"),
            F.weekofyear("date").alias("week"),
            F.dayofmonth("date").alias("day_of_month"),
            (F.weekday("date") + 1).alias("day_of_week"),
            F.date_format("date", "EEEE").alias("day_name"),
            (F.weekday("date") >= 5).alias("is_weekend"),
            F.lit(False).alias("is_holiday"),
        )
    )


def date_key(c) -> F.Column:
    """yyyymmdd integer of a date column."""
    return F.date_format(c, "yyyyMMdd").cast("int")


def calendar_key(c, years: tuple[int, int] = CALENDAR_YEARS) -> F.Column:
    """The calendar key of a date inside the calendar years, else null."""
    c = F.col(c) if isinstance(c, str) else c
    inside = c.between(F.lit(dt.date(years[0], 1, 1)), F.lit(dt.date(years[1], 12, 31)))
    return F.when(inside, date_key(c))


class Star:
    """Gold tables derived from one folder of landed extracts.

    Without ``number_facts`` the surrogate keys of facts are null, for a caller that gives them out itself.
    """

    def __init__(self, extracts: Extracts, calendar_years: tuple[int, int] = CALENDAR_YEARS, number_facts: bool = True):
        self.x = extracts
        self.spark = extracts.spark
        self.calendar_years = calendar_years
        self.number_facts = number_facts

    def use(self, **tables: DataFrame) -> Star:
        """Take the given gold tables as built (for example published versions) instead of deriving them.

        Later lookups, such as a fact's dimension keys, then come from these tables.
        """
        for name, df in tables.items():
            self.__dict__[name] = df
        return self

    def bound(self, table: str) -> int:
        """Upper bound on rows of anything derived from one extract."""
        return self.x.row_count(table, batch=specs.EXTRACT_TABLES)

    def _fact_keys(self, rows: DataFrame, keys: list[str], key_col: str, table: str) -> DataFrame:
        if not self.number_facts:
            return rows.withColumn(key_col, F.lit(None).cast("bigint"))
        return dense_keys(rows, keys, key_col, row_bound=self.bound(table))

    # ---- dimensions -------------------------------------------------------

    @cached_property
    def patient_snapshots(self) -> DataFrame:
        """Each snapshot's first row per patient_id, cleaned and filled."""
        df = with_keys(typed(self.x.patients, specs.PATIENTS), ["patient_id"])
        df = first_per_group(df, ["run_date", "patient_id"], [F.col("line_no").asc()])
        return df.select(*specs.PATIENTS.columns, "run_date")

    def from_snapshots(self, snapshots: DataFrame) -> DataFrame:
        """Type-2 versions built from the given patient snapshots (for replays and what-ifs)."""
        return scd2_versions(
            snapshots,
            ["patient_id"],
            list(specs.PATIENTS.columns),
            "run_date",
            PATIENT_SCD,
            row_bound=self.bound("patients"),
        ).drop("run_date")

    @cached_property
    def dim_patient_full(self) -> DataFrame:
        """Every version, with all 16 tracked columns and the state digest."""
        return scd2_versions(
            self.patient_snapshots,
            ["patient_id"],
            list(specs.PATIENTS.columns),
            "run_date",
            PATIENT_SCD,
            row_bound=self.bound("patients"),
        ).drop("run_date")

    @cached_property
    def dim_patient(self) -> DataFrame:
        return self.dim_patient_full.select(*DIM_PATIENT_COLUMNS)

    @cached_property
    def current_patient_keys(self) -> DataFrame:
        return self.dim_patient.where("is_current").select("patient_id", "patient_key")

    @cached_property
    def dim_provider(self) -> DataFrame:
        rows = latest(self.x.providers, specs.PROVIDERS)
        return dense_keys(rows, ["provider_id"], "provider_key", row_bound=self.bound("providers")).select(
            *DIM_PROVIDER_COLUMNS
        )

    @staticmethod
    def dim_diagnosis_flag():
        """is_chronic from the filled chronic_flag text."""
        return parse_flag("chronic_flag")

    @cached_property
    def dim_diagnosis(self) -> DataFrame:
        rows = latest(self.x.diagnoses, specs.DIAGNOSES, ["diagnosis_code"])
        rows = rows.withColumn("is_chronic", self.dim_diagnosis_flag())
        return dense_keys(rows, ["diagnosis_code"], "diagnosis_key", row_bound=self.bound("diagnoses")).select(
            *DIM_DIAGNOSIS_COLUMNS
        )

    @cached_property
    def dim_procedure(self) -> DataFrame:
        rows = latest(self.x.procedures, specs.PROCEDURES, ["procedure_code"])
        return dense_keys(rows, ["procedure_code"], "procedure_key", row_bound=self.bound("procedures")).select(
            *DIM_PROCEDURE_COLUMNS
        )

    @cached_property
    def dim_medication(self) -> DataFrame:
        keys = ["drug_name", "dosage", "route"]
        rows = typed(self.x.medications, specs.MEDICATIONS).where(F.col("drug_name").isNotNull())
        rows = latest_per_key(rows, keys)
        return dense_keys(rows, keys, "medication_key", row_bound=self.bound("medications")).select(
            *DIM_MEDICATION_COLUMNS
        )

    @cached_property
    def dim_date(self) -> DataFrame:
        lo, hi = self.calendar_years
        return date_dimension(self.spark, dt.date(lo, 1, 1), dt.date(hi, 12, 31))

    # ---- child events -----------------------------------------------------

    def events(self, table: str) -> DataFrame:
        """Distinct event keys of a child table (cleaned text, nulls equal)."""
        keys = specs.EVENT_KEYS[table]
        return self.x.table(table).select(*[clean_text(k).alias(k) for k in keys]).distinct()

    @cached_property
    def medication_events(self) -> DataFrame:
        """One row per prescription event from its latest run, typed and filled."""
        keys = list(specs.EVENT_KEYS["medications"])
        rows = typed(self.x.medications, specs.MEDICATIONS)
        return latest_per_key(rows, keys).where(F.col("drug_name").isNotNull())

    @cached_property
    def procedure_events(self) -> DataFrame:
        keys = list(specs.EVENT_KEYS["procedures"])
        return latest_per_key(typed(self.x.procedures, specs.PROCEDURES), keys)

    @cached_property
    def claims(self) -> DataFrame:
        """One row per billing_id from its latest run, typed and filled."""
        return latest(self.x.claims_and_billing, specs.CLAIMS)

    @cached_property
    def encounters(self) -> DataFrame:
        return latest(self.x.encounters, specs.ENCOUNTERS)

    # ---- facts ------------------------------------------------------------

    @cached_property
    def fact_encounter_full(self) -> DataFrame:
        """fact_encounter plus its load date and calendar keys."""
        enc = self._fact_keys(self.encounters, ["encounter_id"], "encounter_key", "encounters")
        enc = enc.withColumn("readmitted_flag", parse_flag("readmitted_flag"))
        counts = {
            "total_procedures": distinct_count_by(self.events("procedures"), "encounter_id", ["procedure_id"], "n"),
            "total_medications": distinct_count_by(
                self.events("medications"), "encounter_id", ["medication_id", "drug_name"], "n"
            ),
            "total_lab_tests": distinct_count_by(self.events("lab_tests"), "encounter_id", ["lab_id", "test_code"], "n"),
        }
        cost = self.claims.groupBy("encounter_id").agg(F.sum("billed_amount").alias("total_cost"))
        patients = self.current_patient_keys
        providers = self.dim_provider.select("provider_id", "provider_key")
        diagnoses = self.dim_diagnosis.select("diagnosis_code", "diagnosis_key")
        df = (
            enc.join(patients, "patient_id", "left")
            .join(providers, "provider_id", "left")
            .join(diagnoses, "diagnosis_code", "left")
        )
        for name, c in counts.items():
            df = df.join(c.withColumnRenamed("n", name), "encounter_id", "left")
        df = df.join(cost, "encounter_id", "left")
        df = df.withColumns({name: F.coalesce(F.col(name), F.lit(0)).cast("bigint") for name in counts})
        df = df.withColumn("total_cost", F.coalesce(F.col("total_cost"), F.lit(0)).cast("decimal(18,2)"))
        return df.select(
            *FACT_ENCOUNTER_COLUMNS,
            F.col("run_date").alias("load_date"),
            calendar_key("visit_date", self.calendar_years).alias("visit_date_key"),
            calendar_key("discharge_date", self.calendar_years).alias("discharge_date_key"),
        )

    @cached_property
    def fact_encounter(self) -> DataFrame:
        return self.fact_encounter_full.select(*FACT_ENCOUNTER_COLUMNS)

    @cached_property
    def fact_billing_full(self) -> DataFrame:
        bills = self._fact_keys(self.claims, ["billing_id"], "billing_key", "claims_and_billing")
        enc = self.fact_encounter_full.select("encounter_id", "encounter_key")
        df = (
            bills.join(enc, "encounter_id", "left")
            .join(self.current_patient_keys, "patient_id", "left")
            .withColumn("payment_rate", payment_rate("billed_amount", "paid_amount"))
        )
        return df.select(
            *FACT_BILLING_COLUMNS,
            F.col("run_date").alias("load_date"),
            calendar_key("claim_billing_date", self.calendar_years).alias("claim_billing_date_key"),
        )

    @cached_property
    def fact_billing(self) -> DataFrame:
        return self.fact_billing_full.select(*FACT_BILLING_COLUMNS)

    @cached_property
    def fact_lab_test_full(self) -> DataFrame:
        keys = list(specs.EVENT_KEYS["lab_tests"])
        rows = typed(self.x.lab_tests, specs.LAB_TESTS).where(F.col("lab_id").isNotNull())
        rows = latest_per_key(rows, keys)
        rows = self._fact_keys(rows, keys, "lab_test_key", "lab_tests").withColumn("is_abnormal", abnormal_flag("test_result"))
        enc = self.fact_encounter_full.select("encounter_id", "encounter_key")
        df = rows.join(enc, "encounter_id", "left")
        return df.select(
            *FACT_LAB_TEST_COLUMNS,
            F.col("run_date").alias("load_date"),
            calendar_key("test_date", self.calendar_years).alias("test_date_key"),
        )

    @cached_property
    def fact_lab_test(self) -> DataFrame:
        return self.fact_lab_test_full.select(*FACT_LAB_TEST_COLUMNS)

    @cached_property
    def fact_denial_full(self) -> DataFrame:
        rows = latest(self.x.denials, specs.DENIALS).withColumn("appeal_filed", parse_flag("appeal_filed"))
        rows = self._fact_keys(rows, ["denial_id"], "denial_key", "denials")
        by_claim = (
            self.fact_billing_full.where(F.col("claim_id").isNotNull())
            .groupBy("claim_id")
            .agg(F.min("billing_key").alias("billing_key"))
        )
        df = rows.join(by_claim, "claim_id", "left")
        return df.select(
            *FACT_DENIAL_COLUMNS,
            F.col("run_date").alias("load_date"),
            calendar_key("denial_date", self.calendar_years).alias("denial_date_key"),
        )

    @cached_property
    def fact_denial(self) -> DataFrame:
        return self.fact_denial_full.select(*FACT_DENIAL_COLUMNS)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    GOLD_TABLES = (
        "dim_patient", "dim_provider", "dim_diagnosis", "dim_procedure", "dim_medication", "dim_date",
        "fact_encounter", "fact_billing", "fact_lab_test", "fact_denial",
    )
