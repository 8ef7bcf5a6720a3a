"""Hospital data-quality jobs: shipped suites, gold integrity tests, gates and reports.

Suites are built by functions (checks are Spark expressions and need a live
session). Each job takes ``(spark, source_dir)``.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.measures import payment_rate
from wardline.functions.text import clean_key, clean_text
from wardline.operators import quality as q
from wardline.plans import bronze_tests, gold_tests, specs
from wardline.plans.silver import latest, per_run, typed
from wardline.plans.star import Star
from wardline.session import fresh_dir, staged
from wardline.sources.extracts import Extracts

# Identifier patterns (whole value, ASCII digits).
PATTERNS = {
    "patient_id": r"^PAT[0-9]{6}$",
    "encounter_id": r"^ENC[0-9]{6}$",
    "provider_id": r"^PRO[0-9]{5}$",
    "billing_id": r"^BILL[0-9]{6}$",
    "claim_id": r"^CLM[0-9]{6}$",
}

# Foreign keys between the extracts: (child, column, parent, column).
RELATIONSHIPS = (
    ("encounters", "patient_id", "patients", "patient_id"),
    ("encounters", "provider_id", "providers", "provider_id"),
    ("procedures", "provider_id", "providers", "provider_id"),
    ("medications", "prescriber_id", "providers", "provider_id"),
    ("diagnoses", "encounter_id", "encounters", "encounter_id"),
    ("procedures", "encounter_id", "encounters", "encounter_id"),
    ("medications", "encounter_id", "encounters", "encounter_id"),
    ("lab_tests", "encounter_id", "encounters", "encounter_id"),
    ("claims_and_billing", "encounter_id", "encounters", "encounter_id"),
    ("claims_and_billing", "patient_id", "patients", "patient_id"),
    ("denials", "claim_id", "claims_and_billing", "claim_id"),
)

# Required columns per extract: the declared key, plus claim_id for denials.
REQUIRED_COLUMNS = {name: spec.keys for name, spec in specs.SPECS.items()} | {"denials": ("denial_id", "claim_id")}

# Ordered column lists checked for three extracts (extract columns, then landing columns).
ORDERED_TABLES = ("patients", "encounters", "claims_and_billing")

# Row-level checks used by the pass/warn/fail gate.
GATE_THRESHOLD = 0.05


def silver_suites() -> dict[str, q.Suite]:
    """The shipped silver expectation suite of each extract."""

    def ordered(t: str) -> tuple[str, ...]:
        return (*specs.SPECS[t].columns, "run_date", "line_no")

    enc_pattern = q.matches("encounter_id", PATTERNS["encounter_id"])
    return {
        "patients": q.Suite(
            "silver_patients_suite", "patients",
            (q.not_null("patient_id"), q.matches("patient_id", PATTERNS["patient_id"]), q.in_range("age", 0, 120),
             q.not_null("first_name"), q.not_null("last_name"), q.not_null("dob")),
            unique_columns=("patient_id",), ordered_columns=ordered("patients"),
        ),
        "encounters": q.Suite(
            "silver_encounters_suite", "encounters",
            (enc_pattern, q.matches("patient_id", PATTERNS["patient_id"]),
             q.matches("provider_id", PATTERNS["provider_id"]), q.not_null("encounter_id"),
             q.not_null("patient_id"), q.not_null("provider_id"), q.not_null("visit_date"),
             q.in_range("length_of_stay", 0, None, 0.95)),
            unique_columns=("encounter_id",), ordered_columns=ordered("encounters"),
        ),
        "diagnoses": q.Suite(
            "silver_diagnoses_suite", "diagnoses",
            (q.not_null("encounter_id"), enc_pattern, q.not_null("diagnosis_code")),
        ),
        "procedures": q.Suite(
            "silver_procedures_suite", "procedures",
            (q.not_null("encounter_id"), enc_pattern, q.not_null("procedure_code"),
             q.in_range("procedure_cost", 0, None, 0.95)),
        ),
        "medications": q.Suite(
            "silver_medications_suite", "medications",
            (q.not_null("encounter_id"), enc_pattern, q.not_null("drug_name"), q.in_range("cost", 0, 10000, 0.95)),
        ),
        "lab_tests": q.Suite(
            "silver_lab_tests_suite", "lab_tests",
            (q.not_null("encounter_id"), enc_pattern, q.not_null("test_name")),
        ),
        "claims_and_billing": claims_suite(),
        "providers": q.Suite(
            "silver_providers_suite", "providers",
            (q.not_null("provider_id"), q.matches("provider_id", PATTERNS["provider_id"]), q.not_null("name"),
             q.in_range("years_experience", 0, 60, 0.95)),
            unique_columns=("provider_id",),
        ),
        "denials": q.Suite(
            "silver_denials_suite", "denials",
            (q.not_null("denial_id"), q.not_null("claim_id"), q.in_range("denied_amount", 0, None)),
            unique_columns=("denial_id",),
        ),
    }


def claims_suite() -> q.Suite:
    return q.Suite(
        "silver_claims_billing_suite", "claims_and_billing",
        (q.not_null("billing_id"), q.not_null("encounter_id"), q.matches("billing_id", PATTERNS["billing_id"]),
         q.matches("claim_id", PATTERNS["claim_id"]), q.in_range("billed_amount", 0), q.in_range("paid_amount", 0)),
        unique_columns=("billing_id",),
        ordered_columns=(*specs.CLAIMS.columns, "run_date", "line_no"),
    )


def _x(spark: SparkSession, source_dir: str) -> Extracts:
    return Extracts(spark, source_dir)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


# ---- landed-table checks ----------------------------------------------------------


def check_row_count(spark: SparkSession, source_dir: str, lo: int = 1, hi: int | None = None) -> DataFrame:
    x = _x(spark, source_dir)
    counts = _union([x.table(t).agg(F.count(F.lit(1)).alias("observed_value")).select(
        F.lit(t).alias("table_name"), "observed_value") for t in specs.EXTRACT_TABLES])
    ok = F.col("observed_value") >= lo
    if hi is not None:
        ok = ok & (F.col("observed_value") <= hi)
    return counts.withColumn("success", ok)


def require_rows(counts: DataFrame) -> None:
    """Stop the run when any extract has no rows."""
    empty = [r["table_name"] for r in counts.where(~F.col("success")).collect()]
    if empty:
        raise RuntimeError(f"extracts without rows: {', '.join(sorted(empty))}")


def check_columns_exist(spark: SparkSession, source_dir: str) -> DataFrame:
    x = _x(spark, source_dir)
    rows = [
        (t, c, c in x.table(t).columns) for t in specs.EXTRACT_TABLES for c in REQUIRED_COLUMNS[t]
    ]
    return spark.createDataFrame(rows, "table_name string, column_name string, success boolean")


def check_column_order(spark: SparkSession, source_dir: str) -> DataFrame:
    x = _x(spark, source_dir)
    rows = []
    for t in ORDERED_TABLES:
        observed = list(x.table(t).columns)
        rows.append((t, observed, observed == [*specs.SPECS[t].columns, "run_date", "line_no"]))
    return spark.createDataFrame(rows, "table_name string, observed array<string>, success boolean")


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    enc = per_run(_x(spark, source_dir).encounters, specs.ENCOUNTERS)
    checks = [q.not_null(c) for c in ("encounter_id", "patient_id", "provider_id", "visit_date")]
    return q.run_row_checks(enc, "encounters", checks).select(
        "column_name", "element_count", "unexpected_count", "unexpected_percent", "success"
    )


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    x = _x(spark, source_dir)
    parts = []
    for t, c in (("claims_and_billing", "billing_id"), ("denials", "denial_id"), ("encounters", "encounter_id")):
        parts.append(q.unique_check(x.table(t).select(clean_key(c).alias(c)), t, c))
    return _union(parts)


RANGE_CHECKS = (
    ("patients", "age", 0, 120, 1.0),
    ("encounters", "length_of_stay", 0, None, 0.95),
    ("medications", "cost", 0, 10000, 0.95),
    ("providers", "years_experience", 0, 60, 0.95),
    ("claims_and_billing", "billed_amount", 0, None, 1.0),
    ("claims_and_billing", "paid_amount", 0, None, 1.0),
    ("denials", "denied_amount", 0, None, 1.0),
)


def check_range(spark: SparkSession, source_dir: str) -> DataFrame:
    x = _x(spark, source_dir)
    parts = []
    by_table: dict[str, list] = {}
    for t, c, lo, hi, mostly in RANGE_CHECKS:
        by_table.setdefault(t, []).append(q.in_range(c, lo, hi, mostly))
    for t, checks in by_table.items():
        parts.append(q.run_row_checks(per_run(x.table(t), specs.SPECS[t]), t, checks))
    return _union(parts).select(
        "table_name", "column_name", "element_count", "unexpected_count", "unexpected_percent", "success"
    )


REGEX_CHECKS = (
    ("patients", "patient_id"),
    ("encounters", "patient_id"),
    ("encounters", "encounter_id"),
    ("encounters", "provider_id"),
    ("providers", "provider_id"),
    ("claims_and_billing", "billing_id"),
    ("claims_and_billing", "claim_id"),
)


def check_regex(spark: SparkSession, source_dir: str) -> DataFrame:
    x = _x(spark, source_dir)
    by_table: dict[str, list[str]] = {}
    for t, c in REGEX_CHECKS:
        by_table.setdefault(t, []).append(c)
    parts = []
    for t, cols in by_table.items():
        df = x.table(t).select(*[clean_key(c).alias(c) for c in cols])
        parts.append(q.run_row_checks(df, t, [q.matches(c, PATTERNS[c]) for c in cols]))
    return _union(parts).select(
        "table_name", "column_name", "element_count", "unexpected_count", "unexpected_percent", "success"
    )


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    claims = latest(_x(spark, source_dir).claims_and_billing, specs.CLAIMS)
    status = F.col("claim_status")
    bad = status.isNotNull() & ~status.isin(*specs.ACCEPTED_CLAIM_STATUS)
    counts = claims.agg(
        F.count_if(status.isNotNull()).alias("element_count"), F.count_if(bad).alias("unexpected_count")
    )
    # Distinct bad values are found in parallel first; only they are gathered.
    values = claims.where(bad).select("claim_status").distinct().agg(
        F.sort_array(F.collect_list("claim_status")).alias("unexpected_values")
    )
    return counts.join(values, how="left").select(
        "element_count", "unexpected_count",
        F.coalesce("unexpected_values", F.array().cast("array<string>")).alias("unexpected_values"),
        (F.col("unexpected_count") == 0).alias("success"),
    )


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    x = _x(spark, source_dir)
    parts = []
    for child, ccol, parent, pcol in RELATIONSHIPS:
        rel = q.Relationship(child, ccol, parent, pcol)
        parts.append(
            q.orphan_count(
                x.table(child).select(clean_key(ccol).alias(ccol)),
                x.table(parent).select(clean_key(pcol).alias(pcol)),
                rel,
            )
        )
    return _union(parts)


def check_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    star = Star(_x(spark, source_dir))
    visits = star.encounters.agg(
        F.count_if(F.col("visit_date") > F.col("discharge_date")).alias("invalid_count")
    ).select(F.lit("visit_after_discharge").alias("issue_type"), "invalid_count")
    versions = star.dim_patient.agg(
        F.count_if(F.col("valid_from") > F.col("valid_to")).alias("invalid_count")
    ).select(F.lit("valid_from_after_valid_to").alias("issue_type"), "invalid_count")
    return visits.unionByName(versions)


def financial_issues(fact_billing: DataFrame) -> DataFrame:
    totals = fact_billing.agg(
        F.count_if(gold_tests.overpaid()).alias("paid_exceeds_billed"), F.count_if(gold_tests.rate_mismatch()).alias("rate_mismatch"))
    return totals.selectExpr("stack(2, 'paid_exceeds_billed', paid_exceeds_billed, 'rate_mismatch', rate_mismatch) as (issue_type, invalid_count)")


def check_financials(spark: SparkSession, source_dir: str) -> DataFrame:
    return financial_issues(Star(_x(spark, source_dir)).fact_billing)


def billing_checks() -> list[q.RowCheck]:
    billed, paid = F.col("billed_amount"), F.col("paid_amount")
    unparseable = (
        (F.col("__raw_billed").isNotNull() & billed.isNull()) | (F.col("__raw_paid").isNotNull() & paid.isNull())
    )
    return [
        q.predicate("billing_id_null", F.col("billing_id").isNull(), "billing_id"),
        q.predicate("encounter_id_null", F.col("encounter_id").isNull(), "encounter_id"),
        q.predicate("billed_negative", billed < 0, "billed_amount"),
        q.predicate("paid_negative", paid < 0, "paid_amount"),
        q.predicate("paid_exceeds_billed", paid > billed + F.lit(Decimal("0.01")), "paid_amount"),
        q.predicate("amount_unparseable", unparseable, "billed_amount"),
    ]


def billing_failures(raw: DataFrame) -> DataFrame:
    """Every claims row (repeats included) once per billing check it fails."""
    rows = raw.withColumns(
        {
            "__raw_billed": F.nullif(clean_text("billed_amount"), F.lit("")),
            "__raw_paid": F.nullif(clean_text("paid_amount"), F.lit("")),
        }
    )
    rows = typed(rows, specs.CLAIMS, fills=False)
    return q.failing_rows(rows, billing_checks(), ["run_date", "line_no", "billing_id"])


def store_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failing claim rows, written partitioned by check and read back."""
    path = fresh_dir(spark, "failures")
    q.store_failures(billing_failures(_x(spark, source_dir).claims_and_billing), path)
    return spark.read.parquet(path).select("run_date", "line_no", "billing_id", "check_name")


def run_claims_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    claims = per_run(_x(spark, source_dir).claims_and_billing, specs.CLAIMS)
    results = q.run_suite(claims, claims_suite())
    return summarize_suite(results)


def summarize_suite(results: DataFrame) -> DataFrame:
    """evaluated, successful, failed, success_percent, success over check result rows."""
    return results.agg(
        F.count(F.lit(1)).alias("evaluated"), F.count_if("success").alias("successful")
    ).select(
        "evaluated", "successful", (F.col("evaluated") - F.col("successful")).alias("failed"),
        F.when(F.col("evaluated") > 0, F.col("successful") * 100.0 / F.col("evaluated")).otherwise(0.0)
        .alias("success_percent"),
        (F.col("evaluated") == F.col("successful")).alias("success"),
    )


# ---- silver validation, report, alerts, gate --------------------------------------


def silver_results(spark: SparkSession, source_dir: str, by_run: bool = False) -> DataFrame:
    """Per-check results of every shipped silver suite over the cleansed extracts."""
    x = _x(spark, source_dir)
    suites = silver_suites()
    parts = []
    for t, suite in suites.items():
        df = per_run(x.table(t), specs.SPECS[t])
        if by_run:
            rows = q.run_row_checks(df, t, suite.row_checks, ["run_date"], next(iter(suite.unique_columns), None))
        else:
            rows = q.run_suite(df, suite)
        parts.append(rows.withColumns({"suite_name": F.lit(suite.name), "layer": F.lit(suite.layer)}))
    return _union(parts)


def quality_report(results: DataFrame) -> DataFrame:
    """Suites evaluated, passed and failed per layer and overall; the rate counts suites."""
    suites = results.groupBy("layer", "suite_name").agg(F.bool_and("success").alias("passed"))

    def roll(df: DataFrame, label) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).alias("suites_evaluated"), F.count_if("passed").alias("suites_passed")
        ).select(
            label.alias("layer"), "suites_evaluated", "suites_passed",
            (F.col("suites_evaluated") - F.col("suites_passed")).alias("suites_failed"),
            F.when(F.col("suites_evaluated") > 0, F.col("suites_passed") * 100.0 / F.col("suites_evaluated"))
            .otherwise(0.0).alias("success_rate"),
        )

    per_layer = suites.groupBy("layer").agg(
        F.count(F.lit(1)).alias("suites_evaluated"), F.count_if("passed").alias("suites_passed")
    ).select(
        "layer", "suites_evaluated", "suites_passed",
        (F.col("suites_evaluated") - F.col("suites_passed")).alias("suites_failed"),
        F.when(F.col("suites_evaluated") > 0, F.col("suites_passed") * 100.0 / F.col("suites_evaluated"))
        .otherwise(0.0).alias("success_rate"),
    )
    return per_layer.unionByName(roll(suites, F.lit("overall")))


def quality_alerts(results: DataFrame, raised_at: dt.datetime | None = None) -> DataFrame:
    """One CRITICAL alert per failed checkpoint (a layer), listing failed suites and checks."""
    failed_checks = results.where(~F.col("success")).groupBy("layer", "suite_name").agg(
        F.sort_array(F.collect_set(F.concat_ws(":", "check_name", "column_name"))).alias("failed_checks")
    )
    return failed_checks.groupBy("layer").agg(
        F.sort_array(F.collect_list(F.struct("suite_name", "failed_checks"))).alias("failed_suites")
    ).select(
        F.concat(F.col("layer"), F.lit("_validation_checkpoint")).alias("checkpoint_name"),
        F.lit("CRITICAL").alias("severity"),
        (F.current_timestamp() if raised_at is None else F.lit(raised_at)).cast("timestamp").alias("raised_at"),
        "failed_suites",
    )


def gate_checks() -> dict[str, list]:
    return {
        "encounters": [F.col(c).isNull() for c in ("encounter_id", "patient_id", "provider_id", "visit_date")]
        + [F.col("length_of_stay") < 0],
        "claims_and_billing": [F.col(c).isNull() for c in ("billing_id", "encounter_id")]
        + [F.col("billed_amount") < 0, F.col("paid_amount") < 0],
    }


def gate_status(x: Extracts, threshold: float = GATE_THRESHOLD, fail_on_error: bool = True, by: tuple[str, ...] = ()) -> DataFrame:
    """Pass, warn or fail per table, and per value of the columns ``by``, from the share of rows that fail a check."""
    parts = []
    for t, conds in gate_checks().items():
        df = typed(x.table(t), specs.SPECS[t], fills=False)
        failing = reduce(lambda a, b: a | F.coalesce(b, F.lit(False)), conds, F.lit(False))
        counts = df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), F.count_if(failing).alias("failing_rows"))
        parts.append(counts.select(*by, F.lit(t).alias("table_name"), "rows", "failing_rows"))
    out = _union(parts).withColumn(
        "failure_rate", F.when(F.col("rows") > 0, F.col("failing_rows") / F.col("rows")).otherwise(0.0)
    )
    fail = F.lit("fail") if fail_on_error else F.lit("warn")
    return out.withColumn(
        "status",
        F.when(F.col("failure_rate") == 0, F.lit("pass")).when(F.col("failure_rate") <= threshold, F.lit("warn")).otherwise(fail),
    )


def quality_gate(spark: SparkSession, source_dir: str, threshold: float = GATE_THRESHOLD, fail_on_error: bool = True) -> DataFrame:
    """The gate over all deliveries together; ``enforce_gate`` stops a run by it."""
    return gate_status(_x(spark, source_dir), threshold, fail_on_error)


def enforce_gate(gate: DataFrame) -> None:
    """Stop the run when any table's gate status is fail."""
    failed = [r["table_name"] for r in gate.where(F.col("status") == "fail").collect()]
    if failed:
        raise RuntimeError(f"quality gate failed for: {', '.join(sorted(failed))}")


def silver_quality_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-check results of all silver suites, with suite and layer (the published results)."""
    return silver_results(spark, source_dir)


def layered_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Results of all suites of the landed, cleansed and gold tables: layer, suite_name, check_name, column_name, success."""
    columns = ["check_name", "column_name", "success"]
    bronze = bronze_tests.bronze_quality_validation(spark, source_dir)
    gold = gold_tests.gold_column_tests(spark, source_dir).withColumnRenamed("test_name", "check_name")
    parts = [silver_results(spark, source_dir).select("layer", "suite_name", *columns)]
    for layer, results in (("bronze", bronze), ("gold", gold)):
        suite = F.concat(F.lit(f"{layer}_"), "table_name", F.lit("_suite")).alias("suite_name")
        parts.append(results.select(F.lit(layer).alias("layer"), suite, *columns))
    return _union(parts)


def layered_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suites evaluated, passed and failed per layer and overall."""
    return quality_report(staged(layered_results(spark, source_dir), "quality-results"))


def layered_quality_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One critical alert for each layer with a failed suite."""
    return quality_alerts(layered_results(spark, source_dir))


def quality_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score (percent of checks passed) per run date over all silver suites."""
    res = silver_results(spark, source_dir, by_run=True)
    return res.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("checks_evaluated"), F.count_if("success").alias("checks_passed")
    ).withColumn("quality_score", F.col("checks_passed") * 100.0 / F.col("checks_evaluated"))


def source_freshness(
    spark: SparkSession, source_dir: str, as_of: dt.datetime = dt.datetime(2025, 7, 1, 12, 0)
) -> DataFrame:
    x = _x(spark, source_dir)
    newest = _union([
        x.table(t).agg(F.max("run_date").alias("d")).select(F.lit(t).alias("table_name"), "d")
        for t in specs.EXTRACT_TABLES
    ])
    load = F.to_timestamp(F.col("d"))
    age = (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros(load)) / F.lit(3_600_000_000.0)
    return newest.select("table_name", load.alias("newest_load"), age.alias("age_hours")).withColumn(
        "status",
        F.when(F.col("age_hours") <= 24, "ok").when(F.col("age_hours") <= 48, "warn").otherwise("error"),
    )


def table_census(spark: SparkSession, source_dir: str, tables: tuple[str, ...] = (*specs.EXTRACT_TABLES, "run_log")) -> DataFrame:
    x = _x(spark, source_dir)
    counts = _union([
        x.table(t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
        for t in tables
    ])
    return counts.withColumn("status", F.when(F.col("row_count") > 0, "ok").otherwise("warn"))


def reconcile_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    from wardline.operators.cleanse import cleanse_table
    from wardline.plans.refine import load_time

    x = _x(spark, source_dir)
    ts = load_time()
    parts = []
    for t, spec in specs.SPECS.items():
        bronze = x.table(t).agg(F.count(F.lit(1)).alias("bronze_rows"))
        silver = cleanse_table(x.table(t), spec, ts).agg(
            F.count(F.lit(1)).alias("silver_rows"),
            F.count_if(
                F.col("load_timestamp").isNull() | F.col("source_file").isNull() | F.col("record_hash").isNull()
            ).alias("audit_nulls"),
        )
        parts.append(bronze.join(silver, how="left").select(F.lit(t).alias("table_name"), "*"))
    out = _union(parts)
    return out.withColumn(
        "passed",
        (F.col("silver_rows") > 0) & (F.col("silver_rows") <= F.col("bronze_rows")) & (F.col("audit_nulls") == 0),
    )
