"""Expectation suites over the landed extracts, delivery by delivery and before any cleansing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.text import is_null_token
from wardline.sources.extracts import Extracts

#: Columns that must have a value in every row, and the one (if any) whose values mustn't repeat in a delivery.
EXPECTED = {
    "patients": (("patient_id", "first_name", "last_name", "dob"), "patient_id"),
    "providers": (("provider_id", "name"), "provider_id"),
    "encounters": (("encounter_id", "patient_id", "provider_id"), "encounter_id"),
    "diagnoses": (("encounter_id", "diagnosis_code"), None),
    "procedures": (("encounter_id", "procedure_code"), None),
    "medications": (("encounter_id", "drug_name"), None),
    "lab_tests": (("encounter_id", "test_name"), None),
    "claims_and_billing": (("billing_id", "encounter_id"), "billing_id"),
    "denials": (("denial_id", "claim_id"), "denial_id"),
}


def delivery_checks(raw: DataFrame, table: str, required: tuple[str, ...], unique: str | None) -> DataFrame:
    """One row per run date and check: run_date, table_name, check_name, column_name, unexpected_count, success.

    A column that the delivery lacks fails its checks with a null count. Values count as delivered, and
    only null-like ones are missing.
    """
    def check(name: str, column: str, count: F.Column) -> F.Column:
        return F.struct(F.lit(name).alias("check_name"), F.lit(column).alias("column_name"), count.cast("bigint").alias("unexpected_count"))

    absent = F.lit(None)
    counts = raw.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(is_null_token(c)).alias(f"missing_{c}") for c in required if c in raw.columns])
    checks = [check("row_count", "", (F.col("rows") == 0).cast("int")),
              check("column_exists", required[0], F.lit(0) if required[0] in raw.columns else absent)]
    checks += [check("not_null", c, F.col(f"missing_{c}") if c in raw.columns else absent) for c in required]
    if unique:
        repeated = absent
        if unique in raw.columns:
            values = raw.where(~is_null_token(unique)).groupBy("run_date", unique).count().where(F.col("count") > 1)
            counts = counts.join(values.groupBy("run_date").agg(F.sum("count").alias("repeated")), "run_date", "left")
            repeated = F.coalesce("repeated", F.lit(0))
        checks.append(check("unique", unique, repeated))
    return counts.select("run_date", F.lit(table).alias("table_name"), F.inline(F.array(*checks))).withColumn(
        "success", F.coalesce(F.col("unexpected_count") == 0, F.lit(False)))


def bronze_quality_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """The bronze suite of every extract over each of its deliveries."""
    x = Extracts(spark, source_dir)
    parts = [delivery_checks(x.table(t), t, required, unique) for t, (required, unique) in EXPECTED.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)
