"""Tests of the published gold tables: which rows fail which test, and how many.

Failing rows come first and counts are taken from them, so a count and the rows behind it can't differ.
All tests of a table that look at one row at a time are decided in one pass over it; uniqueness and
foreign keys cost a shuffle each.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators import quality as q
from wardline.plans.gold import GoldBuild
from wardline.plans.specs import ACCEPTED_CLAIM_STATUS
from wardline.session import fresh_dir
from wardline.sources.extracts import Extracts
from wardline.sources.tables import VersionedTable

#: Surrogate and natural key of each tested table; failing rows are reported by the natural one.
KEYS = {
    "dim_patient": ("patient_key", "patient_id"),
    "dim_provider": ("provider_key", "provider_id"),
    "dim_diagnosis": ("diagnosis_key", "diagnosis_code"),
    "dim_procedure": ("procedure_key", "procedure_code"),
    "dim_medication": ("medication_key", "drug_name"),
    "fact_encounter": ("encounter_key", "encounter_id"),
    "fact_billing": ("billing_key", "billing_id"),
    "fact_lab_test": ("lab_test_key", "lab_id"),
    "fact_denial": ("denial_key", "denial_id"),
}
#: Tables whose natural key can repeat: patients have versions, and drugs and laboratory ids many rows.
REPEATING = ("dim_patient", "dim_medication", "fact_lab_test")
REQUIRED = {
    "dim_patient": ("is_current", "valid_from"),
    "fact_encounter": ("patient_key",),
    "fact_billing": ("encounter_key", "patient_key", "billed_amount"),
    "fact_lab_test": ("encounter_key",),
}
RANGES = (
    ("fact_encounter", "total_cost", 0, None),
    ("fact_billing", "billed_amount", 0, None),
    ("fact_billing", "paid_amount", 0, None),
    ("fact_billing", "payment_rate", 0, 100),
    ("fact_denial", "denied_amount", 0, None),
)
FOREIGN_KEYS = (
    ("fact_encounter", "patient_key", "dim_patient"),
    ("fact_encounter", "provider_key", "dim_provider"),
    ("fact_encounter", "diagnosis_key", "dim_diagnosis"),
    ("fact_billing", "encounter_key", "fact_encounter"),
    ("fact_billing", "patient_key", "dim_patient"),
    ("fact_lab_test", "encounter_key", "fact_encounter"),
    ("fact_denial", "billing_key", "fact_billing"),
)


@dataclass(frozen=True, eq=False)
class ColumnTest:
    """A test of one column; ``fails`` tells the failing rows, or is None for a test of uniqueness."""

    table: str
    column: str
    test: str
    fails: Column | None = None

    @property
    def name(self) -> str:
        return f"{self.test}_{self.table}_{self.column}"


def column_tests() -> list[ColumnTest]:
    tests = []
    for table, (surrogate, natural) in KEYS.items():
        unique = (surrogate,) if table in REPEATING else (surrogate, natural)
        tests += [ColumnTest(table, c, "unique") for c in unique]
        tests += [ColumnTest(table, c, "not_null", F.col(c).isNull()) for c in (surrogate, natural, *REQUIRED.get(table, ()))]
    tests += [ColumnTest(table, c, "range", q.in_range(c, low, high).failed) for table, c, low, high in RANGES]
    status = F.col("claim_status")
    return [*tests, ColumnTest("fact_billing", "claim_status", "accepted_values", ~status.isin(*ACCEPTED_CLAIM_STATUS))]


def overpaid() -> Column:
    return F.col("paid_amount") > F.col("billed_amount") + F.lit(Decimal("0.01"))


def rate_mismatch() -> Column:
    """The stored payment rate isn't what the amounts give."""
    paid, billed = F.col("paid_amount"), F.col("billed_amount")
    recomputed = paid.cast("double") / F.nullif(billed, F.lit(0)).cast("double") * 100.0
    return (billed > 0) & paid.isNotNull() & (F.abs(F.col("payment_rate").cast("double") - recomputed) > 0.01)


def integrity_conditions() -> dict[str, dict[str, Column]]:
    """Conditions between the columns of a row that must not hold, by table and name."""
    return {
        "fact_encounter": {"visit_after_discharge": F.col("visit_date") > F.col("discharge_date")},
        "dim_patient": {"valid_from_after_valid_to": F.col("valid_from") > F.col("valid_to")},
        "fact_billing": {"overpaid": overpaid(), "rate_mismatch": rate_mismatch()},
    }


def failing_rows(build: GoldBuild) -> DataFrame:
    """One row for each gold row and test that it fails: test_name, table_name, record_id."""
    tests, conditions, parts = column_tests(), integrity_conditions(), []

    def add(rows: DataFrame, table: str) -> None:
        parts.append(rows.select("test_name", F.lit(table).alias("table_name"), F.col(KEYS[table][1]).alias("record_id")))

    for table, (_, natural) in KEYS.items():
        rows = build.read(table)
        checks = [q.predicate(t.name, t.fails) for t in tests if t.table == table and t.fails is not None]
        checks += [q.predicate(name, fails) for name, fails in conditions.get(table, {}).items()]
        add(q.failing_rows(rows, checks, [natural]).withColumnRenamed("check_name", "test_name"), table)
        for test in (t for t in tests if t.table == table and t.fails is None):
            repeated = rows.groupBy(test.column).count().where(F.col("count") > 1).select(test.column)
            columns = list(dict.fromkeys([test.column, natural]))
            add(rows.select(*columns).join(repeated, test.column, "left_semi").withColumn("test_name", F.lit(test.name)), table)
    for table, key, parent in FOREIGN_KEYS:
        orphans = build.read(table).where(F.col(key).isNotNull()).join(build.read(parent).select(key).distinct(), key, "left_anti")
        add(orphans.withColumn("test_name", F.lit(f"orphan_{table}_{key}")), table)
    return reduce(lambda a, b: a.unionByName(b), parts)


def store_failures(build: GoldBuild) -> DataFrame:
    """Store the failing rows beside the gold tables, one folder per test, in place of those of the run before."""
    table = VersionedTable(build.spark, build.root, "_test_failures")
    version = table.publish(failing_rows(build), partition_by=["test_name"])
    rows = build.spark.read.schema("table_name string, record_id string, test_name string").parquet(f"{table.path}/v={version}")
    return rows.select("test_name", "table_name", "record_id")


def integrity_counts(failures: DataFrame) -> DataFrame:
    """Failing rows per test of integrity (not of a column): check_name, invalid_count. Tests that all rows pass are absent."""
    return failures.where(~F.col("test_name").isin([t.name for t in column_tests()])).groupBy(
        F.col("test_name").alias("check_name")).agg(F.count(F.lit(1)).alias("invalid_count"))


def column_results(failures: DataFrame) -> DataFrame:
    """Every column test with its failing rows: table_name, column_name, test_name, failing_rows, success."""
    tests = failures.sparkSession.createDataFrame(
        [(t.table, t.column, t.test, t.name) for t in column_tests()], "table_name string, column_name string, test_name string, name string")
    counts = failures.groupBy(F.col("test_name").alias("name")).agg(F.count(F.lit(1)).alias("failing_rows"))
    found = F.coalesce("failing_rows", F.lit(0))
    return tests.join(counts, "name", "left").select(
        "table_name", "column_name", "test_name", found.alias("failing_rows"), (found == 0).alias("success"))


def built_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    build = GoldBuild(spark, fresh_dir(spark, "gold"))
    build.build(Extracts(spark, source_dir))
    return store_failures(build)


def gold_integrity_tests(spark: SparkSession, source_dir: str, fail_on_error: bool = False) -> DataFrame:
    """Referential, date-order and financial violations of freshly built gold tables; only failing checks.

    The failing rows are stored either way; with ``fail_on_error`` any of them then stops the run.
    """
    counts = integrity_counts(built_failures(spark, source_dir))
    if fail_on_error and (failed := sorted(r.check_name for r in counts.collect())):
        raise RuntimeError(f"gold integrity tests failed: {', '.join(failed)}")
    return counts


def gold_column_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Not-null, unique, range and accepted-value tests of freshly built gold tables, passed or not."""
    return column_results(built_failures(spark, source_dir))


def gold_test_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rows of freshly built gold tables that fail a test, once for each test, to see which records to mend."""
    return built_failures(spark, source_dir)
