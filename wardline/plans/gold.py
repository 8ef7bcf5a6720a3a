"""Incremental gold build: the star schema as published tables.

Each build takes the run dates that no earlier build applied, late ones
included, in dependency order: dimensions, then fact_encounter, then
fact_billing and fact_lab_test, then fact_denial. Type-2 patients apply each
new snapshot in date order; type-1 dimensions and facts upsert by business key,
so known entities keep their surrogate keys and new ones continue after the
maximum.

A delivery can change more facts than it names: a claim changes the cost of its
encounter, and a new patient version the keys of all the patient's encounters.
The build traces the encounters, claims and denials that the new rows touch,
derives only those again from all their deliveries, and rewrites only the parts
of the fact tables that hold them. So several builds give the same tables as
one. A table is published only after it is written completely, and a build
with no new delivery changes nothing.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.functions.hashing import row_digest
from wardline.functions.text import clean_key
from wardline.operators.keys import max_key
from wardline.operators.scd2 import scd2_merge, type1_merge
from wardline.operators.upsert import insert_missing as insert_missing_rows
from wardline.plans import specs
from wardline.plans.silver import typed, with_keys
from wardline.plans.star import (
    DIM_DIAGNOSIS_COLUMNS,
    DIM_MEDICATION_COLUMNS,
    DIM_PATIENT_COLUMNS,
    DIM_PROCEDURE_COLUMNS,
    DIM_PROVIDER_COLUMNS,
    PATIENT_SCD,
    Star,
    date_dimension,
)
from wardline.operators.select import latest_per_key
from wardline.session import fresh_dir, staged
from wardline.sources.extracts import Extracts, Selection
from wardline.sources.tables import KeyedTable, VersionedTable

GOLD_TABLES = Star.GOLD_TABLES
STATE_TABLE = "_build_state"
FACT_KEYS = {
    "fact_encounter": ("encounter_id",),
    "fact_billing": ("billing_id",),
    "fact_lab_test": specs.EVENT_KEYS["lab_tests"],
    "fact_denial": ("denial_id",),
}
CHILD_TABLES = ("procedures", "medications", "lab_tests")


def having(raw: DataFrame, column: str, keys: DataFrame, or_null: bool = False) -> DataFrame:
    """The landed rows whose cleaned ``column`` is in the one-column table ``keys``; with ``or_null``, also those without one."""
    found = raw.join(keys.toDF("__wanted"), clean_key(column) == F.col("__wanted"), "left_semi")
    return found.unionByName(raw.where(clean_key(column).isNull())) if or_null else found


class GoldBuild:
    """The published gold tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.tables = {name: KeyedTable(spark, root, name, FACT_KEYS[name]) if name in FACT_KEYS else VersionedTable(spark, root, name)
                       for name in (*GOLD_TABLES, STATE_TABLE)}

    def read(self, name: str) -> DataFrame | None:
        return self.tables[name].read()

    def star(self, x: Extracts) -> Star:
        """The published tables as a star schema, for dashboards; what isn't a gold table comes from the extracts."""
        tables = {name: self.read(name) for name in GOLD_TABLES}
        missing = sorted(name for name, df in tables.items() if df is None)
        if missing:
            raise RuntimeError(f"not built yet under {self.root}: {', '.join(missing)}")
        return Star(x).use(**tables)

    def _publish(self, name: str, df: DataFrame) -> DataFrame:
        old = self.read(name)
        self.tables[name].publish(df, expect_columns=None if old is None else old.columns)
        return self.read(name)

    def build(self, x: Extracts) -> list[dt.date]:
        """Apply every run date that no earlier build applied, late ones included; returns those dates."""
        dates = self._new_dates(x)
        if not dates:
            return []
        star = Star(x, number_facts=False)
        first = self.read(STATE_TABLE) is None
        delivered = F.col("run_date").isin(*dates)

        # dimensions
        before = {name: self.read(name) for name in ("dim_patient", "dim_provider", "dim_diagnosis")}
        dim_patient = before["dim_patient"]
        snaps = star.patient_snapshots
        snapshot_dates = [r[0] for r in snaps.select("run_date").distinct().orderBy("run_date").collect()]
        new_snapshots = [d for d in snapshot_dates if d in set(dates)]
        if new_snapshots and new_snapshots != snapshot_dates[-len(new_snapshots):]:
            dim_patient, new_snapshots = None, snapshot_dates  # a snapshot from the past: replay the history
        if dim_patient is None and not new_snapshots:
            new_snapshots = dates[:1]  # no snapshot yet: an empty dimension
        for d in new_snapshots:
            step = scd2_merge(
                dim_patient, snaps.where(F.col("run_date") == F.lit(d)).drop("run_date"), d,
                ["patient_id"], list(specs.PATIENTS.columns), PATIENT_SCD, row_bound=star.bound("patients"),
            )
            dim_patient = self._publish("dim_patient", step.dimension)
        type1 = {
            "dim_provider": (x.providers, specs.PROVIDERS, ["provider_id"], "provider_key", DIM_PROVIDER_COLUMNS),
            "dim_diagnosis": (x.diagnoses, specs.DIAGNOSES, ["diagnosis_code"], "diagnosis_key", DIM_DIAGNOSIS_COLUMNS),
            "dim_procedure": (x.procedures, specs.PROCEDURES, ["procedure_code"], "procedure_key", DIM_PROCEDURE_COLUMNS),
        }
        built = {}
        for name, (raw, spec, keys, surrogate, cols) in type1.items():
            if not first:
                raw = having(raw, keys[0], raw.where(delivered).select(clean_key(keys[0])).distinct())
            incoming = latest_per_key(with_keys(typed(raw, spec), keys), keys)
            if name == "dim_diagnosis":
                incoming = incoming.withColumn("is_chronic", star.dim_diagnosis_flag())
            incoming = incoming.select(*[c for c in cols if c != surrogate])
            merged = type1_merge(self.read(name), incoming, keys, surrogate, row_bound=star.bound(raw_name(spec)))
            built[name] = self._publish(name, merged.select(*cols))
        med_keys = ["drug_name", "dosage", "route"]
        meds = typed(x.medications, specs.MEDICATIONS).where(F.col("drug_name").isNotNull())
        if not first:
            meds = meds.join(meds.where(delivered).select("drug_name").distinct(), "drug_name", "left_semi")
        meds = latest_per_key(meds, med_keys).select(*DIM_MEDICATION_COLUMNS[1:])
        built["dim_medication"] = self._publish(
            "dim_medication",
            type1_merge(self.read("dim_medication"), meds, med_keys, "medication_key", row_bound=star.bound("medications"))
            .select(*DIM_MEDICATION_COLUMNS),
        )
        if self.read("dim_date") is None:
            lo, hi = star.calendar_years
            self._publish("dim_date", date_dimension(self.spark, dt.date(lo, 1, 1), dt.date(hi, 12, 31)))

        # facts, in dependency order, each looking up the tables published before it
        if not first:
            star = Star(self._touched(x, delivered, before, built | {"dim_patient": dim_patient}), number_facts=False)
        star.use(dim_patient=dim_patient.select(*DIM_PATIENT_COLUMNS), **built)
        star.use(fact_encounter_full=self._merge_fact("fact_encounter", star.fact_encounter_full, "encounter_key"))
        billing = self._merge_fact("fact_billing", star.fact_billing_full, "billing_key")
        self._merge_fact("fact_lab_test", star.fact_lab_test_full, "lab_test_key")
        if not first:
            billing = billing.join(star.x.denials.select(clean_key("claim_id").alias("claim_id")).distinct(), "claim_id", "left_semi")
        star.use(fact_billing_full=billing)
        self._merge_fact("fact_denial", star.fact_denial_full, "denial_key")

        done = self.spark.createDataFrame([(d,) for d in dates], "run_date date")
        old = self.read(STATE_TABLE)
        self._publish(STATE_TABLE, done if old is None else old.unionByName(done))
        return dates

    def _touched(self, x: Extracts, delivered: Column, before: dict[str, DataFrame], now: dict[str, DataFrame]) -> Selection:
        """All deliveries of the encounters, claims and denials that the ``delivered`` rows change in any way."""
        def ids(table: DataFrame, column: str) -> DataFrame:
            return table.select(clean_key(column).alias(column)).where(F.col(column).isNotNull())

        def changed(name: str, member: str, surrogate: str) -> DataFrame:
            """Members whose surrogate key isn't what facts looked up before."""
            pairs = [df.where("is_current") if name == "dim_patient" else df for df in (now[name], before[name])]
            new, old = (df.select(member, surrogate) for df in pairs)
            return staged(new.join(old, [member, surrogate], "left_anti").select(member), name)

        patients = changed("dim_patient", "patient_id", "patient_key")

        # a claim that moves to another encounter changes the costs of both
        moved = having(x.claims_and_billing, "billing_id", ids(x.claims_and_billing.where(delivered), "billing_id").distinct())
        parts = [ids(x.table(t).where(delivered), "encounter_id") for t in ("encounters", *CHILD_TABLES)]
        parts += [ids(moved, "encounter_id"), ids(having(x.encounters, "patient_id", patients), "encounter_id")]
        for name, member, surrogate in (("dim_provider", "provider_id", "provider_key"), ("dim_diagnosis", "diagnosis_code", "diagnosis_key")):
            parts.append(ids(having(x.encounters, member, changed(name, member, surrogate)), "encounter_id"))
        encounters = staged(reduce(lambda a, b: a.union(b), parts).distinct(), "encounters")

        bills = ids(having(x.claims_and_billing, "encounter_id", encounters), "billing_id").union(
            ids(having(x.claims_and_billing, "patient_id", patients), "billing_id")).union(ids(moved, "billing_id"))
        claims = staged(having(x.claims_and_billing, "billing_id", bills.distinct()), "claims")
        denials = ids(x.denials.where(delivered), "denial_id").union(
            ids(having(x.denials, "claim_id", ids(claims, "claim_id").distinct()), "denial_id"))
        return Selection(x, {
            "encounters": having(x.encounters, "encounter_id", encounters),
            **{t: having(x.table(t), "encounter_id", encounters, or_null=t == "lab_tests") for t in CHILD_TABLES},
            "claims_and_billing": claims,
            "denials": staged(having(x.denials, "denial_id", denials.distinct()), "denials"),
        })

    def _merge_fact(self, name: str, rows: DataFrame, surrogate: str) -> DataFrame:
        """Upsert the fact rows into the parts that hold their keys; known entities keep their surrogate keys."""
        table, cols = self.tables[name], rows.columns
        stored = table.read()
        # the first rows are read once, to number them
        incoming = rows.drop(surrogate) if stored is None else staged(rows.drop(surrogate), name)
        parts = None if stored is None else table.parts_of(incoming)
        merged = type1_merge(None if stored is None else table.read(parts), incoming, table.keys, surrogate,
                             start=None if stored is None else max_key(stored, surrogate))
        table.replace_parts(merged.select(*cols), parts)
        return table.read()

    def _new_dates(self, x: Extracts) -> list[dt.date]:
        dates = reduce(
            lambda a, b: a.unionByName(b), [x.table(t).select("run_date") for t in specs.EXTRACT_TABLES]
        ).distinct()
        state = self.read(STATE_TABLE)
        if state is not None:
            dates = dates.join(state, "run_date", "left_anti")
        return sorted(r[0] for r in dates.collect())

    def census(self) -> DataFrame:
        counts = [
            self.read(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
            for name in GOLD_TABLES
        ]
        return reduce(lambda a, b: a.unionByName(b), counts)


def raw_name(spec) -> str:
    return spec.name


def gold_star_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the star schema incrementally into a fresh folder; row count per gold table."""
    build = GoldBuild(spark, fresh_dir(spark, "gold"))
    build.build(Extracts(spark, source_dir))
    return build.census()


def delivery_effects(build: GoldBuild, x: Extracts, name: str, table: str, late: Column) -> DataFrame:
    """What the ``late`` deliveries of a fact's own extract do to it, per run date, judged before they are applied.

    A key counts as added if the fact lacks it, as replaced if its row came from an earlier run date, and
    as kept if it came from a later one, which then stays. Late dates apply in order.
    """
    keys = FACT_KEYS[name]
    raw = x.table(table).where(late)
    rows = typed(raw, specs.SPECS[table])
    rows = rows.where(F.col("lab_id").isNotNull()) if name == "fact_lab_test" else with_keys(rows, keys)
    rows = rows.select(row_digest(keys).alias("key"), "run_date").distinct()
    stored = build.read(name)
    if stored is None:
        rows = rows.withColumn("load_date", F.lit(None).cast("date"))
    else:
        rows = rows.join(stored.select(row_digest(keys).alias("key"), "load_date"), "key", "left")
    before = F.greatest("load_date", F.lag("run_date").over(Window.partitionBy("key").orderBy("run_date")))
    counts = rows.withColumn("before", before).groupBy("run_date").agg(
        F.count_if(F.col("before").isNull()).alias("added"),
        F.count_if(F.col("before") < F.col("run_date")).alias("replaced"),
        F.count_if(F.col("before") > F.col("run_date")).alias("kept"))
    dates = raw.select("run_date").distinct()
    return dates.join(counts, "run_date", "left").select(
        F.lit(name).alias("table_name"), "run_date", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("added", "replaced", "kept")])


def backfill(build: GoldBuild, x: Extracts, first: dt.date, last: dt.date) -> DataFrame:
    """Apply the run dates from ``first`` to ``last`` that arrived late to finished gold tables; what they changed.

    The tables then equal those of one build over all run dates, and applying the dates again changes nothing.
    """
    late = F.col("run_date").between(F.lit(first), F.lit(last))
    effects = [delivery_effects(build, x, name, table, late) for name, table in (
        ("fact_encounter", "encounters"), ("fact_billing", "claims_and_billing"), ("fact_lab_test", "lab_tests"), ("fact_denial", "denials"))]
    report = staged(reduce(lambda a, b: a.unionByName(b), effects), "backfill-report")
    build.build(x)
    return report


def backfill_runs(spark: SparkSession, source_dir: str, first: dt.date = dt.date(2025, 2, 1), last: dt.date = dt.date(2025, 2, 28)) -> DataFrame:
    """Build the gold tables without the run dates from ``first`` to ``last``, then apply those as late deliveries."""
    x = Extracts(spark, source_dir)
    build = GoldBuild(spark, fresh_dir(spark, "backfill"))
    build.build(x.where(~F.col("run_date").between(F.lit(first), F.lit(last)), specs.EXTRACT_TABLES))
    return backfill(build, x, first, last)


def patient_history_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply each patient snapshot in order to an empty type-2 dimension; what each step changed."""
    x = Extracts(spark, source_dir)
    star = Star(x)
    table = VersionedTable(spark, fresh_dir(spark, "replay"), "dim_patient")
    snaps = star.patient_snapshots
    dim = None
    report = []
    for (d,) in snaps.select("run_date").distinct().orderBy("run_date").collect():
        step = scd2_merge(
            dim, snaps.where(F.col("run_date") == F.lit(d)).drop("run_date"), d,
            ["patient_id"], list(specs.PATIENTS.columns), PATIENT_SCD, row_bound=star.bound("patients"),
        )
        table.publish(step.dimension)
        dim = table.read()
        stats = dim.agg(
            F.count_if(F.col("valid_from") == F.lit(d)).alias("versions_opened"),
            F.count_if(F.col("valid_to") == F.lit(d)).alias("versions_closed"),
            F.count_if("is_current").alias("current_rows"),
            F.count(F.lit(1)).alias("total_rows"),
        ).select(F.lit(d).alias("run_date"), "*")
        report.append(stats)
    return reduce(lambda a, b: a.unionByName(b), report)


def upsert_by_key(spark: SparkSession, source_dir: str, cutoff: dt.date = dt.date(2025, 3, 31)) -> DataFrame:
    """Merge claim runs into a claims table in two batches (up to and after ``cutoff``)."""
    raw = Extracts(spark, source_dir).claims_and_billing
    rows = with_keys(typed(raw, specs.CLAIMS, fills=False), ["billing_id"]).select(
        "billing_id", "claim_status", "paid_amount", F.col("run_date").alias("source_run_date"), "line_no"
    )
    table = KeyedTable(spark, fresh_dir(spark, "claims"), "claims", ["billing_id"])
    for batch in (rows.where(F.col("source_run_date") <= F.lit(cutoff)), rows.where(F.col("source_run_date") > F.lit(cutoff))):
        table.merge(latest_per_key(batch, ["billing_id"], run_col="source_run_date").drop("line_no"))
    return table.read()


def insert_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extend a 2020-2024 calendar with every parsed visit date it lacks."""
    from wardline.plans.refine import parse_visit_dates

    target = date_dimension(spark, dt.date(2020, 1, 1), dt.date(2024, 12, 31)).select("date_key", "date")
    batch = parse_visit_dates(spark, source_dir).select(F.date_format("date", "yyyyMMdd").cast("int").alias("date_key"), "date")
    return insert_missing_rows(target, batch, ["date_key"])
