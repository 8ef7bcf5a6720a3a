"""Late run dates give the same gold tables as one build, and only touched parts are written."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardline.functions.text import clean_key
from wardline.operators import scd2
from wardline.operators.keys import dense_keys
from wardline.plans import gold, specs, star
from wardline.session import fresh_dir
from wardline.sources.extracts import Extracts
from wardline.sources.tables import KeyedTable, list_names


def natural(build, name):
    """A gold table with the rows that its surrogate keys stand for in place of the keys."""
    members = {"patient_key": ("dim_patient", ["patient_id", "valid_from"]), "provider_key": ("dim_provider", ["provider_id"]),
               "diagnosis_key": ("dim_diagnosis", ["diagnosis_code"]), "encounter_key": ("fact_encounter", ["encounter_id"]),
               "billing_key": ("fact_billing", ["billing_id"])}
    df = build.read(name)
    for key, (table, columns) in members.items():
        if key in df.columns and table != name:
            member = build.read(table).select(key, F.struct(*columns).alias(f"{key}_stands_for"))
            df = df.join(member, key, "left")
    return df.drop(*[c for c in df.columns if c.endswith("_key") and not c.endswith("date_key")])


@pytest.mark.parametrize("first, last", [("2025-02-01", "2025-02-28"), ("2025-02-20", "2025-03-05")])  # the second brings a patient snapshot
def test_backfilled_tables_equal_one_build(spark, data_dir, first, last):
    x = Extracts(spark, f"{data_dir}/sf0.001")
    first, last = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    late = F.col("run_date").between(F.lit(first), F.lit(last))
    build, once = gold.GoldBuild(spark, fresh_dir(spark, "backfill-test")), gold.GoldBuild(spark, fresh_dir(spark, "once"))
    build.build(x.where(~late, specs.EXTRACT_TABLES))
    report = {(r.table_name, r.run_date): (r.added, r.replaced, r.kept) for r in gold.backfill(build, x, first, last).collect()}
    once.build(x)
    for name in gold.GOLD_TABLES:
        a, b = natural(build, name), natural(once, name)
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), name
    versions = {name: table.current_version() for name, table in build.tables.items()}
    assert build.build(x) == [] and versions == {name: table.current_version() for name, table in build.tables.items()}

    runs = {}
    for r in x.claims_and_billing.select(clean_key("billing_id").alias("id"), "run_date").distinct().collect():
        runs.setdefault(r.id, set()).add(r.run_date)
    want = {}
    for days in (days for key, days in runs.items() if key):
        for day in sorted(d for d in days if first <= d <= last):
            before = max((d for d in days if not first <= d <= last or d < day), default=None)
            counts = want.setdefault(("fact_billing", day), [0, 0, 0])
            counts[0 if before is None else 1 if before < day else 2] += 1
    assert {k: v for k, v in report.items() if k[0] == "fact_billing"} == {k: tuple(v) for k, v in want.items()}


def test_merge_writes_only_the_parts_it_touches(spark):
    table = KeyedTable(spark, fresh_dir(spark, "keyed"), "t", ["id"], parts=32)
    assert table.read() is None
    table.merge(spark.range(1_000).select("id", F.lit("old").alias("v")))
    table.merge(spark.createDataFrame([(5, "new"), (2_000, "new")], "id long, v string"))
    assert len([n for n in list_names(spark, f"{table.path}/rows/v=1") if n.startswith("part=")]) == 32
    assert 1 <= len([n for n in list_names(spark, f"{table.path}/rows/v=2") if n.startswith("part=")]) <= 2
    got = {r.id: r.v for r in table.read().collect()}
    assert len(got) == 1_001 and {k for k, v in got.items() if v == "new"} == {5, 2_000}
    with pytest.raises(ValueError):
        table.merge(spark.createDataFrame([(5, 1)], "id long, w int"))
    # another number of parts in a later run doesn't move rows
    again = KeyedTable(spark, table.path.rsplit("/", 1)[0], "t", ["id"], parts=3)
    again.merge(spark.createDataFrame([(7, "again")], "id long, v string"))
    assert again.read().count() == 1_001 and again.read().where("v = 'again'").count() == 1


def test_empty_keyed_table(spark):
    table = KeyedTable(spark, fresh_dir(spark, "keyed"), "t", ["id"])
    table.merge(spark.createDataFrame([], "id long, v string"))
    assert table.read().count() == 0
    table.merge(spark.createDataFrame([(1, "a"), (None, "b")], "id long, v string"))
    assert table.read().count() == 2


def test_a_first_build_numbers_each_fact_once(spark, monkeypatch):
    folder, numbered = fresh_dir(spark, "extracts"), []
    for name, spec in specs.SPECS.items():
        schema = ", ".join([*(f"{c} string" for c in spec.columns), "run_date date", "line_no bigint"])
        spark.createDataFrame([(*["1"] * len(spec.columns), dt.date(2025, 1, 1), 1)], schema).write.parquet(f"{folder}/{name}.parquet")

    def noted(df, order_cols, key_col, **options):
        numbered.append(key_col)
        return dense_keys(df, order_cols, key_col, **options)

    for module in (scd2, star):
        monkeypatch.setattr(module, "dense_keys", noted)
    build = gold.GoldBuild(spark, fresh_dir(spark, "numbered-once"))
    build.build(Extracts(spark, folder))
    facts = ("encounter_key", "billing_key", "lab_test_key", "denial_key")
    assert [numbered.count(key) for key in facts] == [1, 1, 1, 1]
    assert [build.read(name).first()[key] for name, key in zip(gold.FACT_KEYS, facts)] == [1, 1, 1, 1]
    assert build.read("fact_denial").first().billing_key == 1
