"""Repeated, late and interrupted runs give the same tables as one run over everything."""

import datetime as dt

from pyspark.sql import functions as F

from wardline.operators.scd2 import type1_merge
from wardline.plans.gold import GoldBuild
from wardline.plans.quality import financial_issues
from wardline.session import fresh_dir
from wardline.sources.extracts import Extracts
from wardline.sources.tables import VersionedTable


class Delivered(Extracts):
    """The extracts as far as the given condition on the run date lets them through."""

    condition = "true"

    def table(self, name):
        return super().table(name).where(self.condition)


def test_late_run_date_is_built(spark, data_dir):
    late = dt.date(2025, 3, 10)
    x = Delivered(spark, f"{data_dir}/sf0.001")
    build = GoldBuild(spark, fresh_dir(spark, "late"))
    x.condition = f"run_date <> date'{late}'"
    build.build(x)
    second = Delivered(spark, f"{data_dir}/sf0.001")
    assert build.build(second) == [late]
    once = GoldBuild(spark, fresh_dir(spark, "once"))
    once.build(Delivered(spark, f"{data_dir}/sf0.001"))
    for name, keys in (("fact_encounter", "encounter_key"), ("fact_billing", "billing_key")):
        drop = [c for c in once.read(name).columns if c.endswith("_key")]
        a, b = build.read(name).drop(*drop), once.read(name).drop(*drop)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


def test_interrupted_write_does_not_block_the_next(spark):
    table = VersionedTable(spark, fresh_dir(spark, "interrupted"), "t")
    table.publish(spark.range(3).toDF("a"))
    half = f"{table.path}/v=2"
    spark.range(5).toDF("a").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(half)
    assert table.read().count() == 3
    table.publish(spark.range(7).toDF("a"))
    assert table.read().count() == 7


def test_null_keys_match_in_merges(spark):
    old = spark.createDataFrame([(1, "L1", None, "a")], "k long, lab string, code string, v string")
    new = spark.createDataFrame([("L1", None, "b"), ("L2", None, "c")], "lab string, code string, v string")
    got = sorted((r.k, r.lab, r.v) for r in type1_merge(old, new, ["lab", "code"], "k").collect())
    assert got == [(1, "L1", "b"), (2, "L2", "c")]


def test_one_cent_is_not_overpaid(spark):
    rows = spark.createDataFrame([("1.10", "1.11"), ("1.10", "1.12")], "billed string, paid string").select(
        F.col("billed").cast("decimal(12,2)").alias("billed_amount"), F.col("paid").cast("decimal(12,2)").alias("paid_amount"),
        F.lit(None).cast("decimal(12,2)").alias("payment_rate"))
    got = {r.issue_type: r.invalid_count for r in financial_issues(rows).collect()}
    assert got["paid_exceeds_billed"] == 1
