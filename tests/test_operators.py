import datetime as dt

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from wardline.operators import aggregate, quality as q
from wardline.operators.cleanse import deduplicate
from wardline.operators.keys import dense_keys
from wardline.operators.select import head_rows
from wardline.plans import hospital


def test_dedup_modes(spark):
    df = spark.createDataFrame(
        [(dt.date(2025, 1, 1), 1, "k1", "a"), (dt.date(2025, 1, 1), 2, "k2", "b"), (dt.date(2025, 1, 1), 3, "k1", "c")],
        "run_date date, line_no bigint, k string, v string",
    )
    def vals(keep):
        return sorted(r.v for r in deduplicate(df, ["k"], keep=keep).collect())
    assert vals("first") == ["a", "b"]
    assert vals("last") == ["b", "c"]
    assert vals("none") == ["b"]


def test_dedup_null_and_empty_keys_are_one_key(spark):
    df = spark.createDataFrame(
        [(dt.date(2025, 1, 1), 1, None), (dt.date(2025, 1, 1), 2, ""), (dt.date(2025, 1, 1), 3, "x")],
        "run_date date, line_no bigint, k string",
    )
    assert sorted(r.line_no for r in deduplicate(df, ["k"]).collect()) == [1, 3]


def test_dense_keys_bucketed_equals_global_order(spark):
    rows = [(f"id{(i * 37) % 101:03d}", None if i % 10 == 0 else f"c{i % 7}") for i in range(101)]
    df = spark.createDataFrame(rows, "a string, b string")
    keyed = dense_keys(df, ["b", "a"], "k", start=5, rows_per_bucket=7)
    got = {(r.a, r.b): r.k for r in keyed.collect()}
    expected = df.withColumn(
        "k", F.row_number().over(Window.orderBy(F.col("b").asc_nulls_first(), "a")) + 5
    )
    assert got == {(r.a, r.b): r.k for r in expected.collect()}


def test_exact_median_searches_ranges(spark, monkeypatch):
    monkeypatch.setattr(aggregate, "MAX_DISTINCT_READ", 50)
    values = [float(v) for v in np.random.default_rng(3).integers(0, 5000, 2001)] + [7.0] * 600
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
    assert aggregate.exact_median(df, "x") == float(np.median(values))
    even = df.where(F.col("x") != 7.0).limit(1000)
    kept = [r.x for r in even.collect()]
    assert aggregate.exact_median(spark.createDataFrame([(v,) for v in kept], "x double"), "x") == float(np.median(kept))


def test_unique_check_counts_rows_and_groups(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), (None,), (None,)], "v string")
    r = q.unique_check(df, "t", "v").first()
    assert (r.element_count, r.unexpected_rows, r.duplicate_groups, r.success) == (4, 3, 1, False)


def test_range_check_mostly(spark):
    df = spark.createDataFrame([(1,)] * 19 + [(-1,)] + [(None,)] * 5, "v int")
    r = q.run_row_checks(df, "t", [q.in_range("v", 0, None, 0.95)]).first()
    assert (r.element_count, r.unexpected_count, r.unexpected_percent, r.success) == (20, 1, 5.0, True)


def test_head_rows_follow_file_order(spark):
    first, second = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    rows = [(first, 3, "c"), (first, 1, "a"), (first, 1, "a"), (first, 2, "b"), (second, 9, None)]
    got = head_rows(spark.createDataFrame(rows, "run_date date, line_no bigint, v string"), 3).collect()
    assert sorted((r.run_date, r.position, r.line_no, r.v) for r in got) == [
        (first, 1, 1, "a"), (first, 2, 1, "a"), (first, 3, 2, "b"), (second, 1, 9, None)]


def test_dashboard_jobs_take_parameters(spark, small):
    assert hospital.top_departments(spark, small, k=2).count() == 2
    assert hospital.total_billed(spark, small, days=30).first()[0] < hospital.total_billed(spark, small).first()[0]


def test_unique_column_is_checked_in_the_same_pass(spark):
    df = spark.createDataFrame([("x", "a", 1), ("x", "a", -1), ("x", None, 2), ("x", None, -2), ("y", "a", 3)], "part string, k string, v int")
    rows = q.run_row_checks(df, "t", [q.in_range("v", 0), q.not_null("k")], ["part"], unique="k").collect()
    got = {(r.part, r.check_name): (r.element_count, r.unexpected_count, r.success) for r in rows}
    assert got == {
        ("x", "range"): (4, 2, False), ("x", "not_null"): (4, 2, False), ("x", "unique"): (2, 2, False),
        ("y", "range"): (1, 0, True), ("y", "not_null"): (1, 0, True), ("y", "unique"): (1, 0, True)}
    none = q.run_row_checks(df.limit(0), "t", [q.not_null("k")], unique="k").collect()
    assert [(r.check_name, r.element_count, r.success) for r in none] == [("not_null", 0, True), ("unique", 0, True)]
