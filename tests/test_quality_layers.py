"""Bronze suites on small deliveries, and gold tests on tables with planted faults."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from wardline.plans import bronze_tests, gold_tests
from wardline.plans.gold import GoldBuild
from wardline.session import fresh_dir
from wardline.sources.extracts import Extracts


def test_bronze_checks_of_each_delivery(spark):
    one, two = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    rows = [(one, "A", "x"), (one, "A", "NA"), (one, " A", ""), (one, None, None), (two, "A", " ")]
    raw = spark.createDataFrame(rows, "run_date date, denial_id string, claim_id string")
    out = bronze_tests.delivery_checks(raw, "denials", ("denial_id", "claim_id", "reason"), "denial_id")
    got = {(r.run_date, r.check_name, r.column_name): (r.unexpected_count, r.success) for r in out.collect()}
    assert got == {
        (one, "row_count", ""): (0, True), (two, "row_count", ""): (0, True),
        (one, "column_exists", "denial_id"): (0, True), (two, "column_exists", "denial_id"): (0, True),
        (one, "not_null", "denial_id"): (1, False), (two, "not_null", "denial_id"): (0, True),
        (one, "not_null", "claim_id"): (3, False), (two, "not_null", "claim_id"): (0, True),
        (one, "not_null", "reason"): (None, False), (two, "not_null", "reason"): (None, False),
        (one, "unique", "denial_id"): (2, False), (two, "unique", "denial_id"): (0, True)}
    absent = bronze_tests.delivery_checks(raw, "denials", ("reason",), "reason").where("column_name = 'reason' and success")
    assert absent.isEmpty()


def test_planted_faults_are_found_in_gold_tables(spark, data_dir):
    build = GoldBuild(spark, fresh_dir(spark, "gold-faults"))
    build.build(Extracts(spark, f"{data_dir}/sf0.001"))
    before = {r.test_name: r["count"] for r in gold_tests.store_failures(build).groupBy("test_name").count().collect()}
    good = build.read("fact_billing").where(
        "claim_status = 'Paid' and billed_amount > 0 and paid_amount between 0 and billed_amount and patient_key is not null and encounter_key is not null")
    row = good.limit(1).withColumns({  # every value here is made up for the test
        "billing_id": F.lit("BILL-TEST"), "encounter_key": F.lit(-5).cast("long"), "patient_key": F.lit(None).cast("long"),
        "billed_amount": F.lit(Decimal("10.00")).cast(good.schema["billed_amount"].dataType),
        "paid_amount": F.lit(Decimal("-1.00")).cast(good.schema["paid_amount"].dataType), "claim_status": F.lit("paid")})
    build.tables["fact_billing"].merge(row)
    failures = gold_tests.store_failures(build)
    assert {r.test_name for r in failures.where("record_id = 'BILL-TEST'").collect()} == {
        "orphan_fact_billing_encounter_key", "not_null_fact_billing_patient_key", "range_fact_billing_paid_amount",
        "accepted_values_fact_billing_claim_status", "rate_mismatch", "unique_fact_billing_billing_key"}
    counts = {r.test_name: r["count"] for r in failures.groupBy("test_name").count().collect()}
    assert counts["rate_mismatch"] == before.get("rate_mismatch", 0) + 1
    assert counts["unique_fact_billing_billing_key"] == 2  # the copied row has the surrogate key of another
    results = gold_tests.column_results(failures).collect()
    assert len(results) == len(gold_tests.column_tests()) and all(r.success == (r.failing_rows == 0) for r in results)
    assert {r.check_name for r in gold_tests.integrity_counts(failures).collect()} >= {"orphan_fact_billing_encounter_key", "rate_mismatch"}
