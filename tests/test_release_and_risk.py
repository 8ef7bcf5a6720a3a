"""The research release keeps identities secret, and the risk model foresees readmissions of unseen patients."""

import hashlib
import hmac

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from wardline.operators.tokens import with_tokens
from wardline.plans import release, risk

SECRET = "made up for the test"


@pytest.mark.parametrize("secret", [SECRET, "long " * 40, "ä"])
def test_tokens_are_keyed_hashes(spark, secret):
    rows = spark.createDataFrame([("PAT000001",), ("Zoë",), ("",), (None,)], "id string")
    got = {r.id: r.token for r in with_tokens(rows, {"token": "id"}, secret).collect()}
    assert got == {i: i if i is None else hmac.new(secret.encode(), i.encode(), hashlib.sha256).hexdigest() for i in got}


def test_secret_is_in_no_plan(spark):
    rows = with_tokens(spark.range(3).select(F.col("id").cast("string")), {"token": "id"}, SECRET)
    rows.collect()
    plan = rows._jdf.queryExecution().toString()
    assert "token" in plan
    pad = bytes(x ^ 0x36 for x in SECRET.encode())
    assert SECRET not in plan and pad.decode("latin-1") not in plan and pad.hex() not in plan.lower()
    with pytest.raises(ValueError):
        with_tokens(rows, {"token": "id"}, "")


def test_release_links_under_one_secret_only(spark, small):
    one, again, other = (release.deidentified_encounters(spark, small, s) for s in (SECRET, SECRET, "another"))
    assert one.exceptAll(again).isEmpty() and one.join(other, "encounter_token").isEmpty()
    assert one.select("encounter_token").distinct().count() == one.count()
    assert one.where("age < 0 or age > 90 or encounter_token is null").isEmpty() and not one.where("age = 90").isEmpty()
    assert one.columns == ["encounter_token", "patient_token", "visit_year", "age", "gender", "state", "visit_type", "department", "diagnosis_code"]
    # without a secret, two releases can't be linked
    assert release.deidentified_encounters(spark, small).join(release.deidentified_encounters(spark, small), "encounter_token").isEmpty()


def test_risk_of_unseen_patients(spark, small):
    rows = risk.readmission_risk_model(spark, small).cache()
    held = rows.where("held_out and readmitted is not null").select("risk", F.col("readmitted").cast("double").alias("label"))
    assert BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(held) > 0.65
    assert rows.where("held_out").join(rows.where("not held_out"), "patient_id").isEmpty()
    assert rows.where("risk is null or risk < 0 or risk > 1 or risk_decile not between 1 and 10").isEmpty()


def test_no_feature_comes_from_after_discharge(spark, small):
    features = risk.encounter_features(spark, small)
    late = spark.read.parquet(f"{small}/discharge_assessments.parquet").groupBy("encounter_id").agg(F.min("assessed_on").alias("first"))
    visits = spark.read.parquet(f"{small}/encounters.parquet").select(
        "encounter_id", F.expr("try_to_date(discharge_date, 'd-M-yyyy')").alias("left"),
        F.expr("try_to_date(visit_date, 'd-M-yyyy')").alias("came")).groupBy("encounter_id").agg(F.max(F.greatest("left", "came")).alias("left"))
    after = late.join(visits, "encounter_id").where("first > left").select("encounter_id")
    assert features.join(after, "encounter_id").where("mobility_score <> 0 or discharged_to <> 'unknown'").isEmpty()


def test_earlier_visits_leave_out_the_day_itself(spark):
    days = [("2025-01-01", "INPATIENT"), ("2025-01-01", "EMERGENCY"), ("2025-01-02", "OUTPATIENT"), ("2026-01-01", "OUTPATIENT"), ("2026-01-03", "OUTPATIENT")]
    visits = spark.createDataFrame([("p", d, t) for d, t in days] + [(None, "2025-01-01", "ER")], "patient_id string, d string, visit_type string")
    got = risk.earlier_visits(visits.withColumn("visit_date", F.to_date("d"))).where("patient_id is not null")
    assert sorted((r.d, r.visits_before or 0, r.admissions_before or 0) for r in got.collect()) == [
        ("2025-01-01", 0, 0), ("2025-01-01", 0, 0), ("2025-01-02", 2, 1), ("2026-01-01", 3, 1), ("2026-01-03", 1, 0)]
