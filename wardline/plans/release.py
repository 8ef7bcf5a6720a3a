"""Release of encounters for research, without the identity of patients."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.enrich import completed_years
from wardline.operators.tokens import with_tokens
from wardline.plans import specs
from wardline.plans.silver import latest
from wardline.session import fresh_dir
from wardline.sources.extracts import Extracts

#: Spark setting with the secret of the tokens; Spark hides settings with this word in its logs.
SECRET_SETTING = "spark.wardline.release.secret"
OLDEST_AGE = 90


def deidentified_encounters(spark: SparkSession, source_dir: str, secret: str | None = None, path: str | None = None) -> DataFrame:
    """Encounters with tokens for ids, the year of the visit, and the age at the visit, capped at 90.

    The secret comes from the parameter or from ``SECRET_SETTING``, and tokens of releases with the same
    secret can be linked. Without one, a random secret is used and forgotten, so that this release can't be
    linked to any other. The table is written to ``path``, a new folder unless given, and read back.
    """
    x = Extracts(spark, source_dir)
    visits = latest(x.encounters, specs.ENCOUNTERS, fills=False).select(
        "encounter_id", "patient_id", "visit_date", "visit_type", "department", "diagnosis_code")
    patients = latest(x.patients, specs.PATIENTS, fills=False).select("patient_id", "dob", "gender", "state")
    age = completed_years(F.col("dob"), F.col("visit_date"))
    rows = visits.join(patients, "patient_id", "left").withColumns(
        {"visit_year": F.year("visit_date"), "age": F.when(age >= 0, F.least(age, F.lit(OLDEST_AGE)))})
    secret = secret or spark.conf.get(SECRET_SETTING, None) or secrets.token_hex(32)
    released = with_tokens(rows, {"encounter_token": "encounter_id", "patient_token": "patient_id"}, secret).select(
        "encounter_token", "patient_token", "visit_year", "age", "gender", "state", "visit_type", "department", "diagnosis_code")
    path = path or fresh_dir(spark, "release")
    # dealt anew by token, as files in the order of delivery would tell more than the rows do
    released.repartition("encounter_token").sortWithinPartitions("encounter_token").write.parquet(path)
    return spark.read.parquet(path)
