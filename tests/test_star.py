"""Laws of the star schema on the given tables."""

from pyspark.sql import functions as F

from wardline.plans import gold, hospital
from wardline.plans.gold import GoldBuild
from wardline.session import fresh_dir
from wardline.sources.extracts import Extracts


def test_one_current_version_per_patient(spark, small):
    dim = hospital.dim_patient(spark, small)
    cur = dim.where("is_current").groupBy("patient_id").count()
    assert cur.where(F.col("count") != 1).count() == 0
    assert dim.select("patient_key").distinct().count() == dim.count()
    assert dim.where(F.col("valid_to") < F.col("valid_from")).count() == 0


def test_replay_matches_dimension(spark, small):
    replay = gold.patient_history_replay(spark, small).orderBy("run_date").collect()
    dim = hospital.dim_patient(spark, small)
    assert replay[-1].total_rows == dim.count()
    assert replay[-1].current_rows == dim.where("is_current").count()


def test_incremental_build_equals_first_build_and_is_idempotent(spark, small):
    build = GoldBuild(spark, fresh_dir(spark, "gold-test"))
    x = Extracts(spark, small)
    assert build.build(x)
    counts = {r.table_name: r.row_count for r in build.census().collect()}
    assert counts["fact_encounter"] == hospital.fact_encounter(spark, small).count()
    assert counts["dim_patient"] == hospital.dim_patient(spark, small).count()
    compare_dashboards(spark, small, build)
    versions = {n: t.current_version() for n, t in build.tables.items()}
    assert build.build(x) == []
    assert versions == {n: t.current_version() for n, t in build.tables.items()}


def compare_dashboards(spark, small, build):
    """Tiles over published tables show the same rows, and read one fact and the dimensions that they need."""
    needs = {"total_encounters": {"fact_encounter"}, "total_billed": {"fact_billing"}, "claim_status_mix": {"fact_billing"},
             "revenue_by_insurer": {"fact_billing"}, "provider_utilization": {"fact_encounter", "dim_provider"},
             "visit_type_mix": {"fact_encounter"}}
    derived = {name: sorted(getattr(hospital, name)(spark, small).collect(), key=repr) for name in needs}
    spark.conf.set(hospital.GOLD_SETTING, build.root)
    try:
        for name, tables in needs.items():
            tile = getattr(hospital, name)(spark, small)
            assert sorted(tile.collect(), key=repr) == derived[name], name
            files = tile.inputFiles()
            assert {f.split(f"{build.root.rsplit('/', 1)[1]}/")[1].split("/")[0] for f in files} - {"dim_date"} == tables, name
    finally:
        spark.conf.unset(hospital.GOLD_SETTING)
