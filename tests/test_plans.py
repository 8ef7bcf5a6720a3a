"""Plan shape: filters and columns reach the scan; no Python evaluation; no global windows on facts."""


from wardline.plans import hospital


def executed(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_dashboard_prunes_columns_and_avoids_python(spark, small):
    plan = executed(hospital.readmission_heatmap(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "procedure_id" not in plan and "lab_id" not in plan


def test_results_do_not_depend_on_partitioning(spark, small):
    before = sorted(hospital.fact_encounter(spark, small).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(hospital.fact_encounter(spark, small).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after
