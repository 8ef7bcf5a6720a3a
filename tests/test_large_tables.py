"""Work on large tables is dealt to several tasks."""

from pyspark.sql import functions as F

from wardline.functions.text import EDGE_SPACE, strip_edges
from wardline.operators.keys import dense_keys
from wardline.session import fresh_dir
from wardline.sources.tables import KeyedTable


def test_more_rows_than_a_task_should_number_are_dealt_to_several(spark):
    rows = spark.range(450_000).select(F.format_string("%07d", 449_999 - F.col("id")).alias("name"))
    numbered = dense_keys(rows, ["name"], "key", row_bound=450_000)
    assert len(set(numbered.inputFiles())) == 3
    assert numbered.where(F.col("key") != F.col("name").cast("long") + 1).isEmpty()


def test_a_large_part_of_a_published_table_is_written_by_several_tasks(spark):
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(setting, "32k")
    try:
        table = KeyedTable(spark, fresh_dir(spark, "keyed"), "rows", ["id"], parts=1)
        table.replace_parts(spark.range(0, 50_000, numPartitions=8).withColumn("hash", F.md5(F.col("id").cast("string"))))
    finally:
        spark.conf.unset(setting)
    stored = table.read()
    assert len(stored.inputFiles()) > 1
    assert stored.distinct().count() == 50_000


def test_edges_are_stripped_without_a_search_through_the_text(spark):
    rows = spark.createDataFrame([(f"{EDGE_SPACE}a{c}b{c}",) for c in EDGE_SPACE], "x string")
    stripped = rows.select(strip_edges("x").alias("named"), strip_edges(F.col("x")).alias("given"))
    assert [tuple(r) for r in stripped.collect()] == [(f"a{c}b", f"a{c}b") for c in EDGE_SPACE]
    assert "regexp" not in stripped._jdf.queryExecution().analyzed().toString()
