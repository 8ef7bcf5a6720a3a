"""Status board of the daily runs, kept up to date from the stream of log events.

Spark's streaming state counts each event once and holds one row per run and
task. Each micro-batch hands on the whole standing of the tasks that it
touches, not a difference, and that replaces their rows on the board. So a
batch that is repeated after a failure changes nothing, and late or unordered
events count like any other. The board is a published table in versions:
readers always find a complete one while the stream goes on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.text import clean_text
from wardline.operators.keys import sort_key
from wardline.session import fresh_dir
from wardline.sources.tables import KeyedTable, stream_table

COLUMNS = ("run_id", "task_id", "events", "failures", "completions", "last_event_at", "status")


def has_number(document: str, field: str) -> Column:
    """Whether a text is a JSON object whose ``field`` holds a number; false for null and malformed text."""
    # inside an array, text behind the object is an error too
    value = f"try_variant_get(try_parse_json(concat('[', {document}, ']')), '$[0].{field}', 'variant')"
    return F.coalesce(F.expr(f"schema_of_variant({value})").rlike("^(BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"), F.lit(False))


def task_standings(events: DataFrame) -> DataFrame:
    """How each task of each run stands after the given log events, batch or stream.

    An error is a failure, and any other event with an execution time a completion. The later of the two
    decides the status; a task with neither is open. A null task is one of its own.
    """
    failed = F.coalesce(F.upper(clean_text("level")) == "ERROR", F.lit(False))
    seen = events.select("run_id", "task_id", "ts", "log_id", failed.alias("failed"),
                         (~failed & has_number("metadata", "execution_time_seconds")).alias("completed"))
    outcome = F.when(F.col("failed") | F.col("completed"), F.struct("ts", "log_id", "failed"))
    return seen.groupBy("run_id", "task_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_if("failed").alias("failures"), F.count_if("completed").alias("completions"),
        F.max("ts").alias("last_event_at"), F.max(outcome).alias("latest"),
    ).withColumn(
        "status", F.when(F.col("latest").isNull(), "open").when(F.col("latest.failed"), "failed").otherwise("completed")
    ).select(*COLUMNS)


class StatusBoard:
    """The published board under ``root``, where the stream also keeps its progress."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        # the entry names run and task in one text, as a null task must find its own row again
        self.table = KeyedTable(spark, self.root, "task_status", ["entry"])

    def read(self) -> DataFrame | None:
        board = self.table.read()
        return None if board is None else board.select(*COLUMNS)

    def follow(self, events: DataFrame, **trigger) -> None:
        """Take in the events of a stream that no earlier call took in; by default, stop when none is left."""
        def update(batch: DataFrame, batch_id: int) -> None:
            self.table.merge(batch.withColumn("entry", sort_key(["run_id", "task_id"])))

        task_standings(events).writeStream.outputMode("update").foreachBatch(update).option(
            "checkpointLocation", f"{self.root}/progress").trigger(**(trigger or {"availableNow": True})).start().awaitTermination()


def stream_run_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Follow the run log as a stream until all of it is read, and return the board."""
    board = StatusBoard(spark, fresh_dir(spark, "run-status"))
    board.follow(stream_table(spark, source_dir, "run_log"))
    return board.read()
