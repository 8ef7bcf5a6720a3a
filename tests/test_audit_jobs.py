"""Lineage, run status, receivables and drift on small tables made up for the tests."""

import datetime as dt
import random
from wardline.plans.gold import GoldBuild
from wardline.session import fresh_dir
from wardline.streaming.status import StatusBoard, task_standings

DAY = dt.date(2025, 1, 1)


def day(k):
    return DAY + dt.timedelta(days=k)


LOG = "log_id long, ts timestamp, level string, run_id string, task_id string, metadata string"


def log_events(n, seed=3):
    rng = random.Random(seed)
    documents = ['{"execution_time_seconds": 4}', '{"execution_time_seconds": 0.5, "rows": "?"}', '{"execution_time_seconds": "4"}',
                 '{"execution_time_seconds": 4', '{"execution_time_seconds": 4} and more', "{}", "", None]
    return [(k, dt.datetime(2025, 1, 1, rng.randrange(3)), rng.choice(["INFO", " error ", "WARNING", None]), rng.choice("rs"),
             rng.choice(["load", "test", None]), rng.choice(documents)) for k in range(n)]


def standings(events):
    """The board by definition: one task at a time, over all its events in order."""
    board = {}
    for log_id, ts, level, run, task, document in sorted(events, key=lambda e: (e[1], e[0])):
        n, failures, completions, _, status = board.get((run, task), (0, 0, 0, None, "open"))
        failed = (level or "").strip().upper() == "ERROR"
        completed = not failed and document in ('{"execution_time_seconds": 4}', '{"execution_time_seconds": 0.5, "rows": "?"}')
        board[run, task] = (n + 1, failures + failed, completions + completed, ts, "failed" if failed else "completed" if completed else status)
    return board


def shown(board):
    rows = board.collect()
    result = {(r.run_id, r.task_id): (r.events, r.failures, r.completions, r.last_event_at, r.status) for r in rows}
    assert len(result) == len(rows)
    return result


def test_task_standings(spark):
    events = log_events(120)
    got, want = shown(task_standings(spark.createDataFrame(events, LOG))), standings(events)
    assert got == want
    assert task_standings(spark.createDataFrame([], LOG)).isEmpty()


def test_board_follows_a_stream_over_restarts(spark):
    """Events arrive shuffled over several files; a new process goes on where the last one stopped."""
    events = log_events(90, seed=8)
    random.Random(1).shuffle(events)
    root, source = fresh_dir(spark, "board"), fresh_dir(spark, "events")

    def arrive(part):
        spark.createDataFrame(part, LOG).coalesce(1).write.mode("append").parquet(source)

    def follow():
        StatusBoard(spark, root).follow(spark.readStream.schema(LOG).option("maxFilesPerTrigger", 1).parquet(source))

    assert StatusBoard(spark, root).read() is None
    arrive(events[:30])
    arrive(events[30:50])
    follow()
    assert shown(StatusBoard(spark, root).read()) == standings(events[:50])
    follow()  # nothing new
    arrive(events[50:])
    follow()
    assert shown(StatusBoard(spark, root).read()) == standings(events)
