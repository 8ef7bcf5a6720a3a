import datetime as dt

from pyspark.sql import functions as F

from wardline.operators.scd2 import Scd2Columns, scd2_merge, scd2_versions

COLS = Scd2Columns(surrogate="k")
D1, D2, D3 = dt.date(2025, 1, 1), dt.date(2025, 2, 1), dt.date(2025, 3, 1)


def snap(spark, rows):
    return spark.createDataFrame(rows, "id string, v string")


def test_three_snapshots_incremental(spark):
    s1 = snap(spark, [("A", "a"), ("B", "b"), ("C", "c")])
    s2 = snap(spark, [("A", "a"), ("B", "b2"), ("D", "d")])
    s3 = snap(spark, [("A", "a"), ("B", "b"), ("D", "d")])
    dim = scd2_merge(None, s1, D1, ["id"], ["id", "v"], COLS).dimension.cache()
    assert sorted((r.id, r.k, r.is_current) for r in dim.collect()) == [("A", 1, True), ("B", 2, True), ("C", 3, True)]
    dim = scd2_merge(dim, s2, D2, ["id"], ["id", "v"], COLS).dimension.cache()
    rows = {r.k: r for r in dim.collect()}
    assert rows[2].valid_to == D2 and not rows[2].is_current
    assert (rows[4].id, rows[5].id) == ("B", "D") and rows[3].is_current
    dim = scd2_merge(dim, s3, D3, ["id"], ["id", "v"], COLS).dimension.cache()
    rows = {r.k: r for r in dim.collect()}
    assert rows[4].valid_to == D3 and rows[6].id == "B" and rows[6].v == "b" and not rows[2].is_current
    again = scd2_merge(dim, s3, D3, ["id"], ["id", "v"], COLS)
    final = again.dimension.collect()
    assert len(final) == 6 and sum(r.is_current for r in final) == 4
    assert {r.change_type for r in again.changes.collect()} == {"unchanged"}


def test_versions_from_history_match_incremental(spark):
    hist = spark.createDataFrame(
        [("A", "a", D1), ("B", "b", D1), ("C", "c", D1), ("A", "a", D2), ("B", "b2", D2), ("D", "d", D2),
         ("A", "a", D3), ("B", "b", D3), ("D", "d", D3)],
        "id string, v string, run_date date",
    )
    versions = scd2_versions(hist, ["id"], ["id", "v"], "run_date", COLS)
    got = sorted((r.k, r.id, r.v, r.valid_from, r.valid_to, r.is_current) for r in versions.collect())
    assert got == [
        (1, "A", "a", D1, None, True),
        (2, "B", "b", D1, D2, False),
        (3, "C", "c", D1, None, True),
        (4, "B", "b2", D2, D3, False),
        (5, "D", "d", D2, None, True),
        (6, "B", "b", D3, None, True),
    ]
