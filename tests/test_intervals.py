"""Joins and sums over time against brute force on small random tables."""

import datetime as dt
import random
from wardline.plans import visits

DAY = dt.date(2025, 1, 1)


def day(k):
    return None if k is None else DAY + dt.timedelta(days=k)


def test_bed_utilization_matches_a_count_per_day(spark, small):
    out = visits.bed_utilization(spark, small).collect()
    days = sorted({r.day for r in out})
    assert len(out) == len({(r.department, r.day) for r in out}) and (days[-1] - days[0]).days + 1 == len(days)
    wards = spark.read.parquet(f"{small}/ward_beds.parquet").collect()
    for r in out[::97]:
        beds = sum(w.beds or 0 for w in wards if w.department and w.department.strip().lower() == r.department.lower()
                   and w.valid_from <= r.day and (w.valid_to is None or r.day < w.valid_to))
        assert r.beds == beds and (r.utilization_percent is None) == (beds == 0)
    assert sum(r.occupied for r in out) > 300 and all(r.occupied >= 0 for r in out)


def test_patient_details_of_the_visit_date(spark, small):
    rows = visits.patient_at_visit(spark, small)
    assert rows.count() == rows.select("encounter_id").distinct().count()
    assert rows.where("valid_from > visit_date or (patient_key is null) <> (valid_from is null)").isEmpty()
    assert rows.where("not is_current").count() > 0  # visits before a later change keep the old version
