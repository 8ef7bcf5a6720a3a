import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from wardline.functions.hashing import row_digest
from wardline.functions.measures import abnormal_flag, payment_rate
from wardline.functions.parse import parse_decimal, parse_dmy_date, parse_flag, parse_integer
from wardline.functions.text import clean_text, title_case
from wardline.plans.star import date_dimension


def one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_day_month_year_dates(spark):
    got = one_col(spark, ["1-2-2025", "01-02-2025 00:00", "31-02-2025", "2025-03-01", "01-02-25", "", None, " 5-6-2024\t"], parse_dmy_date)
    feb1 = dt.date(2025, 2, 1)
    assert got == [feb1, feb1, None, None, None, None, None, dt.date(2024, 6, 5)]


def test_clean_text_keeps_blank_as_empty(spark):
    got = one_col(spark, ["", "   ", "02134", " NA", "NA", "\tZoë ", None], clean_text)
    assert got == [None, "", "02134", "NA", None, "Zoë", None]


def test_integers_truncate_toward_zero(spark):
    got = one_col(spark, ["3.0", "-3.9", "1e3", "abc", "2.5", "", "nan", "99999999999999999999"], parse_integer)
    assert got == [3, -3, 1000, None, 2, None, None, None]


def test_decimals_round_half_up(spark):
    got = one_col(spark, ["2.675", "1,200.50", "0", "-12.345", "$12.50", "1.2.3", "-"], parse_decimal)
    assert got == [Decimal("2.68"), None, Decimal("0.00"), Decimal("-12.35"), None, None, None]


def test_flags_are_exact(spark):
    got = one_col(spark, ["Y", "Yes", "1", "TRUE", "True", "N", "No", "0", "FALSE", "False", "yes", "true", None], parse_flag)
    assert got == [True] * 5 + [False] * 5 + [None] * 3


def test_title_case_splits_on_non_letters(spark):
    got = one_col(spark, ["O'NEIL-smith", "zoë", None], title_case)
    assert got == ["O'Neil-Smith", "Zoë", None]


def test_digest_separates_positions_and_nulls(spark):
    # Made-up pairs that only differ by where a value or null sits.
    df = spark.createDataFrame([("x", None), (None, "x"), ("", None), ("a|b", "c"), ("a", "b|c")], "a string, b string")
    hashes = [r[0] for r in df.select(row_digest(["a", "b"])).collect()]
    assert len(set(hashes)) == 5
    assert all(len(h) == 32 for h in hashes)


def test_payment_rate_cases(spark):
    df = spark.createDataFrame(
        [(Decimal("3"), Decimal("1")), (Decimal("0"), Decimal("5")), (Decimal("-1"), Decimal("5")), (None, Decimal("5")), (Decimal("5"), None)],
        "billed decimal(18,2), paid decimal(18,2)",
    )
    got = [r[0] for r in df.select(payment_rate("billed", "paid")).collect()]
    assert got == [Decimal("33.33"), Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), None]


def test_abnormal_flag(spark):
    got = one_col(spark, ["Abnormal", "NORMAL", "Yellow", "PENDING", "Critical high"], abnormal_flag)
    assert got == [True, False, True, None, True]


def test_calendar_row(spark):
    row = date_dimension(spark, dt.date(2021, 1, 1), dt.date(2021, 1, 1)).first()
    assert (row.date_key, row.year, row.week, row.day_of_week, row.is_weekend, row.day_name) == (20210101, 2021, 53, 5, False, "Friday")
