"""Typed parsing of cleaned text: day-month-year dates, integers, money, flags.

Every parser is total: text that does not match the expected shape becomes
null instead of raising, so one bad cell never fails a job. Shapes are checked
with a regular expression first, so Spark's more lenient casts (which trim,
accept extra digits and so on) never see a value of the wrong shape.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.functions.text import clean_text_sql, sql_name, sql_text, strip_edges_sql

# One or two digit day and month, four digit year.
_DMY = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"
# Optional sign, digits with optional fraction (or a bare fraction), optional exponent.
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Flag spellings read as true / false; anything else is unknown.
TRUE_WORDS = ("Y", "Yes", "1", "TRUE", "True")
FALSE_WORDS = ("N", "No", "0", "FALSE", "False")


def _words(words) -> str:
    return ", ".join(sql_text(w) for w in words)


def parse_dmy_date_sql(x: str) -> str:
    head = f"substring_index({strip_edges_sql(x)}, ' ', 1)"
    return f"(CASE WHEN {head} RLIKE {sql_text(_DMY)} THEN try_to_date({head}, 'd-M-yyyy') END)"


def _number_sql(x: str, target: str) -> str:
    s = clean_text_sql(x)
    return f"(CASE WHEN {s} RLIKE {sql_text(_NUMBER)} THEN try_cast({s} AS {target}) END)"


def parse_integer_sql(x: str) -> str:
    return f"try_cast({_number_sql(x, 'decimal(38,18)')} AS bigint)"


def parse_flag_sql(x: str) -> str:
    s = clean_text_sql(x)
    return f"(CASE WHEN {s} IN ({_words(TRUE_WORDS)}) THEN true WHEN {s} IN ({_words(FALSE_WORDS)}) THEN false END)"


def parse_dmy_date(c: str) -> Column:
    """Day-month-year text (time part after a space ignored) to a date, else null."""
    return F.expr(parse_dmy_date_sql(sql_name(c)))


def parse_integer(c: str) -> Column:
    """Number text truncated toward zero to a 64-bit integer, else null.

    ``3.0`` gives 3, ``-3.9`` gives -3, ``1e3`` gives 1000. Goes through an exact
    decimal, not a double, so large values keep every digit.
    """
    return F.expr(parse_integer_sql(sql_name(c)))


def parse_decimal(c: str, scale: int = 2, precision: int = 18) -> Column:
    """Number text rounded half up to ``scale`` places, else null.

    Thousands separators, currency signs and letters make the value null.
    """
    return F.expr(_number_sql(sql_name(c), f"decimal({precision},{scale})"))


def parse_double(c: str) -> Column:
    """Number text as a double, else null."""
    return F.expr(_number_sql(sql_name(c), "double"))


def parse_flag(c: str) -> Column:
    """Yes/no style text to a boolean, exact and case-sensitive; else null."""
    return F.expr(parse_flag_sql(sql_name(c)))
