"""Text cleaning expressions.

Extracts arrive as untyped text. These helpers turn a raw cell into a clean
value without leaving the JVM: missing-value tokens become null and edge white
space is removed. All of them return ``Column`` expressions, so they fuse into
whole-stage code generation next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that a CSV reader treats as missing (the pandas default list),
# matched exactly and case-sensitively against the raw cell.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# White space at the edges of a cell: Unicode white space plus the ASCII
# separator controls that Python's str.strip also removes. Trimming a list of
# characters looks at the edges only; a regular expression tries every position.
EDGE_SPACE = "".join(map(chr, (*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Expressions over a named column are written as SQL text and parsed by Spark
# in one call; building the same tree node by node from Python costs one
# round trip to the JVM per literal.


def sql_name(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: str) -> str:
    """A string literal for SQL text (raw, so backslashes stay as written)."""
    if "'" in value:
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return "r'" + value + "'"


_TOKEN_LIST = ", ".join(sql_text(t) for t in NULL_TOKENS)


def strip_edges_sql(x: str) -> str:
    return f"btrim({x}, {sql_text(EDGE_SPACE)})"


def clean_text_sql(x: str) -> str:
    return f"(CASE WHEN {x} IS NULL OR {x} IN ({_TOKEN_LIST}) THEN CAST(NULL AS STRING) ELSE {strip_edges_sql(x)} END)"


def clean_key_sql(x: str) -> str:
    return f"nullif({clean_text_sql(x)}, '')"


def strip_edges(c: str | Column) -> Column:
    """Remove leading and trailing white space (tabs and Unicode spaces too)."""
    if isinstance(c, str):
        return F.expr(strip_edges_sql(sql_name(c)))
    return F.btrim(c, F.lit(EDGE_SPACE))


def is_null_token(c: str | Column) -> Column:
    """True when the raw cell is null or exactly one of ``NULL_TOKENS``."""
    if isinstance(c, str):
        return F.expr(f"({sql_name(c)} IS NULL OR {sql_name(c)} IN ({_TOKEN_LIST}))")
    return c.isNull() | c.isin(*NULL_TOKENS)


def clean_text(c: str | Column) -> Column:
    """Null for missing tokens, otherwise the value stripped of edge white space.

    Text made only of white space becomes the empty string, not null.
    """
    if isinstance(c, str):
        return F.expr(clean_text_sql(sql_name(c)))
    return F.when(is_null_token(c), F.lit(None).cast("string")).otherwise(strip_edges(c))


def clean_key(c: str | Column) -> Column:
    """Clean text for use as a business key: null-like values (empty included) are null."""
    if isinstance(c, str):
        return F.expr(clean_key_sql(sql_name(c)))
    return F.nullif(clean_text(c), F.lit(""))


def fill_null(c: str | Column, value) -> Column:
    return F.coalesce(col_of(c), F.lit(value))


def title_case(c: str | Column) -> Column:
    """Upper-case a letter that starts the text or follows a non-letter, lower-case the rest.

    ``O'NEIL-smith`` becomes ``O'Neil-Smith``. Works on Unicode letters.
    """
    c = col_of(c)
    lowered = F.lower(c)
    # Split into runs of letters and single non-letters; capitalise each run.
    parts = F.regexp_extract_all(lowered, F.lit(r"(?U)(\p{L}+|[^\p{L}])"), 1)
    return F.when(
        c.isNull(), F.lit(None).cast("string")
    ).otherwise(
        F.array_join(
            F.transform(
                parts,
                lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)),
            ),
            "",
        )
    )
