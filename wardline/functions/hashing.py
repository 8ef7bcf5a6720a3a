"""Canonical row fingerprints.

A digest is taken over an unambiguous text encoding of the values: each value
is rendered as text, backslashes and the separator are escaped, and null gets
a marker that no escaped value can produce. So (x, null) and (null, x) differ,
null differs from the empty string and from the text ``null``, and a value
containing the separator cannot pass for two values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.functions.text import col_of, sql_name, sql_text

SEPARATOR = "|"
NULL_MARKER = "\\N"


def _encode(c: Column) -> Column:
    text = c.cast("string")
    escaped = F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit(SEPARATOR), F.lit("\\" + SEPARATOR))
    return F.coalesce(escaped, F.lit(NULL_MARKER))


def _encode_sql(x: str) -> str:
    text = f"CAST({x} AS STRING)"
    escaped = f"replace(replace({text}, {sql_text(chr(92))}, {sql_text(chr(92) * 2)}), {sql_text(SEPARATOR)}, {sql_text(chr(92) + SEPARATOR)})"
    return f"coalesce({escaped}, {sql_text(NULL_MARKER)})"


def canonical_text(cols: Sequence[str | Column]) -> Column:
    """Unambiguous text encoding of the values, in the given order."""
    if all(isinstance(c, str) for c in cols):
        return F.expr(canonical_text_sql([sql_name(c) for c in cols]))
    return F.concat_ws(SEPARATOR, *[_encode(col_of(c)) for c in cols])


def canonical_text_sql(exprs: Sequence[str]) -> str:
    return f"concat_ws({sql_text(SEPARATOR)}, {', '.join(_encode_sql(x) for x in exprs)})"


def row_digest(cols: Sequence[str | Column]) -> Column:
    """32-character lower-case hex MD5 of ``canonical_text(cols)``."""
    return F.md5(canonical_text(cols))
