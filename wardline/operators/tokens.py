"""Keyed pseudonyms for identifiers."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_tokens(df: DataFrame, tokens: Mapping[str, str], secret: str) -> DataFrame:
    """Add token columns {token column: id column}: the HMAC-SHA256 of each id under ``secret``, in hex.

    Equal ids give equal tokens under one secret, and without it no id can be tried out. A null id has a
    null token. The secret reaches the tasks as the data of a one-row table, so it stands in no query plan
    and in none of the logs that hold plans.
    """
    if not secret:
        raise ValueError("the secret is empty")
    block = secret.encode()
    block = (hashlib.sha256(block).digest() if len(block) > 64 else block).ljust(64, b"\0")
    pads = [bytearray(x ^ pad for x in block) for pad in (0x36, 0x5C)]
    keys = df.sparkSession.createDataFrame([pads], "__inner binary, __outer binary")

    def token(column: str) -> F.Column:
        inner = F.unhex(F.sha2(F.concat("__inner", F.encode(column, "UTF-8")), 256))
        return F.sha2(F.concat("__outer", inner), 256)

    return df.crossJoin(F.broadcast(keys)).withColumns({name: token(c) for name, c in tokens.items()}).drop("__inner", "__outer")
