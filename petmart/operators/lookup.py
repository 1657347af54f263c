"""Finding the dimension member of a row by a digest of its attributes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def tuple_digest(types: Mapping[str, str]) -> Column:
    """A 128-bit digest of the named columns; equal exactly when the tuples are.

    NULL equals NULL and differs from empty text, NaN equals NaN and -0.0 equals 0.0, as in
    grouping.  ``types`` maps each column to its type.  Joins and groupings by the digest
    sort and shuffle a short key instead of every attribute's text.
    """
    values = [(F.col(c) + F.lit(0.0) if kind == "double" else F.col(c)).alias(c) for c, kind in types.items()]
    return F.md5(F.to_json(F.struct(*values), {"ignoreNullFields": "false"}))
