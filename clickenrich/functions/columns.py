"""Small helpers shared by the column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def folded(c: Column | str) -> Column:
    """Text without surrounding white space, in lower case."""
    return F.lower(F.regexp_replace(as_column(c), r"^\s+|\s+$", ""))
