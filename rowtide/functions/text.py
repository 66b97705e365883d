"""Text and arithmetic expressions: collations, GUID checks, integer division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical GUID text: 8-4-4-4-12 hexadecimal digits, either case, no braces.
GUID_PATTERN = r"^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}\z"


def is_guid(c: Column) -> Column:
    return c.rlike(GUID_PATTERN)


def fold_case_rtrim(c: Column) -> Column:
    """The form in which strings are equal that differ only in case and trailing blanks."""
    return F.lower(F.rtrim(c))


def int_div(a: str, b: str) -> Column:
    """Integer division of two SQL expressions, truncating toward zero (Spark's ``div``)."""
    return F.expr(f"({a}) div ({b})")
