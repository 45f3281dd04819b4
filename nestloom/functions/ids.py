"""Validation and normalization of UUID strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CANONICAL_UUID = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"


def is_canonical_uuid(value: Column) -> Column:
    return value.rlike(rf"\A{CANONICAL_UUID}\z")


def canonical_uuid(value: Column) -> Column:
    """Normalize a UUID to lowercase 8-4-4-4-12 format, or return null if it is malformed.

    Uppercase, a ``urn:uuid:`` prefix, surrounding braces and missing or misplaced hyphens are accepted.
    Whitespace is not.
    """
    stripped = F.btrim(
        F.replace(F.replace(value, F.lit("urn:")), F.lit("uuid:")), F.lit("{}")
    )
    hex_digits = F.translate(stripped, "ABCDEF-", "abcdef")
    hyphenated = F.regexp_replace(
        hex_digits, r"(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
    )
    return F.when(is_canonical_uuid(value), value).when(
        hex_digits.rlike(r"\A[0-9a-f]{32}\z"), hyphenated
    )
