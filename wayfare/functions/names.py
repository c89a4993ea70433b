"""Checks on station names and delivery file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# CJK Unified Ideographs U+4E00..U+9FA5: a station name must hold at least one.
CJK_CHAR_PATTERN = "[一-龥]"

# The character for "station" that ends a proper station name.
STATION_SUFFIX = "站"


def has_cjk(c: str) -> Column:
    """True when the string holds a CJK ideograph; false for null."""
    return F.coalesce(F.col(c).rlike(CJK_CHAR_PATTERN), F.lit(False))


def names_valid(dp: str = "dpstation", rc: str = "rcstation") -> Column:
    """True when both station names hold a CJK ideograph."""
    return has_cjk(dp) & has_cjk(rc)


def province_of_file(source_file: str = "source_file") -> Column:
    """The province part of a delivery file name: the text before the first '-'."""
    return F.substring_index(F.col(source_file), "-", 1)


def file_period(source_file: str = "source_file") -> Column:
    """The ``yyyymm`` following the first '-' of a delivery file name, or null."""
    v = F.regexp_extract(F.col(source_file), r"^[^-]*-(\d{6})", 1)
    return F.when(v != "", v.cast("int"))
