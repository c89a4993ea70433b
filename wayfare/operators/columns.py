"""Column-level steps: projection, typing, filling and identifiers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.functions.calendar import pad2

INT_MEASURES = ("age", "dpcount", "rccount")
DOUBLE_MEASURES = ("dplat", "dplon", "rclat", "rclon")


def project_columns(
    df: DataFrame,
    keep: Iterable[str] | None = None,
    drop: Iterable[str] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select ``keep`` (all columns if None), drop ``drop``, then rename."""
    out = df.select(*keep) if keep is not None else df
    out = out.drop(*drop)
    return out.withColumnsRenamed(dict(rename)) if rename else out


def cast_trip_types(df: DataFrame) -> DataFrame:
    """Type text measures: ages and station volumes as integers (through
    double, so '23.0' reads as 23), coordinates as doubles; unreadable values
    become null instead of failing the job."""
    casts = {}
    for c in INT_MEASURES:
        if c in df.columns:
            casts[c] = F.col(c).try_cast("double").try_cast("long").try_cast("int")
    for c in DOUBLE_MEASURES:
        if c in df.columns:
            casts[c] = F.col(c).try_cast("double")
    return df.withColumns(casts) if casts else df


def fill_missing_measures(df: DataFrame, cols: Iterable[str], value: int | float = 0) -> DataFrame:
    """Replace nulls in numeric ``cols``; strings are untouched."""
    return df.na.fill(value, list(cols))


def add_row_id(df: DataFrame, name: str = "row_id") -> DataFrame:
    """A unique, non-consecutive 64-bit id per row. Persist or write the
    result before reusing it: ids follow the partitioning of the run."""
    return df.withColumn(name, F.monotonically_increasing_id())


def pad_calendar_fields(df: DataFrame, cols: Iterable[str] = ("month", "day", "hour")) -> DataFrame:
    """Calendar numbers as two-character strings (single digits get a zero)."""
    return df.withColumns({c: pad2(c) for c in cols})
