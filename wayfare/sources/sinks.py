"""Writers for tables and reports.

Results that grow with the data are written in parallel parts, at every size.
``write_report_csv`` writes one file and is for results bounded by definition,
such as one row per age group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

# Station names may carry meaningful spaces; CSV writes keep strings byte for byte.
_KEEP_SPACES = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _counted(df: DataFrame, rows: Observation | None) -> DataFrame:
    """``df``, with its ``rows`` counted by the tasks that write it."""
    return df if rows is None else df.observe(rows, F.count(F.lit(1)).alias("rows"))


def write_report_csv(df: DataFrame, path: str, mode: str = "errorifexists", rows: Observation | None = None) -> str:
    """Write a result that can't grow with the data as one CSV file with a header."""
    _counted(df.coalesce(1), rows).write.mode(mode).option("header", True).options(**_KEEP_SPACES).csv(path)
    return path


def cluster_for_partitioned_write(df: DataFrame, partition_by: str, order_by: str | None = None) -> DataFrame:
    """Range-partition rows on the folder column (and ``order_by`` within it)
    before a partitioned write.

    Each task then writes a few contiguous folders instead of one file in
    every folder, and a folder holding a large share of the rows is split
    across several tasks by ``order_by`` rather than landing in one.
    """
    keys = [partition_by] + ([order_by] if order_by else [])
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(parts, *keys)


def write_csv(
    df: DataFrame, path: str, mode: str = "overwrite", partition_by: str | None = None, rows: Observation | None = None
) -> str:
    """Write a table as CSV parts with a header, optionally one folder per value."""
    if partition_by:
        df = cluster_for_partitioned_write(df, partition_by, "line_no" if "line_no" in df.columns else None)
    writer = _counted(df, rows).write.mode(mode).option("header", True).options(**_KEEP_SPACES)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.csv(path)
    return path


def write_table(
    df: DataFrame, path: str, mode: str = "overwrite", partition_by: str | None = None, rows: Observation | None = None
) -> str:
    """Write an intermediate table as Parquet, the format later jobs read."""
    if partition_by:
        df = cluster_for_partitioned_write(df, partition_by, "line_no" if "line_no" in df.columns else None)
    writer = _counted(df, rows).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return path
