"""Input tables with declared schemas.

Delivered data sits in a folder with one Parquet dataset per table
(``tickets``, ``stations``, ``passenger_roster``, ``companion_edges``). Every
reader passes its schema, so no job runs schema inference and a column that
changes type fails at the scan instead of deep inside a query.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# The ten ticket columns of a delivered line, in file order.
RAW_TICKET_SCHEMA = _schema(
    ("dpdate", IntegerType()),
    ("dptime", IntegerType()),
    ("id", LongType()),
    ("dpid", StringType()),
    ("dpstation", StringType()),
    ("rcid", StringType()),
    ("rcstation", StringType()),
    ("seat", StringType()),
    ("sex", StringType()),
    ("age", IntegerType()),
)

# Ticket lines as stored: the raw columns plus the delivery file and line.
TICKET_SCHEMA = StructType(
    RAW_TICKET_SCHEMA.fields
    + [StructField("source_file", StringType(), True), StructField("line_no", LongType(), True)]
)

STATION_SCHEMA = _schema(
    ("station", StringType()),
    ("province", StringType()),
    ("count", IntegerType()),
    ("lat", DoubleType()),
    ("lon", DoubleType()),
)

PASSENGER_SCHEMA = _schema(("id", LongType()), ("age", IntegerType()), ("sex", StringType()))

COMPANION_EDGE_SCHEMA = _schema(("id1", LongType()), ("id2", LongType()), ("num", LongType()))

_SCHEMAS = {
    "tickets": TICKET_SCHEMA,
    "stations": STATION_SCHEMA,
    "passenger_roster": PASSENGER_SCHEMA,
    "companion_edges": COMPANION_EDGE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tickets")


def read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stations")


def read_passenger_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passenger_roster")


def read_companion_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "companion_edges")
