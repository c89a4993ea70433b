"""Shared inputs of the jobs, and the cleaning rules stated in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfare.operators.cleaning import clean_trips
from wayfare.sources.tables import read_tickets


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips of the delivered tickets in ``data_dir``."""
    return clean_trips(read_tickets(spark, data_dir))


def trips_by_passenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips with each passenger's in one partition: jobs that go on by
    passenger then exchange the tickets once, for the cleaning and their own steps."""
    return clean_trips(read_tickets(spark, data_dir).repartition("id"))


# Clean trips in DuckDB SQL, over a view named ``tickets``: complete lines, the
# first line per (file, dpdate, dptime, id), province, hour and repaired dates.
CLEAN_TRIPS_SQL = """
WITH complete AS (
    SELECT * FROM tickets
    WHERE dpdate IS NOT NULL AND dptime IS NOT NULL AND id IS NOT NULL
      AND dpstation IS NOT NULL AND rcstation IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY source_file, dpdate, dptime, id ORDER BY line_no) AS rn
    FROM complete
), parts AS (
    SELECT *, CAST(dpdate // 10000 AS INTEGER) AS y, CAST((dpdate // 100) % 100 AS INTEGER) AS m,
           CAST(dpdate % 100 AS INTEGER) AS d
    FROM ranked WHERE rn = 1
), dated AS (
    SELECT *, CASE
        WHEN y < 1000 OR y > 9999 THEN NULL
        WHEN d = 0 AND m BETWEEN 1 AND 12 THEN make_date(y, m, 1) - 1
        WHEN d = 99 AND m BETWEEN 0 AND 12 THEN CAST(make_date(y, 1, 1) + to_months(m) AS DATE) - 2
        WHEN m BETWEEN 1 AND 12 AND d BETWEEN 1 AND day(last_day(make_date(y, m, 1))) THEN make_date(y, m, d)
        ELSE NULL END AS trip_date
    FROM parts
)
SELECT dpdate, dptime, id, dpid, dpstation, rcid, rcstation, sex, age, source_file, line_no,
       split_part(source_file, '-', 1) AS province,
       CAST(dptime // 10000 AS INTEGER) AS hour,
       CAST(coalesce(month(trip_date), m) AS INTEGER) AS month,
       CAST(coalesce(day(trip_date), d) AS INTEGER) AS day,
       trip_date,
       CAST(coalesce(dayofweek(trip_date), 7) AS INTEGER) AS weekday
FROM dated
"""


def over_trips(body: str) -> str:
    """A statement that reads clean trips as the relation ``trips``."""
    return f"WITH trips AS ({CLEAN_TRIPS_SQL})\n{body}"
