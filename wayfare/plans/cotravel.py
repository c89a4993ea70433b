"""Co-travel jobs: departures, codes and companion pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfare.operators import cotravel as ops
from wayfare.operators import routes
from wayfare.plans.inputs import over_trips, trips, trips_by_passenger
from wayfare.plans.reports import PROVINCE_TRIPS_STEPS
from wayfare.runtime import work_path, written
from wayfare.sources.sinks import write_csv
from wayfare.sources.tables import read_stations, read_tickets


def departure_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.departure_loads(trips(spark, data_dir))


def top_departures(spark: SparkSession, data_dir: str, n: int | None = 20) -> DataFrame:
    return ops.top_departures(trips(spark, data_dir), n)


def departure_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.departure_codes(departure_loads(spark, data_dir))


def coded_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.coded_trips(trips(spark, data_dir))


def cotravel_pairs(spark: SparkSession, data_dir: str, min_shared: int = 2) -> DataFrame:
    return ops.cotravel_pairs(ops.passengers_of_departures(read_tickets(spark, data_dir)), min_shared)


def cotravel_pairs_by_province(
    spark: SparkSession, data_dir: str, province: str = routes.DEFAULT_PROVINCE, min_shared: int = 2,
    out_dir: str | None = None,
) -> DataFrame:
    """Companion pairs over the trips that leave or enter ``province``, also
    written to ``out_dir`` (by default in the shared work folder) as CSV with a header."""
    travelled = ops.passengers_of_departures(read_tickets(spark, data_dir))
    extract = routes.trips_touching(travelled, read_stations(spark, data_dir), province)
    pairs = written(ops.cotravel_pairs(extract, min_shared), "province_pairs")
    write_csv(pairs, out_dir or work_path(spark, "cotravel_pairs_by_province"))
    return pairs


def cotravel_pairs_as_recorded(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cotravel_pairs_as_recorded(trips_by_passenger(spark, data_dir))


def top_pairs(spark: SparkSession, data_dir: str, n: int | None = 20) -> DataFrame:
    return ops.top_pairs(cotravel_pairs(spark, data_dir, 2), n)


def cotravel_edges(spark: SparkSession, data_dir: str, min_shared: int = 3) -> DataFrame:
    return ops.cotravel_edges(ops.passengers_of_departures(read_tickets(spark, data_dir)), min_shared)


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB).

_DEPARTURES = """
, dep AS (
    SELECT *, CAST(trip_date AS TIMESTAMP) + to_hours(hour) AS departure_ts
    FROM trips WHERE trip_date IS NOT NULL AND hour BETWEEN 0 AND 23
), loads AS (
    SELECT dpstation, rcstation, departure_ts, count(*) AS num FROM dep GROUP BY 1, 2, 3
)
"""

DEPARTURE_LOADS_SQL = over_trips(_DEPARTURES + "SELECT * FROM loads")

TOP_DEPARTURES_SQL = over_trips(_DEPARTURES + """
SELECT CAST(row_number() OVER (ORDER BY num DESC, dpstation, rcstation, departure_ts) AS INTEGER) AS rank,
       dpstation, rcstation, departure_ts, num
FROM loads ORDER BY num DESC, dpstation, rcstation, departure_ts LIMIT 20
""")

# Codes are opaque; this statement numbers departures in key order, as the job does.
DEPARTURE_CODES_SQL = over_trips(_DEPARTURES + """
SELECT dpstation, rcstation, departure_ts, num,
       CAST(row_number() OVER (ORDER BY dpstation, rcstation, departure_ts) - 1 AS BIGINT) AS code
FROM loads
""")

CODED_TRIPS_SQL = over_trips(_DEPARTURES + """
, codes AS (SELECT dpstation, rcstation, departure_ts,
                   CAST(row_number() OVER (ORDER BY dpstation, rcstation, departure_ts) - 1 AS BIGINT) AS code
            FROM loads)
SELECT d.dpdate, d.dptime, d.id, d.dpid, d.dpstation, d.rcid, d.rcstation, d.sex, d.age, d.source_file,
       d.line_no, d.province, d.hour, d.month, d.day, d.trip_date, d.weekday, d.departure_ts, c.code
FROM dep d JOIN codes c USING (dpstation, rcstation, departure_ts)
""")

_PAIRS = _DEPARTURES + """
, members AS (SELECT DISTINCT dpstation, rcstation, departure_ts, id FROM dep),
pairs AS (
    SELECT a.id AS id1, b.id AS id2, count(*) AS num
    FROM members a JOIN members b USING (dpstation, rcstation, departure_ts)
    WHERE a.id <> b.id GROUP BY 1, 2
)
"""


def pairs_sql(min_shared: int) -> str:
    """Companion pairs with at least ``min_shared`` shared departures, in SQL."""
    return over_trips(_PAIRS + f"SELECT id1, id2, num FROM pairs WHERE num >= {int(min_shared)}")


COTRAVEL_PAIRS_SQL = pairs_sql(2)

COTRAVEL_PAIRS_BY_PROVINCE_SQL = over_trips(
    PROVINCE_TRIPS_STEPS + _PAIRS.replace("FROM trips", "FROM pt") + "SELECT id1, id2, num FROM pairs WHERE num >= 2"
)

COTRAVEL_PAIRS_AS_RECORDED_SQL = over_trips("""
, slots AS (SELECT dpstation, rcstation, hour, id, count(*) AS c FROM trips
            WHERE hour BETWEEN 0 AND 23 GROUP BY 1, 2, 3, 4)
SELECT a.id AS id1, b.id AS id2, CAST(sum(a.c * b.c) AS BIGINT) AS num
FROM slots a JOIN slots b USING (dpstation, rcstation, hour)
WHERE a.id <> b.id GROUP BY 1, 2 HAVING sum(a.c * b.c) > 1
""")

TOP_PAIRS_SQL = over_trips(_PAIRS + """
SELECT CAST(row_number() OVER (ORDER BY num DESC, id1, id2) AS INTEGER) AS rank, id1, id2, num
FROM pairs WHERE num >= 2 ORDER BY num DESC, id1, id2 LIMIT 20
""")

COTRAVEL_EDGES_SQL = over_trips(_PAIRS + "SELECT id1 AS src, id2 AS dst, num FROM pairs WHERE num >= 3")
