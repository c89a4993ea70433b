"""Cleaning, route, station, province and profile reports over delivered tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfare.operators import cleaning, profiling, routes
from wayfare.plans.inputs import CLEAN_TRIPS_SQL, over_trips, trips
from wayfare.sources.tables import read_stations, read_tickets


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines cleaned into trips."""
    return trips(spark, data_dir)


def source_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trip rows per delivery file; they add up to the trip table."""
    return cleaning.source_row_counts(trips(spark, data_dir))


def quarantined_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines cleaning rejects, with the reason."""
    return cleaning.quarantined_tickets(read_tickets(spark, data_dir))


def ticket_file_intake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation counts per delivery file."""
    return cleaning.ticket_file_intake_report(read_tickets(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per column of the delivered tickets."""
    return profiling.null_profile(read_tickets(spark, data_dir))


def station_name_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.station_name_validity(trips(spark, data_dir))


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.route_counts(trips(spark, data_dir))


def busy_routes(spark: SparkSession, data_dir: str, more_than: int = routes.DEFAULT_BUSY_ROUTE_TRIPS) -> DataFrame:
    return routes.busy_routes(trips(spark, data_dir), more_than)


def top_routes(spark: SparkSession, data_dir: str, n: int | None = 20) -> DataFrame:
    return routes.top_routes(trips(spark, data_dir), n)


def station_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.station_traffic(trips(spark, data_dir))


def top_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.top_stations(trips(spark, data_dir))


def station_route_profile(
    spark: SparkSession, data_dir: str, more_than: int = routes.DEFAULT_BUSY_ROUTE_TRIPS
) -> DataFrame:
    return routes.station_route_profile(trips(spark, data_dir), more_than)


def province_trips(spark: SparkSession, data_dir: str, province: str = routes.DEFAULT_PROVINCE) -> DataFrame:
    return routes.province_trips(trips(spark, data_dir), read_stations(spark, data_dir), province)


def outbound_trips(spark: SparkSession, data_dir: str, province: str = routes.DEFAULT_PROVINCE) -> DataFrame:
    """Trips that leave ``province``, with the attributes of both end stations."""
    found = routes.outbound_trips(trips(spark, data_dir), read_stations(spark, data_dir), province)
    return found.select(*routes.PROVINCE_TRIP_COLUMNS)


def inbound_trips(spark: SparkSession, data_dir: str, province: str = routes.DEFAULT_PROVINCE) -> DataFrame:
    """Trips that arrive in ``province``, with the attributes of both end stations."""
    found = routes.inbound_trips(trips(spark, data_dir), read_stations(spark, data_dir), province)
    return found.select(*routes.PROVINCE_TRIP_COLUMNS)


def unlisted_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station names on trips that the station list lacks, and the listed names they probably mean."""
    return routes.unlisted_stations(trips(spark, data_dir), read_stations(spark, data_dir))


def trips_by_sex_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.trips_by_sex_province(province_trips(spark, data_dir))


def province_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.province_flows(trips(spark, data_dir), read_stations(spark, data_dir))


def age_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.age_summary(trips(spark, data_dir))


def age_outlier_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.age_outlier_count(trips(spark, data_dir))


def distinct_passenger_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.distinct_passenger_count(trips(spark, data_dir))


def passenger_variants(spark: SparkSession, data_dir: str, only_id: int | None = None) -> DataFrame:
    return profiling.passenger_variants(trips(spark, data_dir), only_id)


def trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.trips_by_month(trips(spark, data_dir))


def trips_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.trips_by_weekday(trips(spark, data_dir))


def trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.trips_by_hour(trips(spark, data_dir))


def passengers_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.passengers_by_province(trips(spark, data_dir))


def station_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.station_hourly_load(trips(spark, data_dir))


def approx_distinct_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_distinct_passengers(trips(spark, data_dir))


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_age_quantiles(trips(spark, data_dir))


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB), over views named after the tables.

CLEAN_TRIPS_RESULT_SQL = CLEAN_TRIPS_SQL

SOURCE_ROW_COUNTS_SQL = over_trips("SELECT source_file, count(*) AS rows FROM trips GROUP BY 1")

QUARANTINED_TICKETS_SQL = """
WITH t AS (
    SELECT *, (dpdate IS NOT NULL AND dptime IS NOT NULL AND id IS NOT NULL
               AND dpstation IS NOT NULL AND rcstation IS NOT NULL) AS complete
    FROM tickets
), r AS (
    SELECT *, row_number() OVER (PARTITION BY source_file, dpdate, dptime, id, complete ORDER BY line_no) AS rn
    FROM t
)
SELECT dpdate, dptime, id, dpid, dpstation, rcid, rcstation, seat, sex, age, source_file, line_no,
       CASE WHEN NOT complete THEN 'incomplete' ELSE 'repeated' END AS reason
FROM r WHERE NOT complete OR rn > 1
"""

TICKET_FILE_INTAKE_REPORT_SQL = over_trips("""
, lines AS (SELECT source_file, count(*) AS lines,
                   count(*) FILTER (WHERE dpdate IS NULL OR dptime IS NULL OR id IS NULL
                                    OR dpstation IS NULL OR rcstation IS NULL) AS incomplete
            FROM tickets GROUP BY source_file),
kept AS (SELECT source_file, count(*) AS kept,
                count(*) FILTER (WHERE trip_date IS NULL) AS bad_dates,
                count(*) FILTER (WHERE NOT (regexp_matches(dpstation, '[一-龥]')
                                            AND regexp_matches(rcstation, '[一-龥]'))) AS bad_names,
                count(*) FILTER (WHERE trip_date IS NOT NULL
                                   AND regexp_extract(source_file, '^[^-]*-(\\d{6})', 1) <> ''
                                   AND year(trip_date) * 100 + month(trip_date)
                                       < CAST(regexp_extract(source_file, '^[^-]*-(\\d{6})', 1) AS INTEGER)) AS late
         FROM trips GROUP BY source_file)
SELECT l.source_file, split_part(l.source_file, '-', 1) AS province, l.lines, l.incomplete,
       l.lines - l.incomplete - coalesce(k.kept, 0) AS repeated, coalesce(k.kept, 0) AS kept,
       coalesce(k.bad_dates, 0) AS bad_dates, coalesce(k.bad_names, 0) AS bad_names, coalesce(k.late, 0) AS late
FROM lines l LEFT JOIN kept k USING (source_file)
""")

NULL_PROFILE_SQL = """
UNPIVOT (
    SELECT count(*) FILTER (WHERE dpdate IS NULL) AS dpdate, count(*) FILTER (WHERE dptime IS NULL) AS dptime,
           count(*) FILTER (WHERE id IS NULL) AS id, count(*) FILTER (WHERE dpid IS NULL) AS dpid,
           count(*) FILTER (WHERE dpstation IS NULL) AS dpstation, count(*) FILTER (WHERE rcid IS NULL) AS rcid,
           count(*) FILTER (WHERE rcstation IS NULL) AS rcstation, count(*) FILTER (WHERE seat IS NULL) AS seat,
           count(*) FILTER (WHERE sex IS NULL) AS sex, count(*) FILTER (WHERE age IS NULL) AS age,
           count(*) FILTER (WHERE source_file IS NULL) AS source_file,
           count(*) FILTER (WHERE line_no IS NULL) AS line_no
    FROM tickets
) ON COLUMNS(*) INTO NAME column_name VALUE nulls
"""

STATION_NAME_VALIDITY_SQL = over_trips("""
SELECT coalesce(regexp_matches(dpstation, '[一-龥]') AND regexp_matches(rcstation, '[一-龥]'), false) AS names_valid,
       count(*) AS trips
FROM trips GROUP BY 1
""")

ROUTE_COUNTS_SQL = over_trips("SELECT dpstation, rcstation, count(*) AS num FROM trips GROUP BY 1, 2")

BUSY_ROUTES_SQL = over_trips(
    "SELECT dpstation, rcstation, count(*) AS num FROM trips GROUP BY 1, 2 HAVING count(*) > 2000"
)

TOP_ROUTES_SQL = over_trips("""
, r AS (SELECT dpstation, rcstation, count(*) AS num FROM trips GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY num DESC, dpstation, rcstation) AS INTEGER) AS rank, dpstation, rcstation, num
FROM r ORDER BY num DESC, dpstation, rcstation LIMIT 20
""")

_STATION_TRAFFIC = """
, ends AS (SELECT dpstation AS station, 1 AS dp, 0 AS rc FROM trips
           UNION ALL SELECT rcstation, 0, 1 FROM trips),
traffic AS (SELECT station, CAST(sum(dp) AS BIGINT) AS dpnum, CAST(sum(rc) AS BIGINT) AS rcnum,
                   CAST(sum(dp) + sum(rc) AS BIGINT) AS num
            FROM ends GROUP BY station)
"""

STATION_TRAFFIC_SQL = over_trips(_STATION_TRAFFIC + "SELECT * FROM traffic")

TOP_STATIONS_SQL = over_trips(_STATION_TRAFFIC + """
SELECT CAST(row_number() OVER (ORDER BY num DESC, station) AS INTEGER) AS rank, station, dpnum, rcnum, num
FROM traffic WHERE suffix(station, '站')
""")

STATION_ROUTE_PROFILE_SQL = over_trips("""
, busy AS (SELECT dpstation, rcstation, count(*) AS num FROM trips GROUP BY 1, 2 HAVING count(*) > 2000),
o AS (SELECT dpstation AS station, count(*) AS dpsum, sum(num) AS dpcount FROM busy GROUP BY 1),
d AS (SELECT rcstation AS station, count(*) AS rcsum, sum(num) AS rccount FROM busy GROUP BY 1)
SELECT coalesce(o.station, d.station) AS station,
       CAST(coalesce(dpsum, 0) AS BIGINT) AS dpsum, CAST(coalesce(rcsum, 0) AS BIGINT) AS rcsum,
       CAST(coalesce(dpcount, 0) AS BIGINT) AS dpcount, CAST(coalesce(rccount, 0) AS BIGINT) AS rccount,
       CAST(coalesce(dpsum, 0) + coalesce(rcsum, 0) AS BIGINT) AS pathnum,
       CAST(coalesce(dpcount, 0) + coalesce(rccount, 0) AS BIGINT) AS pathcount
FROM o FULL JOIN d ON o.station = d.station
""")

PROVINCE_TRIPS_STEPS = """
, st AS (SELECT DISTINCT station, province, "count", lat, lon FROM stations),
j AS (
    SELECT t.*, a.province AS dpprovince, a."count" AS dpcount, a.lat AS dplat, a.lon AS dplon,
           b.province AS rcprovince, b."count" AS rccount, b.lat AS rclat, b.lon AS rclon
    FROM trips t JOIN st a ON t.dpstation = a.station JOIN st b ON t.rcstation = b.station
    WHERE a.province = '云南省' OR b.province = '云南省'
), pt AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY dpdate, dptime, id, dpid, dpstation, rcid, rcstation, sex, age, province, hour,
                         month, day, trip_date, weekday, dpprovince, dpcount, dplat, dplon,
                         rcprovince, rccount, rclat, rclon
            ORDER BY source_file, line_no) AS rn
        FROM j) WHERE rn = 1
)
"""

PROVINCE_TRIPS_SQL = over_trips(PROVINCE_TRIPS_STEPS + "SELECT * FROM pt")

TRIPS_BY_SEX_PROVINCE_SQL = over_trips(PROVINCE_TRIPS_STEPS + """
SELECT 'dp' AS "end", dpprovince AS province, sex, count(*) AS trips FROM pt GROUP BY 2, 3
UNION ALL
SELECT 'rc', rcprovince, sex, count(*) FROM pt GROUP BY 2, 3
""")

OUTBOUND_TRIPS_SQL = over_trips(PROVINCE_TRIPS_STEPS + "SELECT * FROM j WHERE dpprovince = '云南省'")
INBOUND_TRIPS_SQL = over_trips(PROVINCE_TRIPS_STEPS + "SELECT * FROM j WHERE rcprovince = '云南省'")

UNLISTED_STATIONS_SQL = over_trips(_STATION_TRAFFIC + """
, listed AS (SELECT trim(station, ' \u3000') AS bare, min(station) AS listed_name FROM stations GROUP BY 1)
SELECT station, dpnum, rcnum, num, listed_name
FROM traffic LEFT JOIN listed ON trim(station, ' \u3000') = bare
WHERE station NOT IN (SELECT station FROM stations)
""")

PROVINCE_FLOWS_SQL = over_trips("""
, st AS (SELECT DISTINCT station, province FROM stations)
SELECT a.province AS dpprovince, b.province AS rcprovince, count(*) AS trips, count(DISTINCT t.id) AS passengers
FROM trips t JOIN st a ON t.dpstation = a.station JOIN st b ON t.rcstation = b.station
GROUP BY 1, 2
""")

AGE_SUMMARY_SQL = over_trips("""
SELECT count(age) AS count, avg(age) AS mean, stddev_samp(age) AS stddev, min(age) AS min, max(age) AS max
FROM trips
""")

AGE_OUTLIER_COUNT_SQL = over_trips("""
SELECT count(*) FILTER (WHERE age < 1 OR age > 100) AS outliers,
       count(*) FILTER (WHERE age BETWEEN 1 AND 100) AS kept
FROM trips
""")

DISTINCT_PASSENGER_COUNT_SQL = over_trips("SELECT count(DISTINCT id) AS passengers FROM trips")

PASSENGER_VARIANTS_SQL = over_trips("""
, c AS (SELECT DISTINCT id, age, sex FROM trips)
SELECT id, age, sex FROM c WHERE id IN (SELECT id FROM c GROUP BY id HAVING count(*) >= 2)
""")

TRIPS_BY_MONTH_SQL = over_trips("SELECT month, count(*) AS trips FROM trips GROUP BY 1")

TRIPS_BY_WEEKDAY_SQL = over_trips("SELECT weekday, count(*) AS trips FROM trips GROUP BY 1")

TRIPS_BY_HOUR_SQL = over_trips("SELECT hour, count(*) AS trips FROM trips GROUP BY 1")

PASSENGERS_BY_PROVINCE_SQL = over_trips(
    "SELECT province, count(*) AS trips, count(DISTINCT id) AS passengers FROM trips GROUP BY 1"
)

STATION_HOURLY_LOAD_SQL = over_trips(
    "SELECT dpstation, hour, count(*) AS trips FROM trips WHERE hour BETWEEN 0 AND 23 GROUP BY 1, 2"
)
