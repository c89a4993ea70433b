"""Passenger tables and behaviour features."""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession

from wayfare.functions.calendar import DEFAULT_BASE_DATE
from wayfare.operators import itineraries, returning, summaries
from wayfare.operators import passengers as ops
from wayfare.plans.inputs import over_trips, trips
from wayfare.runtime import work_path, written
from wayfare.sources.sinks import write_report_csv
from wayfare.sources.tables import read_passenger_roster, read_tickets


def first_record_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.first_record_passengers(trips(spark, data_dir))


def passengers_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.passengers_by_age_group(first_record_passengers(spark, data_dir))


def passengers_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.passengers_by_sex(first_record_passengers(spark, data_dir))


def passenger_travel_days(spark: SparkSession, data_dir: str, base: str = DEFAULT_BASE_DATE) -> DataFrame:
    return ops.passenger_travel_days(trips(spark, data_dir), base)


def passenger_travel_frequency(spark: SparkSession, data_dir: str, base: str = DEFAULT_BASE_DATE) -> DataFrame:
    return ops.travel_frequency(passenger_travel_days(spark, data_dir, base)).select(
        "id", "counts", "maxd", "mind", "freq"
    )


def weekend_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.weekend_share(trips(spark, data_dir))


def active_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.active_months(trips(spark, data_dir))


def passenger_features(spark: SparkSession, data_dir: str, base: str = DEFAULT_BASE_DATE) -> DataFrame:
    return ops.passenger_features(trips(spark, data_dir), base)


def passenger_trip_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip with the passenger's next one: return journeys, connections and lengths of stay."""
    return ops.trip_links(trips(spark, data_dir))


def frequent_itineraries(spark: SparkSession, data_dir: str, min_share: float = 0.002, min_passengers: int = 10) -> DataFrame:
    """Sequences of routes that many passengers travel in the same order."""
    return itineraries.frequent_itineraries(passenger_trip_links(spark, data_dir), min_share, min_passengers)


def passengers_by_period(spark: SparkSession, data_dir: str, year: int = 2020, summary_dir: str | None = None) -> DataFrame:
    """Estimated passengers of every run of months. Only delivery files that
    have no summary in ``summary_dir`` yet are read."""
    path = summary_dir or work_path(spark, "passenger_summaries")
    summaries.add_summaries(read_tickets(spark, data_dir), path)
    return summaries.passengers_by_period(summaries.read_summaries(spark, path), year)


def returning_passengers(
    spark: SparkSession, data_dir: str, cut: dt.date = dt.date(2020, 9, 30), days: int = 92, out_dir: str | None = None
) -> DataFrame:
    """The chance that each passenger travels again within ``days`` days after ``cut``.

    Also writes the fitted model and the share of rightly ordered pairs to
    ``out_dir``, by default in the shared work folder.
    """
    out = out_dir or work_path(spark, "returning_passengers")
    dated = written(trips(spark, data_dir).filter("trip_date is not null").select("id", "trip_date"), "dated_trips")
    model = returning.fitted(dated, cut, days)
    if model is not None:
        model.write().overwrite().save(posixpath.join(out, "model"))
    scored = written(returning.returning_passengers(dated, cut, days, model), "returning_passengers")
    write_report_csv(returning.ordered_share(scored), posixpath.join(out, "ordered_share"), mode="overwrite")
    return scored


def roster_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.roster_reconciliation(read_passenger_roster(spark, data_dir), trips(spark, data_dir))


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB).

_FIRST = """
, first AS (
    SELECT id, age, sex FROM (
        SELECT id, age, sex, row_number() OVER (PARTITION BY id ORDER BY source_file, line_no) AS rn FROM trips
    ) WHERE rn = 1
)
"""

FIRST_RECORD_PASSENGERS_SQL = over_trips(_FIRST + "SELECT * FROM first")

PASSENGERS_BY_AGE_GROUP_SQL = over_trips(_FIRST + """
SELECT CASE WHEN age IS NULL THEN NULL
            WHEN age >= 0 AND age < 100 THEN CAST(floor(age / 10) AS DOUBLE)
            WHEN age = 100 THEN 9.0
            ELSE 10.0 END AS agegroup,
       count(*) AS passengers
FROM first GROUP BY 1
""")

PASSENGERS_BY_SEX_SQL = over_trips(_FIRST + "SELECT sex, count(*) AS passengers FROM first GROUP BY 1")

_DAYS = """
, days AS (
    SELECT DISTINCT id, trip_date, CAST(trip_date - DATE '2020-01-01' AS INTEGER) AS recency
    FROM trips WHERE trip_date IS NOT NULL
)
"""

PASSENGER_TRAVEL_DAYS_SQL = over_trips(_DAYS + "SELECT * FROM days")

_FREQ = _DAYS + """
, freq AS (
    SELECT id, count(*) AS counts, max(recency) AS maxd, min(recency) AS mind,
           CASE WHEN max(recency) = min(recency) THEN 0.0
                ELSE ((200000 * count(*) + (max(recency) - min(recency)))
                      // (2 * (max(recency) - min(recency)))) / 100000.0 END AS freq
    FROM days GROUP BY id
)
"""

PASSENGER_TRAVEL_FREQUENCY_SQL = over_trips(_FREQ + "SELECT id, counts, maxd, mind, CAST(freq AS DOUBLE) AS freq FROM freq")

_WEEKEND = """
, wk AS (
    SELECT id, ((200 * count(*) FILTER (WHERE weekday IN (0, 6)) + count(*)) // (2 * count(*))) / 100.0 AS wpercent
    FROM trips GROUP BY id
)
"""

WEEKEND_SHARE_SQL = over_trips(_WEEKEND + "SELECT id, CAST(wpercent AS DOUBLE) AS wpercent FROM wk")

_MONTHS = ", mo AS (SELECT id, count(DISTINCT month) AS mnum FROM trips GROUP BY id)\n"

ACTIVE_MONTHS_SQL = over_trips(_MONTHS + "SELECT * FROM mo")

PASSENGER_FEATURES_SQL = over_trips(_FIRST + _FREQ + _WEEKEND + _MONTHS + """
SELECT f.id, f.age, f.sex, CAST(q.freq AS DOUBLE) AS freq, q.maxd, q.mind,
       CAST(w.wpercent AS DOUBLE) AS wpercent, m.mnum
FROM first f JOIN freq q USING (id) JOIN wk w USING (id) JOIN mo m USING (id)
""")

ROSTER_RECONCILIATION_SQL = over_trips(_FIRST + """
, reg AS (SELECT id, count(*) AS roster_rows, count(DISTINCT (age, sex)) AS roster_variants
          FROM passenger_roster GROUP BY id),
tr AS (SELECT id, count(*) AS trips FROM trips GROUP BY id),
mt AS (SELECT r.id, bool_or(r.age IS NOT DISTINCT FROM f.age AND r.sex IS NOT DISTINCT FROM f.sex) AS m
       FROM passenger_roster r JOIN first f USING (id) GROUP BY r.id),
ids AS (SELECT id FROM reg UNION SELECT id FROM first)
SELECT ids.id, CAST(coalesce(reg.roster_rows, 0) AS BIGINT) AS roster_rows,
       CAST(coalesce(reg.roster_variants, 0) AS BIGINT) AS roster_variants,
       CAST(coalesce(tr.trips, 0) AS BIGINT) AS trips,
       CASE WHEN reg.id IS NOT NULL AND tr.id IS NOT NULL THEN mt.m END AS matches_first
FROM ids LEFT JOIN reg USING (id) LEFT JOIN tr USING (id) LEFT JOIN mt USING (id)
""")

PASSENGER_TRIP_LINKS_SQL = over_trips("""
, taken AS (SELECT DISTINCT id, trip_date, dptime, dpstation, rcstation FROM trips
            WHERE trip_date IS NOT NULL AND hour BETWEEN 0 AND 23),
linked AS (SELECT *, lead(trip_date) OVER w AS next_date, lead(dptime) OVER w AS next_dptime,
                  lead(dpstation) OVER w AS next_dpstation, lead(rcstation) OVER w AS next_rcstation
           FROM taken WINDOW w AS (PARTITION BY id ORDER BY trip_date, dptime, dpstation, rcstation))
SELECT *, CAST(next_date - trip_date AS INTEGER) AS days,
       CASE WHEN next_date IS NULL THEN NULL
            WHEN next_dpstation <> rcstation THEN 'elsewhere'
            WHEN next_rcstation = dpstation THEN 'return' ELSE 'onward' END AS link
FROM linked
""")
