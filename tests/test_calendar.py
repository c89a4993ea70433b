import datetime as dt

import pytest
from pyspark.sql import functions as F

from wayfare.functions import calendar as cal
from wayfare.functions.names import names_valid

# (dpdate, expected trip_date, expected weekday); day 00 and day 99 are delivery conventions.
DATE_CASES = [
    (20200105, dt.date(2020, 1, 5), 0),
    (20200300, dt.date(2020, 2, 29), 6),
    (20200299, dt.date(2020, 2, 28), 5),
    (20200900, dt.date(2020, 8, 31), 1),
    (20201000, dt.date(2020, 9, 30), 3),
    (20201100, dt.date(2020, 10, 31), 6),
    (20201200, dt.date(2020, 11, 30), 1),
    (20200999, dt.date(2020, 9, 29), 2),
    (20201099, dt.date(2020, 10, 30), 5),
    (20200100, dt.date(2019, 12, 31), 2),
    (20200099, dt.date(2019, 12, 30), 1),
    (20201299, dt.date(2020, 12, 30), 3),
    (20200230, None, 7),
    (20201301, None, 7),
    (20201399, None, 7),
    (20200000, None, 7),
    (2020011, None, 7),
    (202001011, None, 7),
    (0, None, 7),
    (-20200101, None, 7),
    (None, None, 7),
]


def test_date_repair_and_weekday(spark):
    df = spark.createDataFrame([(c[0],) for c in DATE_CASES], "dpdate int")
    out = df.select("dpdate", cal.repaired_date("dpdate").alias("d")).select(
        "dpdate", "d", cal.weekday("d").alias("w")
    )
    got = {r["dpdate"]: (r["d"], r["w"]) for r in out.collect()}
    for dpdate, date, weekday in DATE_CASES:
        assert got[dpdate] == (date, weekday), dpdate


def test_hour_truncates_toward_zero(spark):
    df = spark.createDataFrame([(500,), (83000,), (235959,), (-1,), (999999,)], "dptime int")
    assert [r[0] for r in df.select(cal.hour_of("dptime")).collect()] == [0, 8, 23, 0, 99]


def test_departure_hour_needs_date_and_valid_hour(spark):
    df = spark.createDataFrame(
        [(dt.date(2020, 3, 1), 8), (dt.date(2020, 3, 1), 24), (None, 8)], "trip_date date, hour int"
    )
    got = [r[0] for r in df.select(F.when(cal.has_departure(), cal.departure_ts())).collect()]
    assert got == [dt.datetime(2020, 3, 1, 8, 0), None, None]


def test_assembled_date_depends_on_year(spark):
    df = spark.createDataFrame([(2, 29)], "month int, day int")
    assert df.select(cal.assemble_date(year=2020)).first()[0] == dt.date(2020, 2, 29)
    assert df.select(cal.assemble_date(year=2019)).first()[0] is None


def test_station_names_need_a_cjk_character(spark):
    df = spark.createDataFrame([("甲站", "B站"), ("甲站", "B"), (None, "甲")], "dpstation string, rcstation string")
    assert [r[0] for r in df.select(names_valid()).collect()] == [True, False, False]
