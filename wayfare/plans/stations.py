"""Jobs on stations as places and as parts of the route network."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wayfare.operators import cotravel, passengers, routes
from wayfare.operators import stations as ops
from wayfare.plans.inputs import trips
from wayfare.runtime import written
from wayfare.sources.tables import read_stations


def reachable_stations(
    spark: SparkSession, data_dir: str, start: str | None = None, start_time: dt.datetime = dt.datetime(2020, 1, 1), speed: float = 60.0
) -> DataFrame:
    """The earliest time of being at each station that can be reached from
    ``start``, by default the station with the most departures."""
    table = written(ops.timetable(cotravel.departure_loads(trips(spark, data_dir)), read_stations(spark, data_dir), speed), "timetable")
    start = start or ops.busiest_start(table)
    if start is None:
        return spark.createDataFrame([], "station string, arrival timestamp_ntz")
    return ops.earliest_arrivals(table, start, start_time)


def station_importance(spark: SparkSession, data_dir: str, damping: float = ops.DAMPING) -> DataFrame:
    """Stations weighted by their place in the whole route network."""
    return ops.station_importance(written(routes.route_counts(trips(spark, data_dir)), "route_counts"), damping)


def interchange_stations(spark: SparkSession, data_dir: str, radius: float = 50.0) -> DataFrame:
    """Stations within ``radius`` km of each other and the transfers between them."""
    return ops.interchange_stations(read_stations(spark, data_dir), passengers.trip_links(trips(spark, data_dir)), radius)
