"""Stations in the network of routes: how soon they are reached, how much they matter, which lie near each other."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.functions.geo import distance_km, is_place, position_km
from wayfare.operators.ranking import top_n
from wayfare.runtime import materialize, written

DAMPING = 0.85
#: Largest sum of errors over all stations at which their importance is settled.
SETTLED = 1e-9


def placed_stations(stations: DataFrame) -> DataFrame:
    """station, lat and lon of each station with coordinates, once."""
    return stations.filter(is_place()).dropDuplicates(["station"]).select("station", "lat", "lon")


def timetable(departures: DataFrame, stations: DataFrame, speed: float) -> DataFrame:
    """The departures between placed stations: per route, the minutes of the
    ride at ``speed`` km/h and ``times``, an array of departure times.

    Departures are told apart by the hour, so an array has at most as many
    values as the period has hours.
    """
    places = placed_stations(stations)
    routes = departures.groupBy("dpstation", "rcstation").agg(F.collect_set("departure_ts").alias("times"))
    for end in ("dpstation", "rcstation"):
        routes = routes.join(places.toDF(end, f"{end}_lat", f"{end}_lon"), end)
    km = distance_km(*(F.col(f"{end}_{c}") for end in ("dpstation", "rcstation") for c in ("lat", "lon")))
    return routes.select("dpstation", "rcstation", F.ceil(km / speed * 60).alias("ride"), "times")


def busiest_start(table: DataFrame) -> str | None:
    """The station with the most departures in a timetable, the first by name of several."""
    leaving = table.groupBy("dpstation").agg(F.sum(F.size("times")).alias("n"))
    best = top_n(leaving, [F.desc("n"), "dpstation"], 1).first()
    return best.dpstation if best else None


def earliest_arrivals(table: DataFrame, start: str, start_time: dt.datetime) -> DataFrame:
    """The earliest time at which each station can be reached from ``start``.

    Every round boards, from the stations that the last one reached sooner, the
    first departure of each route. Later departures of a route arrive later,
    so no other can help. It ends when no station is reached sooner.
    """
    schema = "station string, arrival timestamp_ntz"
    arrivals = sooner = table.sparkSession.createDataFrame([(start, start_time)], schema)
    while True:
        boarded = table.join(sooner.withColumnRenamed("station", "dpstation"), "dpstation").select(
            "rcstation", "ride", F.array_min(F.filter("times", lambda t: t >= F.col("arrival"))).alias("departs")
        )
        reached = boarded.groupBy(F.col("rcstation").alias("station")).agg(
            F.min(F.col("departs") + F.make_dt_interval(mins=F.col("ride").cast("int"))).alias("new")
        )
        both = materialize(arrivals.join(reached, "station", "full"))
        arrivals = both.select("station", F.least("arrival", "new").alias("arrival")).filter("arrival is not null")
        sooner = both.filter("new is not null and (arrival is null or new < arrival)").select("station", F.col("new").alias("arrival"))
        if sooner.isEmpty():
            return arrivals


def station_importance(routes: DataFrame, damping: float = DAMPING, settled: float = SETTLED) -> DataFrame:
    """PageRank of the stations on routes (dpstation, rcstation, num), weighted by trips.

    A traveller goes on along a route that leaves the station, in proportion to
    its trips, or with chance 1 - ``damping`` (always, where no trip leaves) to
    any station. Rounds end when the remaining error is below ``settled``,
    which the change of the last round bounds.
    """
    leaving = routes.groupBy("dpstation").agg(F.sum("num").alias("out"))
    shares = written(routes.join(leaving, "dpstation").select("dpstation", "rcstation", (F.col("num") / F.col("out")).alias("share")), "route_shares")
    names = routes.select(F.explode(F.array("dpstation", "rcstation")).alias("station")).distinct()
    stations = written(names.join(leaving.toDF("station", "out"), "station", "left").select("station", F.isnull("out").alias("ends")), "stations")
    n = stations.count()
    if not n:
        return stations.select("station", F.lit(0.0).alias("importance"))
    ranks = stations.withColumns({"importance": F.lit(1.0 / n), "change": F.lit(1.0)})
    while True:
        state = ranks.agg(F.sum("change").alias("change"), F.sum(F.when(F.col("ends"), F.col("importance"))).alias("ends")).first()
        if state.change * damping / (1 - damping) < settled:
            return ranks.select("station", "importance")
        moved = shares.join(ranks.select(F.col("station").alias("dpstation"), "importance"), "dpstation")
        arrived = moved.groupBy(F.col("rcstation").alias("station")).agg(F.sum(F.col("importance") * F.col("share")).alias("arrived"))
        new = (1 - damping) / n + damping * (F.coalesce("arrived", F.lit(0.0)) + (state.ends or 0.0) / n)
        ranks = materialize(ranks.join(arrived, "station", "left").select("station", "ends", new.alias("importance"), F.abs(new - F.col("importance")).alias("change")))


def nearby_stations(stations: DataFrame, radius: float) -> DataFrame:
    """Ordered pairs of different stations at most ``radius`` km apart, with their distance.

    Stations are put into cubes with edges of ``radius``, so near ones lie in the
    same cube or in one beside it. In three dimensions that also holds at the
    poles and across the 180th meridian.
    """
    places = placed_stations(stations)
    at = [F.floor(x / max(radius, 0.001)) for x in position_km(F.col("lat"), F.col("lon"))]
    home = places.select(F.struct("*").alias("b"), F.struct(*(x.alias(n) for x, n in zip(at, "xyz", strict=True))).alias("cube"))
    around = F.array(*(
        F.struct((at[0] + i).alias("x"), (at[1] + j).alias("y"), (at[2] + k).alias("z")) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)
    ))
    pairs = places.select(F.struct("*").alias("a"), F.explode(around).alias("cube")).join(home, "cube").filter("a.station != b.station")
    found = pairs.select(
        F.col("a.station").alias("station"), F.col("b.station").alias("near_station"),
        distance_km(F.col("a.lat"), F.col("a.lon"), F.col("b.lat"), F.col("b.lon")).alias("km"),
    )
    return found.filter(F.col("km") <= radius)


def interchange_stations(stations: DataFrame, links: DataFrame, radius: float) -> DataFrame:
    """``nearby_stations`` with the passengers who arrived at one and left next from the other."""
    transfers = links.groupBy(F.col("rcstation").alias("station"), F.col("next_dpstation").alias("near_station")).agg(F.count(F.lit(1)).alias("n"))
    return nearby_stations(stations, radius).join(transfers, ["station", "near_station"], "left").select(
        "station", "near_station", "km", F.coalesce("n", F.lit(0)).cast("bigint").alias("transfers")
    )
