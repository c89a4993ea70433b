"""Station jobs against plain Python over the same trips."""

import datetime as dt
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from wayfare.operators import stations as ops
from wayfare.operators.cotravel import departure_loads
from wayfare.operators.routes import route_counts
from wayfare.plans import passengers, stations
from wayfare.plans.inputs import trips
from wayfare.sources.tables import read_stations


def kilometres(a, b):
    """By the angle between two directions from the centre."""
    u, v = ([math.cos(math.radians(x)) * math.cos(math.radians(y)), math.cos(math.radians(x)) * math.sin(math.radians(y)), math.sin(math.radians(x))] for x, y in (a, b))
    return 6371 * math.atan2(np.linalg.norm(np.cross(u, v)), np.dot(u, v))


def places(rows):
    return {r.station: (r.lat, r.lon) for r in rows if r.lat is not None and r.lon is not None and abs(r.lat) <= 90 and abs(r.lon) <= 180}


def arrivals(departures, at, start, start_time, speed=60):
    """Boards every departure until no station is reached sooner."""
    best, changed = {start: start_time}, True
    rides = sorted((r.departure_ts, r.dpstation, r.rcstation) for r in departures if r.dpstation in at and r.rcstation in at)
    while changed:
        changed = False
        for ts, a, b in rides:
            if best.get(a, dt.datetime.max) <= ts:
                there = ts + dt.timedelta(minutes=math.ceil(kilometres(at[a], at[b]) / speed * 60))
                if there < best.get(b, dt.datetime.max):
                    best[b], changed = there, True
    return best


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_reachable_stations(spark, folder, request):
    data = request.getfixturevalue(folder)
    departures, at = departure_loads(trips(spark, data)).collect(), places(read_stations(spark, data).collect())
    leaving = Counter(r.dpstation for r in departures if r.dpstation in at and r.rcstation in at)
    start = min(leaving, key=lambda s: (-leaving[s], s))
    found = {r.station: r.arrival for r in stations.reachable_stations(spark, data).collect()}
    assert found == arrivals(departures, at, start, dt.datetime(2020, 1, 1)) and len(found) > 5
    late = dt.datetime(2020, 11, 3, 7, 30)
    found = {r.station: r.arrival for r in stations.reachable_stations(spark, data, start, late, 45.0).collect()}
    assert found == arrivals(departures, at, start, late, 45)


def test_importance(spark, sf0001):
    for folder_routes in (route_counts(trips(spark, sf0001)), spark.createDataFrame([("a", "b", 7)], "dpstation string, rcstation string, num bigint")):
        rows = folder_routes.collect()
        names = sorted({r.dpstation for r in rows} | {r.rcstation for r in rows})
        place, n = {s: i for i, s in enumerate(names)}, len(names)
        moves = np.zeros((n, n))
        for r in rows:
            moves[place[r.rcstation], place[r.dpstation]] = r.num
        out = moves.sum(axis=0)
        moves = np.where(out > 0, moves / np.maximum(out, 1), 1 / n)
        expected = np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))
        found = {r.station: r.importance for r in ops.station_importance(folder_routes).collect()}
        assert found.keys() == place.keys() and max(abs(found[s] - expected[place[s]]) for s in names) < 1e-9
    assert round(found["a"], 6) == 0.350877
    assert ops.station_importance(folder_routes.limit(0)).collect() == []


def test_interchange_stations(spark, odd_dir):
    at = places(read_stations(spark, odd_dir).collect())
    moved = Counter((r.rcstation, r.next_dpstation) for r in passengers.passenger_trip_links(spark, odd_dir).collect())
    found = {(r.station, r.near_station): (r.km, r.transfers) for r in stations.interchange_stations(spark, odd_dir, 120.0).collect()}
    expected = {(a, b): (km, moved[a, b]) for a in at for b in at if a != b and (km := kilometres(at[a], at[b])) <= 120}
    assert found.keys() == expected.keys() and len(found) > 10
    assert all(abs(found[k][0] - expected[k][0]) < 1e-6 and found[k][1] == expected[k][1] for k in found)


def test_near_the_pole_the_meridian_and_at_one_point(spark):
    rows = [("p", 89.9, 0.0), ("q", 89.9, 180.0), ("w", 10.0, 179.9), ("e", 10.0, -179.9), ("e2", 10.0, -179.9), ("far", 0.0, 0.0), ("none", None, 1.0), ("bad", 91.0, 1.0), ("nan", float("nan"), 1.0)]
    table = spark.createDataFrame([r for r in rows for _ in range(2)], "station string, lat double, lon double")
    near = defaultdict(set)
    for r in ops.nearby_stations(table, 50.0).collect():
        near[r.station].add(r.near_station)
    assert near == {"p": {"q"}, "q": {"p"}, "w": {"e", "e2"}, "e": {"w", "e2"}, "e2": {"w", "e"}}
