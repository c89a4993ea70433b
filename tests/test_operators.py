import os
import re

from wayfare.operators import columns, graph, routes
from wayfare.operators.cleaning import dedupe_tickets

TRIPS = "id bigint, dpstation string, rcstation string"
STATIONS = "station string, province string, count int, lat double, lon double"


def test_direction_union_and_province_extract(spark):
    # A and B lie in the province, C and D outside it, X is not on the list.
    st = spark.createDataFrame(
        [("A", "P", 1, 1.0, 1.0), ("B", "P", 2, 2.0, 2.0), ("C", "Q", 3, 3.0, 3.0), ("D", "Q", 4, 4.0, 4.0)], STATIONS
    )
    trips = spark.createDataFrame([(1, "A", "B"), (2, "A", "C"), (3, "C", "A"), (4, "C", "D"), (5, "A", "X")], TRIPS)
    both = routes.union_directions(routes.outbound_trips(trips, st, "P"), routes.inbound_trips(trips, st, "P"))
    assert both.count() == 4
    once = trips.join(routes.attach_stations(trips, st).filter("dpprovince = 'P' OR rcprovince = 'P'").select("id"), "id", "left_semi")
    assert sorted(r["id"] for r in once.collect()) == [1, 2, 3]
    ca = routes.inbound_trips(trips, st, "P").filter("id = 3").first()
    assert ca["dpprovince"] == "Q"


def test_route_totals_by_end(spark):
    busy = spark.createDataFrame([("A", "B", 3), ("A", "C", 2)], "dpstation string, rcstation string, num bigint")
    o = {r["station"]: (r["dpsum"], r["dpcount"]) for r in routes.origin_route_totals(busy).collect()}
    d = {r["station"]: (r["rcsum"], r["rccount"]) for r in routes.destination_route_totals(busy).collect()}
    assert o == {"A": (2, 5)} and d == {"B": (1, 3), "C": (1, 2)}


def test_member_trips_and_component_routes(spark):
    trips = spark.createDataFrame([(1, "A", "B"), (1, "A", "B"), (2, "B", "A"), (3, "A", "C")], TRIPS)
    members = spark.createDataFrame([(1,), (2,), (2,), (9,)], "id bigint")
    assert routes.member_trips(trips, members).count() == 3
    got = sorted(tuple(r) for r in routes.component_routes(trips, members).collect())
    assert got == [("A", "B", 2), ("B", "A", 1)]


def test_short_member_lists_leave_trips_in_place(spark):
    """Trips are exchanged only for a member list that is too long to broadcast, with the same result."""
    data = [(1, "A", "B"), (1, "A", "B"), (2, "B", "A"), (3, "A", "C")]
    trips = spark.createDataFrame(data, TRIPS)
    members = spark.createDataFrame([(1,), (2,)], "id bigint")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        short, long = routes.member_trips(trips, members), routes.member_trips(trips, members, max_rows=1, hot_rows=1)
        assert "BroadcastHashJoin" in short._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, short.collect())) == sorted(map(tuple, long.collect())) == data[:3]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_routes_by_component_drop_repeated_lines(spark):
    """Delivered lines are cleaned on the way: of two lines with one date, time and passenger the first counts."""
    schema = "source_file string, line_no bigint, dpdate int, dptime int, id bigint, dpstation string, rcstation string"
    day = 20200301
    lines = [("f", 2, day, 80000, 1, "A", "C"), ("f", 1, day, 80000, 1, "A", "B"), ("g", 1, day, 80000, 1, "A", "B"),
             ("f", 3, day, 90000, 2, None, "B"), ("f", 4, day, 90000, 3, "A", "B")]
    components = spark.createDataFrame([(1, 1), (2, 1)], "id bigint, component bigint")
    found = routes.routes_by_component(spark.createDataFrame(lines, schema), components)
    assert [tuple(r) for r in found.collect()] == [(1, "A", "B", 2)]


def test_cleaning_sorts_by_passenger_first(spark):
    """File names begin alike, so a sort that compares them first is slow."""
    schema = "source_file string, line_no bigint, dpdate int, dptime int, id bigint"
    plan = dedupe_tickets(spark.createDataFrame([], schema))._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"windowspecdefinition\(id#", plan)


def test_graph_edges_keep_pairs_at_threshold(spark):
    pairs = spark.createDataFrame([(1, 2, 2), (1, 3, 3), (3, 1, 3)], "id1 bigint, id2 bigint, num bigint")
    assert sorted(tuple(r) for r in graph.graph_edges(pairs, 3).collect()) == [(1, 3, 3), (3, 1, 3)]


def test_column_steps(spark):
    df = spark.createDataFrame([("23.0", "x", "1.5", None, 5, 7, 23)], "age string, dpcount string, dplat string, rccount string, month int, day int, hour int")
    typed = columns.cast_trip_types(df).first()
    assert (typed["age"], typed["dpcount"], typed["dplat"], typed["rccount"]) == (23, None, 1.5, None)
    filled = columns.fill_missing_measures(columns.cast_trip_types(df), ["dpcount", "rccount"]).first()
    assert (filled["dpcount"], filled["rccount"]) == (0, 0)
    padded = columns.pad_calendar_fields(df).first()
    assert (padded["month"], padded["day"], padded["hour"]) == ("05", "07", "23")
    ids = columns.add_row_id(spark.range(100).repartition(4)).select("row_id").collect()
    assert len({r[0] for r in ids}) == 100
    proj = columns.project_columns(df, drop=["dplat"], rename={"age": "age_text"})
    assert "dplat" not in proj.columns and "age_text" in proj.columns


def test_salted_lookup_join_matches_plain_join(spark):
    from wayfare.operators.joins import salted_lookup_join

    big = spark.createDataFrame([(k, i) for k in (1, 1, 1, 1, 1, 2, 3) for i in range(3)], "k bigint, i bigint")
    small = spark.createDataFrame([(1, "a"), (2, "b"), (4, "d")], "k bigint, v string")
    for how in ("inner", "left", "left_semi"):
        plain = sorted(tuple(r) for r in big.join(small, ["k"], how).collect())
        salted = sorted(tuple(r) for r in salted_lookup_join(big, small, ["k"], how, hot_rows=2).collect())
        assert salted == plain, how


def test_coded_trips_with_split_hot_departures(spark, sf0001):
    from wayfare.operators import cotravel as co
    from wayfare.plans.inputs import trips

    t = trips(spark, sf0001)
    plain = co.coded_trips(t)
    split = co.coded_trips(t, hot_rows=2)
    assert sorted(map(tuple, plain.collect()), key=repr) == sorted(map(tuple, split.collect()), key=repr)
    pairs = sorted(map(tuple, co.cotravel_pairs(t, 2).collect()))
    assert pairs == sorted(map(tuple, co.cotravel_pairs(t, 2, hot_rows=2).collect()))


def test_hub_trips_are_split_when_the_station_list_is_not_broadcast(spark, sf0001):
    from wayfare.plans.inputs import trips
    from wayfare.sources.tables import read_stations

    t, st = trips(spark, sf0001), read_stations(spark, sf0001)
    columns_ = routes.PROVINCE_TRIP_COLUMNS
    plain = routes.attach_stations(t, st).select(*columns_).collect()
    split = routes.attach_stations(t, st, max_rows=1, hot_rows=20).select(*columns_).collect()
    assert plain and sorted(map(tuple, plain), key=repr) == sorted(map(tuple, split), key=repr)


def test_split_departures_give_the_same_pairs(spark):
    from wayfare.operators.cotravel import _salted_pairs

    members = spark.createDataFrame([(k, i) for k, n in ((1, 30), (2, 3), (3, 1)) for i in range(n)], "k int, id bigint")
    plain = _salted_pairs(members, ["k"], None, chunk=100).collect()
    split = _salted_pairs(members, ["k"], None, chunk=8, hot_rows=5).collect()
    assert len(plain) == 30 * 29 // 2 + 3 and sorted(map(tuple, plain)) == sorted(map(tuple, split))


def test_pair_members_exchange_the_tickets_only_twice(spark, sf0001, monkeypatch):
    from wayfare.operators import cotravel as co
    from wayfare.plans import cotravel as plans

    plans_written = []

    def written(df, name):
        plans_written.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(co, "written", written)
    for job in (plans.cotravel_pairs, plans.cotravel_pairs_as_recorded):
        job(spark, sf0001)
    # Once for the cleaning, and once more for the counts or the group they share.
    assert [plan.count("Exchange hashpartitioning") for plan in plans_written] == [2, 2]


def test_companion_pairs_exchange_station_names_once(spark, sf0001, monkeypatch):
    from wayfare.operators import cotravel as co
    from wayfare.plans import cotravel as plans

    found = []

    def written(df, name):
        found.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(co, "written", written)
    plans.cotravel_pairs(spark, sf0001)
    keys = re.findall(r"Exchange hashpartitioning\((\w+)#\d+L?, \d+\)", found[0])
    # Listed from the last exchange to the first; the last has numbers only.
    assert keys == ["id", "departure_ts"]


def test_companion_steps_keep_their_number_of_partitions(spark, sf0001):
    from wayfare.plans import cotravel as plans

    job = plans.cotravel_pairs(spark, sf0001)
    joined = job._jdf.queryExecution().optimizedPlan().toString().split("Join Inner")[1]
    # Merged by their compressed size, partitions would outgrow a task's memory when sorted.
    assert re.findall(r"RepartitionByExpression \[(\w+)#\d+L?\], (\d+)", joined) == [("_group", "8")] * 2


def test_tickets_are_exchanged_into_a_stated_number_of_partitions(spark, sf0001, monkeypatch):
    from wayfare.operators import cotravel as co
    from wayfare.plans import cotravel as plans

    found = []

    def written(df, name):
        found.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(co, "written", written)
    plans.cotravel_pairs(spark, sf0001)
    assert re.findall(r"Exchange hashpartitioning\(.*?\), (\w+)", found[0]) == ["REPARTITION_BY_NUM"] * 2


def test_departures_keep_the_first_of_repeated_lines(spark):
    from wayfare.operators import cotravel as co

    schema = "source_file string, line_no bigint, dpdate int, dptime int, id bigint, dpstation string, rcstation string"
    # Made up: line 2 repeats line 1 with another station, day 0 of March is 29 February, and the last lines have no departure.
    lines = [
        ("f", 2, 20200229, 80000, 1, "A", "C"), ("f", 1, 20200229, 80000, 1, "A", "B"), ("g", 1, 20200300, 81500, 2, "A", "B"),
        ("f", 3, 20200229, 80000, 3, "A", "C"), ("f", 4, 20201301, 80000, 1, "A", "B"), ("g", 2, 20201301, 80000, 2, "A", "B"),
        ("f", 5, 20200229, 240000, 1, "A", "B"), ("f", 6, 20200229, 80000, None, "A", "B"),
    ]
    found = co.passengers_of_departures(spark.createDataFrame(lines, schema))
    assert sorted((r["id"], r["dpstation"], r["rcstation"], str(r["departure_ts"])) for r in found.collect()) == [
        (1, "A", "B", "2020-02-29 08:00:00"), (2, "A", "B", "2020-02-29 08:00:00"), (3, "A", "C", "2020-02-29 08:00:00")
    ]
    assert sorted(map(tuple, co.cotravel_pairs(found, 1).collect())) == [(1, 2, 1), (2, 1, 1)]


def test_members_of_too_few_shared_groups_are_left_out(spark):
    from wayfare.operators.cotravel import _salted_pairs

    # Passenger 3 is in two groups, but alone in one of them.
    members = spark.createDataFrame([(1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (3, 3)], "k int, id bigint")
    assert sorted(map(tuple, _salted_pairs(members, ["k"], None, chunk=100, min_groups=2).collect())) == [(1, 2, 1), (1, 2, 1)]
