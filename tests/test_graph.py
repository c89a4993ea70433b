import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wayfare.operators import cotravel, graph

EDGE_SCHEMA = "src bigint, dst bigint, num bigint"
SMALL = [(1, 2, 3), (10, 11, 3), (11, 12, 4), (10, 12, 3), (12, 13, 5)]


def _edges(spark, rows):
    return spark.createDataFrame(rows, EDGE_SCHEMA)


def _labels(df):
    return {r["id"]: r["component"] for r in df.collect()}


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        if a == b:
            continue
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {x for p in pairs for x in p if p[0] != p[1]}
    groups = {}
    for x in nodes:
        groups.setdefault(find(x), []).append(x)
    return {x: min(g) for g in groups.values() for x in g}


def test_small_graph_measures(spark):
    und = graph.undirected_edges(_edges(spark, SMALL))
    summary = graph.graph_summary(und).first()
    assert (summary["vertices"], summary["edges"], summary["directed_edges"]) == (6, 5, 10)
    assert graph.graph_density(und).first()["density"] == 1 / 3
    hist = sorted(tuple(r) for r in graph.degree_histogram(graph.vertex_degrees(und)).collect())
    assert hist == [(0, 0), (1, 3), (2, 2), (3, 1)]
    hs = graph.degree_histogram_summary(graph.degree_histogram(graph.vertex_degrees(und))).first()
    assert (hs["count"], hs["mean"], hs["q25"]) == (4, 1.5, 0.75)
    comps = graph.connected_components(und)
    stats = {r["component"]: (r["vertices"], r["edges"], r["avg_degree"]) for r in graph.component_stats(comps, und).collect()}
    assert stats == {1: (2, 1, 1.0), 10: (4, 4, 2.0)}
    assert [tuple(r) for r in graph.largest_component_members(comps).orderBy("id").collect()] == [
        (10, 10), (11, 10), (12, 10), (13, 10)
    ]


def test_long_path_settles_within_the_round_limit(spark):
    rows = [(i, i + 1, 3) for i in range(1000)]
    labels = _labels(graph.connected_components(_edges(spark, rows)))
    assert len(labels) == 1001 and set(labels.values()) == {0}


def test_empty_graph_has_no_components(spark):
    assert graph.connected_components(_edges(spark, [])).count() == 0


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40)), max_size=60))
def test_components_agree_with_union_find(spark, pairs):
    rows = [(a, b, 1) for a, b in pairs]
    got = _labels(graph.connected_components(_edges(spark, rows)))
    assert got == _union_find(pairs)


TRIP_SCHEMA = "id bigint, dpstation string, rcstation string, trip_date date, hour int"


def _trips(spark, rows):
    return spark.createDataFrame(rows, TRIP_SCHEMA)


def test_same_hour_on_different_days_is_not_shared(spark):
    rows = [(1, "A", "B", dt.date(2020, 3, d), 8) for d in (1, 2)] + [(2, "A", "B", dt.date(2020, 3, d), 8) for d in (3, 4)]
    trips = _trips(spark, rows)
    assert cotravel.cotravel_pairs(trips, 2).count() == 0
    recorded = sorted(tuple(r) for r in cotravel.cotravel_pairs_as_recorded(trips).collect())
    assert recorded == [(1, 2, 4), (2, 1, 4)]


def test_several_tickets_on_one_departure_count_once(spark):
    d = dt.date(2020, 3, 1)
    rows = [(p, "A", "B", d, 8) for p in (1, 2) for _ in range(2)]
    trips = _trips(spark, rows)
    assert cotravel.cotravel_pairs(trips, 2).count() == 0
    assert sorted(tuple(r) for r in cotravel.cotravel_pairs(trips, 1).collect()) == [(1, 2, 1), (2, 1, 1)]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(1, 12), st.sampled_from(["A", "B"]), st.integers(1, 3), st.integers(7, 8)), max_size=80))
def test_split_departures_give_the_same_pairs(spark, tickets):
    rows = [(p, s, "Z", dt.date(2020, 5, day), h) for p, s, day, h in tickets]
    trips = _trips(spark, rows)
    whole = sorted(tuple(r) for r in cotravel.cotravel_pairs(trips, 2, chunk=10_000).collect())
    split = sorted(tuple(r) for r in cotravel.cotravel_pairs(trips, 2, chunk=2).collect())
    assert whole == split
    whole_r = sorted(tuple(r) for r in cotravel.cotravel_pairs_as_recorded(trips, chunk=10_000).collect())
    split_r = sorted(tuple(r) for r in cotravel.cotravel_pairs_as_recorded(trips, chunk=2).collect())
    assert whole_r == split_r
    assert all((b, a, n) in set(whole) for a, b, n in whole)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=1, max_size=60))
def test_components_with_salted_hot_vertices_agree_with_union_find(spark, pairs):
    # A hub linked to everyone plus random edges: with hot_rows=2 the hub is split.
    rows = [(0, v, 1) for v in range(1, 15)] + [(a, b, 1) for a, b in pairs]
    got = _labels(graph.connected_components(_edges(spark, rows), hot_rows=2))
    assert got == _union_find([(r[0], r[1]) for r in rows])


def plain_cores(edges):
    """Removes the vertex with the fewest neighbours again and again."""
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    cores, core = {}, 0
    while near:
        v = min(near, key=lambda x: len(near[x]))
        core = max(core, len(near[v]))
        cores[v] = core
        for other in near.pop(v):
            near[other].discard(v)
    return cores


def test_core_groups(spark):
    import random

    rng = random.Random(2)
    drawn = {tuple(sorted(rng.sample(range(60), 2))) for _ in range(150)} | {(a, b) for a in range(100, 106) for b in range(a + 1, 106)}
    for edges, k in (([(1, 2), (10, 11), (11, 12), (10, 12), (12, 13)], 2), (sorted(drawn), 3), (sorted(drawn), 1)):
        found = {r.id: (r.core, r.core_group) for r in graph.core_groups(spark.createDataFrame(edges, "src bigint, dst bigint"), k).collect()}
        cores = plain_cores(edges)
        group = {v: v for v, c in cores.items() if c >= k}
        for _ in group:
            for a, b in edges:
                if a in group and b in group:
                    group[a] = group[b] = min(group[a], group[b])
        assert found == {v: (c, group.get(v)) for v, c in cores.items()}
    assert graph.core_groups(spark.createDataFrame([], "src bigint, dst bigint")).collect() == []


def test_triangles_of_a_leader_with_many_edges(spark):
    """Every two of 12 vertices are joined, but for a few, so leaders have more edges than one group holds."""
    edges = {(a, b) for a in range(12) for b in range(a + 1, 12)} - {(0, 1), (2, 7), (3, 11)} | {(11, 12)}
    near = {v: {a + b - v for a, b in edges if v in (a, b)} for v in range(13)}
    expected = {v: (len(n), sum((a, b) in edges for a in n for b in n)) for v, n in near.items()}
    for chunk in (2000, 2):
        found = graph.local_clustering(spark.createDataFrame([(*e, 1) for e in edges], "src long, dst long, num long"), chunk=chunk)
        assert {r.id: (r.degree, r.triangles) for r in found.collect()} == expected


def test_core_rounds_go_on_without_finished_components(spark, monkeypatch):
    """A long path needs many rounds, 30 triangles one: their edges are left out of the later rounds."""
    path = [(i, i + 1) for i in range(12)]
    triangles = [(a + i, a + j) for a in range(100, 400, 10) for i, j in ((0, 1), (0, 2), (1, 2))]
    edges_written = []

    def written(df, name):
        if name == "ends":
            edges_written.append(df.count())
        return df.localCheckpoint()

    monkeypatch.setattr(graph, "written", written)
    cores = graph.core_numbers(spark.createDataFrame(path + triangles, "src bigint, dst bigint"))
    assert {r.id: r.core for r in cores.collect()} == plain_cores(path + triangles)
    assert edges_written == [2 * len(path + triangles), 2 * len(path)]
