"""Network jobs over the co-travel graph and over a handed-over pair list."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.operators import cotravel, graph, passengers, routes
from wayfare.operators.cleaning import TRIP_COLUMNS, clean_trips
from wayfare.plans.cotravel import cotravel_edges, pairs_sql
from wayfare.plans.inputs import over_trips, trips
from wayfare.runtime import partitioned, work_path, written
from wayfare.sources.sinks import write_csv
from wayfare.sources.tables import read_companion_edges, read_tickets


def _cotravel_undirected(spark: SparkSession, data_dir: str) -> DataFrame:
    """The co-travel graph; write it before reading it twice."""
    return graph.undirected_edges(cotravel_edges(spark, data_dir, 3))


def undirected_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cotravel_undirected(spark, data_dir)


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.vertex_degrees(_cotravel_undirected(spark, data_dir))


def degree_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.degree_summary(vertex_degrees(spark, data_dir))


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.graph_summary(_cotravel_undirected(spark, data_dir))


def graph_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.graph_density(_cotravel_undirected(spark, data_dir))


def degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.degree_histogram(written(vertex_degrees(spark, data_dir), "degrees"))


def degree_histogram_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.degree_histogram_summary(degree_histogram(spark, data_dir))


def cotravel_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.connected_components(_cotravel_undirected(spark, data_dir))


def component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.component_sizes(cotravel_components(spark, data_dir))


def component_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.component_count(cotravel_components(spark, data_dir))


def component_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.component_size_distribution(cotravel_components(spark, data_dir))


def component_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    und = written(_cotravel_undirected(spark, data_dir), "cotravel_graph")
    return graph.component_stats(graph.connected_components(und), und)


def top_components(spark: SparkSession, data_dir: str, n: int | None = 20) -> DataFrame:
    return graph.top_components(cotravel_components(spark, data_dir), n)


def largest_component_members(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Members of the largest co-travel component, also written to ``out_dir``
    (by default in the shared work folder) as a CSV list with a header."""
    members = graph.largest_component_members(cotravel_components(spark, data_dir))
    write_csv(members, out_dir or work_path(spark, "largest_component_members"))
    return members


def _largest_component_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    members = written(graph.largest_component_members(cotravel_components(spark, data_dir)), "members")
    # A ticket line repeats only lines of its own passenger, so the members' lines can be cleaned alone.
    lines = routes.member_trips(read_tickets(spark, data_dir), members)
    return clean_trips(partitioned(lines, "id", "dptime", "dpdate"))


def largest_component_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return _largest_component_trips(spark, data_dir).select(*TRIP_COLUMNS)


def largest_component_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.route_counts(largest_component_trips(spark, data_dir))


def component_routes(spark: SparkSession, data_dir: str, component: int | None = None) -> DataFrame:
    """Route counts over the trips of each co-travel component's passengers,
    or of the one labelled ``component``."""
    found = cotravel_components(spark, data_dir)
    if component is not None:
        found = found.filter(F.col("component") == component)
    return routes.routes_by_component(read_tickets(spark, data_dir), found)


def companion_core_groups(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Groups of the co-travel network in which everyone has at least ``k`` companions within the group."""
    return graph.core_groups(written(_cotravel_undirected(spark, data_dir), "cotravel_graph"), k)


def cotravel_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely each passenger's companions are linked among themselves."""
    return graph.local_clustering(written(_cotravel_undirected(spark, data_dir), "cotravel_graph"))


def companion_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The handed-over companion list against today's co-travel network."""
    return graph.edge_changes(_given_edges(spark, data_dir), _cotravel_undirected(spark, data_dir))


def largest_component_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return passengers.first_record_passengers(_largest_component_trips(spark, data_dir))


def given_graph_edges(
    spark: SparkSession, data_dir: str, min_shared: int = 3, out_dir: str | None = None
) -> DataFrame:
    """The handed-over pair list as a clean edge list. Edges and vertices are
    also written under ``out_dir`` (by default in the shared work folder) as
    CSVs with headers."""
    out_dir = out_dir or work_path(spark, "given_graph")
    edges = _given_edges(spark, data_dir, min_shared)
    write_csv(edges, posixpath.join(out_dir, "edges"))
    write_csv(graph.graph_vertices(edges), posixpath.join(out_dir, "vertices"))
    return edges


def _given_edges(spark: SparkSession, data_dir: str, min_shared: int = 3) -> DataFrame:
    return graph.given_graph_edges(read_companion_edges(spark, data_dir), min_shared)


def given_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.connected_components(_given_edges(spark, data_dir))


def given_vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.vertex_degrees(_given_edges(spark, data_dir))


def given_graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, m, average degree, density and component count in one aggregation
    over the labelled vertices and their degrees."""
    edges = _given_edges(spark, data_dir)
    labelled = graph.connected_components(edges).join(graph.vertex_degrees(edges), "id")
    return graph.summary_with_components(labelled)


def given_component_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.component_size_distribution(given_graph_components(spark, data_dir))


def given_largest_component_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    members = graph.largest_component_members(given_graph_components(spark, data_dir))
    return routes.component_routes(written(trips(spark, data_dir), "trips"), members)


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB). Components come from a recursive
# walk: every vertex smaller than all its neighbours starts a walk that only
# steps to vertices larger than its start; a vertex's label is the smallest
# start that reaches it.


def _recursive(sql: str) -> str:
    return sql.replace("WITH trips AS", "WITH RECURSIVE trips AS", 1)


_COTRAVEL_UND = """
, und AS (SELECT least(id1, id2) AS src, greatest(id1, id2) AS dst, max(num) AS num
          FROM edges3 WHERE id1 <> id2 GROUP BY 1, 2)
"""

_GIVEN_UND = """
, und AS (SELECT least(id1, id2) AS src, greatest(id1, id2) AS dst, max(num) AS num
          FROM companion_edges WHERE id1 <> id2 GROUP BY 1, 2 HAVING max(num) >= 3)
"""

_DEGREES = """
, deg AS (SELECT id, count(*) AS degree FROM (SELECT src AS id FROM und UNION ALL SELECT dst FROM und) GROUP BY id)
"""

_COMPONENTS = """
, adj AS (SELECT src AS a, dst AS b FROM und UNION ALL SELECT dst, src FROM und),
seeds AS (SELECT a AS id, a AS root FROM adj GROUP BY a HAVING min(b) > a),
walk(id, root) AS (
    SELECT id, root FROM seeds
    UNION
    SELECT adj.b, walk.root FROM walk JOIN adj ON adj.a = walk.id WHERE adj.b > walk.root
),
comp AS (SELECT id, id AS name, min(root) AS component FROM walk GROUP BY id),
sizes AS (SELECT component, count(*) AS size FROM comp GROUP BY component),
largest AS (SELECT component FROM sizes ORDER BY size DESC, component LIMIT 1),
lc_members AS (SELECT id, component FROM comp WHERE component IN (SELECT component FROM largest))
"""


def _cotravel(body: str) -> str:
    pairs3 = pairs_sql(3).split("SELECT id1, id2, num FROM pairs WHERE num >= 3")[0]
    return _recursive(pairs3 + ", edges3 AS (SELECT id1, id2, num FROM pairs WHERE num >= 3)\n" + _COTRAVEL_UND + body)


def _given(body: str) -> str:
    return _recursive(over_trips(_GIVEN_UND + body))


UNDIRECTED_EDGES_SQL = _cotravel("SELECT src, dst, num FROM und")

VERTEX_DEGREES_SQL = _cotravel(_DEGREES + "SELECT id, degree FROM deg")

DEGREE_SUMMARY_SQL = _cotravel(_DEGREES + """
SELECT count(degree) AS count, avg(degree) AS mean, stddev_samp(degree) AS stddev,
       CAST(min(degree) AS BIGINT) AS min, CAST(max(degree) AS BIGINT) AS max FROM deg
""")

GRAPH_SUMMARY_SQL = _cotravel(_DEGREES + """
SELECT count(*) AS vertices, CAST(coalesce(sum(degree), 0) / 2 AS BIGINT) AS edges,
       CAST(coalesce(sum(degree), 0) AS BIGINT) AS directed_edges,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE coalesce(sum(degree), 0) / count(*) END AS avg_degree
FROM deg
""")

GRAPH_DENSITY_SQL = _cotravel(_DEGREES + """
SELECT CASE WHEN count(*) < 2 THEN 0.0
            ELSE coalesce(sum(degree), 0) / (count(*) * (count(*) - 1.0)) END AS density
FROM deg
""")

_HIST = _DEGREES + """
, hist AS (SELECT CAST(b.degree AS BIGINT) AS degree, CAST(coalesce(c.vertices, 0) AS BIGINT) AS vertices
           FROM (SELECT range AS degree FROM range(0, (SELECT max(degree) + 1 FROM deg))) b
           LEFT JOIN (SELECT degree, count(*) AS vertices FROM deg GROUP BY degree) c USING (degree))
"""

DEGREE_HISTOGRAM_SQL = _cotravel(_HIST + "SELECT * FROM hist")

DEGREE_HISTOGRAM_SUMMARY_SQL = _cotravel(_HIST + """
SELECT count(vertices) AS count, avg(vertices) AS mean, stddev_samp(vertices) AS stddev,
       CAST(min(vertices) AS DOUBLE) AS min, quantile_cont(vertices, 0.25) AS q25,
       quantile_cont(vertices, 0.5) AS q50, quantile_cont(vertices, 0.75) AS q75,
       CAST(max(vertices) AS DOUBLE) AS max
FROM hist
""")

COTRAVEL_COMPONENTS_SQL = _cotravel(_COMPONENTS + "SELECT id, name, component FROM comp")

COMPONENT_SIZES_SQL = _cotravel(_COMPONENTS + "SELECT component, size FROM sizes")

COMPONENT_COUNT_SQL = _cotravel(_COMPONENTS + "SELECT count(*) AS components FROM sizes")

COMPONENT_SIZE_DISTRIBUTION_SQL = _cotravel(
    _COMPONENTS + "SELECT size, count(*) AS components FROM sizes GROUP BY size ORDER BY size DESC"
)

COMPONENT_STATS_SQL = _cotravel(_DEGREES + _COMPONENTS + """
SELECT c.component, count(*) AS vertices, CAST(sum(d.degree) / 2 AS BIGINT) AS edges,
       sum(d.degree) / count(*) AS avg_degree
FROM comp c JOIN deg d USING (id) GROUP BY c.component
""")

TOP_COMPONENTS_SQL = _cotravel(_COMPONENTS + """
SELECT CAST(row_number() OVER (ORDER BY size DESC, component) AS INTEGER) AS rank, component, size
FROM sizes ORDER BY size DESC, component LIMIT 20
""")

LARGEST_COMPONENT_MEMBERS_SQL = _cotravel(_COMPONENTS + "SELECT id, component FROM lc_members")

LARGEST_COMPONENT_TRIPS_SQL = _cotravel(_COMPONENTS + "SELECT * FROM trips WHERE id IN (SELECT id FROM lc_members)")

LARGEST_COMPONENT_ROUTES_SQL = _cotravel(_COMPONENTS + """
SELECT dpstation, rcstation, count(*) AS num FROM trips WHERE id IN (SELECT id FROM lc_members) GROUP BY 1, 2
""")

LARGEST_COMPONENT_PASSENGERS_SQL = _cotravel(_COMPONENTS + """
SELECT id, age, sex FROM (
    SELECT id, age, sex, row_number() OVER (PARTITION BY id ORDER BY source_file, line_no) AS rn
    FROM trips WHERE id IN (SELECT id FROM lc_members)) WHERE rn = 1
""")

COMPONENT_ROUTES_SQL = _cotravel(_COMPONENTS + """
SELECT component, dpstation, rcstation, count(*) AS num FROM trips JOIN comp USING (id) GROUP BY 1, 2, 3
""")

COTRAVEL_CLUSTERING_SQL = _cotravel(_DEGREES + """
, tri AS (SELECT a.src AS x, a.dst AS y, b.dst AS z
          FROM und a JOIN und b ON a.dst = b.src JOIN und c ON c.src = a.src AND c.dst = b.dst),
per AS (SELECT id, count(*) AS triangles
        FROM (SELECT x AS id FROM tri UNION ALL SELECT y FROM tri UNION ALL SELECT z FROM tri) GROUP BY id)
SELECT id, degree, coalesce(triangles, 0) AS triangles,
       CASE WHEN degree < 2 THEN 0.0 ELSE 2 * coalesce(triangles, 0) / (degree * (degree - 1)) END AS clustering
FROM deg LEFT JOIN per USING (id)
""")

COMPANION_LIST_CHANGES_SQL = _cotravel("""
, given AS (SELECT least(id1, id2) AS src, greatest(id1, id2) AS dst, max(num) AS num
            FROM companion_edges WHERE id1 <> id2 GROUP BY 1, 2 HAVING max(num) >= 3)
SELECT src, dst, g.num AS earlier_num, u.num AS current_num,
       CASE WHEN g.num IS NULL THEN 'new' WHEN u.num IS NULL THEN 'ended' ELSE 'lasting' END AS status
FROM given g FULL JOIN und u USING (src, dst)
""")

GIVEN_GRAPH_EDGES_SQL = _given("SELECT src, dst, num FROM und")

GIVEN_GRAPH_COMPONENTS_SQL = _given(_COMPONENTS + "SELECT id, name, component FROM comp")

GIVEN_VERTEX_DEGREES_SQL = _given(_DEGREES + "SELECT id, degree FROM deg")

GIVEN_GRAPH_SUMMARY_SQL = _given(_DEGREES + _COMPONENTS + """
SELECT count(*) AS vertices, CAST(coalesce(sum(degree), 0) / 2 AS BIGINT) AS edges,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE coalesce(sum(degree), 0) / count(*) END AS avg_degree,
       CASE WHEN count(*) < 2 THEN 0.0 ELSE coalesce(sum(degree), 0) / (count(*) * (count(*) - 1.0)) END AS density,
       (SELECT count(*) FROM sizes) AS components
FROM deg
""")

GIVEN_COMPONENT_SIZE_DISTRIBUTION_SQL = _given(
    _COMPONENTS + "SELECT size, count(*) AS components FROM sizes GROUP BY size ORDER BY size DESC"
)

GIVEN_LARGEST_COMPONENT_ROUTES_SQL = _given(_COMPONENTS + """
SELECT dpstation, rcstation, count(*) AS num FROM trips WHERE id IN (SELECT id FROM lc_members) GROUP BY 1, 2
""")
