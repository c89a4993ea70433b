"""The companion network: edges, degrees, summaries and connected components.

Graphs are edge DataFrames. An undirected simple graph is stored with each
edge once as (src, dst) with src < dst; its vertices are the ids on edges.

Connected components use the alternating large-star / small-star rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014),
which need O(log^2 n) rounds where label propagation needs as many as the
graph's diameter. Each round is two aggregations and two joins keyed by a
vertex, and its edge set is checkpointed to the shared checkpoint folder, so
lineage stays one round deep and a lost executor costs at most one round.
A giant component ends as a star around its smallest id; the joins keyed by
that hot vertex are salted (``salted_lookup_join``), and the per-vertex minima
are partial aggregations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfare.operators.joins import HOT_KEY_ROWS, salted_lookup_join
from wayfare.operators.ranking import top_n
from wayfare.runtime import materialize, written

DEFAULT_MAX_ROUNDS = 60


def undirected_edges(edges: DataFrame) -> DataFrame:
    """Each unordered pair once, smaller id first, with the largest ``num`` of
    its stored rows in either direction; self pairs are dropped."""
    return (
        edges.filter(F.col("src") != F.col("dst"))
        .groupBy(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
        .agg(F.max("num").alias("num"))
    )


def graph_edges(pairs: DataFrame, min_shared: int = 3) -> DataFrame:
    """Companion pairs (id1, id2, num) as edges (src, dst, num) with num >= min_shared."""
    return pairs.filter(F.col("num") >= min_shared).withColumnsRenamed({"id1": "src", "id2": "dst"})


def given_graph_edges(pairs: DataFrame, min_shared: int = 3) -> DataFrame:
    """A handed-over pair list (id1, id2, num) as a clean undirected edge list
    with num >= min_shared; a pair stored in one direction counts like one
    stored in both."""
    edges = pairs.select(F.col("id1").alias("src"), F.col("id2").alias("dst"), "num")
    return undirected_edges(edges).filter(F.col("num") >= min_shared)


def graph_vertices(edges: DataFrame) -> DataFrame:
    """Distinct ids on edges, with ``name`` equal to the id."""
    ids = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    return ids.withColumn("name", F.col("id"))


def vertex_degrees(undirected: DataFrame) -> DataFrame:
    """Per vertex, the number of edges touching it (distinct neighbours)."""
    ends = undirected.select(F.explode(F.array("src", "dst")).alias("id"))
    return ends.groupBy("id").agg(F.count(F.lit(1)).alias("degree"))


def degree_summary(degrees: DataFrame) -> DataFrame:
    d = F.col("degree")
    return degrees.agg(
        F.count(d).alias("count"),
        F.avg(d).alias("mean"),
        F.stddev_samp(d).alias("stddev"),
        F.min(d).cast("bigint").alias("min"),
        F.max(d).cast("bigint").alias("max"),
    )


def _size(undirected: DataFrame) -> DataFrame:
    """One row: vertices n and edges m, from the degree table in one pass."""
    return vertex_degrees(undirected).agg(
        F.count(F.lit(1)).alias("vertices"), (F.coalesce(F.sum("degree"), F.lit(0)) / 2).cast("bigint").alias("edges")
    )


def _avg_degree() -> F.Column:
    return F.coalesce(F.try_divide(2 * F.col("edges"), F.col("vertices")).cast("double"), F.lit(0.0))


def _density() -> F.Column:
    n = F.col("vertices")
    return F.when(n < 2, F.lit(0.0)).otherwise((2 * F.col("edges")) / (n * (n - 1)))


def graph_summary(undirected: DataFrame) -> DataFrame:
    """Vertices n, edges m, directed edge count 2m and average degree 2m / n."""
    return _size(undirected).select(
        "vertices", "edges", (2 * F.col("edges")).alias("directed_edges"), _avg_degree().alias("avg_degree")
    )


def graph_density(undirected: DataFrame) -> DataFrame:
    """2m / (n (n - 1)), and 0 below two vertices."""
    return _size(undirected).select(_density().cast("double").alias("density"))


def summary_with_components(labelled: DataFrame) -> DataFrame:
    """From vertices with ``degree`` and ``component``: vertices, edges,
    average degree, density and the number of components, in one pass."""
    size = labelled.agg(
        F.count(F.lit(1)).alias("vertices"),
        (F.coalesce(F.sum("degree"), F.lit(0)) / 2).cast("bigint").alias("edges"),
        F.count_distinct("component").alias("components"),
    )
    return size.select(
        "vertices", "edges", _avg_degree().alias("avg_degree"), _density().cast("double").alias("density"), "components"
    )


def degree_histogram(degrees: DataFrame) -> DataFrame:
    """Vertices per degree for every degree 0..max, empty bins as 0.

    The bins are a distributed range joined to the counts, so a vertex with a
    very large degree never builds a large array in one row.
    """
    spark = degrees.sparkSession
    top = degrees.agg(F.max("degree")).first()[0]
    if top is None:
        return spark.createDataFrame([], "degree bigint, vertices bigint")
    counts = degrees.groupBy("degree").agg(F.count(F.lit(1)).alias("vertices"))
    bins = spark.range(0, int(top) + 1).withColumnRenamed("id", "degree")
    return bins.join(counts, "degree", "left").select(
        F.col("degree").cast("bigint"), F.coalesce("vertices", F.lit(0)).cast("bigint").alias("vertices")
    )


def degree_histogram_summary(hist: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of the bin counts.

    Quartiles are exact, interpolated linearly at position p (k - 1); the
    exact percentile keeps one counter per distinct bin count, not per bin.
    """
    v = F.col("vertices").cast("double")
    return hist.agg(
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"),
        F.min(v).alias("min"),
        F.percentile(v, [0.25, 0.5, 0.75]).alias("_q"),
        F.max(v).alias("max"),
    ).select(
        "count", "mean", "stddev", "min",
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"), "max",
    )


# ---------------------------------------------------------------------------
# Connected components


def _large_star(e: DataFrame, hot_rows: int) -> DataFrame:
    """Link every larger neighbour of u to the smallest vertex of u's
    neighbourhood. Edges are (hi, lo) with hi > lo."""
    mins = e.groupBy(F.col("hi").alias("lo")).agg(F.min("lo").alias("m"))
    # A giant component's centre is the lo of very many edges: split it.
    j = salted_lookup_join(e, mins, ["lo"], "left", hot_rows)
    return j.select(F.col("hi"), F.coalesce(F.col("m"), F.col("lo")).alias("lo")).distinct()


def _small_star(e: DataFrame, hot_rows: int) -> DataFrame:
    """Link u and each of its smaller neighbours to the smallest of them."""
    mins = e.groupBy("hi").agg(F.min("lo").alias("m"))
    j = salted_lookup_join(e, mins, ["hi"], "inner", hot_rows)
    out = j.select(
        F.explode(
            F.array(
                F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")),
                F.struct(F.col("hi").alias("hi"), F.col("m").alias("lo")),
            )
        ).alias("x")
    ).select("x.hi", "x.lo")
    return out.filter(F.col("hi") != F.col("lo")).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every component is a star around its smallest vertex: no
    vertex has two smaller neighbours, and no vertex with a smaller neighbour
    is itself the smaller end of an edge. One aggregation, no join."""
    ends = e.select(
        F.explode(
            F.array(
                F.struct(F.col("hi").alias("v"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                F.struct(F.col("lo").alias("v"), F.lit(0).alias("up"), F.lit(1).alias("down")),
            )
        ).alias("x")
    ).select("x.*")
    per = ends.groupBy("v").agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
    bad = per.filter((F.col("up") > 1) | ((F.col("up") >= 1) & (F.col("down") >= 1)))
    return bad.limit(1).count() == 0


def connected_components(
    edges: DataFrame, max_rounds: int = DEFAULT_MAX_ROUNDS, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Label every vertex of an undirected graph with the smallest id of its
    component: (id, name, component). Raises if the rounds do not settle
    within ``max_rounds``.

    The loop stops as soon as the edges form stars around each component's
    smallest vertex, which is also the fixed point of both star operations.
    """
    e = materialize(
        edges.filter(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
        .distinct()
    )
    rounds = 0
    while not _is_star_forest(e):
        if rounds == max_rounds:
            raise RuntimeError(f"connected components did not settle within {max_rounds} rounds")
        # Both half-rounds are written: each one's hot-key check and join read it.
        e = materialize(_small_star(materialize(_large_star(e, hot_rows)), hot_rows))
        rounds += 1
    # Settled: every edge joins a vertex to its component's smallest id.
    labels = e.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
    roots = e.select(F.col("lo").alias("id"), F.col("lo").alias("component")).distinct()
    return labels.unionByName(roots).select("id", F.col("id").alias("name"), "component")


def component_sizes(components: DataFrame) -> DataFrame:
    return components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))


def component_count(components: DataFrame) -> DataFrame:
    return component_sizes(components).agg(F.count(F.lit(1)).alias("components"))


def component_size_distribution(components: DataFrame) -> DataFrame:
    """Components per size, largest size first."""
    return (
        component_sizes(components)
        .groupBy("size")
        .agg(F.count(F.lit(1)).alias("components"))
        .orderBy(F.desc("size"))
    )


def top_components(components: DataFrame, n: int | None = 20) -> DataFrame:
    return top_n(component_sizes(components), [F.desc("size"), "component"], n).select("rank", "component", "size")


def largest_component_members(components: DataFrame) -> DataFrame:
    """Vertices of the component with the most vertices (smallest label on a tie)."""
    # A single row: broadcasting it is bounded by construction.
    best = top_n(component_sizes(components), [F.desc("size"), "component"], 1).select("component")
    return components.join(F.broadcast(best), "component").select("id", "component")


def component_stats(components: DataFrame, undirected: DataFrame) -> DataFrame:
    """Vertices, edges and average degree 2 edges / vertices per component."""
    deg = vertex_degrees(undirected)
    per = components.select("id", "component").join(deg, "id").groupBy("component").agg(
        F.count(F.lit(1)).alias("vertices"), (F.sum("degree") / 2).cast("bigint").alias("edges")
    )
    return per.withColumn("avg_degree", (2 * F.col("edges") / F.col("vertices")).cast("double"))


def _forks(led: DataFrame, chunk: int) -> DataFrame:
    """Each two edges (leader, other) with one leader, by their other ends: leader, src < dst.

    The edges of a leader are dealt into groups of about ``chunk``, and each two groups meet in a task of their own.
    """
    groups = led.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / F.lit(chunk)).cast("int").alias("groups"))
    dealt = led.join(groups, "leader").withColumn("own", F.pmod(F.xxhash64("other"), F.col("groups")).cast("int"))
    met = F.explode(F.sequence(F.lit(0), F.col("groups") - 1))
    left = dealt.select("leader", F.col("other").alias("src"), F.col("own").alias("row"), met.alias("column"))
    right = dealt.select("leader", F.col("other").alias("dst"), F.col("own").alias("column"), met.alias("row"))
    return left.join(right, ["leader", "row", "column"]).filter(F.col("src") < F.col("dst")).select("leader", "src", "dst")


def local_clustering(undirected: DataFrame, hot_rows: int = HOT_KEY_ROWS, chunk: int = 2000) -> DataFrame:
    """Per vertex: degree, triangles and the share of its neighbour pairs that are joined.

    Every edge is led by the end with fewer neighbours. A vertex then leads at
    most sqrt(2 * edges) of them, however many neighbours it has, and each
    triangle comes up once, as two edges with one leader and a third that joins
    their other ends.
    """
    degrees = written(vertex_degrees(undirected), "degrees")
    ends = undirected.select("src", "dst")
    for end in ("src", "dst"):
        known = degrees.select(F.col("id").alias(end), F.struct("degree", "id").alias(f"_{end}"))
        ends = salted_lookup_join(ends, known, [end], "inner", hot_rows)
    led = written(
        ends.select(F.least("_src", "_dst")["id"].alias("leader"), F.greatest("_src", "_dst")["id"].alias("other")), "led_edges"
    )
    corners = _forks(led, chunk).join(undirected.select("src", "dst"), ["src", "dst"]).select(F.explode(F.array("leader", "src", "dst")).alias("id"))
    triangles = corners.groupBy("id").agg(F.count(F.lit(1)).alias("triangles"))
    degree, found = F.col("degree"), F.coalesce("triangles", F.lit(0).cast("bigint"))
    share = F.when(degree < 2, F.lit(0.0)).otherwise(2 * found / (degree * (degree - 1)))
    return degrees.join(triangles, "id", "left").select("id", "degree", found.alias("triangles"), share.alias("clustering"))


def edge_changes(earlier: DataFrame, current: DataFrame) -> DataFrame:
    """Pairs of two undirected edge lists: lasting, new or ended, with ``num`` in each."""
    status = (
        F.when(F.col("earlier_num").isNull(), "new").when(F.col("current_num").isNull(), "ended").otherwise("lasting")
    )
    both = earlier.withColumnRenamed("num", "earlier_num").join(current.withColumnRenamed("num", "current_num"), ["src", "dst"], "full")
    return both.select("src", "dst", "earlier_num", "current_num", status.alias("status"))


def core_numbers(undirected: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Per vertex, the largest c for which it belongs to vertices that each have
    c neighbours among themselves: (id, core).

    Every vertex starts from its degree. In each round it takes the largest c
    for which c neighbours still have c or more, until nothing changes. A
    vertex counts neighbours by value, so a hub is never held in one task's memory.

    A component in which nothing changed is finished. Most are after one round, so
    as soon as half of the vertices are finished, the rounds go on without them.
    """
    both = undirected.select(F.explode(F.expr("array(struct(src as id, dst as other), struct(dst as id, src as other))")).alias("e")).select("e.*")
    labels = connected_components(undirected, hot_rows=hot_rows).select("id", "component")
    ends = written(salted_lookup_join(both, labels, ["id"], "inner", hot_rows), "ends")
    cores = materialize(ends.groupBy("id", "component").agg(F.count(F.lit(1)).alias("core")))
    finished = []
    while True:
        known = cores.select(F.col("id").alias("other"), F.col("core").alias("theirs"))
        seen = salted_lookup_join(ends.select("id", "other"), known, ["other"], "inner", hot_rows).groupBy("id", "theirs").agg(F.count(F.lit(1)).alias("n"))
        at_least = F.sum("n").over(Window.partitionBy("id").orderBy(F.desc("theirs")))
        held = seen.select("id", F.least("theirs", at_least).alias("held")).groupBy("id").agg(F.max("held").alias("held"))
        new = F.least("core", "held")
        cores = materialize(cores.select("id", "component", "core").join(held, "id").select("id", "component", new.alias("core"), (new < F.col("core")).alias("fell")))
        changed = materialize(cores.filter("fell").select("component").distinct())
        if changed.isEmpty():
            return reduce(DataFrame.unionByName, [part.select("id", "core") for part in (*finished, cores)])
        going_on = salted_lookup_join(cores, changed, ["component"], "left_semi", hot_rows)
        if 2 * going_on.count() <= cores.count():
            finished.append(salted_lookup_join(cores, changed, ["component"], "left_anti", hot_rows))
            ends = written(salted_lookup_join(ends, changed, ["component"], "left_semi", hot_rows), "ends")
            cores = materialize(going_on)


def core_groups(undirected: DataFrame, k: int = 3) -> DataFrame:
    """``core_numbers`` with core_group: for vertices with a core of at least
    ``k``, the smallest id that they reach through such vertices."""
    cores = written(core_numbers(undirected), "cores")
    members = cores.filter(F.col("core") >= k).select("id")
    inner = undirected.select("src", "dst")
    for end in ("src", "dst"):
        inner = salted_lookup_join(inner, members.withColumnRenamed("id", end), [end], "left_semi")
    groups = connected_components(inner).select("id", F.col("component").alias("core_group"))
    return cores.join(groups, "id", "left")
