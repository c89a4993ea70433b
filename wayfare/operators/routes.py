"""Routes, stations and provinces.

Route and station counts are single aggregations with map-side partial
counts, so a hub station that carries a large share of all trips costs one
partial row per task, not a hot shuffle partition. The station list is a
dimension table: it is deduplicated and broadcast only after its size is
checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.functions.names import STATION_SUFFIX
from wayfare.operators.cleaning import REQUIRED_FIELDS, TRIP_COLUMNS, dedupe_tickets, drop_incomplete
from wayfare.operators.joins import BROADCAST_MAX_ROWS, HOT_KEY_ROWS, fits_broadcast, salted_lookup_join
from wayfare.operators.ranking import top_n

DEFAULT_PROVINCE = "云南省"
DEFAULT_BUSY_ROUTE_TRIPS = 2000
# Plain and ideographic space, which deliveries add around station names.
OUTER_SPACES = " \u3000"


def route_counts(trips: DataFrame) -> DataFrame:
    """Trips per ordered (dpstation, rcstation)."""
    return trips.groupBy("dpstation", "rcstation").agg(F.count(F.lit(1)).alias("num"))


def busy_routes(trips: DataFrame, more_than: int = DEFAULT_BUSY_ROUTE_TRIPS) -> DataFrame:
    """Routes with strictly more than ``more_than`` trips."""
    return route_counts(trips).filter(F.col("num") > more_than)


def top_routes(trips: DataFrame, n: int | None = 20) -> DataFrame:
    return top_n(route_counts(trips), [F.desc("num"), "dpstation", "rcstation"], n)


def station_traffic(trips: DataFrame) -> DataFrame:
    """Per station name: departures, arrivals and their sum.

    Each trip contributes one departure row and one arrival row, so the
    result is one aggregation instead of two aggregations and an outer join.
    """
    ends = trips.select(
        F.explode(
            F.array(
                F.struct(F.col("dpstation").alias("station"), F.lit(1).alias("dp"), F.lit(0).alias("rc")),
                F.struct(F.col("rcstation").alias("station"), F.lit(0).alias("dp"), F.lit(1).alias("rc")),
            )
        ).alias("e")
    ).select("e.*")
    return (
        ends.filter(F.col("station").isNotNull())
        .groupBy("station")
        .agg(F.sum("dp").cast("bigint").alias("dpnum"), F.sum("rc").cast("bigint").alias("rcnum"))
        .withColumn("num", F.col("dpnum") + F.col("rcnum"))
    )


def top_stations(trips: DataFrame, suffix: str = STATION_SUFFIX, n: int | None = None) -> DataFrame:
    """Stations whose name ends with ``suffix``, ranked by total traffic."""
    traffic = station_traffic(trips).filter(F.col("station").endswith(suffix))
    return top_n(traffic, [F.desc("num"), "station"], n)


def station_route_profile(trips: DataFrame, more_than: int = DEFAULT_BUSY_ROUTE_TRIPS) -> DataFrame:
    """Per station on a busy route: busy routes and their trips leaving
    (dpsum, dpcount) and arriving (rcsum, rccount), and the totals."""
    busy = busy_routes(trips, more_than)
    ends = busy.select(
        F.explode(
            F.array(
                F.struct(F.col("dpstation").alias("station"), F.lit(1).alias("dp"), F.col("num").alias("dpn"),
                         F.lit(0).alias("rc"), F.lit(0).cast("bigint").alias("rcn")),
                F.struct(F.col("rcstation").alias("station"), F.lit(0).alias("dp"), F.lit(0).cast("bigint").alias("dpn"),
                         F.lit(1).alias("rc"), F.col("num").alias("rcn")),
            )
        ).alias("e")
    ).select("e.*")
    return (
        ends.groupBy("station")
        .agg(
            F.sum("dp").cast("bigint").alias("dpsum"),
            F.sum("rc").cast("bigint").alias("rcsum"),
            F.sum("dpn").cast("bigint").alias("dpcount"),
            F.sum("rcn").cast("bigint").alias("rccount"),
        )
        .withColumn("pathnum", F.col("dpsum") + F.col("rcsum"))
        .withColumn("pathcount", F.col("dpcount") + F.col("rccount"))
    )


def distinct_stations(stations: DataFrame) -> DataFrame:
    """One row per station name (the list repeats some rows identically)."""
    return stations.dropDuplicates(["station"])


def _station_side(stations: DataFrame, prefix: str) -> DataFrame:
    return stations.select(
        F.col("station").alias(f"{prefix}station"),
        F.col("province").alias(f"{prefix}province"),
        F.col("count").alias(f"{prefix}count"),
        F.col("lat").alias(f"{prefix}lat"),
        F.col("lon").alias(f"{prefix}lon"),
    )


def _join_both_ends(
    trips: DataFrame, dp: DataFrame, rc: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Trips joined to their departure and their arrival station. A list too
    long to broadcast is shuffled, with the trips of a hub spread over tasks."""
    if fits_broadcast(dp, max_rows):
        return trips.join(F.broadcast(dp), "dpstation").join(F.broadcast(rc), "rcstation")
    left = salted_lookup_join(trips, dp, ["dpstation"], "inner", hot_rows)
    return salted_lookup_join(left, rc, ["rcstation"], "inner", hot_rows)


def attach_stations(trips: DataFrame, stations: DataFrame, **limits: int) -> DataFrame:
    """Trips with province, volume and coordinates of both end stations.

    Trips whose station names are not in the list drop out (inner joins).
    ``limits`` (max_rows, hot_rows) say when the list is no longer broadcast
    and when a station's trips are spread.
    """
    st = distinct_stations(stations)
    return _join_both_ends(trips, _station_side(st, "dp"), _station_side(st, "rc"), **limits)


def filter_station_suffix(traffic: DataFrame, suffix: str = STATION_SUFFIX) -> DataFrame:
    """Stations whose name ends with ``suffix`` (a trailing space does not end so)."""
    return traffic.filter(F.col("station").endswith(suffix))


def origin_route_totals(busy: DataFrame) -> DataFrame:
    """Per origin of the given routes: routes ``dpsum`` and their trips ``dpcount``."""
    return busy.groupBy(F.col("dpstation").alias("station")).agg(
        F.count(F.lit(1)).alias("dpsum"), F.sum("num").cast("bigint").alias("dpcount")
    )


def destination_route_totals(busy: DataFrame) -> DataFrame:
    """Per destination of the given routes: routes ``rcsum`` and their trips ``rccount``."""
    return busy.groupBy(F.col("rcstation").alias("station")).agg(
        F.count(F.lit(1)).alias("rcsum"), F.sum("num").cast("bigint").alias("rccount")
    )


def outbound_trips(trips: DataFrame, stations: DataFrame, province: str = DEFAULT_PROVINCE) -> DataFrame:
    """Trips leaving a station of ``province``, with both end stations' attributes."""
    return attach_stations(trips, stations).filter(F.col("dpprovince") == province)


def inbound_trips(trips: DataFrame, stations: DataFrame, province: str = DEFAULT_PROVINCE) -> DataFrame:
    """Trips arriving at a station of ``province``, with both end stations' attributes."""
    return attach_stations(trips, stations).filter(F.col("rcprovince") == province)


def union_directions(outbound: DataFrame, inbound: DataFrame) -> DataFrame:
    """Bag union by column name; a trip inside the province appears twice."""
    return outbound.unionByName(inbound)


def member_trips(
    trips: DataFrame, members: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Trips, or ticket lines, of the passengers listed in ``members`` (an
    ``id`` column). With a list too long to broadcast, a frequent rider's many
    trips are spread by a salted semi-join."""
    ids = members.select("id").distinct()
    if fits_broadcast(ids, max_rows):
        found = trips.join(F.broadcast(ids), "id", "left_semi")
    else:
        found = salted_lookup_join(trips, ids, ["id"], "left_semi", hot_rows)
    return found.select(*trips.columns)


def component_routes(trips: DataFrame, members: DataFrame) -> DataFrame:
    """Route counts over the trips of one component's members."""
    return route_counts(member_trips(trips, members))


PROVINCE_TRIP_COLUMNS = TRIP_COLUMNS + (
    "dpprovince", "dpcount", "dplat", "dplon", "rcprovince", "rccount", "rclat", "rclon",
)


def trips_touching(trips: DataFrame, stations: DataFrame, province: str = DEFAULT_PROVINCE) -> DataFrame:
    """Trips between listed stations of which at least one lies in ``province``."""
    st = distinct_stations(stations).select("station", "province")
    placed = _join_both_ends(
        trips,
        st.withColumnsRenamed({"station": "dpstation", "province": "_dp"}),
        st.withColumnsRenamed({"station": "rcstation", "province": "_rc"}),
    )
    return placed.filter((F.col("_dp") == province) | (F.col("_rc") == province)).select(*trips.columns)


def province_trips(trips: DataFrame, stations: DataFrame, province: str = DEFAULT_PROVINCE) -> DataFrame:
    """Trips leaving or entering ``province``, each once.

    Trips equal in every column but the delivery file and line are one trip;
    the copy with the smallest (source_file, line_no) is kept. Only the
    extract's trip columns are shuffled; the stations' attributes, which
    follow from their names, are attached afterwards.
    """
    data_cols = [c for c in TRIP_COLUMNS if c not in ("source_file", "line_no")]
    first = (
        trips_touching(trips, stations, province)
        .groupBy(*data_cols)
        .agg(F.min(F.struct("source_file", "line_no")).alias("_first"))
        .select(*data_cols, "_first.*")
    )
    return attach_stations(first, stations).select(*PROVINCE_TRIP_COLUMNS)


def routes_by_component(tickets: DataFrame, components: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Route counts over the trips of each component's members (id, component),
    from ticket lines as delivered: the join brings each passenger's lines
    together, so repeated lines are dropped after it without another exchange."""
    lines = drop_incomplete(tickets).select("source_file", "line_no", *REQUIRED_FIELDS)
    placed = dedupe_tickets(salted_lookup_join(lines, components.select("id", "component"), ["id"], "inner", hot_rows))
    return placed.groupBy("component", "dpstation", "rcstation").agg(F.count(F.lit(1)).alias("num"))


def unlisted_stations(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Names on trips that the station list lacks, with their traffic and
    ``listed_name``, the smallest listed name that differs in outer spaces only."""
    def bare(name: str) -> F.Column:
        return F.btrim(F.col(name), F.lit(OUTER_SPACES))

    listed = stations.groupBy(bare("station").alias("_bare")).agg(F.min("station").alias("listed_name"))
    missing = station_traffic(trips).join(stations.select("station"), "station", "left_anti")
    return missing.withColumn("_bare", bare("station")).join(listed, "_bare", "left").drop("_bare")


def trips_by_sex_province(province_extract: DataFrame) -> DataFrame:
    """Trips per sex and departure province (end 'dp') and per sex and arrival
    province (end 'rc'), in one aggregation."""
    ends = province_extract.select(
        "sex",
        F.explode(
            F.array(
                F.struct(F.lit("dp").alias("end"), F.col("dpprovince").alias("province")),
                F.struct(F.lit("rc").alias("end"), F.col("rcprovince").alias("province")),
            )
        ).alias("e"),
    )
    return (
        ends.groupBy(F.col("e.end").alias("end"), F.col("e.province").alias("province"), "sex")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def province_flows(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Trips and distinct passengers per ordered (dpprovince, rcprovince)."""
    st = distinct_stations(stations).select("station", "province")
    flows = _join_both_ends(
        trips.select("id", "dpstation", "rcstation"),
        st.withColumnsRenamed({"station": "dpstation", "province": "dpprovince"}),
        st.withColumnsRenamed({"station": "rcstation", "province": "rcprovince"}),
    )
    # Distinct passengers per pair: pre-aggregate to (pair, id) so the count
    # distinct is a plain count over a much smaller input.
    per_id = flows.groupBy("dpprovince", "rcprovince", "id").agg(F.count(F.lit(1)).alias("t"))
    return per_id.groupBy("dpprovince", "rcprovince").agg(
        F.sum("t").cast("bigint").alias("trips"), F.count(F.lit(1)).alias("passengers")
    )
