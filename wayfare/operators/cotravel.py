"""Co-travel: departures, their codes, and the passengers who share them.

A departure is a route (dpstation, rcstation) at a date and hour
(``departure_ts``). Two passengers are companions once for every departure
they both hold a ticket on.

Pair counting is a self-join of (departure, passenger) on the departure. A
departure with s passengers yields s (s - 1) / 2 pairs, so a hot departure
would otherwise land in one join task. Departures larger than ``chunk``
members are split: each member gets a bucket b = hash(id) mod B, and a pair
meets in exactly one (bucket of the smaller side, bucket of the larger side)
cell of a B x B grid, so the work of one hot departure spreads over B^2 tasks
while small departures (B = 1) join as they are. Pairs are counted with a
partial aggregation, thresholded, and only then mirrored.

Repeated ticket lines and the passengers of a departure both share a date and
hour. Tickets partitioned by that alone are therefore exchanged once for both;
later steps only exchange the number of a departure and the passenger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfare.functions import calendar as cal
from wayfare.operators.cleaning import TRIP_COLUMNS, dedupe_tickets, drop_incomplete
from wayfare.operators.joins import HOT_KEY_ROWS, salted_lookup_join
from wayfare.operators.ranking import global_rank, top_n
from wayfare.runtime import partitioned, written

DEPARTURE_KEY = ("dpstation", "rcstation", "departure_ts")
SLOT_KEY = ("dpstation", "rcstation", "hour")

# Members of one departure that one join cell handles before the departure is split.
DEFAULT_CHUNK = 1024


def with_departure(trips: DataFrame) -> DataFrame:
    """Trips with ``departure_ts``; trips without a valid date and hour are left out."""
    return trips.filter(cal.has_departure("trip_date", "hour")).withColumn(
        "departure_ts", cal.departure_ts("trip_date", "hour")
    )


def _by_time(dated: DataFrame) -> DataFrame:
    return partitioned(dated, "departure_ts")


def passengers_of_departures(tickets: DataFrame) -> DataFrame:
    """The departure and passenger of each clean trip that has a departure, from
    ticket lines as delivered. Those of one date and hour are in one partition."""
    lines = drop_incomplete(tickets).withColumns({"trip_date": cal.repaired_date("dpdate"), "hour": cal.hour_of("dptime")})
    # Lines that repeat each other have one date and time, so those without a departure can go first.
    kept = dedupe_tickets(_by_time(with_departure(lines)), "departure_ts")
    return kept.select(*DEPARTURE_KEY, "id")


def departure_loads(trips: DataFrame) -> DataFrame:
    """Trip rows per departure."""
    return with_departure(trips).groupBy(*DEPARTURE_KEY).agg(F.count(F.lit(1)).alias("num"))


def top_departures(trips: DataFrame, n: int | None = 20) -> DataFrame:
    return top_n(departure_loads(trips), [F.desc("num"), *DEPARTURE_KEY], n)


def departure_codes(loads: DataFrame) -> DataFrame:
    """A dense code 0..D-1 per departure, from a range-partitioned sort and
    per-partition offsets; no label list is built on the driver."""
    ranked = global_rank(loads, list(DEPARTURE_KEY), "_rank")
    return ranked.select(*DEPARTURE_KEY, "num", (F.col("_rank") - 1).cast("bigint").alias("code"))


def coded_trips(trips: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Trips with a departure, tagged with its departure's code."""
    # Written once: the codes and the tagging both read the dated trips.
    dated = written(with_departure(trips), "dated_trips")
    codes = departure_codes(dated.groupBy(*DEPARTURE_KEY).agg(F.count(F.lit(1)).alias("num")))
    # A hub departure holds many trips and one code row: a salted lookup.
    tagged = salted_lookup_join(dated, codes.drop("num"), list(DEPARTURE_KEY), "inner", hot_rows)
    return tagged.select(*TRIP_COLUMNS, "departure_ts", "code")


def _salted_pairs(
    members: DataFrame, key: list[str], weight: str | None, chunk: int, hot_rows: int = HOT_KEY_ROWS,
    lead: str | None = None, min_groups: int = 1,
) -> DataFrame:
    """Unordered pairs (id1 < id2) of members sharing a group of ``key``.

    ``members`` has one row per (key, id), optionally with a weight; the
    result has one row per pair and group, with ``w`` the product of the two
    weights (1 without weights). Only when some group exceeds ``chunk`` (or
    ``hot_rows``) are groups split into bucket grids.
    ``lead`` names a boolean column that at least one of a pair must have set.
    Members who share fewer than ``min_groups`` groups with anyone are left out.
    """
    chunk = min(chunk, hot_rows)
    group = Window.partitionBy(*key)
    # Members alone in their group pair with nobody. The others go on with the
    # number of their group, which is much shorter than its station names.
    shared = members.withColumn("_size", F.count(F.lit(1)).over(group)).filter(F.col("_size") > 1)
    numbered = shared.withColumn("_row", F.monotonically_increasing_id()).withColumn("_group", F.min("_row").over(group))
    narrow = numbered.select("_group", "_size", "id", *[c for c in (weight, lead) if c])
    if min_groups > 1:
        groups = F.count(F.lit(1)).over(Window.partitionBy("id"))
        narrow = partitioned(narrow, "id").withColumn("_groups", groups).filter(F.col("_groups") >= min_groups).drop("_groups")
    sized = written(narrow, "members")
    largest = sized.agg(F.max("_size")).first()[0] or 0
    w1 = [F.col(weight).alias("w1")] if weight else []
    w2 = [F.col(weight).alias("w2")] if weight else []
    if lead:
        w2.append(F.col(lead).alias("_lead2"))
    if largest <= chunk:
        # No group needs splitting: a plain self-join on the group.
        left = (sized.filter(lead) if lead else sized).select("_group", F.col("id").alias("id1"), *w1)
        right = sized.select("_group", F.col("id").alias("id2"), *w2)
        cell = ["_group"]
    else:
        nb = F.ceil(F.col("_size") / F.lit(chunk)).cast("int")
        tagged = sized.withColumn("_nb", nb).withColumn("_b", F.pmod(F.xxhash64("id"), F.col("_nb")).cast("int"))
        cells = F.explode(F.sequence(F.lit(0), F.col("_nb") - 1))
        left = (tagged.filter(lead) if lead else tagged).select("_group", F.col("_b").alias("_bl"), cells.alias("_br"), F.col("id").alias("id1"), *w1)
        right = tagged.select("_group", cells.alias("_bl"), F.col("_b").alias("_br"), F.col("id").alias("id2"), *w2)
        cell = ["_group", "_bl", "_br"]
    joined = partitioned(left, *cell).join(partitioned(right, *cell), cell)
    prod = (F.col("w1") * F.col("w2")) if weight else F.lit(1)
    once = F.col("id1") < F.col("id2")
    if lead:
        # Where only one side leads, the pair comes up once, in either order.
        once = once | ~F.col("_lead2")
    return joined.filter(once).select(
        F.least("id1", "id2").alias("id1"), F.greatest("id1", "id2").alias("id2"), prod.cast("bigint").alias("w")
    )


def _mirror(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        F.explode(
            F.array(
                F.struct(F.col("id1").alias("id1"), F.col("id2").alias("id2")),
                F.struct(F.col("id2").alias("id1"), F.col("id1").alias("id2")),
            )
        ).alias("p"),
        "num",
    ).select("p.id1", "p.id2", "num")


def cotravel_pairs(
    trips: DataFrame, min_shared: int = 2, chunk: int = DEFAULT_CHUNK, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Ordered pairs of different passengers with ``num``, the number of
    distinct departures both hold a ticket on, for num >= min_shared. Both
    orders appear with equal num. ``trips`` may also be the rows of
    ``passengers_of_departures``, which are not exchanged again."""
    if "departure_ts" not in trips.columns:
        trips = _by_time(with_departure(trips).select(*DEPARTURE_KEY, "id"))
    members = trips.select(*DEPARTURE_KEY, "id").distinct()
    # A passenger who shares fewer departures than min_shared cannot reach it with anyone.
    pairs = _salted_pairs(members, list(DEPARTURE_KEY), None, chunk, hot_rows, min_groups=min_shared)
    counted = pairs.groupBy("id1", "id2").agg(F.count(F.lit(1)).alias("num")).filter(F.col("num") >= min_shared)
    return _mirror(counted)


def cotravel_pairs_as_recorded(trips: DataFrame, more_than: int = 1, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Pairs counted the way the original pair list was: a slot is a route and
    hour of day regardless of date, and ``num`` counts every matched pair of
    ticket rows (two rows each give 4). Pairs with num > more_than, both orders.

    Two passengers with one trip each match once at most, so unless that is
    enough, only pairs with a passenger of several trips are joined."""
    passenger = Window.partitionBy("id")
    timed = trips.filter(F.col("hour").between(0, 23)).select(*SLOT_KEY, "id", (F.count(F.lit(1)).over(passenger) > 1).alias("_again"))
    slots = timed.groupBy(*SLOT_KEY, "id", "_again").agg(F.count(F.lit(1)).alias("_rows"))
    lead = "_again" if more_than >= 1 else None
    pairs = _salted_pairs(slots, list(SLOT_KEY), "_rows", chunk, lead=lead)
    # Few pairs come up twice in one task: counting them before the exchange would only fill its memory.
    pairs = pairs.repartition("id1", "id2")
    counted = pairs.groupBy("id1", "id2").agg(F.sum("w").cast("bigint").alias("num")).filter(
        F.col("num") > more_than
    )
    return _mirror(counted)


def top_pairs(pairs: DataFrame, n: int | None = 20) -> DataFrame:
    return top_n(pairs, [F.desc("num"), "id1", "id2"], n)


def cotravel_edges(trips: DataFrame, min_shared: int = 3, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """The co-travel network's edge list: pairs sharing at least ``min_shared``
    departures, both directions, as (src, dst, num)."""
    return cotravel_pairs(trips, min_shared, chunk).withColumnsRenamed({"id1": "src", "id2": "dst"})
