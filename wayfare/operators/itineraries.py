"""Usual itineraries: sequences of routes that many passengers travel in the same order.

Sequences grow by one route at a time, and only those that enough passengers
follow grow further. For each passenger and sequence only the earliest place
where it can end is kept: whatever follows a later one follows it too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfare.operators.joins import maybe_broadcast
from wayfare.runtime import written

ORDER = ("trip_date", "dptime", "dpstation", "rcstation")


def frequent_itineraries(links: DataFrame, min_share: float, min_passengers: int) -> DataFrame:
    """dpstations, rcstations and passengers of each sequence that at least
    ``min_passengers`` ids, and ``min_share`` of all, follow in ``links``
    (id and the columns of ``ORDER``), with other trips in between or not."""
    route = F.struct("dpstation", "rcstation")
    taken = written(links.select("id", route.alias("route"), F.row_number().over(Window.partitionBy("id").orderBy(*ORDER)).alias("at")), "taken")
    # The share as a decimal, so that 0.002 of 5000 is 10 and not a little more.
    least = taken.agg(F.greatest(F.ceil(F.count_distinct("id") * F.expr(f"{min_share!r}BD")), F.lit(min_passengers))).first()[0]
    counted = F.count_distinct("id").alias("passengers")
    common = taken.groupBy("route").agg(counted).filter(F.col("passengers") >= int(least))
    # Other routes are in no frequent sequence.
    trips = written(taken.join(maybe_broadcast(common.select("route")), "route", "left_semi"), "common_trips")
    ends = trips.groupBy("id", F.array("route").alias("routes")).agg(F.min("at").alias("end"))
    found = []
    while True:
        ends = written(ends, "sequence_ends")
        frequent = written(ends.groupBy("routes").agg(F.count(F.lit(1)).alias("passengers")).filter(F.col("passengers") >= int(least)), "sequences")
        if frequent.isEmpty() and found:
            break
        found.append(frequent)
        if frequent.isEmpty():
            break
        followed = ends.join(maybe_broadcast(frequent.select("routes")), "routes", "left_semi")
        longer = followed.join(trips, "id").filter(F.col("at") > F.col("end"))
        ends = longer.groupBy("id", F.concat("routes", F.array("route")).alias("routes")).agg(F.min("at").alias("end"))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out.select(F.col("routes.dpstation").alias("dpstations"), F.col("routes.rcstation").alias("rcstations"), "passengers")
