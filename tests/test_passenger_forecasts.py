import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from wayfare.operators import returning, summaries
from wayfare.plans import passengers
from wayfare.plans.inputs import trips
from wayfare.sources.tables import TICKET_SCHEMA, read_tickets


def test_periods_from_stored_summaries(spark, sf001, scratch):
    ids = defaultdict(set)
    for r in trips(spark, sf001).filter("year(trip_date) = 2020").select("id", "province", F.month("trip_date").alias("month")).distinct().collect():
        for province in (r.province, None):
            ids[province, r.month].add(r.id)
    tickets, path = read_tickets(spark, sf001), f"{scratch}/summaries"
    summaries.add_summaries(tickets.filter("source_file < '贵'"), path)
    before = summaries.read_summaries(spark, path).count()
    found = passengers.passengers_by_period(spark, sf001, summary_dir=path).collect()
    stored = summaries.read_summaries(spark, path).count()
    summaries.add_summaries(tickets, path)
    assert 0 < before < stored == summaries.read_summaries(spark, path).count()
    assert len(found) == 78 * len({p for p, _ in ids})
    for r in found:
        exact = len(set().union(*(ids[r.province, m] for m in range(r.from_month, r.to_month + 1))))
        assert abs(r.passengers - exact) <= (1 if exact < 100 else 0.02 * exact)


def test_periods_without_trips(spark, scratch):
    summaries.add_summaries(spark.createDataFrame([], TICKET_SCHEMA), f"{scratch}/none")
    rows = summaries.passengers_by_period(summaries.read_summaries(spark, f"{scratch}/none"), 2020).collect()
    assert len(rows) == 78 and {tuple(r)[::3] for r in rows} == {(None, 0)}


def test_who_returns(spark, sf001, scratch):
    cut, days = dt.date(2020, 9, 30), 92
    found = {r.id: (r.returned, r.score) for r in passengers.returning_passengers(spark, sf001, out_dir=scratch).collect()}
    dated = trips(spark, sf001).filter("trip_date is not null").select("id", "trip_date")
    last = defaultdict(set)
    for r in dated.collect():
        last[r.id].add(r.trip_date)
    expected = {i: any(0 < (d - cut).days <= days for d in seen) for i, seen in last.items() if min(seen) <= cut}
    assert {i: r for i, (r, _) in found.items()} == expected
    assert all(0 <= s <= 1 for _, s in found.values())
    share = float(spark.read.option("header", True).csv(f"{scratch}/ordered_share").first()[0])
    came, stayed = ([s for r, s in found.values() if r == returned] for returned in (True, False))
    pairs = sum((a > b) + (a == b) / 2 for a in came for b in stayed) / (len(came) * len(stayed))
    assert abs(share - pairs) < 1e-6 and share >= 0.58
    # Later trips shape no score.
    known = dated.filter(F.col("trip_date") <= F.lit(cut))
    again = returning.returning_passengers(known, cut, days, returning.fitted(known, cut, days)).collect()
    assert all(abs(r.score - found[r.id][1]) < 1e-9 and not r.returned for r in again) and len(again) == len(found)


def test_nobody_to_learn_from(spark):
    rows = spark.createDataFrame([(1, dt.date(2020, 9, 1)), (2, dt.date(2020, 10, 5))], "id bigint, trip_date date")
    model = returning.fitted(rows, dt.date(2020, 9, 30), 92)
    assert model is None
    assert [tuple(r) for r in returning.returning_passengers(rows, dt.date(2020, 9, 30), 92, model).collect()] == [(1, False, 0.5)]
