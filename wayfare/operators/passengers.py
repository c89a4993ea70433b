"""Passengers: first records, demographic counts, travel behaviour features and
the reconciliation with the passenger register.

Per-passenger measures are aggregations by id with map-side partial
aggregation, so a frequent rider with thousands of tickets costs one partial
row per task. The behaviour features are computed in one fused two-level
aggregation: first per (id, travel date, month), then per id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfare.functions import calendar as cal
from wayfare.functions.arith import round_ratio

AGE_GROUP_SPLITS = tuple(range(0, 101, 10))
WEEKEND_DAYS = (0, 6)


def _first_record() -> F.Column:
    # The smallest (source_file, line_no) carries its own age and sex along.
    return F.min(F.struct("source_file", "line_no", "age", "sex"))


def first_record_passengers(trips: DataFrame) -> DataFrame:
    """One row per id with age and sex of its first trip record in delivery
    order (source_file, then line_no), nulls included."""
    return trips.groupBy("id").agg(_first_record().alias("f")).select("id", "f.age", "f.sex")


def bucketize_age(passengers: DataFrame, splits: Sequence[int] = AGE_GROUP_SPLITS) -> DataFrame:
    """Add ``agegroup``: the index of the split interval holding ``age``, as a
    double. Intervals are closed on the left, the last also on the right; ages
    outside the splits go to one extra group, nulls stay null."""
    age = F.col("age")
    lo, hi = splits[0], splits[-1]
    group = F.when(age.isNull(), F.lit(None).cast("double"))
    for i in range(len(splits) - 1):
        upper = age <= splits[i + 1] if i == len(splits) - 2 else age < splits[i + 1]
        group = group.when((age >= splits[i]) & upper, F.lit(float(i)))
    group = group.when((age < lo) | (age > hi), F.lit(float(len(splits) - 1)))
    return passengers.withColumn("agegroup", group)


def passengers_by_age_group(passengers: DataFrame) -> DataFrame:
    return bucketize_age(passengers).groupBy("agegroup").agg(F.count(F.lit(1)).alias("passengers"))


def passengers_by_sex(passengers: DataFrame) -> DataFrame:
    return passengers.groupBy("sex").agg(F.count(F.lit(1)).alias("passengers"))


def passenger_travel_days(trips: DataFrame, base: str = cal.DEFAULT_BASE_DATE) -> DataFrame:
    """Distinct (id, trip_date) with the day's offset ``recency`` from ``base``."""
    return (
        trips.filter(F.col("trip_date").isNotNull())
        .select("id", "trip_date")
        .distinct()
        .withColumn("recency", cal.day_offset("trip_date", base))
    )


def _frequency(counts: F.Column, maxd: F.Column, mind: F.Column) -> F.Column:
    # Days per span, kept as delivered: no +1 on the span, and 0 for one day.
    return F.coalesce(round_ratio(counts, maxd - mind, 5), F.lit(0.0))


def travel_frequency(travel_days: DataFrame) -> DataFrame:
    """Per id: distinct days, last and first offsets, and days per span."""
    return (
        travel_days.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("counts"),
            F.max("recency").alias("maxd"),
            F.min("recency").alias("mind"),
        )
        .withColumn("freq", _frequency(F.col("counts"), F.col("maxd"), F.col("mind")))
    )


def weekend_share(trips: DataFrame) -> DataFrame:
    """Per id: share of trip rows on Saturday or Sunday, to two decimals."""
    return trips.groupBy("id").agg(
        round_ratio(F.count_if(F.col("weekday").isin(*WEEKEND_DAYS)), F.count(F.lit(1)), 2).alias("wpercent")
    )


def active_months(trips: DataFrame) -> DataFrame:
    """Per id: distinct month values of its trips, raw months included."""
    per_month = trips.groupBy("id", "month").agg(F.count(F.lit(1)).alias("_n"))
    return per_month.groupBy("id").agg(F.count(F.lit(1)).alias("mnum"))


def passenger_features(trips: DataFrame, base: str = cal.DEFAULT_BASE_DATE) -> DataFrame:
    """Per passenger with at least one dated trip: age and sex of the first
    record, freq, maxd, mind, wpercent and mnum, from one fused aggregation."""
    weekend = F.col("weekday").isin(*WEEKEND_DAYS)
    daily = trips.groupBy("id", "trip_date", "month").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(weekend).alias("_w"),
        _first_record().alias("_f"),
    )
    # Months take at most ~200 raw values, so the per-id set is bounded.
    per_id = daily.groupBy("id").agg(
        F.count("trip_date").alias("counts"),
        F.max("trip_date").alias("_last"),
        F.min("trip_date").alias("_firstday"),
        F.sum("_n").alias("_n"),
        F.sum("_w").alias("_w"),
        F.size(F.collect_set("month")).cast("bigint").alias("mnum"),
        F.min("_f").alias("_f"),
    )
    return (
        per_id.filter(F.col("counts") > 0)
        .withColumn("maxd", cal.day_offset("_last", base))
        .withColumn("mind", cal.day_offset("_firstday", base))
        .select(
            "id",
            F.col("_f.age").alias("age"),
            F.col("_f.sex").alias("sex"),
            _frequency(F.col("counts"), F.col("maxd"), F.col("mind")).alias("freq"),
            "maxd",
            "mind",
            round_ratio(F.col("_w"), F.col("_n"), 2).alias("wpercent"),
            "mnum",
        )
    )


def roster_reconciliation(roster: DataFrame, trips: DataFrame) -> DataFrame:
    """Register against travel, one row per id in either.

    roster_rows and roster_variants count the id's register rows and distinct
    (age, sex) pairs; trips counts its clean trips; matches_first says whether
    some register row agrees with its first trip record (null if either side
    is missing).
    """
    first = trips.groupBy("id").agg(_first_record().alias("f"), F.count(F.lit(1)).alias("trips")).select(
        "id", F.col("f.age").alias("fage"), F.col("f.sex").alias("fsex"), "trips"
    )
    variants = roster.groupBy("id", "age", "sex").agg(F.count(F.lit(1)).alias("_rows"))
    matched = variants.join(first.select("id", "fage", "fsex"), "id", "left").withColumn(
        "_match", F.col("age").eqNullSafe(F.col("fage")) & F.col("sex").eqNullSafe(F.col("fsex"))
    )
    reg = matched.groupBy("id").agg(
        F.sum("_rows").cast("bigint").alias("roster_rows"),
        F.count(F.lit(1)).alias("roster_variants"),
        F.max(F.col("_match").cast("int")).alias("_any"),
    )
    both = reg.join(first, "id", "full")
    return both.select(
        "id",
        F.coalesce("roster_rows", F.lit(0)).cast("bigint").alias("roster_rows"),
        F.coalesce("roster_variants", F.lit(0)).cast("bigint").alias("roster_variants"),
        F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
        F.when(F.col("roster_rows").isNotNull() & F.col("trips").isNotNull(), F.col("_any") == 1).alias("matches_first"),
    )


def trip_links(trips: DataFrame) -> DataFrame:
    """Each dated trip with the same passenger's next one, the days between
    them, and whether the next one returns, goes on from the arrival station
    or starts elsewhere. The last trip of a passenger has nulls.

    Copies of a trip in several files are one trip, so a passenger's rows are
    bounded by the departures that one person can take.
    """
    order = ("trip_date", "dptime", "dpstation", "rcstation")
    taken = trips.filter(cal.has_departure("trip_date", "hour")).select("id", *order).distinct()
    following = Window.partitionBy("id").orderBy(*order)
    names = ("next_date", "next_dptime", "next_dpstation", "next_rcstation")
    linked = taken.select("*", *(F.lead(c).over(following).alias(n) for c, n in zip(order, names, strict=True)))
    stays = F.col("next_dpstation") == F.col("rcstation")
    link = (
        F.when(stays & (F.col("next_rcstation") == F.col("dpstation")), "return")
        .when(stays, "onward")
        .when(F.col("next_date").isNotNull(), "elsewhere")
    )
    return linked.select("*", F.datediff("next_date", "trip_date").alias("days"), link.alias("link"))
