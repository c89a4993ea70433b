"""Descriptive statistics of tickets and trips.

Each report is one aggregation. Several measures of one table are computed in
a single pass (the null profile scans the tickets once for all twelve
columns).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.functions.names import names_valid

AGE_LO, AGE_HI = 1, 100


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column with its number of nulls, from one scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return counts.unpivot([], df.columns, "column_name", "nulls").select(
        "column_name", F.col("nulls").cast("bigint")
    )


def describe_column(df: DataFrame, column: str) -> DataFrame:
    """Non-null count, mean, sample standard deviation, min and max."""
    c = F.col(column)
    return df.agg(
        F.count(c).alias("count"),
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("stddev"),
        F.min(c).alias("min"),
        F.max(c).alias("max"),
    )


def age_summary(trips: DataFrame) -> DataFrame:
    return describe_column(trips, "age")


def age_outlier_count(trips: DataFrame, lo: int = AGE_LO, hi: int = AGE_HI) -> DataFrame:
    """Trips with an age outside [lo, hi] and trips inside it; null ages count in neither."""
    age = F.col("age")
    return trips.agg(
        F.count_if((age < lo) | (age > hi)).alias("outliers"),
        F.count_if(age.between(lo, hi)).alias("kept"),
    )


def filter_valid_age(df: DataFrame, lo: int = AGE_LO, hi: int = AGE_HI) -> DataFrame:
    """Rows with lo <= age <= hi; null ages are dropped too."""
    return df.filter(F.col("age").between(lo, hi))


def distinct_passenger_count(trips: DataFrame) -> DataFrame:
    return trips.agg(F.count_distinct("id").alias("passengers"))


def passenger_variants(trips: DataFrame, only_id: int | None = None) -> DataFrame:
    """Distinct (id, age, sex) of ids whose trips disagree; with ``only_id``,
    every combination of that id."""
    combos = trips.select("id", "age", "sex").distinct()
    if only_id is not None:
        return combos.filter(F.col("id") == only_id)
    # After the distinct an id has one row per recorded combination, a
    # handful, so counting them per id is cheap even for frequent riders.
    multi = combos.groupBy("id").count().filter(F.col("count") >= 2).select("id")
    return combos.join(multi, "id", "left_semi").select("id", "age", "sex")


def _count_by(trips: DataFrame, key: str) -> DataFrame:
    return trips.groupBy(key).agg(F.count(F.lit(1)).alias("trips"))


def trips_by_month(trips: DataFrame) -> DataFrame:
    return _count_by(trips, "month")


def trips_by_weekday(trips: DataFrame) -> DataFrame:
    return _count_by(trips, "weekday")


def trips_by_hour(trips: DataFrame) -> DataFrame:
    return _count_by(trips, "hour")


def station_name_validity(trips: DataFrame) -> DataFrame:
    """Trips whose two station names both hold a CJK character, and the rest."""
    return trips.groupBy(names_valid().alias("names_valid")).agg(F.count(F.lit(1)).alias("trips"))


def passengers_by_province(trips: DataFrame) -> DataFrame:
    """Exact trips and distinct passengers per delivery province.

    Distinct ids are counted after a (province, id) pre-aggregation, so the
    second aggregation only counts rows.
    """
    per_id = trips.groupBy("province", "id").agg(F.count(F.lit(1)).alias("_t"))
    return per_id.groupBy("province").agg(
        F.sum("_t").cast("bigint").alias("trips"), F.count(F.lit(1)).alias("passengers")
    )


def station_hourly_load(trips: DataFrame) -> DataFrame:
    """Trips leaving each station in each hour of the day (hours 0..23), over
    all dates: the daily departure profile of a station."""
    return (
        trips.filter(F.col("hour").between(0, 23))
        .groupBy("dpstation", "hour")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def approx_distinct_passengers(trips: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog estimate of distinct ids, per province and overall (null province).

    One sketch per province is built with partial aggregation; the overall
    row is a rollup of the same grouping.
    """
    return (
        trips.rollup("province")
        .agg(F.approx_count_distinct("id", rsd).alias("passengers"), F.grouping("province").alias("_g"))
        .select(F.when(F.col("_g") == 0, F.col("province")).alias("province"), F.col("passengers").cast("bigint"))
    )


def approx_age_quantiles(
    trips: DataFrame, qs: tuple[float, ...] = (0.25, 0.5, 0.75), rank_error: float = 0.01,
    lo: int = AGE_LO, hi: int = AGE_HI,
) -> DataFrame:
    """Quartiles of valid ages from a mergeable quantile sketch.

    The sketch's relative rank error is 1 / accuracy; accuracy is set ten times
    tighter than ``rank_error`` requires.
    """
    accuracy = max(100, int(round(10 / rank_error)))
    valid = filter_valid_age(trips, lo, hi)
    q = valid.agg(F.percentile_approx("age", list(qs), accuracy).alias("a"))
    qarr = F.array(*[F.lit(float(x)) for x in qs])
    rows = F.transform(qarr, lambda x, i: F.struct(x.alias("q"), F.col("a")[i].cast("int").alias("age")))
    return q.select(F.explode(rows).alias("r")).select("r.q", "r.age")
