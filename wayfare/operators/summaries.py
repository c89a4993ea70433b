"""Distinct passengers of any run of months, from small summaries stored per delivery file.

A summary is a sketch of the passenger ids on the clean trips that one file has
in one month. Sketches merge without counting a passenger twice, so every
period is answered from them alone. Trips are cleaned within a file; a new
file therefore never changes the summaries of others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.operators.cleaning import clean_trips
from wayfare.operators.joins import maybe_broadcast
from wayfare.runtime import is_directory

#: Sketches of 2**16 registers, with a standard error of about 0.4%.
SKETCH_BITS = 16
SCHEMA = "province string, year int, month int, passengers binary, source_file string"


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(path) if is_directory(spark, path) else spark.createDataFrame([], SCHEMA)


def add_summaries(tickets: DataFrame, path: str) -> None:
    """Stores the summaries of those delivery files in ``tickets`` that have none yet."""
    known = read_summaries(tickets.sparkSession, path).select("source_file").distinct()
    trips = clean_trips(tickets.join(maybe_broadcast(known), "source_file", "left_anti"))
    months = trips.groupBy("source_file", "province", F.year("trip_date").alias("year"), F.month("trip_date").alias("month"))
    sketches = months.agg(F.hll_sketch_agg("id", SKETCH_BITS).alias("passengers"))
    # Files without a dated trip keep a row too, so that they count as known.
    sketches.select("province", "year", "month", "passengers", "source_file").write.mode("append").parquet(path)


def passengers_by_period(summaries: DataFrame, year: int) -> DataFrame:
    """Estimated distinct passengers of each run of months in ``year``, per
    province and, with a null province, for all trips together."""
    months = summaries.filter(F.col("year") == year)
    every = months.unionByName(months.withColumn("province", F.lit(None).cast("string")))
    merged = every.groupBy("province", "month").agg(F.hll_union_agg("passengers").alias("passengers"))
    numbers = F.sequence(F.lit(1), F.lit(12))
    within = merged.select(
        "province", "passengers", F.explode(F.sequence(F.lit(1), F.col("month"))).alias("from_month"), "month"
    ).select("province", "passengers", "from_month", F.explode(F.sequence(F.col("month"), F.lit(12))).alias("to_month"))
    found = within.groupBy("province", "from_month", "to_month").agg(F.hll_sketch_estimate(F.hll_union_agg("passengers")).alias("n"))
    provinces = months.select("province").distinct().unionByName(summaries.sparkSession.createDataFrame([(None,)], "province string"))
    periods = provinces.withColumn("from_month", F.explode(numbers)).withColumn("to_month", F.explode(F.sequence("from_month", F.lit(12))))
    same = [periods["province"].eqNullSafe(found["province"]), periods["from_month"] == found["from_month"], periods["to_month"] == found["to_month"]]
    return periods.join(found, same, "left").select(periods["*"], F.coalesce("n", F.lit(0)).cast("bigint").alias("passengers"))
