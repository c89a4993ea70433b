"""Who will travel again: a chance for every passenger, learned from earlier quarters.

What a passenger did until a day is described by a few numbers. The model
learns from how they looked one period before the day of prediction, when it is
already known who came back, and is then applied to how they look now. No later
trip is ever read for that.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECENT_DAYS = (14, 30, 92)
FEATURES = ("trips", "travel_days", "months", "since_last", "since_first", *(f"last_{d}" for d in RECENT_DAYS))


def behaviour(trips: DataFrame, day: dt.date) -> DataFrame:
    """One row for each id with a trip (id, trip_date) until ``day``, with ``FEATURES``; counts as logarithms."""
    ago = F.datediff(F.lit(day), "trip_date")
    days = trips.filter(F.col("trip_date") <= F.lit(day)).groupBy("id", "trip_date").agg(F.count(F.lit(1)).alias("n"))
    found = days.groupBy("id").agg(
        F.sum("n").alias("trips"), F.count(F.lit(1)).alias("travel_days"), F.count_distinct(F.trunc("trip_date", "month")).alias("months"),
        F.min(ago).alias("since_last"), F.max(ago).alias("since_first"), *(F.count_if(ago < d).alias(f"last_{d}") for d in RECENT_DAYS),
    )
    return found.select("id", *(F.log1p(F.col(c).cast("double")).alias(c) for c in FEATURES))


def with_returned(rows: DataFrame, trips: DataFrame, day: dt.date, days: int) -> DataFrame:
    """Adds whether the id of a row has a trip after ``day`` and at most ``days`` days after it."""
    later = trips.filter(F.col("trip_date").between(F.lit(day + dt.timedelta(days=1)), F.lit(day + dt.timedelta(days=days))))
    return rows.join(later.select("id", F.lit(True).alias("returned")).distinct(), "id", "left").withColumn("returned", F.coalesce("returned", F.lit(False)))


def fitted(trips: DataFrame, cut: dt.date, days: int) -> PipelineModel | None:
    """A model of who travels within ``days`` days, from trips until ``cut``;
    None if all of those passengers came back, or none."""
    earlier = cut - dt.timedelta(days=days)
    known = with_returned(behaviour(trips, earlier), trips, earlier, days).withColumn("label", F.col("returned").cast("double")).persist()
    try:
        if known.select("label").distinct().count() < 2:
            return None
        steps = [
            VectorAssembler(inputCols=list(FEATURES), outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features", withMean=True),
            LogisticRegression(regParam=0.001, maxIter=50),
        ]
        return Pipeline(stages=steps).fit(known)
    finally:
        known.unpersist()


def returning_passengers(trips: DataFrame, cut: dt.date, days: int, model: PipelineModel | None) -> DataFrame:
    """id, returned and score for each passenger with a trip until ``cut``.
    Without a model every score is one half."""
    rows = with_returned(behaviour(trips, cut), trips, cut, days)
    if model is None:
        return rows.select("id", "returned", F.lit(0.5).alias("score"))
    return model.transform(rows).select("id", "returned", vector_to_array("probability")[1].alias("score"))


def ordered_share(scored: DataFrame) -> DataFrame:
    """The share of pairs of a returned id and another in which the former has the higher score; ties count half."""
    labelled = scored.select(F.col("returned").cast("double").alias("label"), "score")
    share = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(labelled)
    return scored.sparkSession.createDataFrame([(share,)], "ordered_share double")
