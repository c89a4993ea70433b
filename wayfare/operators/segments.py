"""Passenger segmentation: standardized behaviour features and k-means.

The model is a Spark ML pipeline (assembler, scaler, k-means), so fitting is
distributed: the scaler's means and deviations and each k-means round are
aggregations, and only the k centres travel to the driver. The fitted
pipeline is saved and reloaded as one artifact, so scoring new passengers
never refits.

k-means depends on the order and partitioning of its input. Inputs are
partitioned by a hash of the id and sorted before fitting, so a given table and
configuration always give the same model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.operators.joins import maybe_broadcast

FEATURES = ("age", "freq", "maxd", "mind", "wpercent", "mnum")
DEFAULT_K = 3
DEFAULT_SEED = 4603
ELBOW_KS = tuple(range(2, 11))
MALE = "男"


def _complete(features: DataFrame) -> F.Column:
    cond = F.lit(True)
    for c in FEATURES:
        cond = cond & F.col(c).isNotNull()
    return cond


def null_feature_rows(features: DataFrame) -> int:
    """Rows left out of segmentation because a feature is null."""
    return features.filter(~_complete(features)).count()


def model_input(features: DataFrame, partitions: int | None = None) -> DataFrame:
    """Rows with all six features as doubles, in a fixed id order."""
    parts = partitions or int(features.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    typed = features.filter(_complete(features)).select(
        "id", *[c for c in features.columns if c not in FEATURES and c != "id"],
        *[F.col(c).cast("double").alias(c) for c in FEATURES],
    )
    return typed.repartition(parts, "id").sortWithinPartitions("id")


def _stages(k: int | None, seed: int) -> list:
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="z", withMean=True, withStd=True),
    ]
    if k is not None:
        stages.append(KMeans(k=k, seed=seed, featuresCol="z", predictionCol="prediction"))
    return stages


def fit_scaler(rows: DataFrame) -> PipelineModel:
    """Fit the assembler and the z-score scaler (sample standard deviation)."""
    return Pipeline(stages=_stages(None, DEFAULT_SEED)).fit(rows)


def z_columns(scaled: DataFrame) -> DataFrame:
    """Split the z vector into z_age ... z_mnum."""
    arr = vector_to_array("z")
    return scaled.select("id", *[arr[i].alias(f"z_{c}") for i, c in enumerate(FEATURES)])


def standardized_features(features: DataFrame) -> tuple[DataFrame, PipelineModel]:
    """Z-scores of the six features and the fitted scaler pipeline."""
    rows = model_input(features)
    model = fit_scaler(rows)
    return z_columns(model.transform(rows)), model


def fit_segments(features: DataFrame, k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> PipelineModel:
    """Fit assembler, scaler and k-means as one pipeline."""
    rows = model_input(features).persist()
    try:
        return Pipeline(stages=_stages(k, seed)).fit(rows)
    finally:
        rows.unpersist()


def assign_segments(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Every passenger with complete features, with its unscaled features, its
    z vector and ``prediction``, the index of the nearest centre."""
    out = model.transform(model_input(features))
    return out.withColumn("prediction", F.col("prediction").cast("int"))


def segment_table(assigned: DataFrame) -> DataFrame:
    return assigned.select("id", *FEATURES, "prediction")


def kmeans_model(model: PipelineModel):
    return model.stages[-1]


def cluster_centers(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """The k centres in z units, one row per cluster index."""
    centres = kmeans_model(model).clusterCenters()
    rows = [(i, *[float(x) for x in c]) for i, c in enumerate(centres)]
    schema = "prediction int, " + ", ".join(f"c_{c} double" for c in FEATURES)
    return spark.createDataFrame(rows, schema)


def cluster_sizes(assigned: DataFrame) -> DataFrame:
    return assigned.groupBy("prediction").agg(F.count(F.lit(1)).alias("passengers"))


def cluster_cost(assigned: DataFrame, centers: DataFrame) -> DataFrame:
    """Sum of squared Euclidean distances from each z vector to its centre,
    recomputed against the k centres (a k-row table, broadcast)."""
    arr = vector_to_array("z")
    pts = assigned.select("prediction", *[arr[i].alias(f"z_{c}") for i, c in enumerate(FEATURES)])
    joined = pts.join(maybe_broadcast(centers), "prediction")
    sq = sum((F.col(f"z_{c}") - F.col(f"c_{c}")) ** 2 for c in FEATURES)
    return joined.agg(F.coalesce(F.sum(sq), F.lit(0.0)).alias("cost"))


def kmeans_elbow(features: DataFrame, ks=ELBOW_KS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Training cost for each k, on one scaled and cached input."""
    rows = model_input(features)
    scaled = fit_scaler(rows).transform(rows).select("id", "z").persist()
    try:
        costs = [
            (int(k), float(KMeans(k=int(k), seed=seed, featuresCol="z").fit(scaled).summary.trainingCost))
            for k in ks
        ]
    finally:
        scaled.unpersist()
    return features.sparkSession.createDataFrame(costs, "k int, cost double")


def segment_profiles(assigned: DataFrame) -> DataFrame:
    """Per segment: passengers, mean unscaled features and the share of male
    passengers (a null sex counts as not male)."""
    return assigned.groupBy("prediction").agg(
        F.count(F.lit(1)).alias("passengers"),
        *[F.avg(c).alias(f"mean_{c}") for c in FEATURES],
        (F.count_if(F.col("sex") == MALE) / F.count(F.lit(1))).alias("male_share"),
    )


def save_model(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def score_with_model(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Assign passengers with a saved pipeline, without refitting."""
    return assign_segments(model, features).select("id", "prediction")
