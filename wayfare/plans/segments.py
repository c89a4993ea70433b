"""Segmentation jobs. Fitted models are saved under a fresh folder of the
shared checkpoint root unless a path is given.

The same tickets and settings always give the same model, so jobs that fit one
each agree. Jobs that take ``model_path`` use the model saved there instead and
fit nothing.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from wayfare.operators import segments as ops
from wayfare.plans.passengers import passenger_features
from wayfare.runtime import work_path, written
from wayfare.sources.sinks import write_csv, write_report_csv


def standardized_features(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Z-scores of the passenger features. The fitted scaler (means and
    deviations) is saved under ``model_dir``, with a one-row table
    ``dropped_rows`` counting passengers left out for a null feature."""
    folder = model_dir or work_path(spark, "standardized_features")
    features = written(passenger_features(spark, data_dir), "passenger_features")
    z, scaler = ops.standardized_features(features)
    ops.save_model(scaler, posixpath.join(folder, "scaler"))
    dropped = spark.createDataFrame([(ops.null_feature_rows(features),)], "dropped_rows bigint")
    write_report_csv(dropped, posixpath.join(folder, "dropped_rows"), mode="overwrite")
    return z


def kmeans_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.kmeans_elbow(written(passenger_features(spark, data_dir), "passenger_features"))


def fitted_segments(spark: SparkSession, data_dir: str, model_dir: str | None = None):
    """Fit, save and apply the segmentation; returns (assigned rows, model, model path)."""
    # Fitting and assigning both read the features: compute them once.
    features = written(passenger_features(spark, data_dir), "passenger_features")
    model = ops.fit_segments(features)
    path = ops.save_model(model, posixpath.join(model_dir or work_path(spark, "passenger_segments"), "model"))
    return ops.assign_segments(model, features), model, path


def passenger_segments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the segmentation; the model and the segment table (CSV with a
    header) are written under ``out_dir``, by default in the shared work folder."""
    out_dir = out_dir or work_path(spark, "passenger_segments")
    assigned, _, _ = fitted_segments(spark, data_dir, out_dir)
    table = ops.segment_table(assigned)
    write_csv(table, posixpath.join(out_dir, "segments"))
    return table


def _segments(spark: SparkSession, data_dir: str, model_path: str | None):
    """Assigned passengers and their model, which is fitted if none is given."""
    if model_path is None:
        return fitted_segments(spark, data_dir)[:2]
    model = ops.load_model(model_path)
    return ops.assign_segments(model, passenger_features(spark, data_dir)), model


def cluster_sizes(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    assigned, _ = _segments(spark, data_dir, model_path)
    return ops.cluster_sizes(assigned)


def cluster_centers(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    _, model = _segments(spark, data_dir, model_path)
    return ops.cluster_centers(spark, model)


def cluster_cost(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    assigned, model = _segments(spark, data_dir, model_path)
    return ops.cluster_cost(assigned, ops.cluster_centers(spark, model))


def segment_profiles(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    assigned, _ = _segments(spark, data_dir, model_path)
    return ops.segment_profiles(assigned)


def score_passengers_with_saved_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Score passengers with a saved model; fits and saves one first when no
    path is given."""
    if model_path is None:
        _, _, model_path = fitted_segments(spark, data_dir)
    return ops.score_with_model(ops.load_model(model_path), passenger_features(spark, data_dir))
