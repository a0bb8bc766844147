"""Saving and loading linear models.

A model path is a Parquet table with one row per version, and the latest valid version of a name is
the active model. Saving appends a row, so it replaces the active model without modifying earlier
versions: a failed save leaves the previous version loadable, and running streams can watch the
path for new ones.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, forall, lit, size

from ridemeter.functions.lookup import array_literal, create_literal_df
from ridemeter.functions.values import is_finite
from ridemeter.models.features import assemble_features
from ridemeter.models.linear import LinearModel, ModelSpec
from ridemeter.sources.files import Folder
from ridemeter.sources.tables import SCHEMAS


def read_model_versions(spark: SparkSession, path: str) -> DataFrame:
    """Read all versions at ``path``, including invalid ones. Empty if the path does not exist."""
    paths = [path] if Folder(spark, path).exists() else []
    return spark.read.schema(SCHEMAS["saved_models"]).parquet(*paths)


def filter_valid_versions(versions: DataFrame, spec: ModelSpec) -> DataFrame:
    """Return the versions of ``spec`` with a finite intercept and one finite coefficient per feature."""
    return versions.filter(
        (col("model_name") == spec.name)
        & is_finite("intercept")
        & (size("coefficients") == len(spec.features))
        & forall("coefficients", is_finite)
    )


def save_model(spark: SparkSession, model: LinearModel, path: str) -> None:
    """Append ``model`` as the active version at ``path``, even if an existing version is future-dated."""
    spec = model.spec
    metadata = {
        "label": spec.label,
        "features": spec.features,
        "measures": dict(model.measures),
    }
    new_version = read_model_versions(spark, path).agg(
        expr("coalesce(max(model_id), 0) + 1").alias("model_id"),
        lit(spec.name).alias("model_name"),
        expr("greatest(max(saved_at), current_timestamp())").alias("saved_at"),
        lit(json.dumps(metadata)).alias("metadata"),
        lit(float(model.intercept)).alias("intercept"),
        array_literal(model.coefficients, "double").alias("coefficients"),
    )
    new_version.write.parquet(path, mode="append")


def find_model(spark: SparkSession, path: str, spec: ModelSpec) -> LinearModel | None:
    """Return the active model at ``path``, or None. Metadata-only versions are ignored.

    If there is no valid version, falls back to the directory format of MLlib's
    ``LinearRegressionModel``, so models that were trained with MLlib keep working.
    """
    folder = Folder(spark, path)
    if not folder.exists():
        return None
    versions = filter_valid_versions(read_model_versions(spark, path), spec)
    latest = (
        versions.orderBy(desc("saved_at"), desc("model_id")).drop("saved_at").first()
    )
    if latest is not None:
        metrics = _parse_saved_metrics(latest.metadata)
        return LinearModel(spec, latest.intercept, tuple(latest.coefficients), metrics)
    if folder.exists("metadata") and folder.exists("data") and folder.names("data"):
        mllib_model = LinearRegressionModel.load(path)
        if mllib_model.numFeatures == len(spec.features):
            return LinearModel(
                spec,
                mllib_model.intercept,
                tuple(mllib_model.coefficients.toArray().tolist()),
            )
    return None


def load_model(spark: SparkSession, path: str, spec: ModelSpec) -> LinearModel:
    """Like :func:`find_model`, but raise ``FileNotFoundError`` if the model is missing."""
    model = find_model(spark, path, spec)
    if model is None:
        raise FileNotFoundError(f"No complete '{spec.name}' model is saved at {path}")
    return model


def fit_if_absent(
    spark: SparkSession,
    path: str,
    spec: ModelSpec,
    fit_fn: Callable[[], LinearModel],
    refit: bool = False,
) -> LinearModel:
    """Load the model at ``path``, first fitting and saving one if it is missing or ``refit`` is set."""
    model = None if refit else find_model(spark, path, spec)
    if model is None:
        save_model(spark, fit_fn(), path)
        model = load_model(spark, path, spec)
    return model


def as_mllib_model(spark: SparkSession, model: LinearModel) -> LinearRegressionModel:
    """Convert ``model`` to an equivalent MLlib model that scores a feature vector in spec order.

    MLlib models cannot be built from coefficients, so this fits a few synthetic points that uniquely
    determine them.
    """
    spec = model.spec
    origin = [0.0] * len(spec.features)
    points = [(*origin, model.intercept)] + [
        (*origin[:axis], 1.0, *origin[axis + 1 :], model.intercept + weight)
        for axis, weight in enumerate(model.coefficients)
    ]
    training_df = create_literal_df(
        spark,
        points,
        ", ".join(f"{name} double" for name in (*spec.features, spec.label)),
    )
    return LinearRegression(labelCol=spec.label).fit(
        assemble_features(training_df, spec.features)
    )


def _parse_saved_metrics(metadata: str) -> dict[str, float]:
    """Parse the metrics from a version's metadata. Versions written by other tools may have none."""
    try:
        return dict(json.loads(metadata)["measures"])
    except (KeyError, TypeError, ValueError):
        return {}
