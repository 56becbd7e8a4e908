"""A regression model for backup duration.

Duration follows a power law in data size, with a multiplicative factor each for level, tool,
compression and encryption. In log space this is a linear regression, which Spark fits in one pass.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, greatest, least, lit, ln

from opsight.functions.times import seconds_between
from opsight.operators.backups.inventory import successful_backups

FACTORS = ["level", "backup_tool", "compressor", "encryptor"]

# Feature hashing bounds the model size regardless of the factors' cardinality.
_FACTOR_SLOTS = 512
_RIDGE = 1e-4
# Clamp log-space predictions to this range to keep predicted durations positive and finite.
_LOG_RANGE = (-20.0, 45.0)


def timed_backups(backups: DataFrame) -> DataFrame:
    """Build features and labels for successful backups with a known size and duration."""
    return (
        successful_backups(backups)
        .withColumn("actual_secs", seconds_between("start_time", "end_time"))
        .filter((col("datadir_size") > 0) & (col("actual_secs") >= 1))
        .select(
            "uuid",
            "instance_id",
            "level",
            "start_time",
            "actual_secs",
            *(col(name).cast("string").alias(f"factor_{name}") for name in FACTORS),
            ln("datadir_size").alias("log_size"),
            ln("actual_secs").alias("log_secs"),
        )
    )


def fit(training: DataFrame) -> PipelineModel:
    """Fit the duration model on rows from `timed_backups`."""
    factor_columns = [f"factor_{name}" for name in FACTORS]
    stages = [
        FeatureHasher(
            inputCols=factor_columns, outputCol="factors", numFeatures=_FACTOR_SLOTS
        ),
        VectorAssembler(inputCols=["log_size", "factors"], outputCol="features"),
        LinearRegression(labelCol="log_secs", regParam=_RIDGE, solver="normal"),
    ]
    return Pipeline(stages=stages).fit(training)


def predict(model: PipelineModel | None, backups: DataFrame) -> DataFrame:
    """Return actual and predicted seconds per backup. Predictions are null if `model` is None."""
    predicted_secs = lit(None).cast("double")
    if model is not None:
        lower_bound, upper_bound = map(lit, _LOG_RANGE)
        backups = model.transform(backups)
        predicted_secs = exp(greatest(lower_bound, least(upper_bound, "prediction")))
    return backups.select(
        "uuid",
        "instance_id",
        "level",
        "actual_secs",
        predicted_secs.alias("predicted_secs"),
    )


def errors(predictions: DataFrame, baseline_log_secs: float | None) -> DataFrame:
    """Compute the mean absolute log error of the model and of a constant baseline."""
    actual_log_secs = ln("actual_secs")
    return predictions.agg(
        count("*").alias("backups"),
        avg(F.abs(ln("predicted_secs") - actual_log_secs)).alias("model_error"),
        avg(F.abs(lit(baseline_log_secs) - actual_log_secs)).alias("baseline_error"),
    )
