"""The break-closure model job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reconkit.operators import model
from reconkit.session import checkpoint_dir, materialised, remove_own_folder, unique_suffix
from reconkit.sources.tables import load_tables


def break_closure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from closed breaks and score every open break with its probability of closing as timing."""
    features = model.break_features(load_tables(spark, data_dir)).cache()
    fitted = model.train_closure_model(features)
    return model.score_open_breaks(fitted, features)


def break_closure_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well predicted timing closures agree with actual ones, to monitor the closure model."""
    stage_dir = f"{checkpoint_dir(spark)}/calibration-{unique_suffix()}"
    features = materialised(model.break_features(load_tables(spark, data_dir)), stage_dir)
    found = model.closure_calibration(model.cross_fitted(features)).withColumn(
        "exception_code", F.nullif("exception_code", F.lit("NONE")))
    # A few rows for each exception code.
    report = spark.createDataFrame(found.collect(), found.schema)
    remove_own_folder(spark, stage_dir)
    return report
