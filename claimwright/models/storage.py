"""Save and load fitted risk models in Spark ML format, preserving feature order."""

from pyspark.ml import Model
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import SparkSession


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save the model to ``path``, overwriting any existing model."""
    model.write().session(spark).overwrite().save(path)


def load_model(spark: SparkSession, path: str) -> Model:
    """Load the model at ``path``, resolving its class from the saved metadata."""
    return DefaultParamsReader.loadParamsInstance(path, spark)
