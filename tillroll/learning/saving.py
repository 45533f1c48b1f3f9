"""Spark ML model persistence. Each model is saved as a new version, and a pointer table tracks the current one."""

import uuid

from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import SparkSession

from tillroll.functions.sql import literal
from tillroll.sources.stored import StoredTable


def save_model(spark: SparkSession, model: MLWritable, folder: str) -> None:
    """Save a model as the current version in ``folder``. An interrupted save leaves the previous version active."""
    name = f"model-{uuid.uuid4().hex}"
    model.save(f"{folder}/{name}")
    StoredTable(spark, f"{folder}/current").replace(
        spark.sql(f"SELECT {literal(name)} AS name")
    )


def load_model[Model: MLReadable](
    spark: SparkSession, model_class: type[Model], folder: str
) -> Model:
    """Load the current model version from ``folder``."""
    return model_class.load(
        f"{folder}/{StoredTable(spark, f'{folder}/current').read().first().name}"
    )
