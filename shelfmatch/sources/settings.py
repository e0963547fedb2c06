"""Small JSON settings files stored alongside a fitted model's tables."""

import json

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit


def write_settings(spark: SparkSession, path: str, settings: dict) -> None:
    """Write the settings to a new directory as a single line of JSON."""
    spark.range(1, numPartitions=1).select(lit(json.dumps(settings))).write.text(path)


def read_settings(spark: SparkSession, path: str) -> dict:
    """Read settings written by :func:`write_settings`."""
    return json.loads(spark.read.text(path).first().value)
