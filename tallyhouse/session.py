"""SparkSession setup for the CLI. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_DEFAULT_SPARK_CONF = {
    # Fail the job when an amount overflows instead of silently returning null.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs and iterations repeat the same stages, so cache and reuse the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every expression takes longer than many small stages do.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(conf_overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the SparkSession. The master and resources come from ``spark-submit``."""
    conf = {**_DEFAULT_SPARK_CONF, **(conf_overrides or {})}
    spark = SparkSession.builder.appName("tallyhouse").config(map=conf).getOrCreate()
    if is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None:
        # Each state store partition commits after every micro-batch, so use only one per core.
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"
