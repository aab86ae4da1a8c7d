"""A Spark session with the settings the jobs are tuned for. The jobs also run in any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These can only be set before the session starts.
STARTUP_SETTINGS = {
    "spark.app.name": "tomekin",
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# The cluster configuration takes precedence over these defaults.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Ids and scores compress so well that even a 1 MB partition takes significant processing.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.files.openCostInBytes": "1m",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session; ``settings`` override all other configuration."""
    settings = dict(settings or {})
    spark = SparkSession.builder.config(map=STARTUP_SETTINGS | settings).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in DEFAULT_SETTINGS.items():
        if key not in settings and not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark
