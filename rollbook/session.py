"""Build a Spark session with the configuration that the jobs require."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_RUNTIME_CONF = {
    # An amount that overflows must fail the job instead of becoming null.
    "spark.sql.ansi.enabled": "true",
    # A customer with many loans skews the join key, so those joins rely on adaptive skew handling.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Run-length encoded rows are small but compute-heavy, so spread small shuffles over all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default, this type has Parquet statistics, so filters on loaded_at skip old files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# A single report generates more classes than the default codegen cache size of 100, which would
# cause recompilation. Unlike the settings above, this cannot be changed after the session starts.
_STATIC_CONF = {"spark.sql.codegen.cache.maxEntries": "2000"}


def build_session(
    name: str = "rollbook", extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session and apply the default configuration.

    Master and resources come from spark-submit or ``extra_conf``, which also override the defaults.
    """
    extra_conf = extra_conf or {}
    spark = (
        SparkSession.builder.appName(name)
        .config(map={**_STATIC_CONF, **extra_conf})
        .getOrCreate()
    )
    submitted_conf = spark.sparkContext.getConf()
    for key, value in _RUNTIME_CONF.items():
        if key not in extra_conf and not submitted_conf.contains(key):
            spark.conf.set(key, value)
    return spark
