"""Session settings the jobs are tuned for.

On a cluster, pass these settings through ``spark-submit`` or the cluster's
defaults; :func:`local_session` builds the same configuration for a single
machine (tests, small runs).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Adaptive execution re-plans joins at runtime from real shuffle sizes: it
# coalesces small partitions, turns joins whose measured side is small into
# broadcast joins and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Sizing for inputs of tens of terabytes on a large cluster, on top of
# RECOMMENDED_CONF. Shuffles start with many partitions and adaptive execution
# coalesces them towards the advisory size, so a partition fits in executor
# memory whatever a stage's volume; scans split files into splits of the same
# order; a join partition several times the advisory size is split as skewed;
# only sides measured under the broadcast threshold are broadcast.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1g",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "quadra",
                  checkpoint_dir: str | None = None, driver_memory: str = "8g") -> SparkSession:
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", driver_memory)
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
