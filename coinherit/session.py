"""Spark session configuration tuned for genotype data."""

from pyspark.sql import SparkSession

RUNTIME_DEFAULTS = {
    # Genotypes compress very well and cost far more CPU per byte than typical rows, so even small
    # inputs and shuffles are worth partitioning across all cores.
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Rows are wide, and small batches let the JVM and Python workers run concurrently.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Joins on IDs and sites can be skewed. Split skewed partitions early, even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Listing a few hundred input files does not need one task per file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Streaming queries keep state for every line seen, which would not fit in the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. The master and resources come from `spark-submit` or `overrides`.

    `RUNTIME_DEFAULTS` are applied only to keys that are not already set on the session.
    """
    startup_conf = {
        "spark.app.name": "coinherit",
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    spark = SparkSession.builder.config(
        map=startup_conf | (overrides or {})
    ).getOrCreate()
    defaults = dict(RUNTIME_DEFAULTS)
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
