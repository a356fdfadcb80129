"""Override Spark configuration for one scan or write without affecting the session or its other jobs."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from coinherit.parallel.batches import parallelism

# Smaller splits are not worth the per-task overhead.
MIN_SPLIT_BYTES = 4 * 2**20

_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"


def clone_session(spark: SparkSession, overrides: Mapping[str, object]) -> SparkSession:
    """Clone the session and apply the config `overrides`. A value of None unsets the key."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in overrides.items():
        if value is None:
            cloned_session.conf.unset(key)
        else:
            cloned_session.conf.set(key, str(value))
    return cloned_session


def rebind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Return `df` bound to another session. Its scans keep the configuration they were created with."""
    columns = ", ".join(
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in df.dtypes
    )
    return spark.sql(f"SELECT {columns} LIMIT 0").union(df)


def compute_split_bytes(spark: SparkSession, total_bytes: int | None = None) -> int:
    """Return the session's maximum split size, reduced if needed to spread `total_bytes` across the cluster."""
    number, unit = re.fullmatch(
        r"(\d+)([kmgt]?)b?", spark.conf.get(_SPLIT_SETTING).strip().lower()
    ).groups()
    max_split_bytes = int(number) * 1024 ** ["", *"kmgt"].index(unit)
    if total_bytes is None:
        return max_split_bytes
    return min(
        max_split_bytes, max(MIN_SPLIT_BYTES, total_bytes // parallelism(spark) + 1)
    )


def with_fixed_splits(spark: SparkSession, split_bytes: int) -> SparkSession:
    """Return a cloned session whose scans assign each task exactly one split of `split_bytes`.

    By default Spark sizes and packs splits based on the cores currently available, so losing an
    executor could change what each task reads between passes.
    """
    overrides = {
        _SPLIT_SETTING: split_bytes,
        "spark.sql.files.openCostInBytes": split_bytes,
    }
    return clone_session(spark, overrides | {"spark.sql.files.maxPartitionNum": None})
