"""Run long jobs in size-bounded batches (waves), each of which keeps its results even if others fail."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from coinherit.parallel.batches import parallelism
from coinherit.parallel.sessions import compute_split_bytes

# Splits per core for a wave that uses the whole cluster, enough to keep idle time at its end short.
SPLITS_PER_CORE = 8

# Limits on how many bytes and work units share a wave's Spark jobs, and on concurrent waves.
SHARED_BYTES = 2**30
SHARED_UNITS = 100
WAVES_AT_ONCE = 4


def get_target_wave_bytes(spark: SparkSession) -> int:
    """Return the wave size in bytes that keeps the whole cluster busy."""
    return SPLITS_PER_CORE * parallelism(spark) * compute_split_bytes(spark)


def split_into_waves(
    sizes: Mapping[str, int], max_bytes: int, max_units: int
) -> list[list[str]]:
    """Batch the unit names, in order, into waves within both limits. An oversized unit gets its own wave."""
    waves, remaining_bytes = [], 0
    for name, size in sizes.items():
        if not waves or size > remaining_bytes or len(waves[-1]) == max_units:
            waves.append([])
            remaining_bytes = max_bytes
        waves[-1].append(name)
        remaining_bytes -= size
    return waves


def run_with_failure_isolation(
    spark: SparkSession, sizes: Mapping[str, int], work: Callable[[list[str]], object]
) -> dict[str, Exception]:
    """Run `work` on all units in `sizes` and return the exception for each unit that failed.

    Each large unit gets its own call, and several calls run concurrently. Small units are batched into
    one call and retried individually if it fails, so `work` must be idempotent.
    """

    def run_wave(wave: list[str]) -> dict[str, Exception]:
        try:
            work(wave)
        except Exception as error:
            if len(wave) == 1:
                return {wave[0]: error}
            return {
                name: unit_error
                for unit in wave
                for name, unit_error in run_wave([unit]).items()
            }
        return {}

    largest_first = dict(sorted(sizes.items(), key=lambda item: -item[1]))
    waves = split_into_waves(largest_first, SHARED_BYTES, SHARED_UNITS)
    pool = ThreadPoolExecutor(WAVES_AT_ONCE)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_wave), wave)
            for wave in waves
        ]
        return {
            name: error for future in futures for name, error in future.result().items()
        }
    finally:
        pool.shutdown(cancel_futures=True)
