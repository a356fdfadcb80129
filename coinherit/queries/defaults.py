"""Default cohorts and output location for the built-in analyses."""

from pyspark.sql import SparkSession

from coinherit.operators.cohorts import SUPERPOPULATIONS, Selector
from coinherit.parallel.scratch import create_scratch_folder

EUROPEANS = Selector("super_pop", ("EUR",))
HAN_CHINESE = Selector("pop", ("CHB", "CHS"))
ALL_SUPERPOPULATIONS = Selector("super_pop", SUPERPOPULATIONS)


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return `output` if set, otherwise a scratch folder for files that need not outlive the application."""
    return output or create_scratch_folder(spark, "output")
