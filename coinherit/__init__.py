"""Population-specific linkage disequilibrium (LD) on Spark.

Finds the variants that are inherited together with a list of SNPs in a chosen human population.
The package loads VCF calls, filters samples by cohort, updates retired SNP identifiers and computes
pairwise LD. It also provides related quality checks and downstream analyses.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
