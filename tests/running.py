"""Helpers for running the analyses in tests."""

from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from coinherit.operators import (
    ancestry,
    blocks,
    cohorts,
    deliveries,
    genome_wide,
    genotypes,
    haplotype_pairs,
    identifiers,
    imputation,
    ld,
    populations,
    regions,
    relatedness,
    segments,
)
from coinherit.parallel import graphs, joins, running, tiles
from coinherit.queries.catalog import get_analyses

_TINY_LIMITS = [
    (joins, "BROADCAST_BYTES", 0),
    (joins, "HOT_KEY_ROWS", 6),
    (tiles, "PART_ROWS", 30),
    (tiles, "TILE_ROWS", (8, 16)),
    (graphs, "ROWS_PER_SLICE", 40),
    (running, "SLICE_WIDTH", 16),
    (genotypes, "CHUNK_BYTES", 5000),
    (blocks, "WINDOWS_PER_CONTEST", 5),
    (identifiers, "LAST_WALKS", 0),
    (populations, "COHORTS_PER_PASS", 4),
    (relatedness, "SAMPLES_PER_BLOCK", 11),
    (genome_wide, "BUCKET_RECORDS", 16),
    (deliveries, "SUSPECTS_PER_TASK", 7),
    (deliveries, "LINES_PER_PORTION", 40),
    (imputation, "BLOCK_RECORDS", 9),
    (regions, "REGIONS_PER_SLICE", 1),
    (segments, "RECORDS_PER_SLICE", 20),
    (haplotype_pairs, "HAPLOTYPES_PER_BLOCK", 25),
    (cohorts, "MAX_NAMED_CHROMOSOMES", 1),
    (ld, "MAX_PUSHED_RANGES", 6),
    (ancestry, "BASIS_WIDTH", 24),
]


@contextmanager
def limits(tiny: bool) -> Iterator[None]:
    """If `tiny` is set, lower the size limits so a small study exercises the code paths for very large inputs."""
    with pytest.MonkeyPatch.context() as patch:
        for setting in _TINY_LIMITS if tiny else []:
            patch.setattr(*setting)
        yield


def run_analyses_concurrently(
    spark, study_dir: str, names: Iterable[str], tiny: bool = False
) -> dict[str, Future]:
    """Return a future with each analysis's rows or error. Planning dominates small jobs, so they run concurrently."""

    def run_analysis(name: str):
        return get_analyses()[name](spark, study_dir).toArrow()

    with limits(tiny), ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_analysis, name) for name in names}


@contextmanager
def executed_plans(spark) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plan of every query executed in the block."""

    def get_executions():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return spark._jsparkSession.sharedState().statusStore().executionsList()

    plans, prior_executions = [], get_executions()
    last_id = (
        -1 if prior_executions.isEmpty() else prior_executions.last().executionId()
    )
    yield plans
    newest_first = get_executions().reverseIterator()
    while (
        newest_first.hasNext()
        and (execution := newest_first.next()).executionId() > last_id
    ):
        plans.insert(0, execution.physicalPlanDescription())
