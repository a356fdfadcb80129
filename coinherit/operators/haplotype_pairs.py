"""Partition a cohort's haplotypes for all-pairs comparison, with two bounded-size blocks per task."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coinherit.functions.arrays import (
    MISSING,
    to_binary_array,
    pack_2bit,
    get_bytes_and_offsets,
    unpack_2bit,
)
from coinherit.functions.calls import Genotypes

HAPLOTYPES_PER_BLOCK = 512


@dataclass(frozen=True)
class HaplotypeBlocks:
    """A layout of `count` blocks with `size` haplotypes each.

    The samples' first haplotypes are followed by their second haplotypes, then by `MISSING` padding.
    """

    count: int
    size: int

    @classmethod
    def of(cls, n_samples: int) -> "HaplotypeBlocks":
        count = math.ceil(2 * n_samples / HAPLOTYPES_PER_BLOCK) or 1
        return cls(count, math.ceil(2 * n_samples / count) or 1)

    def pack_known(self, genotypes: Genotypes) -> pa.Array:
        """Pack, block by block, the alleles of diploid genotypes with a dosage and unambiguous phase."""
        is_known = genotypes.phased | (genotypes.diploid & (genotypes.dosages != 1))
        alleles = genotypes.haplotypes(is_known, is_known)
        n_padding = self.count * self.size - alleles.shape[1]
        blocks = np.pad(
            alleles, [(0, 0), (0, n_padding)], constant_values=MISSING
        ).reshape(-1, self.size)
        return to_binary_array(
            get_bytes_and_offsets(pack_2bit(blocks))[0].reshape(len(alleles), -1)
        )

    def deal(self, records: DataFrame) -> DataFrame:
        """Explode each record into one row per pair `block_a` <= `block_b`, with both slices of `known`."""
        n_bytes = 2 * math.ceil(self.size / 8)
        slice_exprs = (
            f"substr(known, block_{side} * {n_bytes} + 1, {n_bytes}) AS known_{side}"
            for side in "ab"
        )
        return (
            records.selectExpr(
                "*", f"explode(sequence(0, {self.count - 1})) AS block_a"
            )
            .selectExpr("*", f"explode(sequence(block_a, {self.count - 1})) AS block_b")
            .selectExpr("* EXCEPT (known)", *slice_exprs)
        )

    def sides(self, batch: pa.RecordBatch) -> list[np.ndarray]:
        """Unpack both blocks into records-by-haplotypes matrices of 0, 1 and `MISSING`."""
        return [unpack_2bit(batch[f"known_{side}"], self.size) for side in "ab"]
