"""Brute-force Python reference implementations for results that cannot be expressed in SQL."""

import re
from collections import Counter
from dataclasses import dataclass
from fractions import Fraction
from pathlib import Path

import pyarrow.parquet as pq

from coinherit.operators.cohorts import Selector


def parse_call(call: str | None, n_alts: int) -> tuple[tuple[int, ...], bool]:
    """Return a genotype call's alleles (empty if missing or invalid) and whether they are phased."""
    genotype = (call or "").split(":")[0]
    if not re.fullmatch("(0|[1-9][0-9]*)([|/](0|[1-9][0-9]*))?", genotype):
        return (), False
    alleles = tuple(map(int, re.split("[|/]", genotype)))
    return (alleles, "|" in genotype) if max(alleles) <= n_alts else ((), False)


@dataclass(eq=False)
class Record:
    id: int
    chrom: str
    pos: int
    snp_id: str | None
    alleles: tuple
    phased: tuple
    dosages: list

    @property
    def known(self) -> list[int]:
        return [dosage for dosage in self.dosages if dosage is not None]

    @property
    def common(self) -> bool:
        known = self.known
        return bool(known) and Fraction(1, 20) <= Fraction(
            sum(known), 2 * len(known)
        ) <= Fraction(19, 20)

    @property
    def autosomal(self) -> bool:
        return self.chrom in map(str, range(1, 23))

    def is_near(self, other: "Record") -> bool:
        return self.chrom == other.chrom and abs(self.pos - other.pos) <= 100_000

    def r2(self, other: "Record") -> Fraction | None:
        pairs = [pair for pair in zip(self.dosages, other.dosages) if None not in pair]

        def scaled_covariance(i: int, j: int) -> int:
            product_sum = sum(pair[i] * pair[j] for pair in pairs)
            return len(pairs) * product_sum - sum(pair[i] for pair in pairs) * sum(
                pair[j] for pair in pairs
            )

        variance_product = scaled_covariance(0, 0) * scaled_covariance(1, 1)
        return (
            Fraction(scaled_covariance(0, 1) ** 2, variance_product)
            if variance_product
            else None
        )

    def reaches(self, other: "Record", threshold: str) -> bool:
        return (self.r2(other) or 0) >= Fraction(threshold)


def read_tables(study_dir: Path) -> dict[str, list[dict]]:
    table_names = ("panel", "variants", "vcf_headers")
    return {
        name: pq.read_table(study_dir / f"{name}.parquet").to_pylist()
        for name in table_names
    }


def samples(tables: dict, cohort: Selector | None = None) -> list[dict]:
    cohort_rows = [
        row
        for row in tables["panel"]
        if cohort is None or row[cohort.level] in cohort.codes
    ]
    return sorted(cohort_rows, key=lambda row: row["line_no"])


def decode(tables: dict, cohort: Selector | None = None) -> list[Record]:
    """Decode the variant records for the cohort's samples, sorted by genomic position."""
    columns_by_file = {}
    for row in sorted(tables["vcf_headers"], key=lambda row: row["line_no"]):
        if (
            row["line_text"].startswith("#CHROM")
            and row["file_name"] not in columns_by_file
        ):
            sample_names = row["line_text"].strip().split("\t")[9:]
            columns_by_file[row["file_name"]] = {
                name: sample_names.index(name) for name in sample_names
            }
    members, records = samples(tables, cohort), []
    for row in tables["variants"]:
        calls, columns = dict(enumerate(row["calls"] or [])), columns_by_file.get(
            row["file_name"], {}
        )
        n_alts = (row["alt_alleles"] or ".").count(",") + 1
        alleles, phased = zip(
            *(
                parse_call(calls.get(columns.get(m["sample_name"])), n_alts)
                for m in members
            )
        )
        allele_counts = Counter(allele for genotype in alleles for allele in genotype)
        top_alt = max(range(1, n_alts + 1), key=lambda alt: allele_counts[alt])
        dosages = [
            (
                2 * genotype.count(top_alt) // len(genotype)
                if genotype and {*genotype} <= {0, top_alt}
                else None
            )
            for genotype in alleles
        ]
        location = (row["record_id"], row["chrom"], row["pos"], row["snp_id"])
        records.append(Record(*location, alleles, phased, dosages))
    return sorted(records, key=lambda record: (record.chrom, record.pos, record.id))
