"""Helpers for chromosome labels, variant sites and SNP identifiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

AUTOSOMES = tuple(str(number) for number in range(1, 23))
CHROMOSOMES = (*AUTOSOMES, "X", "Y")

# The key columns of a variant. SNP identifiers are not a key, as they may be missing or duplicated.
SITE_COLUMNS = ("chrom", "pos", "ref_allele", "alt_alleles")


def is_autosomal() -> Column:
    """Return whether `chrom` is an autosome (1 to 22)."""
    return F.expr(f"chrom IN {AUTOSOMES}")


def chromosome_label(code: Column) -> Column:
    """Map a chromosome code to its label: 23 becomes X, 24 becomes Y and other codes are unchanged."""
    return F.when(code == "23", "X").when(code == "24", "Y").otherwise(code)


def parse_chromosome(code: int | str) -> str:
    """Apply the `chromosome_label` mapping to a Python value."""
    return {"23": "X", "24": "Y"}.get(str(code), str(code))


def chromosome_number() -> Column:
    """Map `chrom` to its number (1 to 24), or null for other labels."""
    return F.expr(f"int(nullif(array_position(array{CHROMOSOMES}, chrom), 0))")


def is_single_base() -> Column:
    """Return whether REF and ALT are each one of A, C, G and T."""
    return F.expr(f"ref_allele IN {tuple('ACGT')} AND alt_alleles IN {tuple('ACGT')}")


def n_alts() -> Column:
    """Count the comma-separated ALT alleles; a null ALT counts as one."""
    return F.expr(
        "coalesce(length(alt_alleles) - length(replace(alt_alleles, ',')), 0) + 1"
    )


def format_rsid(column_name: str) -> Column:
    """Format the SNP number in the named column as an rsID."""
    return F.expr(f"concat('rs', {column_name})")


def position_bin(position_expr: str, width: int) -> Column:
    """Return the index of the bin of size `width` that contains `position_expr`, a SQL expression."""
    return F.expr(f"(({position_expr}) - pmod({position_expr}, {width})) div {width}")
