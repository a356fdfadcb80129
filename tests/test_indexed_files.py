"""Tests for writing BGZF-compressed, indexed VCF files and fetching regions from them."""

import gzip
import random

import pytest

from coinherit.filesystem import FileSystem
from coinherit.parallel import intervals
from coinherit.plans.fetch import fetch_regions, index_vcf
from coinherit.sources import bgzf
from coinherit.sources.indexed import CHUNKS, IndexedFiles
from tests.eight_samples import EUROPEAN_REPORT, VCF_COLUMN_HEADER, run_cli, to_tsv

# The empty block that the BGZF specification defines as the end-of-file marker.
BGZF_EOF_MARKER = bytes.fromhex(
    "1f8b08040000000000ff0600424302001b0003000000000000000000"
)

HEADER = to_tsv(f"##fileformat=VCFv4.1\n{VCF_COLUMN_HEADER} N1 N2")
REGIONS_SCHEMA = "name string, chrom string, start bigint, stop bigint"


@pytest.fixture
def records(tmp_path, monkeypatch, spark, many_tasks) -> list[list[str]]:
    """Write a synthetic VCF, including some long REF alleles, and return its records sorted by position."""
    rng = random.Random(5)
    refs = ("A" * rng.choice([1] * 8 + [9, 400]) for _ in range(200))
    sites = enumerate((rng.choice("1X"), rng.randrange(2000), ref) for ref in refs)
    rows = [
        f"{chrom} {pos} rs{pos} {ref} G . . é{i} GT 0|1 1|1".split()
        for i, (chrom, pos, ref) in sites
    ]
    (tmp_path / "a.vcf").write_text(
        HEADER + "".join("\t".join(row) + "\n" for row in rows + rows[:3])
    )
    monkeypatch.setattr(bgzf, "BLOCK_BYTES", 300)
    monkeypatch.setattr(intervals, "BIN_BP", 64)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    return sorted(rows + rows[:3], key=lambda row: (row[0], int(row[1])))


def get_expected_region_rows(
    records: list[list[str]], regions: list[tuple]
) -> list[tuple]:
    return sorted(
        (name, "a.vcf", chrom, int(pos), *rest[:7], "\t".join(rest[7:]))
        for chrom, pos, *rest in records
        for name in {
            name
            for name, region_chrom, start, stop in regions
            if region_chrom == chrom
            and {*range(start, stop + 1)} & {*range(int(pos), int(pos) + len(rest[1]))}
        }
    )


@pytest.mark.parametrize(
    "system", ["concatenating", "not_concatenating", "only_hadoop_reaches_it"]
)
def test_output_is_valid_gzip_and_fetch_matches_brute_force(
    spark, tmp_path, remote, records, monkeypatch, system
):
    monkeypatch.setattr(
        FileSystem, "can_concatenate", lambda self, folder: system == "concatenating"
    )
    output_dir = f"{remote if 'hadoop' in system else tmp_path}/out"
    index_vcf(spark, tmp_path / "a.vcf", output_dir)
    compressed = (tmp_path / "out/a.vcf.gz").read_bytes()
    assert gzip.decompress(compressed).decode() == HEADER + "".join(
        "\t".join(row) + "\n" for row in records
    )
    assert (
        compressed.endswith(BGZF_EOF_MARKER) and compressed.count(BGZF_EOF_MARKER) > 2
    )

    rng = random.Random(6)
    starts = (rng.randrange(-50, 2400) for _ in range(60))
    regions = [
        (rng.choice("abc"), rng.choice("1XY"), start, start + rng.randrange(-9, 150))
        for start in starts
    ]
    fetched_df = fetch_regions(
        IndexedFiles(spark, output_dir),
        spark.createDataFrame(regions * 2, REGIONS_SCHEMA),
    )
    assert sorted(fetched_df.collect()) == get_expected_region_rows(records, regions)


def test_fetch_reads_only_blocks_overlapping_regions(spark, tmp_path, records):
    index_vcf(spark, tmp_path / "a.vcf", tmp_path / "out")
    files = IndexedFiles(spark, tmp_path / "out")
    regions = [("a", "X", 100, 160)]
    original = (tmp_path / "out/a.vcf.gz").read_bytes()
    masked = bytearray(len(original))
    for chunk in (
        files.index(CHUNKS)
        .where("chrom = 'X' AND start <= 160 AND stop >= 100")
        .collect()
    ):
        masked[chunk.offset : chunk.offset + chunk.n_bytes] = original[chunk.offset :][
            : chunk.n_bytes
        ]
    # All other bytes are deliberately zeroed, so only the overlapping chunks are readable.
    (tmp_path / "out/a.vcf.gz").write_bytes(masked)
    rows = fetch_regions(
        files, spark.createDataFrame(regions, REGIONS_SCHEMA)
    ).collect()
    assert (
        rows
        and sorted(rows) == get_expected_region_rows(records, regions)
        and masked.count(0) > 0.9 * len(original)
    )


def test_indexed_files_work_as_job_input_and_for_snp_list_fetch(spark, work):
    run_cli(work, "index @vcf @indexed")
    run_cli(
        work,
        "population-ld -s EUR --merges @merges.tsv @panel.tsv @snps.txt @indexed @eur.ld",
    )
    assert (work / "eur.ld").read_text() == to_tsv(EUROPEAN_REPORT) and not (
        work / "_findings"
    ).exists()
    run_cli(work, "fetch --flank-bp 200 @snps.txt @indexed @near")
    fetched_df = spark.read.parquet(f"{work}/near").select("list_name", "pos")
    assert sorted(fetched_df.collect()) == [
        ("snps.txt", pos) for pos in (100, 200, 300)
    ]
    with pytest.raises(ValueError, match="no index"):
        IndexedFiles(spark, work / "vcf")
