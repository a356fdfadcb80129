"""Test that chromosomes are read from a whole-genome file without a full scan."""

import gzip
import json
import os

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from coinherit.plans.rewrite import extract_chromosomes
from coinherit.sources import bgzf, chromosome_map, ranges, splits
from coinherit.sources.listing import list_files
from coinherit.sources.splits import Splits
from tests.eight_samples import EUROPEAN_REPORT, FILES, run_cli, to_tsv

CHR21_LINES = to_tsv(FILES["vcf/chr21.vcf"]).splitlines(True)
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def others(chrom: str, count: int) -> list[str]:
    return [
        to_tsv(f"{chrom} {pos} . A G . . N={pos**9} GT" + " 0|1" * 8)
        for pos in range(count)
    ]


# Chromosome 21 sits between other chromosomes, with its last two records out of order at the end of the file.
GENOME_LINES = [
    *CHR21_LINES[:2],
    *others("1", 35),
    *CHR21_LINES[2:-2],
    *others("X", 50),
    *CHR21_LINES[-2:],
]


@pytest.fixture
def sought(monkeypatch) -> list[ranges.ByteRange]:
    """Capture the byte ranges passed to `scan_ranges`."""

    def scan_ranges_spy(spark, byte_ranges):
        scanned_ranges.extend(byte_ranges)
        return ranges.scan_ranges(spark, byte_ranges)

    scanned_ranges = []
    monkeypatch.setattr(splits, "scan_ranges", scan_ranges_spy)
    return scanned_ranges


@given(
    st.lists(st.sampled_from([b"a", b"\xc3\xa9", b"\r", b"\n"])).map(b"".join),
    st.integers(1, 9),
)
def test_ranges_of_any_size_yield_each_line_exactly_once(text, size):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ranges, "_PEEK_BYTES", 2)
        patch.setattr(ranges, "_BATCH_BYTES", 3)
        chunks_per_range = (
            ranges.owned_text(pa.BufferReader(text), start, start + size)
            for start in range(0, len(text), size)
        )
        actual = [
            line.as_py()
            for chunks in chunks_per_range
            for lines in ranges.iter_line_batches(chunks)
            for line in lines
        ]
    assert actual == text.splitlines()


def test_range_scan_matches_full_scan_lines_and_ids(spark, tmp_path, many_tasks):
    # Synthetic text with a byte order mark, every kind of line ending, and lines longer than a split.
    body = "".join("é" * (i * 7 % 9) + ("\r\n", "\n", "\r")[i % 3] for i in range(12))
    text = f"\N{BYTE ORDER MARK}{body}end"
    (tmp_path / "text").mkdir()
    for part in range(2):
        (tmp_path / f"text/part-{part}").write_bytes(text.encode())
    spark.conf.set(MAX_PARTITION_BYTES_KEY, "13")
    all_splits = Splits.of(spark, list_files(spark, tmp_path / "text"))
    lines = sorted(all_splits.scan().collect())
    for offset in range(3):
        selected_sections = all_splits.sections[offset::3]
        pruned_splits = all_splits.within(
            {"text": [*map(all_splits.extent, selected_sections)]}
        )
        assert sorted(pruned_splits.scan().collect()) == [
            line for line in lines if line.section in selected_sections
        ]


def test_chromosome_map_limits_scan_to_requested_chromosome(spark, work, many_tasks):
    path = work / "genome.vcf"
    text = "".join(GENOME_LINES)
    path.write_text(text)
    run_cli(work, "map-chromosomes @genome.vcf @map.json")

    # Inject synthetic corruption into the middle of chromosome X, preserving the file's size and mtime.
    original_stat = path.stat()
    chrx_text = "".join(others("X", 50)[20:28])
    path.write_text(
        text.replace(
            chrx_text, chrx_text.replace("X\t2", "21\t").replace("\t.\tA", "?\t\tA")
        )
    )
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    spark.conf.set(MAX_PARTITION_BYTES_KEY, "350")
    run_cli(work, "extract --chromosome-map @map.json 21 @genome.vcf @21.vcf")
    inputs = "--merges @merges.tsv @panel.tsv @snps.txt @genome.vcf"
    run_cli(
        work,
        f"population-ld -s EUR --chromosomes 21 --chromosome-map @map.json {inputs} @21.ld",
    )
    assert (work / "21.vcf").read_text() == "".join(CHR21_LINES)
    assert (work / "21.ld").read_text() == to_tsv(EUROPEAN_REPORT) and not (
        work / "_findings"
    ).exists()


def test_genome_run_seeks_to_requested_chromosome(work, many_tasks, sought):
    (work / "genome.vcf").write_text("".join(GENOME_LINES))
    run_cli(
        work,
        "genome-run -s EUR --chromosomes 21 @panel.tsv @merges.tsv @snps.txt @genome.vcf @out",
    )
    assert (work / "out/ld/chr21.ld").read_text() == to_tsv(EUROPEAN_REPORT)
    assert (
        0
        < sum(byte_range.end - byte_range.start for byte_range in sought)
        < 0.4 * len("".join(GENOME_LINES))
    )


@pytest.mark.parametrize("form", ["block_gzip", "gzip", "only_hadoop_reaches_it"])
def test_extracts_records_and_reports_dropped_line_numbers_for_each_source_type(
    spark, tmp_path, remote, many_tasks, monkeypatch, sought, form
):
    # Insert a synthetic truncated chromosome 21 line far from that chromosome's other records.
    text = "".join([*GENOME_LINES[:70], "21\tcut\n", *GENOME_LINES[70:]]).encode()
    monkeypatch.setattr(bgzf, "BLOCK_BYTES", 300)
    monkeypatch.setattr(splits, "COMPRESSION", 3)
    compress = {"block_gzip": bgzf.pack, "gzip": gzip.compress}.get(form)
    (tmp_path / ("all.vcf.gz" if compress else "all.vcf")).write_bytes(
        compress(text) if compress else text
    )
    source = f"{tmp_path}/all.vcf.gz" if compress else f"{remote}/all.vcf"
    extract_chromosomes(spark, [21], source, f"{tmp_path}/out", strict=True)
    assert (tmp_path / "out/all.vcf").read_text() == "".join(CHR21_LINES) and bool(
        sought
    ) == (form == "block_gzip")
    dropped = (
        (tmp_path / "out/_findings/dropped_lines.tsv").read_text().splitlines()[1:]
    )
    assert dropped == ["all.vcf\t71\tfield_count\t21\tcut"]


def test_map_keeps_only_largest_gaps_for_fragmented_chromosome(
    work, many_tasks, monkeypatch
):
    lines = [
        *CHR21_LINES[:3],
        *others("1", 30),
        CHR21_LINES[3],
        *others("2", 60),
        CHR21_LINES[4],
    ]
    (work / "genome.vcf").write_text("".join(lines))
    monkeypatch.setattr(chromosome_map, "MAX_GAPS", 1)
    run_cli(work, "extract 21 @genome.vcf @21.vcf")
    first_extent, second_extent = json.loads(
        (work / chromosome_map.MAP_NAME).read_text()
    )["genome.vcf"]["holds"]["21"][-1]
    assert (
        first_extent[0] == 0
        and len("".join(lines[:33])) <= first_extent[1] < second_extent[0]
    )
    assert (work / "21.vcf").read_text() == "".join(CHR21_LINES[:5])
