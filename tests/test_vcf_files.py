"""VCF text is read in place and written in order, with minimal shuffling of genotype calls."""

import gzip
import io
import random
import re
from pathlib import Path

import pytest

from coinherit.callset import CallSet
from coinherit.filesystem import FileSystem
from coinherit.operators import layouts
from coinherit.parallel import joins
from coinherit.parallel.scratch import get_checkpoint_folder
from coinherit.plans import findings, ingest, rewrite
from coinherit.sources import bgzf, headers
from coinherit.sources.listing import list_files
from coinherit.sources.splits import Splits
from coinherit.sources.text import read_lines
from coinherit.sources.vcf import VcfFiles, read_vcf, write_vcf
from tests.eight_samples import VCF_COLUMN_HEADER, run_cli, to_tsv
from tests.running import executed_plans

HEADER = to_tsv(
    f"##fileformat=VCFv4.1\n{VCF_COLUMN_HEADER} N1 N2 N3 N4 N5 N6 N7 N8"
).splitlines()
EUROPEAN_FIELD_INDICES = [*range(9), 9, 10, 12, 14]


def make_synthetic_records(count: int, chrom: str = "21") -> list[str]:
    """Generate records with random positions and IDs, so sorting by either cannot reproduce the input order."""
    rng = random.Random(count)
    fixed_fields = (
        f"{chrom} {rng.randrange(10**6)} rs{rng.randrange(60)} A G . . . GT"
        for _ in range(count)
    )
    return [
        "\t".join([*fields.split(), *rng.choices(["0|0", "0|1", "1|1"], k=8)])
        for fields in fixed_fields
    ]


def join_lines(lines: list[str]) -> str:
    return "".join(f"{line}\n" for line in lines)


def select_european_fields(lines: list[str]) -> list[str]:
    rows = (line.split("\t") for line in lines)
    return [
        "\t".join(field for i, field in enumerate(row) if i in EUROPEAN_FIELD_INDICES)
        for row in rows
    ]


def count_operators_on_calls(plans: list[str], operator: str) -> int:
    """Count the plan operators of the given type whose input includes genotype calls or raw record lines."""
    pattern = rf"\) {operator}\b.*\nInput \[\d+\]: (.*)"
    plan_inputs = ({*re.findall(pattern, plan)} for plan in plans)
    return sum(
        bool(re.search(r"calls#|section#.*line_text#", columns))
        for inputs in plan_inputs
        for columns in inputs
    )


@pytest.fixture
def long_vcf(work, many_tasks) -> list[str]:
    lines = HEADER + make_synthetic_records(120)
    (work / "long.vcf").write_text(join_lines(lines))
    return lines


def test_sample_filter_scans_once_without_checkpointing_shuffling_or_sorting_calls(
    spark, work, long_vcf
):
    checkpoint_dir = Path(get_checkpoint_folder(spark).removeprefix("file:"))
    existing_paths = {*checkpoint_dir.rglob("*")}
    with executed_plans(spark) as plans:
        run_cli(work, "filter-samples -s EUR @panel.tsv @long.vcf @eur.vcf")
    assert (work / "eur.vcf").read_text() == join_lines(
        select_european_fields(long_vcf)
    )
    assert (
        count_operators_on_calls(plans, "MapInArrow")
        == sum("long.vcf]" in plan for plan in plans)
        == 1
    )
    assert (
        count_operators_on_calls(plans, "Exchange")
        == count_operators_on_calls(plans, "Sort")
        == 0
    )
    new_files = [
        path
        for path in checkpoint_dir.rglob("*")
        if path not in existing_paths and path.is_file()
    ]
    assert not any(
        b"0|1" in path.read_bytes() or path.suffix == ".parquet" for path in new_files
    )


def test_stored_calls_are_written_without_shuffle_unless_splits_interleave(
    spark, work, long_vcf
):
    mixed = HEADER + [
        line
        for pair in zip(make_synthetic_records(9), make_synthetic_records(9, "X"))
        for line in pair
    ]
    (work / "mixed.vcf").write_text(join_lines(mixed))
    for name, lines, n_shuffles in (("long", long_vcf, 0), ("mixed", mixed, 1)):
        spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
        run_cli(work, f"ingest @{name}.vcf @{name}")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
        with executed_plans(spark) as plans:
            run_cli(work, f"filter-samples -s EUR @panel.tsv @{name} @eur.vcf")
        assert (work / "eur.vcf").read_text() == join_lines(
            select_european_fields(lines)
        )
        assert count_operators_on_calls(plans, "Exchange") == n_shuffles


@pytest.mark.parametrize("scattered", [False, True])
def test_part_file_size_is_bounded_regardless_of_record_width(
    spark, work, many_tasks, monkeypatch, scattered
):
    monkeypatch.setattr(FileSystem, "can_concatenate", lambda self, folder: False)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8000")
    lines = (
        HEADER
        + make_synthetic_records(300)
        + [line + "\t0|0" * 400 for line in make_synthetic_records(30)]
    )
    (work / "wide.vcf").write_text(join_lines(lines))
    callset = read_vcf(spark, work / "wide.vcf", tolerant=True)
    if scattered:
        callset = CallSet(
            callset.records.drop("section").repartition(3), callset.headers
        )
    write_vcf(callset, work / "out")
    (output_file,) = list_files(spark, work / "out")
    assert (
        len(output_file.parts) >= 8
        and max(part.size for part in output_file.parts) < 16_000
    )
    assert [
        row.line_text
        for row in read_lines(spark, work / "out").sort("line_no").collect()
    ] == lines


@pytest.mark.parametrize(("limit", "n_moves"), [(10**7, 0), (20_000, 0), (0, 1)])
def test_update_ids_shuffles_calls_at_most_once(
    spark, work, long_vcf, monkeypatch, limit, n_moves
):
    merges = [(f"rs{i}", f"rs{i * 7 % 1000}") for i in range(0, 6000, 2)] + [
        ("rs4", "rs1")
    ] * 2
    (work / "merges.tsv").write_text(join_lines([*map("\t".join, merges)]))
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    with executed_plans(spark) as plans:
        run_cli(work, "update-ids @merges.tsv @long.vcf @new.vcf")
    expected = [
        "\t".join([chrom, pos, new_id, rest])
        for chrom, pos, original_id, rest in (
            line.split("\t", 3) for line in long_vcf[2:]
        )
        for new_id in sorted(
            new_id for old_id, new_id in merges if old_id == original_id
        )
        or [original_id]
    ]
    assert len(expected) > 120 and (work / "new.vcf").read_text() == join_lines(
        HEADER + expected
    )
    assert count_operators_on_calls(plans, "Exchange") == n_moves


def test_record_ids_are_stable_when_partition_size_changes(spark, work, long_vcf):
    records = read_vcf(spark, [work / "long.vcf", work / "vcf"]).records.select(
        "record_id", "calls"
    )
    before = sorted(records.collect())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    assert sorted(records.where("record_id > 0").collect()) == before
    assert [row.calls for row in before[:120]] == [
        line.split("\t", 9)[9] for line in long_vcf[2:]
    ]


@pytest.mark.parametrize(
    "by_arrow", [False, True], ids=["only_hadoop_reaches_it", "tasks_reach_it"]
)
def test_findings_report_source_line_numbers_and_late_column_header_is_used(
    work, remote, many_tasks, by_arrow
):
    # Injected errors: records before the column header, and a truncated line after a split of only blank lines.
    early = make_synthetic_records(30)
    late = make_synthetic_records(40)
    lines = [
        HEADER[0],
        *early,
        HEADER[1],
        *late[:20],
        *[""] * 800,
        "21\t5\tcut",
        "# note",
        *late[20:],
    ]
    (work / "odd.vcf").write_bytes("".join(f"{line}\r\n" for line in lines).encode())
    run_cli(
        work if by_arrow else remote,
        "filter-samples --strict -s EUR @panel.tsv @odd.vcf @out/eur.vcf",
    )
    assert (work / "out/eur.vcf").read_text() == join_lines(
        select_european_fields(HEADER + late)
    )
    dropped_lines = (
        (work / "out/_findings/eur.vcf.dropped_lines.tsv").read_text().splitlines()[1:]
    )
    assert dropped_lines[:-1] == [
        f"odd.vcf\t{line_no}\tno_header\t{line}"
        for line_no, line in enumerate(early, 2)
    ]
    assert dropped_lines[-1] == "odd.vcf\t853\tfield_count\t21\t5\tcut"


def test_only_malformed_files_are_rescanned_and_findings_clear_once_fixed(spark, work):
    valid_text = (work / "vcf/chrY.vcf").read_text()
    (work / "vcf/chrY.vcf").write_text(valid_text + "Y\tcut\n")
    with executed_plans(spark) as plans:
        run_cli(work, "filter-samples -s EUR @panel.tsv @vcf @out")
    assert [name for plan in plans for name in {*re.findall(r"vcf/(chr.*)\]", plan)}][
        1:
    ] == ["chrY.vcf"]
    (work / "vcf/chrY.vcf").write_text(valid_text)
    run_cli(work, "filter-samples -s EUR @panel.tsv @vcf @out")
    assert (
        len((work / "out" / findings.DROPPED_LINES_PATH).read_text().splitlines()) == 1
    )


def test_handles_empty_folders_and_files_without_column_header_or_records(spark, work):
    (work / "in").mkdir()
    assert rewrite.update_identifiers(
        spark, work / "merges.tsv", work / "in", work / "out"
    ).records.isEmpty()
    for name, lines in {
        "empty.vcf": [],
        "bare.vcf": make_synthetic_records(1),
        "titles.vcf": HEADER,
    }.items():
        (work / "in" / name).write_text(join_lines(lines))
    run_cli(work, "update-ids @merges.tsv @in @out")
    assert {path.name: path.read_text() for path in work.glob("out/*.vcf")} == {
        "bare.vcf": to_tsv(VCF_COLUMN_HEADER) + join_lines(make_synthetic_records(1)),
        "titles.vcf": join_lines(HEADER),
    }
    run_cli(work, "export @panel.tsv @in @sorted")
    assert (
        "bare.vcf\t1\tno_header"
        in (work / "sorted" / findings.DROPPED_LINES_PATH).read_text()
    )
    run_cli(
        work, "filter-samples --by-position -s EUR @panel.tsv @vcf/chrY.vcf @refused"
    )
    assert not [*work.glob("refused/*.vcf")]


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_header_read_size_is_independent_of_record_count(
    spark, tmp_path, monkeypatch, pack
):
    def open_with_read_tracking(path: str):
        class ReadTrackingFile(io.FileIO):
            def close(self):
                Path(f"{self.name}.read").write_text(str(self.tell()))
                super().close()

        return ReadTrackingFile(path.removeprefix("file:"))

    monkeypatch.setattr(headers, "open_file", open_with_read_tracking)
    records = join_lines(make_synthetic_records(30_000))
    read_sizes = set()
    for n_copies in (1, 4):
        path = tmp_path / f"{n_copies}.vcf{'.gz' * (pack is not bytes)}"
        path.write_bytes(pack((join_lines(HEADER) + records * n_copies).encode()))
        with executed_plans(spark) as plans:
            assert [
                row.line_text for row in VcfFiles.open(spark, path).headers.collect()
            ] == HEADER
        read_sizes.add(int(Path(f"{path}.read").read_text()))
        assert (
            "Scan text" not in "".join(plans) and max(read_sizes) < path.stat().st_size
        )
    assert len(read_sizes) == 1


def test_header_ends_at_first_non_comment_line_on_any_file_system(spark, work, remote):
    (work / "vcf/gap.vcf").write_bytes("\ufeff##a \r\n##a\n\n#CHROM\n".encode())
    (work / "vcf/none.vcf").write_text(" #\n#CHROM\n")
    header_rows = sorted(
        ingest.read_headers(spark, work / "vcf", work / "headers.tsv").collect()
    )
    assert header_rows == sorted(ingest.read_headers(spark, f"{remote}/vcf").collect())
    assert len(header_rows) == 6 and header_rows[-2:] == [
        ("gap.vcf", 1, "##a"),
        ("gap.vcf", 2, "##a"),
    ]
    assert len((work / "headers.tsv").read_text().splitlines()) == 7


@pytest.mark.parametrize("block_bytes", [1, 37, 900])
def test_bgzf_file_is_split_across_tasks(
    spark, tmp_path, many_tasks, monkeypatch, block_bytes
):
    lines = [
        *HEADER,
        *make_synthetic_records(60),
        "",
        "x" * 3000,
        *make_synthetic_records(61),
    ]
    monkeypatch.setattr(bgzf, "BLOCK_BYTES", block_bytes)
    (path := tmp_path / "a.vcf.gz").write_bytes(
        bgzf.pack("\r\n".join(lines).encode()) + bgzf.compress_block(b"")
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", path.stat().st_size * 3)
    scanned_df = Splits.of(spark, list_files(spark, path)).scan()
    assert scanned_df.select("section").distinct().count() >= 6
    assert sorted(read_lines(spark, path).collect()) == [
        ("a.vcf", *line) for line in enumerate(lines, 1)
    ]


def test_wide_layout_shared_by_many_files_is_broadcast_once(spark, monkeypatch):
    header = "\t".join([*VCF_COLUMN_HEADER.split(), *map(str, range(2000))])
    lines_df = spark.range(50).selectExpr(
        "string(id) AS file_name", "1L AS line_no", f"'{header}' AS line_text"
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 2 * len(header))
    assert isinstance(layouts.read_layouts(lines_df), layouts.BroadcastLayouts)
