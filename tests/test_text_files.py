import gzip
from contextlib import suppress

import pytest

from coinherit.filesystem import FileSystem
from coinherit.sources.listing import list_files
from coinherit.sources.outputs import MANIFEST_FILE, REPLACED_FOLDER
from coinherit.sources.panel import read_panel
from coinherit.sources.parts import Arranged
from coinherit.sources.snp_lists import read_snp_lists
from coinherit.sources.text import (
    publish_files,
    read_lines,
    write_text_files,
    write_tsv,
)

FILE_NAMES = [
    "plain.txt",
    "a b%20[1]*?.vcf",
    "_hidden",
    ".dot",
    "part-1",
    "x/y:é",
    "zipped.gz",
    "file=-a",
    "",
]


def make_lines_df(spark, names: list[str], n_lines: int):
    rows = [
        (name, i, f"{i}\t'{name}' " * (i % 7))
        for name in names
        for i in range(1, n_lines + 1)
    ]
    return spark.createDataFrame(
        rows, "file_name string, line_no bigint, line_text string"
    )


@pytest.mark.parametrize("compress", [False, True])
def test_round_trip_preserves_file_names_and_line_numbers(
    spark, tmp_path, many_tasks, compress
):
    lines_df = make_lines_df(spark, FILE_NAMES, 60)
    folder = tmp_path / "odd folder"
    write_text_files(lines_df, str(folder), ["line_no"], compress)
    assert [
        path.is_file() for path in folder.iterdir() if path.name != MANIFEST_FILE
    ] == [True] * len(FILE_NAMES)
    assert sorted(read_lines(spark, folder).collect()) == sorted(lines_df.collect())


def read_sorted_lines(spark, path) -> list[tuple]:
    return sorted(read_lines(spark, path).collect())


def arrange_in_reverse(lines_df, n_lines: int) -> Arranged:
    """Partition the lines into sections in reverse order, so the first task gets the last lines."""
    sectioned_df = lines_df.selectExpr(
        "*", f"int(({n_lines} - line_no) * 12 div {n_lines}) AS section"
    )
    return Arranged(
        sectioned_df.repartitionById(12, "section"), ["line_no"], range(11, -1, -1)
    )


@pytest.mark.parametrize("compress", [False, True])
@pytest.mark.parametrize(
    "by_arrow", [False, True], ids=["only_hadoop_reaches_it", "tasks_reach_it"]
)
def test_publishes_single_files_without_concat_support(
    spark, tmp_path, remote, monkeypatch, by_arrow, compress
):
    monkeypatch.setattr(FileSystem, "can_concatenate", lambda self, folder: False)
    lines_df = make_lines_df(spark, ["a", "b"], 50)
    folder = f"{tmp_path if by_arrow else remote}/out"
    publish_files(arrange_in_reverse(lines_df, 50), folder, compress)
    file_bytes = (tmp_path / "out" / ("a.gz" if compress else "a")).read_bytes()
    expected = "".join(f"{row.line_text}\n" for row in lines_df.collect()[:50])
    assert (
        gzip.decompress(file_bytes) if compress else file_bytes
    ).decode() == expected
    assert read_sorted_lines(spark, folder) == sorted(lines_df.collect())


def test_part_files_are_not_renamed(spark, tmp_path, monkeypatch, joins_parts):
    def spy_move(self, source, target, move=FileSystem.move):
        moved_names.append(target.rpartition("/")[2])
        move(self, source, target)

    moved_names = []
    monkeypatch.setattr(FileSystem, "move", spy_move)
    publish_files(
        arrange_in_reverse(make_lines_df(spark, ["a", "b"], 50), 50), tmp_path
    )
    assert [name for name in moved_names if name != MANIFEST_FILE] == ["a", "b"]


def test_publish_rejects_sections_split_across_partitions(spark, tmp_path):
    lines_df = (
        make_lines_df(spark, ["a"], 50)
        .selectExpr("*", "int(line_no div 10) AS section")
        .repartition(3)
    )
    with pytest.raises(RuntimeError, match="order is lost"):
        publish_files(Arranged(lines_df, ["line_no"], range(6)), tmp_path)
    assert not [*tmp_path.iterdir()]


def test_rerun_replaces_previous_outputs_and_preserves_unrelated_files(
    spark, tmp_path, many_tasks, joins_parts
):
    (tmp_path / "notes").write_text("mine")
    for names, n_lines, compress in (
        (["a", "b", "c d/é"], 90, False),
        (["a"], 2, False),
        (["a"], 3, True),
    ):
        lines_df = make_lines_df(spark, names, n_lines)
        path = publish_files(
            arrange_in_reverse(lines_df, n_lines), tmp_path, compress, whole=False
        )["a"]
        assert read_sorted_lines(spark, tmp_path) == sorted(
            [*lines_df.collect(), ("notes", 1, "mine")]
        )
        assert len(read_sorted_lines(spark, path)) == n_lines
    assert {path.name for path in tmp_path.glob("[!_]*")} == (
        {"a.gz", "notes"} if joins_parts else {"notes"}
    )
    assert len([*tmp_path.glob(f"{REPLACED_FOLDER}/*/*")]) == 3 * joins_parts

    (tmp_path / "b").write_text("mine too")
    write_text_files(lines_df, str(tmp_path), ["line_no"])
    assert (tmp_path / "b").read_text() == "mine too"


@pytest.mark.parametrize("stop_at", [MANIFEST_FILE, "b"])
def test_publish_is_atomic_when_interrupted(
    spark, tmp_path, monkeypatch, joins_parts, stop_at
):
    def failing_move(self, source, target, move=FileSystem.move):
        if target == f"{tmp_path}/{stop_at}":
            raise InterruptedError
        moved_paths.append(target)
        move(self, source, target)

    old_df = make_lines_df(spark, ["a", "b", "c"], 40)
    new_df = make_lines_df(spark, ["a", "b"], 30)
    moved_paths = []
    publish_files(arrange_in_reverse(old_df, 40), str(tmp_path), whole=False)
    with monkeypatch.context() as patch, suppress(InterruptedError):
        patch.setattr(FileSystem, "move", failing_move)
        publish_files(arrange_in_reverse(new_df, 30), str(tmp_path), whole=False)
    assert read_sorted_lines(spark, tmp_path) == sorted(
        (old_df if stop_at == MANIFEST_FILE else new_df).collect()
    )
    assert joins_parts or len(moved_paths) <= 2
    write_text_files(make_lines_df(spark, ["d"], 1), str(tmp_path), ["line_no"])
    assert [name for name, *_ in read_sorted_lines(spark, tmp_path)] == ["d"]


def test_write_tsv_overwrites_file_and_preserves_row_order(
    spark, tmp_path, many_tasks, joins_parts
):
    for n_rows in (500, 300):
        df = spark.range(n_rows).selectExpr(
            "id", "-id AS sample", "'GBR' AS pop", "'EUR' AS super_pop"
        )
        path = write_tsv(df, f"{tmp_path}/panel.tsv")
    assert [path.is_file() for path in tmp_path.iterdir()] == [True]
    assert [
        row.sample_name for row in read_panel(spark, path).sort("line_no").collect()
    ] == [str(-i) for i in range(300)]


def test_move_overwrites_target_on_remote_file_system(spark, tmp_path, remote):
    fs = FileSystem(spark, remote)
    for text in ("first", "second"):
        fs.write(f"{remote}/draft", text)
        fs.move(f"{remote}/draft", f"{remote}/final")
    assert {path.name: path.read_text() for path in tmp_path.glob("[!.]*")} == {
        "final": "second"
    }


def test_rejects_unreadable_ambiguous_and_missing_inputs(spark, tmp_path):
    (tmp_path / "a.vcf").write_text("#")
    for name in ("a.vcf.gz", "b.vcf.bgz"):
        (tmp_path / name).write_bytes(gzip.compress(b"#"))
    with pytest.raises(ValueError, match="two inputs"):
        list_files(spark, tmp_path / "a*")
    with pytest.raises(ValueError, match="would not decompress"):
        list_files(spark, tmp_path / "b*")
    with pytest.raises(FileNotFoundError):
        list_files(spark, tmp_path / "c")


def test_read_panel_resolves_columns_by_name_and_preserves_row_order(
    spark, tmp_path, many_tasks
):
    names = [f"N{i * 7 % 300}" for i in range(300)]
    path = tmp_path / "panel.tsv"
    path.write_text(
        "super_pop\tnote\tsample\tpop\t\r\n"
        + "".join(f'EUR\t"\t{name}\t\r\n' for name in names)
    )
    panel = read_panel(spark, path).sort("line_no").collect()
    assert [(row.sample_name, row.pop, row.super_pop, row.gender) for row in panel] == [
        (name, None, "EUR", None) for name in names
    ]
    path.write_text("sample\tpop\n")
    with pytest.raises(ValueError, match="super_pop"):
        read_panel(spark, path)


def test_read_snp_lists_preserves_order(spark, tmp_path):
    (tmp_path / "list").write_text("rs2 . rs1\r\n\n\trs2")
    assert sorted(read_snp_lists(spark, tmp_path).collect()) == [
        ("list", 1, 0, "rs2"),
        ("list", 1, 2, "rs1"),
        ("list", 3, 0, "rs2"),
    ]
