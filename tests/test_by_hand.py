"""Test the analyses against hand-computed results for six synthetic samples and six records.

The study covers ties, nulls and boundary values. Records 1 and 2 have an r2 of exactly 0.5. Record 3 is
exactly 100,000 bp from record 1, and record 4 is 1 bp further. Record 5 is out of order, and its two ALTs tie.
"""

from datetime import UTC, datetime

import pytest

from coinherit.queries.catalog import get_analyses
from tests.made_up import make_header_line, make_line_rows, write_study

PANEL = [
    ("A", "GBR", "EUR", "male"),
    ("B", "GBR", "EUR", "female"),
    ("C", "FIN", "EUR", " Male"),
    ("D", "FIN", "EUR", None),
    ("E", "CHB", "EAS", "female"),
    ("F", "CHB", "EAS", "male"),
]
RECORDS = [
    ("1", 100, "rs1", "A", "G", "PASS", "0|0 0|1 0|1 1|1 0|0 1|1"),
    ("1", 5100, "rs2", "C", "T", "PASS", "0|0 0|0 0|1 0|1 0|0 0|1"),
    ("1", 100_100, "rs3", "C", "G", "q10", "1|1 1|0 1|0 0|0 0|0 0|0"),
    ("1", 100_101, None, "G", "A", "PASS", "0|0 0|1 0|1 1|1 0|1 ./."),
    ("1", 50, "rs5", "G", "C,T", None, "0|2 1/0 0|. 0|0:7 2|2 0|0"),
    ("X", 10, "rs6", "A", "G", "PASS", "1 0|1 0|0 0 0|0 ."),
]
MERGE_ARCHIVE = [(5, 2), (5, 2), (3, 3), (6, 7), (7, 2), (8, 9), (8, 1), (1, None)]
SNP_LISTS = {"a": ["rs1 rs1 .", "rs9"], "b": ["rs2", "RS3"], "c": ["rs7"]}
DELIVERY_LINES = [
    "1 100 rs1 A G . . . GT 1/0 1 0|0",
    "1 7 . A G . . . GT 0|0 0|0 0|5",
    "#late",
]
LD_REPORT_LINES = [
    "1 100 rs1 1 5100 rs2 0.9",
    "1 100 rs1 23 10 rs6 1",
    "1 100101 . 1 7 rs8 0.1",
    "1 50 rs5 1 100100 rs3 nan",
]
OLDER_LD_REPORT_LINES = ["1 100 rs1 1 5100 rs2 1.0"]


@pytest.fixture(scope="module")
def small_study(tmp_path_factory) -> str:
    def make_rows(columns: str, values: list[tuple], index_column: str) -> list[dict]:
        return [
            dict(zip(columns.split(), row)) | {index_column: i}
            for i, row in enumerate(values, 1)
        ]

    variants = make_rows(
        "chrom pos snp_id ref_allele alt_alleles filter_status calls",
        RECORDS,
        "record_id",
    )
    shared_fields = {"file_name": "f.vcf", "info": "AC=9;OLD_AC=1;;."}
    delivery = [
        "##x ",
        make_header_line([*"BAE"]),
        *(line.replace(" ", "\t") for line in DELIVERY_LINES),
    ]
    may = datetime(2024, 5, 1, tzinfo=UTC)
    march = datetime(2024, 3, 1, tzinfo=UTC)
    tables = {
        "panel": make_rows("sample_name pop super_pop gender", PANEL, "line_no"),
        "variants": [
            row | shared_fields | {"calls": row["calls"].split()} for row in variants
        ],
        "vcf_headers": make_line_rows(
            "file_name", "f.vcf", [make_header_line([*"ABCDEF"])]
        ),
        "vcf_lines": make_line_rows("file_name", "d.vcf", delivery, fetched_at=may),
        "merge_archive": make_rows("old_num new_num", MERGE_ARCHIVE, "flipped"),
        "snp_lists": [
            row
            for name, lines in SNP_LISTS.items()
            for row in make_line_rows("list_name", name, lines)
        ],
        "cohort_requests": make_rows(
            "populations", [("'FIN, CHB,,zz'",), (None,)], "request_id"
        ),
        "ld_report_lines": make_line_rows(
            "report_name", "r.ld", LD_REPORT_LINES, written_at=may
        )
        + make_line_rows(
            "report_name", "s.ld", OLDER_LD_REPORT_LINES, written_at=march
        ),
    }
    return write_study(tmp_path_factory.mktemp("small"), tables)


@pytest.mark.parametrize(
    ("name", "files"),
    [
        (
            "cohort_select",
            {"request_errors.tsv": ["request_id error", "2 no_selector"]},
        ),
        (
            "ld_after_qc",
            {
                "removed_samples.tsv": ["sample", "C"],
                "removed_records.tsv": ["rec", "3", "5"],
            },
        ),
        (
            "ld_by_superpopulation",
            {"EAS.ld": ["CHR_A", *["1 100 rs1"] * 3, *["1 5100 rs2"] * 3]},
        ),
        (
            "ld_report_reidentify",
            {
                "r.ld": [
                    "CHR_A",
                    LD_REPORT_LINES[0],
                    "1 100 rs1 X 10 rs7 1.0",
                    LD_REPORT_LINES[2],
                    "1 50 rs2 1 100100 rs3 nan",
                ]
            },
        ),
    ],
)
def test_output_lines_have_expected_prefixes(spark, small_study, tmp_path, name, files):
    get_analyses()[name](spark, small_study, output=str(tmp_path))
    for file_name, prefixes in files.items():
        lines = (tmp_path / file_name).read_text().replace("\t", " ").splitlines()
        assert [
            line[: len(prefix)] for line, prefix in zip(lines, prefixes, strict=True)
        ] == prefixes
