"""A small synthetic study for the tests, with realistic LD structure and a wide range of edge cases.

All samples, identifiers and calls are synthetic, and the malformed lines are intentional.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from coinherit.callset import FIELD_TITLES, FIELDS
from coinherit.study import SCHEMAS

_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}
_LABELS = [
    *[("GBR", "EUR")] * 14,
    *[("FIN", "EUR")] * 14,
    *[("CHB", "EAS"), ("CHS", "EAS"), ("YRI", "AFR"), ("PEL", "AMR"), ("GIH", "SAS")]
    * 6,
    *[(None, "EUR"), ("CHB ", "EAS"), ("FIN", "eur"), (None, None), ("CHB", "EUR")],
]
_EDGE_CASE_CALLS = [
    *(
        None,
        "",
        ".",
        "./.",
        "0|.",
        "0/1/1",
        "01|0",
        "0|",
        "|1",
        "1 ",
        "0-1",
        "7|0",
        "a|b",
        "1|10",
    ),
    *(
        "1",
        "0",
        "1:3",
        "0|1:5:.",
        ":9",
        "x:.",
        "١|0",
        "0|99999999999999999999",
        "256|0",
    ),
]
_BASE_TIMESTAMP = datetime(2024, 3, 28, tzinfo=UTC)


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    columns = (column.split() for column in SCHEMAS[table].split(", "))
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema([(name, _TYPES[type_name]) for name, type_name in columns])
    pq.write_table(pa.Table.from_pylist(rows, schema), path, row_group_size=100)


def write_study(study_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write `tables` to a study directory as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(study_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(study_dir)


def make_header_line(sample_names: list[str]) -> str:
    return "\t".join([*FIELD_TITLES, *sample_names])


def make_line_rows(
    key_column: str, name: str, lines: list[str], **extra_columns
) -> list[dict]:
    return [
        {key_column: name, "line_no": 3 * i, "line_text": line} | extra_columns
        for i, line in enumerate(lines, 1)
    ]


def make_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    panel = [
        {
            "sample_name": f"S{i * 37 % 101}",
            "line_no": 3 * i + 1,
            "pop": pop,
            "super_pop": super_pop,
        }
        | {"gender": rng.choice(["male", "female"] * 4 + [" Male\t", "other", None])}
        for i, (pop, super_pop) in enumerate(rng.sample(_LABELS, len(_LABELS)))
    ]
    sample_names = [sample["sample_name"] for sample in panel]
    males = [sample["sample_name"] for sample in panel if sample["gender"] == "male"]
    files = {
        "chr1.vcf": ("1", 170, sample_names),
        "_chr 2/é*.vcf.gz": (
            "2",
            110,
            rng.sample(
                sample_names[1:] + ["stranger", sample_names[5]], len(sample_names) + 1
            ),
        ),
        "part-2": ("2", 20, sample_names[::-1]),
        "chr21.vcf": ("21", 25, sample_names),
        "chrX.vcf": ("X", 25, sample_names),
        "chrY.vcf": ("Y", 10, males),
        "other.vcf": ("chr 7/alt", 8, sample_names),
        "headless.vcf": ("3", 3, sample_names),
    }
    variants, headers = [], make_line_rows(
        "file_name", "empty.vcf", ["##only", "#CHROM\tPOS "]
    )
    for file_name, (chrom, count, samples) in files.items():
        haploid = males if chrom in "XY" else []
        variants += [
            row | {"file_name": file_name}
            for row in _records(rng, chrom, count, samples, haploid)
        ]
        header_lines = ["##fileformat=VCFv4.2 ", "##note=größe #1"] * (
            file_name != "chr21.vcf"
        )
        header_lines += [
            make_header_line(samples) + " ",
            "#after",
            make_header_line(sample_names[:3]),
        ] * (chrom != "3")
        headers += make_line_rows("file_name", file_name, header_lines)
    variants += [
        variants[20] | {"snp_id": snp_id}
        for snp_id in [variants[20]["snp_id"]] * 12 + ["rs5"] * 3
    ]
    variants += [
        row | {"chrom": "21", "file_name": "chr21.vcf"} for row in variants[30:42]
    ]
    variants += [
        variants[60] | {"pos": variants[60]["pos"] + gap}
        for gap in (100_000, 100_001, -900_000)
    ]
    variants = [
        row | {"record_id": 7 * i + 2**33 * (i > 90)} for i, row in enumerate(variants)
    ]
    snp_ids = sorted(
        {row["snp_id"] for row in variants if (row["snp_id"] or "")[2:].isdigit()}
    )
    archive = _make_merge_archive_rows(rng, [int(snp_id[2:]) for snp_id in snp_ids])
    tables = {
        "panel": panel,
        "variants": variants,
        "vcf_headers": headers,
        "vcf_lines": _make_delivery_rows(rng, variants, sample_names),
        "merge_archive": archive,
        "snp_lists": _make_snp_list_rows(
            rng,
            snp_ids + [f"rs{row['new_num']}" for row in archive],
            variants[20]["snp_id"],
        ),
        "ld_report_lines": _make_ld_report_rows(rng, variants),
        "cohort_requests": _make_request_rows(),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _records(
    rng: random.Random, chrom: str, count: int, samples: list[str], haploid: list[str]
):
    """Yield variant records. Each haplotype copies one of six founders and occasionally switches to another."""
    founders = [[rng.randrange(6), rng.randrange(6)] for _ in samples]
    pos = 0
    for _ in range(count):
        pos += rng.choice([0, 20, 35, 700, 2_500, 5_000, 9_003, 20_000] * 5 + [110_000])
        n_alts = rng.choice([1] * 24 + [2, 2, 3, 11, 140])
        alleles = [rng.choice([0, 0, rng.randint(1, n_alts), n_alts]) for _ in range(6)]
        separator, switch_rate = rng.choice("|" * 11 + "/"), rng.choice(
            [0.01] * 9 + [0.7]
        )
        calls = []
        for name, pair in zip(samples, founders):
            pair[:] = [
                rng.randrange(6) if rng.random() < switch_rate else founder
                for founder in pair
            ]
            call = separator.join(
                str(alleles[founder]) for founder in pair[: 1 if name in haploid else 2]
            )
            calls.append(rng.choice(_EDGE_CASE_CALLS) if rng.random() < 0.025 else call)
        constant_calls = [[call] * len(calls) for call in ("0|1", "0|0", ".")]
        yield {
            "chrom": chrom,
            "pos": pos,
            "snp_id": rng.choice(
                [f"rs{5 * 10**9 + rng.randrange(2000)}"] * 17 + [".", None, "rs1;rs2"]
            ),
            "ref_allele": rng.choice("A A C G T T AT a".split()),
            "alt_alleles": (
                ",".join(rng.choices("ACGT", k=n_alts)) if rng.random() < 0.96 else None
            ),
            "qual": rng.choice(["100", "099.50", None]),
            "filter_status": rng.choice(["PASS"] * 9 + ["pass", ".", None]),
            "info": rng.choice(
                ["AC=3;OLD_AC=1;;AF;DP=7", ".", None, 'NOTE="a#b" ü;.;AN=4', ""]
            ),
            "format_keys": rng.choice(["GT", "GT:DP", None]),
            "calls": rng.choice(
                [calls] * 110
                + [None, [], [""], calls[:9], calls + ["1|1"], *constant_calls]
            ),
        }


def _make_merge_archive_rows(rng: random.Random, rs_numbers: list[int]) -> list[dict]:
    retired = rng.sample(rs_numbers, 90)
    merges = [
        (old, rng.choice([old + 10**9, 77, rng.choice(rs_numbers), None, old]))
        for old in retired[5:]
    ]
    merges += rng.sample(merges, 12) + [(old, 78) for old, _ in rng.sample(merges, 8)]
    merges += [(number, number + 1) for number in range(100, 170)] + [(retired[0], 100)]
    merges += [
        (retired[1], 201),
        (201, 202),
        (202, 203),
        (203, 201),
        (300, 301),
        (301, 300),
    ]
    merges += [(retired[2], 400), (400, 401), (401, 402), (401, 403)]
    return [
        {
            "old_num": old,
            "new_num": new,
            "build_no": rng.choice([None, 130, 150]),
            "updated_at": rng.choice(
                [None, _BASE_TIMESTAMP, _BASE_TIMESTAMP - timedelta(9)]
            ),
            "remark": rng.choice([None, '"']),
        }
        for old, new in merges
    ]


def _make_snp_list_rows(
    rng: random.Random, snp_ids: list[str], duplicate_id: str
) -> list[dict]:
    rows = make_line_rows("list_name", "blank.txt", ["", " . "])
    for name in ("b.txt", "a.txt", "Z.txt"):
        lines = [
            rng.choice([" ", "\t\v"]).join(rng.sample(snp_ids, rng.randint(0, 3)))
            for _ in range(18)
        ]
        lines += [f"  {duplicate_id} RS5\r", "rs5\xa0 rs170 rs1;rs2", lines[0]]
        rows += make_line_rows("list_name", name, lines)
    return rows


def _make_request_rows() -> list[dict]:
    raw_requests = [
        *(
            (None, "EUR", None),
            ("'CHB, CHS'", "", "1, 23,X,99"),
            ("YRI", " EAS ,SAS,,", "2,24"),
        ),
        *(
            (None, None, "1"),
            ("ZZZ", None, None),
            ("GBR", " ", ""),
            ("FIN,FIN", None, "','"),
        ),
    ]
    columns = ("populations", "superpopulations", "chromosomes")
    return [
        dict(zip(columns, values), request_id=i * 5 - 7)
        for i, values in enumerate(raw_requests)
    ]


def _make_delivery_rows(
    rng: random.Random, variants: list[dict], sample_names: list[str]
) -> list[dict]:
    rows = []
    for i, file_name in enumerate(
        ["b0.vcf", "b 1%41.vcf", ".b2", "b3.vcf", "b4.vcf", "b5.vcf"]
    ):
        samples = rng.sample(sample_names, len(sample_names) - i) if i < 5 else []
        lines = []
        for new_record in _records(rng, "1", 22, samples, []):
            record = rng.choice([new_record, *rng.sample(variants[:60], 3)])
            fields = [
                "." if record[name] is None else str(record[name]) for name in FIELDS
            ]
            lines.append(
                "\t".join(fields + [call or "" for call in new_record["calls"] or []])
            )
        valid_fields = lines[0].split("\t")
        corruptions = [
            (0, ""),
            (3, ""),
            (1, "-5"),
            (1, "1" * 19),
            (1, "١"),
            (1, "047"),
            (0, "\ufeff1"),
        ]
        lines += [
            "\t".join(valid_fields[:idx] + [value] + valid_fields[idx + 1 :])
            for idx, value in corruptions
        ]
        lines += ["", " ", "# resumed", lines[1], lines[2] + "\t", lines[3][:12]]
        lines += [make_header_line(samples[::-1])] * (i == 0)
        rng.shuffle(lines)
        header_lines = [
            "##a ",
            "##a ",
            *[lines[4], ""] * (i == 1),
            "##b",
            *[make_header_line(samples)] * (i != 3),
        ]
        file_rows = make_line_rows(
            "file_name",
            file_name,
            [line + "\r" * (i == 2) for line in header_lines + lines],
        )
        first_day = _BASE_TIMESTAMP + timedelta(i // 2 * 2)
        rows += [
            row | {"fetched_at": first_day + timedelta(row["line_no"] // 60)}
            for row in file_rows
        ]
    rows += make_line_rows(
        "file_name",
        "bare.vcf",
        [make_header_line(sample_names)],
        fetched_at=_BASE_TIMESTAMP,
    )
    rows += make_line_rows(
        "file_name",
        "short.vcf",
        ["", "#CHROM\tPOS", "1\t5"],
        fetched_at=_BASE_TIMESTAMP,
    )
    return rows + rng.sample(rows, 40)


def _make_ld_report_rows(rng: random.Random, variants: list[dict]) -> list[dict]:
    rows = []
    r2_values = [
        "1",
        "0.5",
        "0.8",
        "7.5e-01",
        "0.49",
        "1E-5",
        "0",
        "nan",
        "0,81",
        "1.01",
        ".5",
        "1e999",
    ]
    for i, study in enumerate(["east", "East", None, "east", "unknown"]):
        lines = [
            "  CHR_A  BP_A SNP_A CHR_B BP_B SNP_B   R2 ",
            "",
            "1 5 rs1 1 6 rs2",
            "1 +5 a 1 6 b 1",
        ]
        for _ in range(50):
            pair = rng.choices(
                rng.choice([variants[18:24], variants[300:335], variants]), k=2
            )
            variant_fields = [
                f"{row['chrom'].replace('X', '23')}\t{row['pos']}  {row['snp_id'] or '.'}"
                for row in pair
            ]
            lines.append(
                rng.choice(["", " \f"])
                + " ".join([*variant_fields, rng.choice(r2_values)])
                + " \r"[: i % 3]
            )
        written_at = _BASE_TIMESTAMP + timedelta(i % 3 * 4)
        rows += make_line_rows(
            "report_name", f"run {i}.ld", lines, study=study, written_at=written_at
        )
    return rows + rng.sample(rows, 30)
