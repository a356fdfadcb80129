"""Text fixtures for eight synthetic samples, with hand-computed expected scores."""

import gzip
from pathlib import Path

from coinherit.cli import main

VCF_COLUMN_HEADER = "#CHROM POS ID REF ALT QUAL FILTER INFO FORMAT"
REPORT_HEADER = "CHR_A BP_A SNP_A CHR_B BP_B SNP_B R2"
FILES = {
    "panel.tsv": """sample pop super_pop
        N1 GBR EUR
        N2 GBR EUR
        N3 CHB EAS
        N4 FIN EUR
        N5 CHS EAS
        N6 FIN EUR
        N7 YRI AFR
        N8 CHB EAS""",
    "vcf/chr21.vcf": f"""##fileformat=VCFv4.1
        {VCF_COLUMN_HEADER} N1 N2 N3 N4 N5 N6 N7 N8
        21 100 rs1  A  G   100  PASS .        GT    0|0   0|1   0|0   0|1   1|1   1|1   0|1   0|0
        21 200 rs20 C  T   100  PASS .        GT    0|0   0|1   1|1   0|1   0|1   1|1   0|0   0|0
        21 300 rs3  G  A   100  PASS .        GT    1|1   1|0   1|1   1|0   0|0   0|0   1|0   1|1
        21 400 rs4  T  C   99.5 PASS .        GT    0|0   0|0   0|1   0|1   0|0   0|1   0|0   0|0
        21 500 rs5  A  C   100  PASS NOTE=a#b GT    0|1   0|0   0|0   1|1   0|1   1|0   0|0   0|1
        21 600 rs6  C  G   100  PASS AC=3     GT    0|0   0|0   0|1   0|0   0|0   0|0   1|1   0|0
        21 700 rs70 G  T   100  PASS .        GT    0|0   ./.   0|0   0|1   0|1   1|1   0|0   0|0
        21 800 rs8  A  C,T 100  PASS .        GT    0|0   0|2   0|1   1|2   1|1   2|2   1|1   0|0
        21 900 .    AT A   .    q10  .        GT:DP 0/0:9 0/1:7 0/0:8 1/1:6 0/0:9 1/1:5 0/1:7 0/0:8""",
    "vcf/chr22.vcf.gz": f"""{VCF_COLUMN_HEADER} N8 N7 N6 N5 N4 N3 N2 N1
        22 050 rs22 A G 100 PASS . GT 0|0 0|1 1|1 1|1 0|1 0|0 0|1 0|0""",
    "vcf/chrY.vcf": f"""{VCF_COLUMN_HEADER} N1 N4 N5 N8
        Y 10 rs24 A G 100 PASS . GT 0 1 1 0""",
    "archive.gz": """20 2 130 0
        70 71 131 0
        71 7 150 0
        999""",
    "merges.tsv": """old_rsid new_rsid
        rs20 rs2
        rs70 rs71
        rs71 rs7""",
    "snps.txt": "rs1\n\nrs1 rs404",
}
EUROPEAN_REPORT = f"""{REPORT_HEADER}
    21 100 rs1 21 100 rs1 1.0
    21 100 rs1 21 200 rs2 1.0
    21 100 rs1 21 300 rs3 1.0
    21 100 rs1 21 400 rs4 0.5
    21 100 rs1 21 700 rs71 1.0
    21 100 rs1 21 800 rs8 1.0
    21 100 rs1 21 900 . {8 / 11}"""
DPRIME_REPORT = "\n".join(
    map(" ".join, zip(EUROPEAN_REPORT.splitlines(), ["DPRIME", *["1.0"] * 6, "nan"]))
)


def to_tsv(aligned_text: str) -> str:
    return "".join("\t".join(line.split()) + "\n" for line in aligned_text.splitlines())


def contents(root: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def write_files(output_dir: Path) -> Path:
    (output_dir / "vcf").mkdir()
    for name, aligned_text in FILES.items():
        data = to_tsv(aligned_text).encode()
        (output_dir / name).write_bytes(
            gzip.compress(data) if name.endswith(".gz") else data
        )
    return output_dir


def run_cli(work_dir: Path, command: str) -> None:
    main(command.replace("@", f"{work_dir}/").split())
