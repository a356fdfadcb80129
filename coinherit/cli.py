"""Command-line interface: `python -m coinherit COMMAND ...`."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from coinherit.filesystem import FileSystem
from coinherit.functions.text import parse_codes
from coinherit.operators.cohorts import Selector
from coinherit.plans import catch_up, fetch, genome, ingest, ld_reports, rewrite
from coinherit.queries.catalog import get_analyses
from coinherit.session import build_session
from coinherit.study import StudyFiles

_ARGUMENT_SPECS = {
    "panel": {"help": "tab-separated file with the columns sample, pop and super_pop"},
    "snp_lists": {"help": "file, folder or pattern of SNP identifiers"},
    "variants": {
        "help": "VCF file, folder or pattern; an ingested store; or a study folder"
    },
    "merges": {"help": "merge table, as the command merge-table writes it"},
    "archive": {"help": "headerless archive of retired SNP numbers"},
    "reports": {"help": "file, folder or pattern of LD reports"},
    "paths": {"help": "file, folder or pattern of plain or gzipped VCFs"},
    "folder": {"help": "folder of the store"},
    "output": {
        "help": "where to write: a folder, or a file ending in .vcf, .vcf.gz or .ld"
    },
    "filtered": {
        "help": "where the filtered VCFs go: a folder, a file or a pattern like {stem}-eur.vcf"
    },
    "updated": {"help": "where the VCFs with updated identifiers go, likewise"},
    "report": {"help": "path of the report, to which .ld is added"},
    "name": {
        "help": "one of: %(choices)s",
        "choices": sorted(get_analyses()),
        "metavar": "name",
    },
    "study": {
        "help": "folder of a study's Parquet tables, an ingested store, or VCF files"
    },
    "indexed": {"help": "folder of block-gzipped VCFs, as the command index writes it"},
    "chromosome_map": {"help": "file in which the map is kept"},
    "chromosomes": {
        "help": "comma-separated chromosomes; 23 is X and 24 is Y",
        "type": parse_codes,
    },
    "-p --populations": {"help": "comma-separated population codes, which are pooled"},
    "-s --superpopulations": {
        "help": "comma-separated super-population codes; these win over -p"
    },
    "--chromosomes": {
        "help": "comma-separated chromosomes; 23 is X and 24 is Y",
        "type": parse_codes,
    },
    "--chromosome-map": {"help": "file that keeps which VCF holds which chromosomes"},
    "--wave-bytes": {
        "help": "input bytes that are loaded and published together",
        "type": int,
    },
    "--flank-bp": {
        "help": "positions on either side of a listed SNP (default 50000)",
        "type": int,
    },
    "--in-parts": {
        "help": "leave large VCFs in parts on an object store",
        "action": "store_true",
    },
    "--min-r2": {"help": "least r2 that is reported (default 0.5)", "type": float},
    "--panel": {"help": "use only the samples of this panel"},
    "--merges": {"help": "update identifiers from this merge table first"},
    "--snp-lists": {
        "help": "file, folder or pattern of SNP identifiers, without a study folder"
    },
    "--archive": {"help": "archive of retired SNP numbers, without a study folder"},
    "--table": {"help": "table that ld_window_pairs has stored, for ld_table_lookup"},
    "--dprime": {"help": "add a column with D-prime", "action": "store_true"},
    "--strict": {
        "help": "drop lines that do not fit their column line",
        "action": "store_true",
    },
    "--level": {
        "help": "panel column that defines the cohorts",
        "choices": ["pop", "super_pop"],
    },
    "--by-position": {
        "help": "give the i-th call to the i-th panel row",
        "action": "store_true",
    },
    "--across-chromosomes": {
        "help": "also pair across chromosomes",
        "action": "store_true",
    },
    "--compress": {"help": "write gzipped files", "action": "store_true"},
}
_POPULATION_OPTIONS = ("-p --populations", "-s --superpopulations")
_CHROMOSOME_OPTIONS = ("--chromosomes", "--chromosome-map")


def analyse(
    spark: SparkSession,
    name: str,
    study: str,
    output: str,
    panel: str | None = None,
    snp_lists: str | None = None,
    archive: str | None = None,
    table: str | None = None,
    **selector: str,
) -> None:
    """Run a built-in analysis on a study folder, or on a store or VCFs with their accompanying text files.

    Results are written to the Parquet table `output`/result-N, where N is the run number. Any additional
    files go to `output`/files, which is also where a streaming analysis resumes from.
    """
    analysis = get_analyses()[name]
    accepted_params = inspect.signature(analysis).parameters
    options = {"cohort": Selector.parse(**selector)} if selector else {}
    options |= {"table": table} if table else {}
    if unsupported := options.keys() - accepted_params:
        raise ValueError(f"{name} does not take a {' or a '.join(sorted(unsupported))}")
    options |= {"output": f"{output}/files"} if "output" in accepted_params else {}
    if not FileSystem(spark, study).glob(study, "*.parquet"):
        study = StudyFiles(study, panel, snp_lists, archive)
    elif panel or snp_lists or archive:
        raise ValueError("a study folder has its own panel, lists and archive")
    result_path = (
        f"{output}/result-{len(FileSystem(spark, output).glob(output, 'result-*')) + 1}"
    )
    analysis(spark, study, **options).write.parquet(result_path)
    print(result_path)


# Maps each command to its job and arguments. Argument names must match the job's parameter names.
_COMMANDS = {
    "validate": (ingest.validate_vcf, "paths", "output"),
    "headers": (ingest.read_headers, "paths", "output"),
    "map-chromosomes": (
        ingest.map_chromosomes,
        "paths",
        "chromosome_map",
        "--chromosomes",
    ),
    "ingest": (ingest.ingest_vcf, "paths", "folder", "--wave-bytes"),
    "merge-table": (rewrite.build_merge_table, "archive", "output"),
    "filter-samples": (
        rewrite.filter_samples,
        *(
            "panel",
            "variants",
            "output",
            *_POPULATION_OPTIONS,
            "--by-position",
            "--strict",
            *_CHROMOSOME_OPTIONS,
        ),
    ),
    "update-ids": (
        rewrite.update_identifiers,
        "merges",
        "variants",
        "output",
        "--strict",
        *_CHROMOSOME_OPTIONS,
    ),
    "extract": (
        rewrite.extract_chromosomes,
        *("chromosomes", "variants", "output", "--strict", "--chromosome-map"),
    ),
    "calculate-ld": (
        ld_reports.calculate_ld,
        *(
            "snp_lists",
            "variants",
            "output",
            "--panel",
            "--min-r2",
            "--across-chromosomes",
            "--dprime",
        ),
        *_CHROMOSOME_OPTIONS,
    ),
    "population-ld": (
        ld_reports.population_ld,
        *(
            "panel",
            "snp_lists",
            "variants",
            "output",
            *_POPULATION_OPTIONS,
            "--merges",
            "--min-r2",
            "--dprime",
        ),
        *_CHROMOSOME_OPTIONS,
    ),
    "cohort-report": (
        genome.cohort_report,
        *("panel", "merges", "snp_lists", "variants", "filtered", "updated", "report"),
        *(*_POPULATION_OPTIONS, "--min-r2", "--dprime"),
    ),
    "ld-by-label": (
        ld_reports.ld_by_label,
        *("panel", "snp_lists", "variants", "output", "--level", "--min-r2"),
    ),
    "genome-run": (
        genome.run_genome,
        *(
            "panel",
            "merges",
            "snp_lists",
            "variants",
            "output",
            *_POPULATION_OPTIONS,
            "--min-r2",
            "--in-parts",
        ),
        *_CHROMOSOME_OPTIONS,
    ),
    "catch-up": (
        catch_up.catch_up,
        *(
            "panel",
            "merges",
            "snp_lists",
            "paths",
            "output",
            *_POPULATION_OPTIONS,
            "--min-r2",
        ),
    ),
    "index": (fetch.index_vcf, "variants", "output", "--strict"),
    "fetch": (fetch.fetch_listed, "snp_lists", "indexed", "output", "--flank-bp"),
    "export": (
        rewrite.export_vcf,
        "panel",
        "variants",
        "output",
        "--compress",
        "--strict",
    ),
    "normalize-reports": (rewrite.normalize_reports, "reports", "output"),
    "reidentify-reports": (rewrite.reidentify_reports, "merges", "reports", "output"),
    "analyse": (
        analyse,
        *(
            "name",
            "study",
            "output",
            *_POPULATION_OPTIONS,
            "--panel",
            "--snp-lists",
            "--archive",
            "--table",
        ),
    ),
}

# Jobs that return a small summary DataFrame, which is printed to stdout.
_JOBS_WITH_SUMMARY = (
    ingest.ingest_vcf,
    ingest.map_chromosomes,
    genome.run_genome,
    catch_up.catch_up,
)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "coinherit", description="Population-specific LD on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (job, *arguments) in _COMMANDS.items():
        summary = job.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=job.__doc__,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(job=job)
        for argument in arguments:
            subparser.add_argument(*argument.split(), **_ARGUMENT_SPECS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    arguments = vars(parser.parse_args(argv))
    job = arguments.pop("job")
    try:
        result = job(build_session(), **arguments)
    except (ValueError, FileNotFoundError) as error:
        parser.exit(1, f"coinherit: {error}\n")
    if job in _JOBS_WITH_SUMMARY:
        print(*result.columns, sep="\t")
        for row in result.sort(result.columns[0]).toLocalIterator():
            print(*row, sep="\t")
