"""A persistent index of chromosome locations in VCF files, so later runs read only what they need.

File names are not a reliable guide to contents, so each file is scanned once. Its entry stays valid until
the file is rewritten. Large inputs are scanned in batches (waves), and the index is saved after each.

The index stores byte ranges (extents) as well as file names, so a whole-genome file can be processed one
chromosome at a time while being read only about once in total.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import Window
from pyspark.sql import functions as F

from coinherit.filesystem import FileSystem
from coinherit.functions.genome import CHROMOSOMES
from coinherit.parallel.waves import split_into_waves, get_target_wave_bytes
from coinherit.sources.splits import Extent
from coinherit.sources.vcf import VcfFiles

MAP_NAME = "_chromosomes.json"
FILES_PER_WAVE = 10_000

# Maximum gaps recorded per file and chromosome. Reads skip the widest gaps and scan through the rest.
MAX_GAPS = 15

# Index format version. Entries written with a different version are rebuilt.
_FORM = 2


class ChromosomeExtents(NamedTuple):
    """Statistics and byte ranges for one chromosome in one file.

    `extents` covers every line for the chromosome, including malformed ones.
    """

    file_name: str
    chrom: str
    n_records: int
    first_pos: int
    last_pos: int
    n_bytes: int
    extents: list[Extent]


HOLDINGS = "file_name string, chrom string, n_records bigint, first_pos bigint, last_pos bigint, n_bytes bigint"


def find_chromosome_extents(
    source: VcfFiles,
    path: str,
    chroms: Collection[str] = CHROMOSOMES,
    on_scanned: Callable[[VcfFiles], object] = lambda wave: None,
) -> list[ChromosomeExtents]:
    """Refresh the index at `path`, then return the extents of `chroms` in each file of `source`.

    The index covers the standard chromosomes and any other requested labels. `on_scanned` is called
    with each wave of files that had to be scanned, before their entries are saved.
    """
    fs = FileSystem(source.spark, path)
    labels = sorted({*CHROMOSOMES, *chroms})
    entries = json.loads(fs.read(path)) if fs.exists(path) else {}
    extra_labels = sorted(set(chroms).difference(CHROMOSOMES))
    versions = {
        file.name: [file.version, source.tolerant, _FORM] for file in source.files
    }

    def is_up_to_date(name: str) -> bool:
        entry = entries.get(name, {})
        return entry.get("version") == versions[name] and set(extra_labels) <= set(
            entry["other_labels"]
        )

    stale_file_sizes = {
        file.name: file.size for file in source.files if not is_up_to_date(file.name)
    }
    for names in split_into_waves(
        stale_file_sizes, get_target_wave_bytes(source.spark), FILES_PER_WAVE
    ):
        wave = source.only(names)
        entries |= {
            name: {"version": versions[name], "other_labels": extra_labels, "holds": {}}
            for name in names
        }
        for name, chrom, *stats in _scan_chromosome_extents(wave, labels):
            entries[name]["holds"][chrom] = stats
        on_scanned(wave)
        fs.publish(path, json.dumps(entries))
    return [
        ChromosomeExtents(name, chrom, *stats)
        for name in versions
        for chrom, stats in entries[name]["holds"].items()
        if chrom in chroms
    ]


def restrict_to_extents(
    source: VcfFiles, chrom_extents: Iterable[ChromosomeExtents]
) -> VcfFiles:
    """Restrict `source` to the files and byte ranges in `chrom_extents`."""
    extents_by_file = defaultdict(list)
    for entry in chrom_extents:
        extents_by_file[entry.file_name] += entry.extents
    return source.within(extents_by_file)


def _scan_chromosome_extents(
    source: VcfFiles, labels: list[str]
) -> Iterator[ChromosomeExtents]:
    if_valid = "FILTER (WHERE reason IS NULL)"
    aggs = (
        f"count(*) {if_valid}",
        f"min(pos) {if_valid}",
        f"max(pos) {if_valid}",
        f"sum(n_bytes) {if_valid}",
    )
    gap_expr = "if(section - before > 1, struct(section - before AS width, before, section), NULL)"
    widest_gaps_expr = (
        f"slice(sort_array(collect_list({gap_expr}), false), 1, {MAX_GAPS})"
    )
    totals = (
        "sum(n) AS n",
        "min(first_pos)",
        "max(last_pos)",
        "sum(n_bytes)",
        "min(section)",
        "max(section)",
    )
    window = Window.partitionBy("file_name", "chrom").orderBy("section")
    stats_df = (
        source.outline.where(F.col("chrom").isin(labels))
        .groupBy("file_name", "chrom", "section")
        .agg(*map(F.expr, aggs))
        .toDF("file_name", "chrom", "section", "n", "first_pos", "last_pos", "n_bytes")
        .withColumn("before", F.lag("section").over(window))
        .groupBy("file_name", "chrom")
        .agg(*map(F.expr, [*totals, widest_gaps_expr]))
        .where("n > 0")
    )
    for *fields, first, last, gaps in stats_df.collect():
        starts = sorted(
            source.splits.extent(section)[0]
            for section in [first, *(gap.section for gap in gaps)]
        )
        ends = sorted(
            source.splits.extent(section)[1]
            for section in [last, *(gap.before for gap in gaps)]
        )
        yield ChromosomeExtents(*fields, list(zip(starts, ends)))
