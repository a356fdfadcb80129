"""Main-text extraction that learns each site's templates from the site's own pages.

Every element subtree is hashed twice, and Spark counts both hashes per host. The text hash detects
verbatim boilerplate. The *slot* hash covers the subtree's position and structure without its text, and
detects rotating menus and adverts: the slot appears on many pages and its content repeats. Slots also
identify where the host places its prose. Templates are removed first.

Frequency counts cannot detect boilerplate that is unique to a page, such as reader comments, or the menus
of a host with only one or two pages. Those cases fall back to the page's markup.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinherit.llm.frames import make_arrow_udf, materialize
from coinherit.llm.html_page import Page, TemplateHashes
from coinherit.parallel.joins import attach

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/:?#\s]+)"
)
_SLOT_SCHEMA = "struct<slot bigint, filling bigint, is_prose boolean>"
_OUTLINE_SCHEMA = (
    f"struct<identity bigint, subtrees array<bigint>, slots array<{_SLOT_SCHEMA}>>"
)
_MAIN_TEXT_SCHEMA = (
    "struct<text string, n_template_blocks bigint, n_markup_blocks bigint>"
)


def extract_main_text(
    pages: DataFrame,
    min_pages: int = 3,
    min_prose_pages: int = 5,
    min_prose_share: float = 0.8,
    min_repeat_share: float = 0.1,
    use_markup: bool = True,
) -> DataFrame:
    """Extract the main text of each page.

    Returns `page_id`, `url`, `text`, and the number of blocks removed as templates and then by markup.

    A subtree is a template if it appears on at least `min_pages` distinct pages of its host; copies and
    revisions of an article count once. A slot is a template if it appears on that many pages and at least
    `min_repeat_share` of them repeat another page's content. Within the prose, a template must appear on at
    least `min_prose_pages` pages and `min_prose_share` of the host's pages, and the majority of a page's
    prose is never removed. Character references are decoded, whitespace within a block is collapsed to one
    space, and the trimmed blocks are joined by two line feeds.

    Each input row produces one output row, including duplicates and rows with a null id, so empty input
    gives empty output. Null or empty `html` produces an empty text, and long pages are not truncated. A
    page without a host has no templates. Other columns are ignored.
    """
    host = F.nullif(F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)), F.lit(""))
    site_key = F.when(host.isNotNull(), F.xxhash64(host))
    page_key = F.xxhash64("page_id", "url", "html")
    pages = pages.select(
        "page_id", "url", "html", site_key.alias("site"), page_key.alias("page")
    )
    outline = make_arrow_udf(partial(_parse_outlines, use_markup), _OUTLINE_SCHEMA)(
        "html", "site"
    ).alias("outline")
    outlines = materialize(
        pages.where("site IS NOT NULL").select("site", "page", outline)
    )

    subtrees = _find_template_subtrees(
        outlines, min_pages, min_prose_pages, min_prose_share
    )
    templates = materialize(
        subtrees.union(_classify_slots(outlines, min_pages, min_repeat_share)).toDF(
            "hash", "kind"
        )
    )
    # Subtree and slot hashes are both seeded with the site, so the hash alone is a sufficient join key.
    occurrences = outlines.selectExpr(
        "page", "explode(concat(outline.subtrees, outline.slots.slot)) AS hash"
    )
    matches = attach(occurrences, templates, ["hash"], "page")
    kinds = TemplateHashes._fields
    hash_aggs = (
        F.expr(f"collect_set(if(kind = '{kind}', hash, NULL)) AS {kind}")
        for kind in kinds
    )
    extract_udf = make_arrow_udf(
        partial(_extract_page_texts, use_markup), _MAIN_TEXT_SCHEMA
    )
    return (
        pages.join(materialize(matches.groupBy("page").agg(*hash_aggs)), "page", "left")
        .select("page_id", "url", extract_udf("html", "site", *kinds).alias("main"))
        .select("page_id", "url", "main.*")
    )


def _find_template_subtrees(
    outlines: DataFrame, min_pages: int, min_prose_pages: int, min_prose_share: float
) -> DataFrame:
    """Find the subtrees that appear on at least `min_pages` pages of a host.

    A subtree is labelled `pervasive` if it appears on at least `min_prose_pages` pages and
    `min_prose_share` of the host's pages, and `recurring` otherwise.
    """
    site_totals = outlines.groupBy("site").agg(
        F.count_distinct("outline.identity").alias("site_pages")
    )
    occurrences = outlines.selectExpr(
        "site", "outline.identity", "explode(outline.subtrees) AS subtree"
    )
    counts = occurrences.groupBy("site", "subtree").agg(
        F.count_distinct("identity").alias("n_pages")
    )
    recurring = attach(
        materialize(counts.where(f"n_pages >= {min_pages}")),
        materialize(site_totals),
        ["site"],
        "subtree",
    )
    is_pervasive = (
        f"n_pages >= greatest({min_prose_pages}, {min_prose_share} * site_pages)"
    )
    return recurring.selectExpr(
        "subtree", f"if({is_pervasive}, 'pervasive', 'recurring') AS kind"
    )


def _classify_slots(
    outlines: DataFrame, min_pages: int, min_repeat_share: float
) -> DataFrame:
    """Return the slots that mostly contain prose or have rotating content, labelled by `kind`."""
    occurrences = outlines.select("outline.identity", F.inline("outline.slots"))
    deduplicated = occurrences.groupBy("slot", "identity").agg(
        F.min("filling"), F.max("is_prose")
    )
    kind_expr = f"""CASE
        WHEN count(*) < {min_pages} THEN NULL
        WHEN 2 * count_if(is_prose) >= count(*) THEN 'prose_slots'
        WHEN count(*) - count(DISTINCT filling) >= greatest({min_pages} - 1, {min_repeat_share} * count(*))
            THEN 'rotating_slots'
    END AS kind"""
    return (
        deduplicated.toDF("slot", "identity", "filling", "is_prose")
        .groupBy("slot")
        .agg(F.expr(kind_expr))
        .dropna()
    )


def _parse_outlines(use_markup: bool, html: pa.Array, sites: pa.Array) -> list[tuple]:
    pages = (Page(*row, use_markup) for row in zip(html.to_pylist(), sites.to_pylist()))
    return [(page.identity(), page.subtrees(), page.slots()) for page in pages]


def _extract_page_texts(
    use_markup: bool, *columns: pa.Array
) -> list[tuple[str, int, int]]:
    return [
        Page(html, site, use_markup).main_text(
            TemplateHashes(*(set(hashes or ()) for hashes in hashes_by_kind))
        )
        for html, site, *hashes_by_kind in zip(
            *(column.to_pylist() for column in columns)
        )
    ]
