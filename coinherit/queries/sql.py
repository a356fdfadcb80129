"""Shared SQL fragments for the DuckDB reference queries, written for readability rather than speed.

Most are common table expressions (CTEs). They use one row per call and one per pair, so they share
neither code nor algorithms with the corresponding Spark jobs.
"""

EUR = "super_pop = 'EUR'"
HAN_FILTER = "pop IN ('CHB', 'CHS')"
ALL_SUPERPOPULATIONS_FILTER = "super_pop IN ('AFR', 'AMR', 'EAS', 'EUR', 'SAS')"
AUTOSOMAL_FILTER = "regexp_full_match(chrom, '[1-9]|1[0-9]|2[0-2]')"
FIXED_COLUMN_HEADER = (
    "replace('#CHROM POS ID REF ALT QUAL FILTER INFO FORMAT', ' ', chr(9))"
)

INDEX_PAIR_CONDITION = "a.is_index AND a.chrom = b.chrom"
OTHER_INDEX_PAIR_CONDITION = f"{INDEX_PAIR_CONDITION} AND a.record_id != b.record_id"
LATER_PAIR_CONDITION = (
    "a.chrom = b.chrom AND (a.pos, a.record_id) < (b.pos, b.record_id)"
)
REPORT_COLUMNS = "chr_a, bp_a, snp_a, chr_b, bp_b, coalesce(snp_b, '.') AS snp_b, r2"


def strip(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g')"


def tokenize(expr: str) -> str:
    return rf"regexp_extract_all({expr}, '[^ \t\n\v\f\r]+')"


def normalize_chromosome(expr: str) -> str:
    return f"CASE {expr} WHEN '23' THEN 'X' WHEN '24' THEN 'Y' ELSE {expr} END"


def codes(expr: str) -> str:
    split_expr = f"string_split(replace(coalesce({expr}, ''), '''', ''), ',')"
    return f"[{strip('piece')} FOR piece IN {split_expr} IF {strip('piece')} != '']"


def column_lines(table: str) -> str:
    return f"""
    SELECT file_name, min(line_no) AS column_no,
           string_split({strip("arg_min(line_text, line_no)")}, chr(9)) AS titles
    FROM {table} WHERE starts_with(line_text, '#CHROM') GROUP BY file_name"""


def meta_lines(table: str) -> str:
    return f"""
    SELECT DISTINCT file_name, line_no, {strip("line_text")} AS line_text
    FROM {table} JOIN ({column_lines(table)}) USING (file_name)
    WHERE starts_with(line_text, '#') AND line_no < column_no"""


LISTED_SNPS_CTE = f"""
listed AS (
    SELECT * FROM (SELECT list_name, unnest({tokenize("line_text")}) AS snp_id FROM snp_lists)
    WHERE snp_id != '.')"""

MERGES_CTE = """
merges AS (
    SELECT 'rs' || old_num AS old_rsid, 'rs' || new_num AS new_rsid
    FROM merge_archive WHERE new_num IS NOT NULL)"""

RESOLVED_IDS_CTE = f"""{MERGES_CTE},
successors AS (
    SELECT old_rsid, min(new_rsid) AS new_rsid, count(DISTINCT new_rsid) > 1 AS forks
    FROM merges GROUP BY old_rsid),
walks AS (
    SELECT old_rsid AS origin, old_rsid AS here, []::VARCHAR[] AS behind FROM successors
    UNION ALL
    SELECT origin, new_rsid, list_append(behind, here)
    FROM walks JOIN successors ON old_rsid = here
    WHERE NOT forks AND NOT list_contains(behind, here)),
resolved AS (
    SELECT origin AS old_rsid,
           CASE WHEN forks THEN 'conflict' WHEN NOT forks THEN 'cycle' ELSE 'resolved' END AS status,
           if(forks IS NULL, here, NULL) AS newest_rsid, if(forks IS NULL, len(behind), NULL) AS hops
    FROM walks LEFT JOIN successors ON successors.old_rsid = here
    QUALIFY len(behind) = max(len(behind)) OVER (PARTITION BY origin))"""

REQUESTS_CTE = f"""
requests AS (
    SELECT request_id, if(superpopulations != '', 'super_pop', 'pop') AS selected_by,
           {codes("if(superpopulations != '', superpopulations, populations)")} AS codes,
           [{normalize_chromosome("code")} FOR code IN {codes("chromosomes")}] AS chroms
    FROM cohort_requests),
requested AS (
    SELECT * FROM requests JOIN panel ON list_contains(codes, if(selected_by = 'pop', pop, super_pop)))"""

LOADED_VARIANTS_CTE = f"""
loaded AS (
    SELECT variants.*, titles[10:] AS sample_names
    FROM variants LEFT JOIN ({column_lines("vcf_headers")}) USING (file_name))"""

DELIVERED_VARIANTS_CTE = rf"""
checked AS (
    SELECT *, CASE WHEN column_no IS NULL OR line_no < column_no THEN 'no_header'
                   WHEN len(f) < 9 OR len(f) != len(titles) THEN 'field_count'
                   WHEN f[1] = '' OR f[4] = '' THEN 'empty_field'
                   WHEN NOT regexp_full_match(f[2], '[0-9]{{1,18}}') THEN 'bad_pos' END AS reason
    FROM (SELECT DISTINCT *, string_split(regexp_replace(line_text, '\r$', ''), chr(9)) AS f
          FROM vcf_lines WHERE NOT starts_with(line_text, '#'))
    LEFT JOIN ({column_lines("vcf_lines")}) USING (file_name)
    WHERE f != ['']),
delivered AS (
    SELECT -row_number() OVER (ORDER BY file_name, line_no) AS record_id, file_name, f[1] AS chrom,
           try_cast(f[2] AS BIGINT) AS pos, f[3] AS snp_id, f[4] AS ref_allele, f[5] AS alt_alleles,
           f[6] AS qual, f[7] AS filter_status, f[8] AS info, f[9] AS format_keys, f[10:] AS calls,
           titles[10:] AS sample_names, line_no, fetched_at
    FROM checked WHERE reason IS NULL)"""

SITE_HISTORY_CTE = f"""{LOADED_VARIANTS_CTE}, {DELIVERED_VARIANTS_CTE},
sites_before AS (
    SELECT * REPLACE (coalesce(alt_alleles, '.') AS alt_alleles) FROM loaded
    QUALIFY record_id = min(record_id)
        OVER (PARTITION BY chrom, pos, ref_allele, coalesce(alt_alleles, '.'))),
sites_after AS (
    SELECT *, bool_or(line_no IS NULL) OVER (PARTITION BY chrom, pos, ref_allele, alt_alleles) AS known
    FROM (FROM sites_before UNION ALL BY NAME FROM delivered)
    QUALIFY 1 = row_number() OVER (PARTITION BY chrom, pos, ref_allele, alt_alleles
                                   ORDER BY fetched_at DESC NULLS LAST, file_name DESC, line_no DESC))"""

REPORT_PAIRS_CTE = rf"""
report_pairs AS (
    SELECT report_name, line_no, coalesce(study, 'unknown') AS study, written_at,
           {normalize_chromosome("t[1]")} AS chr_a, try_cast(t[2] AS BIGINT) AS bp_a, t[3] AS snp_a,
           {normalize_chromosome("t[4]")} AS chr_b, try_cast(t[5] AS BIGINT) AS bp_b, t[6] AS snp_b,
           CASE WHEN regexp_full_match(t[7], '[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
                 AND try_cast(t[7] AS DOUBLE) <= 1 THEN try_cast(t[7] AS DOUBLE) END AS r2
    FROM (SELECT DISTINCT *, {tokenize("line_text")} AS t FROM ld_report_lines)
    WHERE len(t) = 7 AND regexp_full_match(t[2] || ' ' || t[5], '[0-9]{{1,18}} [0-9]{{1,18}}'))"""

# Computes `d` and `dprime` for the pairs in `scores` that are in LD (r2 >= 0.5).
DPRIME_CTE = """
haplotypes AS (
    SELECT record_id, flatten(list(if(dosage >= 0, [a1 > 0, a2 > 0], [NULL, NULL]) ORDER BY place)) AS carry
    FROM dosages GROUP BY record_id),
counts AS (
    SELECT record_a, record_b, r2, count(*) AS m, count(*) FILTER (at_a) AS x, count(*) FILTER (at_b) AS y,
           m * count(*) FILTER (at_a AND at_b) - x * y AS u
    FROM (SELECT record_a, record_b, r2, unnest(a.carry) AS at_a, unnest(b.carry) AS at_b
          FROM scores JOIN haplotypes a ON a.record_id = record_a JOIN haplotypes b ON b.record_id = record_b
          WHERE r2 >= 0.5)
    WHERE at_a IS NOT NULL AND at_b IS NOT NULL GROUP BY record_a, record_b, r2),
dprimes AS (
    SELECT record_a, record_b, r2, if(a.phase_known AND b.phase_known, u / (m * m), NULL) AS d,
           if(d IS NULL, NULL, abs(u)) / nullif(
               if(u >= 0, least(x * (m - y), (m - x) * y), least(x * y, (m - x) * (m - y))), 0) AS dprime
    FROM counts JOIN records a ON a.record_id = record_a JOIN records b ON b.record_id = record_b)"""


def calls(
    predicate: str = "true",
    source: str = "loaded",
    cohort: str = "''",
    panel: str = "panel",
) -> str:
    """Build the CTEs for `raw_calls`, which has the `raw` call (or null) per cohort, sample and record."""
    return f"""
members AS (SELECT {cohort} AS cohort, sample_name, line_no AS place, pop FROM {panel} WHERE {predicate}),
named_calls AS (
    SELECT record_id, sample_name, first(raw ORDER BY slot) AS raw
    FROM (SELECT record_id, unnest(sample_names) AS sample_name, unnest(calls) AS raw,
                 generate_subscripts(sample_names, 1) AS slot FROM {source})
    WHERE sample_name IN (SELECT sample_name FROM members) GROUP BY ALL),
raw_calls AS (
    SELECT *
    FROM (SELECT record_id, chrom, len(string_split(coalesce(alt_alleles, '.'), ',')) AS n_alts, members.*
          FROM {source}, members)
    LEFT JOIN named_calls USING (record_id, sample_name)),
kept_calls AS (
    SELECT record_id, string_agg(coalesce(raw, '.'), chr(9) ORDER BY place) AS kept
    FROM raw_calls GROUP BY record_id)"""


def genotypes(
    predicate: str = "true",
    source: str = "loaded",
    cohort: str = "''",
    panel: str = "panel",
) -> str:
    """Build the CTEs for `genotypes` (alleles `a1` and `a2`), `dosages` and `records` (summary stats)."""
    return f"""{calls(predicate, source, cohort, panel)}, {LISTED_SNPS_CTE},
split_calls AS (
    SELECT *, split_part(raw, ':', 1) AS gt,
           try_cast(regexp_extract(gt, '^[0-9]+') AS DOUBLE) AS n1,
           try_cast(regexp_extract(gt, '[|/]([0-9]+)', 1) AS DOUBLE) AS n2,
           coalesce(regexp_full_match(gt, '(0|[1-9][0-9]*)([|/](0|[1-9][0-9]*))?')
                    AND greatest(n1, n2) <= n_alts, false) AS is_called
    FROM raw_calls),
genotypes AS (
    SELECT cohort, record_id, chrom, n_alts, sample_name, place, pop, is_called,
           if(is_called, n1, NULL)::INT AS a1, if(is_called, n2, NULL)::INT AS a2,
           is_called AND contains(gt, '|') AS phased
    FROM split_calls),
alt_counts AS (
    SELECT cohort, record_id, alt_no::INT AS alt_no,
           count(*) FILTER (a1 = alt_no) + count(*) FILTER (a2 = alt_no) AS ac,
           count(a1) + count(a2) AS an, count(a1) AS n_called
    FROM (SELECT *, unnest(range(1, n_alts + 1)) AS alt_no FROM genotypes) GROUP BY ALL),
tracked AS (
    SELECT * RENAME (alt_no AS tracked_alt) FROM alt_counts
    QUALIFY row_number() OVER (PARTITION BY cohort, record_id ORDER BY ac DESC, alt_no) = 1),
dosages AS (
    SELECT genotypes.*, CASE WHEN a1 IN (0, tracked_alt) AND coalesce(a2, a1) IN (0, tracked_alt)
                             THEN (a1 > 0)::INT + (coalesce(a2, a1) > 0)::INT END AS dosage
    FROM genotypes JOIN tracked USING (cohort, record_id)),
records AS (
    SELECT * EXCLUDE (calls, sample_names), copies / (2 * n_dosages) AS frequency,
           coalesce(10 * copies BETWEEN n_dosages AND 19 * n_dosages, false) AS common,
           coalesce(snp_id IN (SELECT snp_id FROM listed), false) AS is_index, {AUTOSOMAL_FILTER} AS autosomal
    FROM (SELECT cohort, record_id, count(dosage) AS n_dosages, sum(dosage) AS copies,
                 count(*) FILTER (dosage = 1 AND NOT phased) = 0 AS phase_known
          FROM dosages GROUP BY ALL)
    JOIN tracked USING (cohort, record_id) JOIN {source} USING (record_id))"""


def scores(join_condition: str = INDEX_PAIR_CONDITION) -> str:
    """Build the CTEs for `scores`: `n`, `r` and `r2` for record pairs that satisfy `join_condition`.

    The condition applies to a self-join of `records` within each cohort, aliased `a` and `b`.
    """
    return f"""
pairs AS (
    SELECT a.cohort, a.record_id AS record_a, a.chrom AS chr_a, a.pos AS bp_a, a.snp_id AS snp_a,
           b.record_id AS record_b, b.chrom AS chr_b, b.pos AS bp_b, b.snp_id AS snp_b
    FROM records a JOIN records b ON a.cohort = b.cohort AND {join_condition}),
vectors AS (
    SELECT record_id || ' in ' || cohort AS owner, list(dosage ORDER BY place) AS vector
    FROM dosages GROUP BY cohort, record_id),
moments AS (
    SELECT cohort, record_a, record_b, count(*) AS n, (n * sum(x * y) - sum(x) * sum(y))::DOUBLE AS cov,
           ((n * sum(x * x) - sum(x) * sum(x)) * (n * sum(y * y) - sum(y) * sum(y)))::DOUBLE AS spread
    FROM (SELECT cohort, record_a, record_b, unnest(a.vector) AS x, unnest(b.vector) AS y
          FROM pairs JOIN vectors a ON a.owner = record_a || ' in ' || cohort
                     JOIN vectors b ON b.owner = record_b || ' in ' || cohort)
    WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY cohort, record_a, record_b),
scores AS (
    SELECT pairs.*, coalesce(n, 0) AS n, cov * cov / nullif(spread, 0) AS r2,
           cov / sqrt(nullif(spread, 0)) AS r
    FROM pairs LEFT JOIN moments USING (cohort, record_a, record_b))"""


def cohort(predicate: str = "true", label: str = "''") -> str:
    """Build the `genotypes` CTEs over the loaded variants, for the samples that match `predicate`."""
    return f"{LOADED_VARIANTS_CTE}, {genotypes(predicate, cohort=label)}"
