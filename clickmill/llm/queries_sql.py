"""DuckDB versions of the corpus queries expressible in SQL. They compare all pairs, so are intended for samples."""

_ASCII_CASES = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

_SHINGLES = """list_distinct(list_transform(
    range(1, CASE WHEN len(words) > 0 THEN greatest(len(words) - 3, 2) ELSE 1 END),
    lambda i: array_to_string(words[i:i + 4], ' ')))"""

URL_VERDICTS = f"""
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), located AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_ASCII_CASES}) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), longest AS (
    SELECT host, path, arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule,
        arg_max(verdict, length(rule_host || rule_path)) AS verdict
    FROM located JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    GROUP BY host, path
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM located LEFT JOIN longest USING (host, path)"""

NEAR_DUPLICATE_COMPONENTS = rf"""
WITH RECURSIVE sets AS MATERIALIZED (
    SELECT doc_id, {_SHINGLES} AS shingles, len(shingles) AS n_shingles
    FROM (
        SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), {_ASCII_CASES}), '[^\x20\x09-\x0D]+') AS words
        FROM documents
    )
), postings AS MATERIALIZED (
    SELECT doc_id, n_shingles, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))
), reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT other, origin FROM reached JOIN links USING (doc_id) WHERE origin < other
)
SELECT doc_id, n_shingles, component_id, coalesce(n_links, 0) AS n_links
FROM sets
JOIN (SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
LEFT JOIN (SELECT doc_id, count(*) AS n_links FROM links GROUP BY doc_id) USING (doc_id)"""

_PLAIN_WORDS = r"""regexp_extract_all(
    replace(regexp_replace(lower(text), '[^\pL\pM\pN\x20\x09-\x0D]', '', 'g'), 'ß', 'ss'), '[^\x20\x09-\x0D]+')"""

BENCHMARK_LEAKS = f"""
WITH items AS (
    SELECT item_id, len(shingles) AS n_shingles, unnest(shingles) AS shingle
    FROM (SELECT item_id, {_SHINGLES} AS shingles FROM (SELECT item_id, {_PLAIN_WORDS} AS words FROM benchmark))
), postings AS (
    SELECT doc_id, unnest({_SHINGLES}) AS shingle FROM (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents)
), hits AS (
    SELECT doc_id, item_id, count(*) / n_shingles AS share
    FROM postings JOIN items USING (shingle)
    GROUP BY doc_id, item_id, n_shingles
    HAVING 100 * count(*) >= 80 * n_shingles
)
SELECT doc_id, count(item_id) > 0 AS contaminated, coalesce(max(share), 0) AS containment,
    coalesce(list(item_id ORDER BY item_id) FILTER (item_id IS NOT NULL), []) AS item_ids
FROM documents LEFT JOIN hits USING (doc_id)
GROUP BY doc_id"""
