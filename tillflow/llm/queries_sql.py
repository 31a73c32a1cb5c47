"""DuckDB equivalents of the :mod:`tillflow.llm.queries` results that can be expressed in SQL."""

# The ``url_verdicts`` columns determined by the manually maintained rule list.
LISTED_URL_VERDICTS = """
WITH listed(verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
        ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), after_scheme AS (
    SELECT page_id, if(contains(url, '://'), url[instr(url, '://') + 3:], '') AS rest FROM pages
), parts AS (
    SELECT page_id, split_part(split_part(rest, '?', 1), '#', 1) AS address,
        translate(split_part(address, '/', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz') AS host,
        address[length(host) + 1:] AS path
    FROM after_scheme
)
SELECT page_id, host, path, rule_host || rule_path AS rule, verdict
FROM parts LEFT JOIN listed
    ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

# Exact version of ``duplicate_groups`` that compares all documents sharing a word bigram.
DUPLICATE_GROUPS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
        'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct(if(len(words) < 2, words, list_transform(
        list_zip(words[:-2], words[2:]), lambda pair: pair[1] || ' ' || pair[2]
    ))) AS shingles
    FROM worded
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS linked
    FROM members one JOIN members other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), reached(doc_id, component_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT linked, component_id FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(component_id) AS component_id,
    min(component_id) = doc_id AS kept
FROM reached JOIN sets USING (doc_id) GROUP BY doc_id
"""
