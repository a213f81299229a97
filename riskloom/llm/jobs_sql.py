"""Brute-force DuckDB reference queries for testing corpus jobs at their default settings."""

QUALITY_RULES_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS n, doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
windows AS (
    SELECT n, place, word || ' ' || lead(word, 1) OVER later || ' ' || lead(word, 2) OVER later AS w
    FROM (SELECT n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
    WINDOW later AS (PARTITION BY n ORDER BY place)
),
repeats AS (
    SELECT n, count(DISTINCT place + shift) AS n_repeat_words
    FROM (FROM windows WHERE w IS NOT NULL QUALIFY count(*) OVER (PARTITION BY n, w) > 1),
         range(3) shifts(shift)
    GROUP BY n
),
lines AS (
    SELECT *, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS words,
           lower(regexp_replace(array_to_string(words, ' '), '[0-9]+', '0', 'g')) AS normal
    FROM (SELECT n, source, md5(body) AS content, unnest(string_split(body, chr(10))) AS line
          FROM docs)
    WHERE len(words) > 0
),
by_line AS (
    SELECT n, count(*) - count(DISTINCT line) AS n_dup_lines,
           count(*) FILTER (spread > 5) AS n_removed_lines,
           sum(len(words)) FILTER (spread > 5) AS n_removed_words
    FROM (SELECT *, count(DISTINCT content) OVER (PARTITION BY source, normal) AS spread
          FROM lines)
    GROUP BY n
),
measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           coalesce(n_dup_lines, 0) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words,
           coalesce(n_removed_lines, 0) AS n_removed_lines,
           coalesce(n_removed_words, 0)::BIGINT AS n_removed_words
    FROM docs LEFT JOIN repeats USING (n) LEFT JOIN by_line USING (n)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND 2 * n_removed_words <= n_words AS kept,
       n_removed_lines, n_removed_words, 2 * n_removed_words > n_words AS depleted
FROM measured
"""

EMBEDDING_GROUPS_SQL = """
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS n, vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
),
usable AS MATERIALIZED (
    FROM numbered
    WHERE len(list_filter(v, lambda x: isfinite(x))) = len(v)
      AND len(list_filter(v, lambda x: x <> 0)) > 0
),
links AS MATERIALIZED (
    SELECT a.n, b.n AS other
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.v) = len(b.v) AND a.n <> b.n
    WHERE list_cosine_similarity(a.v, b.v) >= 0.98
),
reached(n, vec_id) AS (
    SELECT n, vec_id FROM numbered
    UNION
    SELECT other, vec_id FROM reached JOIN links USING (n)
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.n = own.n) AS n_links, component_id,
       vec_id IS NOT DISTINCT FROM component_id AS kept
FROM numbered own JOIN (SELECT n, min(vec_id) AS component_id FROM reached GROUP BY n) USING (n)
"""
