"""Reference SQL for two exact corpus jobs, used to validate their results against a second engine.

The queries use the DuckDB dialect and expect a ``documents`` view with unique, non-null IDs.
"""

JACCARD_COMPONENTS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER following_words AS shingle
    FROM placed
    WINDOW following_words AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY place <= greatest(n_words - 3, 1)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other
    FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, count(*) AS component_size, doc_id = min(reached) AS kept
FROM reachable JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
"""

QUALITY_VERDICTS = r"""
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER following_words AS run
    FROM placed
    WINDOW following_words AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY place <= n_words - 7
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS repeat_words
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS covered FROM repeated)
    GROUP BY doc_id
), lines AS (
    SELECT
        doc_id, source, page, line,
        len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS line_words,
        trim(regexp_replace(replace(lower(line), 'ß', 'ss'), '\s+', ' ', 'g')) AS folded,
        regexp_replace(folded, '[0-9]+', '0', 'g') AS plain
    FROM (SELECT doc_id, source, md5(body) AS page, unnest(string_split(body, chr(10))) AS line FROM texts)
    WHERE line_words > 0
), hosts AS (
    SELECT source, count(DISTINCT body) AS host_pages FROM texts GROUP BY source
), spread AS (
    SELECT lines.*, host_pages, count(DISTINCT page) OVER (PARTITION BY lines.source, plain) AS pages
    FROM lines JOIN hosts ON hosts.source IS NOT DISTINCT FROM lines.source
), by_line AS (
    SELECT
        doc_id,
        count(*) - count(DISTINCT line) AS dup_lines,
        sum(line_words) FILTER (is_boilerplate) AS removed_words,
        count(*) FILTER (is_boilerplate) AS removed_lines
    FROM (SELECT *, pages > 200 OR (pages > 5 AND 100 * pages > host_pages) AS is_boilerplate FROM spread)
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    coalesce(dup_lines, 0) AS n_dup_lines,
    coalesce(repeat_words, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT base_failed AND n_words - coalesce(removed_words, 0) >= greatest(20, n_words / 4) AS kept,
    coalesce(removed_words, 0)::BIGINT AS n_removed_words,
    coalesce(removed_lines, 0) AS n_removed_lines
FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN by_line USING (doc_id)
"""
