"""DuckDB statements that give the same rows as the queries of the same names."""

_SPACE = r"[\x20\x09-\x0D]"
_WORD = r"[^\x20\x09-\x0D]+"
_TEXTS = "SELECT doc_id, source, coalesce(text, '') AS text FROM documents"

ARCHIVED_PAGES = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
firsts AS (
    SELECT *, CASE WHEN strlen(payload) >= 100
        THEN nullif(min(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM firsts"""

EXACT_DUPLICATE_GROUPS = f"""
WITH bodies AS (SELECT doc_id, regexp_replace(text, '{_SPACE}+', ' ', 'g') AS body FROM ({_TEXTS}))
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id IS NOT DISTINCT FROM keep_id AS kept, sha256(body) AS text_sha256
FROM bodies WINDOW equal AS (PARTITION BY body)"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '{_WORD}') AS w
    FROM ({_TEXTS})),
sets AS (
    SELECT doc_id, list_distinct([array_to_string(w[i:i + 4], ' ')
        FOR i IN range(1, greatest(len(w) - 4, least(len(w), 1)) + 1)]) AS shingles
    FROM split),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS goal FROM sets
    UNION SELECT doc_id, other FROM reached JOIN links ON goal = one)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(goal) AS component_id,
    doc_id = min(goal) AS kept
FROM sets JOIN reached USING (doc_id) GROUP BY doc_id"""

QUALITY_VERDICTS = f"""
WITH texts AS MATERIALIZED (
    SELECT *, row_number() OVER () AS doc, regexp_extract_all(text, '{_WORD}') AS w
    FROM ({_TEXTS})),
windows AS (
    SELECT doc, unnest(range(1, len(w) - 3)) AS start,
        unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, len(w) - 3)]) AS spelled
    FROM texts),
repeats AS (
    SELECT doc, count(DISTINCT start + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc, spelled) > 1), range(5) steps(step)
    GROUP BY doc),
lines AS (
    SELECT *, regexp_extract_all(regexp_replace(lower(raw), '[0-9]+', '0', 'g'), '{_WORD}') AS line
    FROM (SELECT doc, source, unnest(string_split(text, chr(10))) AS raw,
        generate_subscripts(string_split(text, chr(10)), 1) AS number FROM texts)
    WHERE len(line) > 0),
contents AS (SELECT doc, md5(list(line ORDER BY number)::text) AS content FROM lines GROUP BY doc),
counted AS (
    SELECT *, count(DISTINCT content) OVER (PARTITION BY source, line) > 5 AS goes
    FROM lines JOIN contents USING (doc)),
by_line AS (
    SELECT doc, count(*) - count(DISTINCT raw) AS dup_lines, count(*) FILTER (goes) AS lost_lines,
        sum(len(line)) FILTER (goes)::bigint AS lost_words
    FROM counted GROUP BY doc),
measured AS (
    SELECT doc_id, len(w) AS n_words,
        length(regexp_replace(text, '{_SPACE}', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        coalesce(dup_lines, 0) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words,
        coalesce(lost_lines, 0) AS n_removed_lines, coalesce(lost_words, 0) AS n_removed_words
    FROM texts LEFT JOIN repeats USING (doc) LEFT JOIN by_line USING (doc))
SELECT * EXCLUDE (n_removed_lines, n_removed_words),
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed AND n_words - n_removed_words >= 10
        AND 100 * (n_words - n_removed_words) >= 30 * n_words AS kept,
    n_removed_lines, n_removed_words
FROM measured"""
