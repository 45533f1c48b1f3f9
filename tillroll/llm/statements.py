"""DuckDB reference queries for the job outputs that can be expressed in SQL. Each reads a view named ``documents``."""

LICENSE_NAME_POSITIONS_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, row_number() OVER () AS document
    FROM documents
), placed AS (
    SELECT document, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), named AS (
    SELECT document, place, CASE
        WHEN [word, lead(word) OVER run, lead(word, 2) OVER run, lead(word, 3) OVER run]
            = ['gnu', 'general', 'public', 'license'] THEN 'gpl'
        WHEN word IN ('apache', 'mit') AND lead(word) OVER run = 'license' THEN word
        WHEN word = 'cc' AND lead(word) OVER run = 'by' THEN 'cc-by' END AS label
    FROM placed WINDOW run AS (PARTITION BY document ORDER BY place)
)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN (FROM named WHERE label IS NOT NULL) USING (document)
GROUP BY document, doc_id, n_words
"""

TEXT_STATISTICS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, row_number() OVER () AS document,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT document, place, word || ' ' || lead(word) OVER run || ' ' || lead(word, 2) OVER run AS three_words
    FROM (SELECT document, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
    WINDOW run AS (PARTITION BY document ORDER BY place)
), repeated AS (
    SELECT document, unnest([place, place + 1, place + 2]) AS place
    FROM (FROM windows WHERE three_words IS NOT NULL QUALIFY count(*) OVER (PARTITION BY document, three_words) > 1)
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN (SELECT document, count(DISTINCT place) AS covered FROM repeated GROUP BY ALL) USING (document)
"""
