-- The measures that the line rules take on their input. SQL does not state the verdict on each line.
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS list,
           list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), runs AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING
    ) AS run
    FROM (SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place FROM texts)
), marked AS (
    SELECT doc_id, bool_or(twice) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING) AS repeated
    FROM (SELECT doc_id, place, count(*) OVER (PARTITION BY doc_id, run) > 1 AS twice FROM runs)
)
SELECT doc_id, len(list) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeats, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN (SELECT doc_id, count(*) AS repeats FROM marked WHERE repeated GROUP BY doc_id) USING (doc_id)
