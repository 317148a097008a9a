WITH texts AS (
    SELECT doc_id, regexp_extract_all(ifnull(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM texts
), passages AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
        AS passage
    FROM numbered
), judged AS (
    SELECT *, place + 12 <= n_words AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS starts_repeat FROM passages
), marked AS (
    SELECT *, bool_or(starts_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS is_removed
    FROM judged
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(*) FILTER (is_removed) AS n_removed,
    sha256(ifnull(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents
LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
