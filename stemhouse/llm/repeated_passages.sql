WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n_words
    FROM split
), windows AS (
    SELECT *, CASE WHEN place + 35 <= n_words THEN md5(string_agg(word, ' ') OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)) END AS passage
    FROM placed
), repeats AS (
    SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS repeated FROM windows
), judged AS (
    SELECT *, bool_or(repeated) OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN 34 PRECEDING AND CURRENT ROW) AS removed
    FROM repeats
), totals AS (
    SELECT row_no, count(*) FILTER (removed) AS n_removed,
           string_agg(word, ' ' ORDER BY place) FILTER (NOT removed) AS kept
    FROM judged GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed,
       sha256(coalesce(kept, '')) AS kept_sha256
FROM split LEFT JOIN totals USING (row_no)
