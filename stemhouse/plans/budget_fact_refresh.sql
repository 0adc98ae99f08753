WITH parsed AS (
    SELECT * EXCLUDE (projected_date), nullif(trim(projected_date, ' '), '') AS text,
           CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?)?')
                     AND NOT starts_with(text, '0000')
                THEN try_cast(text AS TIMESTAMP) END AS moment
    FROM budget_results
    WHERE iso_year = 2021
), batch AS (
    SELECT * EXCLUDE (text, moment), moment AS projected_date, 'Sistema' AS origin,
           TIMESTAMP '2021-02-04 14:05:00' AS run_ts
    FROM parsed
    WHERE text IS NULL OR moment IS NOT NULL
)
FROM batch
UNION ALL
FROM budget_staging WHERE iso_year IS DISTINCT FROM 2021 OR NOT EXISTS (FROM batch)
