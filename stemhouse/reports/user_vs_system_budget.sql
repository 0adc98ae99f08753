WITH sent AS (
    SELECT iso_year, iso_week, farm, coalesce(sum(stems), 0)::BIGINT AS stems,
           coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
    FROM budget_staging
    WHERE origin = 'Usuario'
    GROUP BY ALL
), planned AS (
    SELECT iso_year, iso_week, farm, coalesce(sum(stems), 0)::BIGINT AS stems,
           coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
    FROM budget_results
    GROUP BY ALL
)
SELECT coalesce(u.iso_year, s.iso_year) AS iso_year, coalesce(u.iso_week, s.iso_week) AS iso_week,
       coalesce(u.farm, s.farm) AS farm, u.stems AS user_stems, u.amount AS user_amount,
       s.stems AS system_stems, s.amount AS system_amount,
       CASE WHEN s.stems IS NULL THEN 'user_only'
            WHEN u.stems IS NULL THEN 'system_only'
            WHEN u.stems = s.stems AND u.amount = s.amount THEN 'equal'
            ELSE 'different' END AS verdict
FROM sent u
FULL JOIN planned s ON u.iso_year IS NOT DISTINCT FROM s.iso_year
    AND u.iso_week IS NOT DISTINCT FROM s.iso_week AND u.farm IS NOT DISTINCT FROM s.farm
