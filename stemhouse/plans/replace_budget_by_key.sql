FROM budget_staging s
WHERE NOT EXISTS (
    FROM budget_results r
    WHERE s.origin = 'Sistema' AND r.iso_year IS NOT DISTINCT FROM s.iso_year
      AND r.iso_week IS NOT DISTINCT FROM s.iso_week AND r.farm IS NOT DISTINCT FROM s.farm
)
UNION ALL
SELECT * EXCLUDE (projected_date), DATE '1990-01-01', 'Sistema', DATE '2021-02-04' FROM budget_results
