WITH ahead AS (
    SELECT date_trunc('week', production_date)::DATE AS week_start, company_id, product_id,
           coalesce(projection, 0) AS stems, if(domestic_pct BETWEEN 0 AND 1, domestic_pct, NULL) AS share
    FROM daily_estimates
    LEFT JOIN varieties USING (variety_id)
    LEFT JOIN (
        FROM farms WHERE company_id IN (SELECT entry_id FROM code_lists WHERE list_name = 'company')
    ) USING (farm_id)
    WHERE production_date BETWEEN DATE '2021-02-01' AND DATE '2021-04-04'
)
SELECT week_start, company_id, product_id,
       ((week_start - DATE '2021-02-01') // 7)::INTEGER AS weeks_ahead,
       sum(stems)::BIGINT AS projected_stems,
       sum(stems * coalesce(share, 0))::DECIMAL(28, 4) AS domestic_stems,
       sum(stems * (1 - coalesce(share, 0)))::DECIMAL(28, 4) AS export_stems,
       count(*) - count(share) AS rows_without_share
FROM ahead
GROUP BY ALL
