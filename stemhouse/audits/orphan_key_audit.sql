WITH checked (child_table, child_column, parent_table, missing_id, is_found) AS (
    SELECT 'movements', 'farm_id', 'farms', farm_id, farm_id IN (SELECT farm_id FROM farms)
    FROM movements
    UNION ALL
    SELECT 'movements', 'block_id', 'geography', block_id, block_id IN (SELECT block_id FROM geography)
    FROM movements
    UNION ALL
    SELECT 'movements', 'variety_id', 'varieties', variety_id,
           variety_id IN (SELECT variety_id FROM varieties)
    FROM movements
    UNION ALL
    SELECT 'daily_estimates', 'farm_id', 'farms', farm_id, farm_id IN (SELECT farm_id FROM farms)
    FROM daily_estimates
    UNION ALL
    SELECT 'daily_estimates', 'farm_id', 'geography', farm_id, farm_id IN (SELECT farm_id FROM geography)
    FROM daily_estimates
    UNION ALL
    SELECT 'daily_estimates', 'variety_id', 'varieties', variety_id,
           variety_id IN (SELECT variety_id FROM varieties)
    FROM daily_estimates
    UNION ALL
    SELECT 'varieties', 'product_id', 'products', product_id,
           product_id IN (SELECT product_id FROM products)
    FROM varieties
    UNION ALL
    SELECT 'varieties', 'color_id', 'code_lists', color_id,
           color_id IN (SELECT entry_id FROM code_lists WHERE list_name = 'color')
    FROM varieties
    UNION ALL
    SELECT 'products', 'master_id', 'product_masters', master_id,
           master_id IN (SELECT master_id FROM product_masters)
    FROM products
    UNION ALL
    SELECT 'farms', 'company_id', 'code_lists', company_id,
           company_id IN (SELECT entry_id FROM code_lists WHERE list_name = 'company')
    FROM farms
)
SELECT child_table, child_column, parent_table, missing_id, count(*) AS row_count
FROM checked
WHERE is_found IS NOT TRUE
GROUP BY ALL
